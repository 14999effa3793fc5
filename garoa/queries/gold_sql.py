"""The results of :mod:`garoa.queries.gold`, stated in DuckDB SQL."""

from garoa.queries.ingestion_sql import HOURLY_PARSE_SQL
from garoa.queries.silver_sql import (
    BRONZE_TO_SILVER_SQL,
    CLEAN_FEED_SQL,
    GAP_FILLED_DAILY_SQL,
    NEWEST_DAYS_SQL,
    SILVER_UPSERT_SQL,
    STATION_QUALITY_GATE_SQL,
    silver_sql,
)
from garoa.schemas import DAILY_MEASURES, HOURLY_MEASURES, PUBLISHED_GOLD


def gold_sql(silver_query: str, order_by: str = "date") -> str:
    """Build SQL that derives gold from ``silver_query``, sorting each station by ``order_by``."""
    return f"""
    SELECT * EXCLUDE (breaks),
           lead(precip_mm) OVER series AS precip_tomorrow,
           if(lead(precip_mm) OVER series >= 1, 1, 0) AS rain_tomorrow,
           lag(precip_mm, 1) OVER series AS precip_lag_1d,
           lag(precip_mm, 2) OVER series AS precip_lag_2d,
           if(count(precip_mm) OVER three = 3, sum(precip_mm) OVER three, NULL) AS precip_sum_3d,
           if(count(precip_mm) OVER seven = 7, sum(precip_mm) OVER seven, NULL) AS precip_sum_7d,
           (count(*) FILTER (precip_mm >= 1) OVER seven)::DOUBLE AS rain_days_7d,
           pressure_avg - lag(pressure_avg) OVER series AS pressure_change_24h,
           (count(*) FILTER (precip_mm < 1) OVER spell)::DOUBLE AS dry_days,
           if(count(temp_avg) OVER three = 3, avg(temp_avg) OVER three, NULL) AS temp_avg_3d,
           if(count(humidity_avg) OVER three = 3, avg(humidity_avg) OVER three, NULL)
               AS humidity_avg_3d,
           sin(2 * pi() * dayofyear(date) / 365.25) AS day_of_year_sin,
           cos(2 * pi() * dayofyear(date) / 365.25) AS day_of_year_cos
    FROM (
        SELECT *, count(*) FILTER (precip_mm IS NULL OR precip_mm >= 1)
                  OVER (PARTITION BY station_id ORDER BY {order_by}) AS breaks
        FROM ({silver_query})
    )
    WINDOW series AS (PARTITION BY station_id ORDER BY {order_by}),
           three AS (series ROWS 2 PRECEDING), seven AS (series ROWS 6 PRECEDING),
           spell AS (PARTITION BY station_id, breaks ORDER BY {order_by})
    QUALIFY precip_lag_2d + precip_sum_7d + pressure_change_24h IS NOT NULL"""


SILVER_TO_GOLD_SQL = gold_sql("SELECT * FROM weather_daily", "date, record_id")
WITH_GOLD = f"WITH gold AS MATERIALIZED ({SILVER_TO_GOLD_SQL})"

_DATE_SPINE_ROWS = f"""
SELECT days.* REPLACE (spine.date AS date, spine.station_id AS station_id)
FROM (SELECT station_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
      FROM weather_daily GROUP BY station_id) spine
LEFT JOIN ({NEWEST_DAYS_SQL}) days ON days.station_id = spine.station_id AND days.date = spine.date
"""
CALENDAR_GOLD_SQL = (
    f"SELECT * FROM ({gold_sql(_DATE_SPINE_ROWS)}) WHERE precip_tomorrow IS NOT NULL"
)

_GATED_FEED = f"""
{CLEAN_FEED_SQL}
WHERE station_id IN (SELECT station_id FROM ({STATION_QUALITY_GATE_SQL}) WHERE kept)
"""
QUALITY_GATED_GOLD_SQL = gold_sql(silver_sql(_GATED_FEED))

LAKE_REBUILD_FROM_BRONZE_SQL = f"""
WITH silver AS MATERIALIZED ({BRONZE_TO_SILVER_SQL})
SELECT 'bronze' AS layer, count(*) AS item_count FROM station_files WHERE suffix(file_name, '.csv')
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(*) FROM ({gold_sql("SELECT * FROM silver", "date, file_name")})
"""

SILVER_WITH_API_SQL = f"""
WITH history AS ({NEWEST_DAYS_SQL}), fresh AS (
    SELECT date, {", ".join(DAILY_MEASURES)}, station_id,
           coalesce(codigo_ibge, 4300000) AS codigo_ibge, coalesce(municipio, 'N/A') AS municipio,
           coalesce(lat, -31) AS lat, coalesce(lon, -52) AS lon, coalesce(known, 50) AS altitude,
           CASE WHEN api_rows = 0 THEN 'station' WHEN station_rows = 0 THEN 'api' ELSE 'mixed' END
               AS source
    FROM ({GAP_FILLED_DAILY_SQL}) days
    LEFT JOIN stations USING (station_id)
    LEFT JOIN (SELECT station_id, arg_max(altitude, date) AS known FROM history GROUP BY ALL)
        USING (station_id)
    WHERE station_rows > 0 OR NOT EXISTS (
        SELECT 1 FROM history h WHERE h.station_id = days.station_id AND h.date = days.date)
)
SELECT * FROM fresh
UNION ALL
SELECT * EXCLUDE (record_id), 'history' FROM history ANTI JOIN fresh USING (station_id, date)
"""
LAKE_REFRESH_WITH_API_SQL = (
    f"SELECT * EXCLUDE (source), source FROM ({gold_sql(SILVER_WITH_API_SQL)})"
)

LATE_ARRIVAL_REFRESH_SQL = gold_sql(
    f"SELECT * EXCLUDE (action) FROM ({SILVER_UPSERT_SQL})"
)

LAKE_QUALITY_PURGE_SQL = f"""
WITH silver AS MATERIALIZED ({SILVER_WITH_API_SQL}), verdicts AS (
    SELECT station_id, missing_share, coalesce(kept, true) AS kept, count(*) AS days
    FROM silver LEFT JOIN ({STATION_QUALITY_GATE_SQL}) USING (station_id) GROUP BY ALL
), gold AS ({gold_sql("SELECT silver.* FROM silver JOIN verdicts USING (station_id) WHERE kept")})
SELECT station_id, missing_share, kept, if(kept, 0, days) AS removed_days,
       if(kept, days, 0) AS silver_rows, count(date) AS gold_rows,
       count(*) FILTER (date < DATE '2026-07-01') AS train_rows, max(date) AS latest_date
FROM verdicts LEFT JOIN gold USING (station_id) GROUP BY ALL
"""

_GATED_FILE_DAYS = f"""
SELECT * EXCLUDE (file_name) FROM ({BRONZE_TO_SILVER_SQL})
WHERE station_id IN (
    SELECT station_id FROM ({HOURLY_PARSE_SQL}) GROUP BY station_id
    HAVING 10 * ({" + ".join(f"count({name})" for name in HOURLY_MEASURES)}) >= 7 * 8 * count(*))
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY file_name DESC) = 1
"""
GATED_REBUILD_GOLD_SQL = gold_sql(_GATED_FILE_DAYS)

PUBLISH_GOLD_TABLE_SQL = f"""{WITH_GOLD}
SELECT * REPLACE (date::VARCHAR AS date) FROM (SELECT {", ".join(PUBLISHED_GOLD.names)} FROM gold)
"""

GOLD_DROP_AUDIT_SQL = f"""{WITH_GOLD}, days AS (
    SELECT record_id, station_id, row_number() OVER series <= 6 AS warm_up,
           count(precip_mm) OVER (series ROWS 6 PRECEDING) < 7 AS rain_gap,
           count(pressure_avg) OVER (series ROWS 1 PRECEDING) < 2 AS pressure_gap
    FROM weather_daily WINDOW series AS (PARTITION BY station_id ORDER BY date, record_id)
)
SELECT days.station_id, count(*) AS silver_rows, count(*) FILTER (warm_up) AS warmup_rows,
       count(*) FILTER (rain_gap AND NOT warm_up) AS precip_gap_rows,
       count(*) FILTER (pressure_gap AND NOT rain_gap) AS pressure_gap_rows,
       count(gold.record_id) AS gold_rows,
       count(gold.record_id) - count(precip_tomorrow) AS unlabelled_rows
FROM days LEFT JOIN gold ON gold.record_id = days.record_id GROUP BY ALL
"""

GOLD_PREVIEW_SQL = f"""{WITH_GOLD}
SELECT (row_number() OVER (ORDER BY station_id, date, record_id))::INT AS position, * FROM gold
QUALIFY position <= 5
"""

LATEST_OBSERVATION_SQL = f"""{WITH_GOLD}
SELECT * FROM gold
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date DESC, record_id DESC) = 1
"""

OBSERVATION_LOOKUP_SQL = f"""{WITH_GOLD}, picks AS (
    SELECT request_id, count(gold.record_id) AS candidates,
           if(asked.date IS NULL, arg_max(record_id, (gold.date, record_id)),
              min(record_id) FILTER (gold.date = asked.date)) AS record_id
    FROM forecast_requests asked LEFT JOIN gold ON upper(gold.station_id) = upper(asked.station_id)
    GROUP BY request_id, asked.date
)
SELECT request_id,
       CASE WHEN candidates = 0 THEN 'station not found'
            WHEN record_id IS NULL THEN 'date not found' END AS error,
       record_id, station_id, codigo_ibge, municipio, date, temp_avg, temp_max, humidity_avg,
       pressure_avg, pressure_change_24h, precip_mm
FROM picks LEFT JOIN gold USING (record_id)
"""
