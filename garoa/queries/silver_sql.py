"""The results of :mod:`garoa.queries.silver`, stated in DuckDB SQL."""

from garoa.queries.ingestion_sql import (
    API_TO_HOURLY_SQL,
    HOURLY_PARSE_SQL,
    STATION_ATTRIBUTES_SQL,
)
from garoa.schemas import DAILY_MEASURES, HOURLY_MEASURES

_HOURLY = ", ".join(HOURLY_MEASURES)
_DAILY = ", ".join(DAILY_MEASURES)

CLEAN_FEED_SQL = f"""
SELECT station_id, ts, reading_id, received_at,
       {", ".join(f"if(isnan({m}) OR {m} = -9999, NULL, {m}) AS {m}" for m in HOURLY_MEASURES)}
FROM hourly_readings
"""


def _exact_sum_sql(measure: str) -> str:
    return f"sum({measure}::DECIMAL(38, 12))::VARCHAR::DOUBLE"


DAILY_MEASURES_SQL = f"""
coalesce({_exact_sum_sql("precip")}, 0) AS precip_mm, min(temp_lo) AS temp_min, max(temp_hi) AS temp_max,
{_exact_sum_sql("temp")} / count(temp) AS temp_avg, {_exact_sum_sql("humidity")} / count(humidity) AS humidity_avg,
{_exact_sum_sql("pressure")} / count(pressure) AS pressure_avg,
{_exact_sum_sql("wind")} / count(wind) AS wind_speed,
round_even(coalesce({_exact_sum_sql("radiation")}, 0) / 1000 * 100, 0) / 100 AS solar_radiation
"""


def silver_sql(hourly_query: str) -> str:
    """Build a query that aggregates timestamped hourly readings into the 15 silver columns."""
    return f"""
    SELECT date, {_DAILY}, station_id, coalesce(codigo_ibge, 4300000) AS codigo_ibge,
           coalesce(municipio, 'N/A') AS municipio, coalesce(lat, -31) AS lat,
           coalesce(lon, -52) AS lon, 50::DOUBLE AS altitude
    FROM (SELECT station_id, ts::DATE AS date, {DAILY_MEASURES_SQL}
          FROM ({hourly_query}) WHERE ts IS NOT NULL GROUP BY ALL)
    LEFT JOIN stations USING (station_id)"""


CURRENT_READINGS_SQL = f"""
SELECT * FROM ({CLEAN_FEED_SQL}) WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, ts
                           ORDER BY received_at DESC, reading_id DESC) = 1
"""

DAILY_ROLLUP_SQL = (
    f"SELECT station_id, date, {_DAILY} FROM ({silver_sql(CLEAN_FEED_SQL)})"
)

STATION_QUALITY_GATE_SQL = f"""
SELECT station_id, 8 * count(*) AS cell_count,
       cell_count - {" - ".join(f"count({m})" for m in HOURLY_MEASURES)} AS missing_cells,
       missing_cells / cell_count AS missing_share, 10 * missing_cells <= 3 * cell_count AS kept
FROM ({CLEAN_FEED_SQL}) GROUP BY station_id
"""

BRONZE_TO_SILVER_SQL = f"""
SELECT * FROM (SELECT file_name, date, {DAILY_MEASURES_SQL} FROM ({HOURLY_PARSE_SQL}) GROUP BY ALL)
JOIN ({STATION_ATTRIBUTES_SQL}) USING (file_name)
"""

MULTI_SOURCE_SILVER_SQL = f"""
SELECT 'station' AS source, * FROM ({silver_sql(CURRENT_READINGS_SQL)})
UNION ALL SELECT 'api', * FROM ({silver_sql(API_TO_HOURLY_SQL)})
"""

GAP_FILLED_DAILY_SQL = f"""
WITH readings AS ({CURRENT_READINGS_SQL}), combined AS (
    SELECT true AS own, station_id, ts, {_HOURLY} FROM readings
    UNION ALL
    SELECT false, station_id, ts, {_HOURLY} FROM ({API_TO_HOURLY_SQL}) api
    WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.station_id = api.station_id
                      AND date_trunc('hour', r.ts) = date_trunc('hour', api.ts))
)
SELECT station_id, ts::DATE AS date, count(*) FILTER (own) AS station_rows,
       count(*) FILTER (NOT own) AS api_rows, {DAILY_MEASURES_SQL}
FROM combined GROUP BY ALL
"""

API_BACKFILL_REQUESTS_SQL = f"""
WITH held AS (
    SELECT station_id, ts::DATE AS date, count(DISTINCT hour(ts)) AS hour_count
    FROM (SELECT station_id, ts FROM hourly_readings WHERE ts IS NOT NULL
          UNION ALL SELECT station_id, ts FROM ({API_TO_HOURLY_SQL}))
    GROUP BY ALL
), days AS (
    SELECT station_id, date, 24 - coalesce(hour_count, 0) AS lacking,
           count(*) FILTER (hour_count = 24) OVER (PARTITION BY station_id ORDER BY date)
               AS full_days
    FROM stations
    CROSS JOIN (SELECT unnest(generate_series(min(received_at)::DATE,
                       max(least(ts, received_at))::DATE, INTERVAL 1 DAY))::DATE AS date
                FROM hourly_readings WHERE ts IS NOT NULL)
    LEFT JOIN held USING (station_id, date)
), asked AS (
    SELECT *,
           (row_number() OVER (PARTITION BY station_id, full_days ORDER BY date) - 1) // 31 AS part
    FROM days WHERE lacking > 0
)
SELECT station_id, lat, lon, min(date) AS start_date, max(date) AS end_date,
       sum(lacking)::BIGINT AS missing_hours
FROM asked JOIN stations USING (station_id)
GROUP BY station_id, lat, lon, full_days, part
"""

NEWEST_DAYS_SQL = """
SELECT * FROM weather_daily
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY record_id DESC) = 1
"""

SILVER_UPSERT_SQL = f"""
WITH fresh AS ({silver_sql(CURRENT_READINGS_SQL)}), stored AS ({NEWEST_DAYS_SQL})
SELECT fresh.*, if(stored.record_id IS NULL, 'inserted', 'updated') AS action
FROM fresh LEFT JOIN stored USING (station_id, date)
UNION ALL
SELECT * EXCLUDE (record_id), 'kept' FROM stored ANTI JOIN fresh USING (station_id, date)
"""

DUPLICATE_KEYS_SQL = f"""
SELECT station_id, date, count(*) - 1 AS extra_rows,
       count(DISTINCT ({_DAILY}, codigo_ibge, municipio, lat, lon, altitude)) AS version_count,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM weather_daily GROUP BY station_id, date HAVING count(*) > 1
"""

SILVER_VALIDATION_SQL = """
SELECT record_id, 'unmapped_municipality' AS rule, station_id, date
FROM weather_daily WHERE NOT codigo_ibge > 4300000
UNION ALL
SELECT record_id, 'unknown_station', station_id, date
FROM weather_daily ANTI JOIN stations USING (station_id)
UNION ALL
SELECT record_id, 'repeated_key', station_id, date FROM weather_daily
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY record_id) > 1
"""

SERIES_GAPS_SQL = """
SELECT station_id, date + 1 AS gap_start, next_date - 1 AS gap_end,
       (next_date - date - 1)::INT AS missing_days
FROM (SELECT station_id, date, lead(date) OVER (PARTITION BY station_id ORDER BY date) AS next_date
      FROM weather_daily)
WHERE next_date > date + 1
"""

DRY_SPELLS_SQL = """
SELECT station_id, first(record_id ORDER BY date, record_id) AS first_record_id,
       min(date) AS start_date, max(date) AS end_date, count(*) AS dry_days,
       bool_or(is_last) AS ongoing
FROM (
    SELECT *, count(*) FILTER (precip_mm IS NULL OR precip_mm >= 1) OVER series AS breaks,
           lead(record_id) OVER series IS NULL AS is_last
    FROM weather_daily WINDOW series AS (PARTITION BY station_id ORDER BY date, record_id)
)
WHERE precip_mm < 1 GROUP BY station_id, breaks
"""

SENSOR_OUTAGES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS number,
           count(*) OVER (PARTITION BY station_id) AS sent
    FROM ({CURRENT_READINGS_SQL})
), cells AS (
    SELECT station_id, ts, number, sent, unnest({list(HOURLY_MEASURES)}) AS measure,
           unnest([{_HOURLY}]) AS value
    FROM numbered
)
SELECT station_id, measure, lag(ts) OVER marks AS start_ts, ts AS end_ts,
       number - lag(number) OVER marks - 1 AS blank_readings, value IS NULL AS ongoing
FROM cells WHERE value IS NOT NULL OR number IN (1, sent)
WINDOW marks AS (PARTITION BY station_id, measure ORDER BY ts)
QUALIFY end_ts > start_ts + INTERVAL 24 HOURS
"""

LATE_READING_REACH_SQL = f"""
WITH months AS (
    SELECT station_id, date_trunc('month', date)::DATE AS month, count(*) AS days,
           count(*) FILTER (precip_mm IS NULL OR precip_mm >= 1) AS breaks
    FROM ({SILVER_UPSERT_SQL}) GROUP BY ALL
), changes AS (
    SELECT station_id, date_trunc('month', ts)::DATE AS month, min(ts)::DATE AS changed
    FROM hourly_readings WHERE received_at > ts + INTERVAL 1 DAY GROUP BY ALL
), reached AS (
    SELECT DISTINCT m.station_id, m.month, true AS near
    FROM months m JOIN changes c USING (station_id)
    LEFT JOIN months b ON b.station_id = m.station_id
        AND b.month > least(m.month, c.month) AND b.month < greatest(m.month, c.month)
    GROUP BY m.station_id, m.month, c.month
    HAVING coalesce(sum(b.days), 0) < 7 OR sum(b.breaks) = 0
), runs AS (
    SELECT *, count(*) FILTER (near IS NULL) OVER series AS run,
           lead(month) OVER series IS NULL AS final
    FROM months LEFT JOIN reached USING (station_id, month)
    LEFT JOIN changes USING (station_id, month)
    WINDOW series AS (PARTITION BY station_id ORDER BY month)
)
SELECT station_id, month, days, min(changed) OVER (PARTITION BY station_id, run) AS first_change,
       final
FROM runs WHERE near
"""
