"""The results of :mod:`garoa.queries.streams` in DuckDB SQL: those of the matching batch jobs."""

from garoa.queries import silver_sql
from garoa.queries.gold_sql import gold_sql
from garoa.queries.ingestion_sql import API_TO_HOURLY_SQL

STREAM_BRONZE_TO_SILVER_SQL = silver_sql.BRONZE_TO_SILVER_SQL
STREAM_HOURLY_UPSERT_SQL = silver_sql.CURRENT_READINGS_SQL
STREAM_DAILY_ROLLUP_SQL = silver_sql.DAILY_ROLLUP_SQL

STREAM_STATION_STATUS_SQL = f"""
SELECT * EXCLUDE (missing_share) FROM ({silver_sql.STATION_QUALITY_GATE_SQL})
JOIN (SELECT station_id, max(ts) AS last_ts, max(ts) FILTER (precip > 0) AS last_rain_ts
      FROM ({silver_sql.CLEAN_FEED_SQL}) GROUP BY ALL) USING (station_id)
"""

STREAM_API_REFRESH_SQL = f"""
SELECT station_id, ts::DATE AS date, count(*) AS hour_count, {silver_sql.DAILY_MEASURES_SQL}
FROM ({API_TO_HOURLY_SQL}) GROUP BY ALL
"""

INCREMENTAL_REFRESH_SQL = gold_sql(
    f"SELECT * EXCLUDE (action) FROM ({silver_sql.SILVER_UPSERT_SQL})"
)
