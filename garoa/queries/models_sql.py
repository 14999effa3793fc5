"""The results of :mod:`garoa.queries.models` that involve no fit, stated in DuckDB SQL."""

from garoa.queries.gold_sql import LAKE_REFRESH_WITH_API_SQL, WITH_GOLD
from garoa.schemas import FEATURES

_SPLIT = "if(date < DATE '2026-07-01', 'train', 'test') AS split"

TIME_SPLIT_SQL = f"""{WITH_GOLD}
SELECT {_SPLIT}, count(*) AS row_count, count(*) FILTER (rain_tomorrow = 1) AS rain_rows,
       count(DISTINCT station_id) AS station_count, min(date) AS first_date, max(date) AS last_date
FROM gold GROUP BY ALL
"""

_WITH_STATISTICS = f"""{WITH_GOLD}, cells AS MATERIALIZED (
    SELECT record_id, {_SPLIT}, rain_tomorrow, unnest({list(FEATURES)}) AS feature,
           unnest(range(1, 23))::INT AS position, unnest([{", ".join(FEATURES)}]) AS value
    FROM gold
), medians AS (
    SELECT feature, quantile_cont(value, 0.5) AS median FROM cells
    WHERE split = 'train' AND value IS NOT NULL GROUP BY ALL
), learned AS (
    SELECT feature, position, count(*) - count(value) AS missing_count, median,
           avg(coalesce(value, median)) AS mean,
           if(min(value) = max(value), 1, stddev_pop(coalesce(value, median))) AS scale
    FROM cells JOIN medians USING (feature) WHERE split = 'train' GROUP BY feature, position, median
)"""

FEATURE_STATISTICS_SQL = f"{_WITH_STATISTICS} SELECT * FROM learned"

FEATURE_MATRIX_SQL = f"""{_WITH_STATISTICS}
SELECT record_id, split, rain_tomorrow,
       {", ".join(f"max(scaled) FILTER (feature = '{name}') AS {name}" for name in FEATURES)}
FROM (SELECT *, (coalesce(value, median) - mean) / scale AS scaled
      FROM cells LEFT JOIN learned USING (feature))
GROUP BY record_id, split, rain_tomorrow
"""

_UNPIVOTED_FEATURES = f"""unnest({list(FEATURES)}) AS feature,
round_even(unnest([{", ".join(FEATURES)}]) * 1e6, 0) + 0 AS value"""

FEATURE_DRIFT_SQL = f"""{WITH_GOLD}, arrived AS MATERIALIZED (
    SELECT source, {_UNPIVOTED_FEATURES} FROM ({LAKE_REFRESH_WITH_API_SQL}) WHERE source != 'history'
), pooled AS (
    SELECT source, feature, value, true AS is_new FROM arrived
    UNION ALL
    SELECT source, {_UNPIVOTED_FEATURES}, false FROM gold, (SELECT DISTINCT source FROM arrived)
    WHERE date < DATE '2026-07-01'
), shares AS (
    SELECT *, count(value) FILTER (is_new) OVER up_to
                  / nullif(count(value) FILTER (is_new) OVER pair, 0) AS new_share,
           count(value) FILTER (NOT is_new) OVER up_to
                  / nullif(count(value) FILTER (NOT is_new) OVER pair, 0) AS train_share
    FROM pooled WINDOW pair AS (PARTITION BY source, feature), up_to AS (pair ORDER BY value)
)
SELECT source, feature, count(value) FILTER (NOT is_new) AS train_values,
       count(value) FILTER (is_new) AS new_values,
       count(*) FILTER (is_new AND value IS NULL) AS new_missing,
       max(abs(train_share - new_share)) AS distance
FROM shares GROUP BY ALL
"""
