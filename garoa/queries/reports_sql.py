"""The results of :mod:`garoa.queries.reports`, stated in DuckDB SQL."""

from garoa.queries.gold_sql import WITH_GOLD

_NULLS_PER_COLUMN = """
UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (record_id))) FROM gold)
ON COLUMNS(*) INTO NAME column_name VALUE missing_count
"""

DATASET_OVERVIEW_SQL = f"""{WITH_GOLD}
SELECT count(*) AS row_count, 28 AS column_count, min(date) AS first_date, max(date) AS last_date,
       avg(rain_tomorrow) AS rain_rate, printf('%,d', row_count) AS rows_text,
       strftime(first_date, '%d/%m/%Y') AS first_text, strftime(last_date, '%d/%m/%Y') AS last_text,
       printf('%.2f%%', round_even(10000 * rain_rate, 0) / 100) AS rate_text
FROM gold
"""

QUALITY_SUMMARY_SQL = f"""{WITH_GOLD}
SELECT unnest(['linhas', 'colunas', 'estações', 'municípios', 'data inicial', 'data final',
               'duplicidades station_id + date', 'valores ausentes totais']) AS indicator,
       unnest([count(*)::VARCHAR, '28', count(DISTINCT station_id)::VARCHAR,
               count(DISTINCT codigo_ibge)::VARCHAR, strftime(min(date), '%d/%m/%Y'),
               strftime(max(date), '%d/%m/%Y'),
               (count(*) - count(DISTINCT (station_id, date)))::VARCHAR,
               (SELECT sum(missing_count) FROM ({_NULLS_PER_COLUMN}))::VARCHAR]) AS value
FROM gold
"""

MISSING_REPORT_SQL = f"""{WITH_GOLD}
SELECT column_name, missing_count,
       round_even(10000 * missing_count / (SELECT count(*) FROM gold), 0) / 100 AS missing_pct,
       (row_number() OVER (ORDER BY missing_count DESC, column_name))::INT AS position
FROM ({_NULLS_PER_COLUMN}) WHERE missing_count > 0
"""

STATION_LIST_SQL = f"""{WITH_GOLD}
SELECT DISTINCT station_id, codigo_ibge, municipio, lat, lon, altitude FROM gold
"""

STATION_COVERAGE_SQL = f"""{WITH_GOLD}
SELECT station_id, municipio, min(date) AS first_date, max(date) AS last_date, count(*) AS row_count
FROM gold GROUP BY ALL
"""

PRESSURE_CHANGE_DENSITY_SQL = f"""{WITH_GOLD}, curves AS (
    SELECT rain_tomorrow, stddev_samp(pressure_change_24h) * pow(count(*), -0.2) AS bandwidth,
           min(pressure_change_24h) - 3 * bandwidth AS low,
           max(pressure_change_24h) + 3 * bandwidth AS high
    FROM gold GROUP BY rain_tomorrow HAVING count(DISTINCT pressure_change_24h) > 1
), estimates AS (
    SELECT rain_tomorrow, point::INT AS point, bandwidth, low + (high - low) * point / 199 AS x,
           avg(exp(-pow((low + (high - low) * point / 199 - pressure_change_24h) / bandwidth, 2)
                   / 2))
               AS kernel_mean
    FROM (SELECT *, unnest(range(200)) AS point FROM curves) JOIN gold USING (rain_tomorrow)
    GROUP BY ALL
)
SELECT rain_tomorrow, point, bandwidth, x, if(estimate < 1e-12, 0, estimate) AS density
FROM (SELECT *, kernel_mean / (bandwidth * sqrt(2 * pi())) AS estimate FROM estimates)
"""

HUMIDITY_BOX_STATS_SQL = f"""{WITH_GOLD}, boxes AS (
    SELECT rain_tomorrow, quantile_cont(humidity_avg, 0.25) AS q1,
           quantile_cont(humidity_avg, 0.5) AS median, quantile_cont(humidity_avg, 0.75) AS q3
    FROM gold GROUP BY ALL
)
SELECT rain_tomorrow, count(*) AS value_count, q1, median, q3,
       min(humidity_avg) FILTER (inside) AS whisker_low,
       max(humidity_avg) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM (SELECT *, humidity_avg BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM gold JOIN boxes USING (rain_tomorrow) WHERE humidity_avg IS NOT NULL)
GROUP BY ALL
"""

SCATTER_POINTS_SQL = f"""{WITH_GOLD}
SELECT record_id, solar_radiation, temp_max, rain_tomorrow FROM gold
WHERE solar_radiation IS NOT NULL AND temp_max IS NOT NULL
"""
