"""The results of :mod:`garoa.queries.climate`, stated in DuckDB SQL."""

from garoa.queries.gold_sql import WITH_GOLD
from garoa.queries.ingestion_sql import (
    csv_cells_sql,
    digits_sql,
    lines_sql,
    number_cells_sql,
)

_CLIMATE_AGGREGATES = """
sum(precip_mm) AS precip_total_mm, count(*) FILTER (precip_mm >= 1) AS rain_days,
avg(temp_avg) AS temp_avg, avg(solar_radiation) AS solar_rad_avg
"""

CLIMATE_SUMMARY_SQL = (
    f"{WITH_GOLD} SELECT codigo_ibge, {_CLIMATE_AGGREGATES} FROM gold GROUP BY ALL"
)

PRECIP_BY_MUNICIPALITY_SQL = f"""{WITH_GOLD}
SELECT municipio, sum(precip_mm) AS precip_total_mm,
       row_number() OVER (ORDER BY round(sum(precip_mm), 2), municipio) AS position
FROM gold GROUP BY municipio
"""

MONTHLY_CLIMATE_SQL = f"""{WITH_GOLD}
SELECT codigo_ibge, strftime(date, '%Y-%m') AS month, count(DISTINCT station_id) AS station_count,
       count(*) AS row_count, {_CLIMATE_AGGREGATES}
FROM gold GROUP BY ALL
"""

_CHECKED_CROP_FILES = f"""
SELECT file_name, lines, delimiter,
       coalesce(array_to_string([name FOR name IN ['codigo_ibge', 'crop', 'production_t', 'year',
                                                   'yield_kg_ha']
                                 IF name NOT IN string_split(header, delimiter)], ','), '')
           AS missing_columns
FROM (SELECT file_name, {lines_sql("regexp_replace(content, '^' || chr(65279), '')")} AS lines,
             coalesce(lines[1], '') AS header FROM crop_files),
     (VALUES (';', 1), (chr(9), 2), ('|', 3), (',', 4)) candidates(delimiter, preference)
QUALIFY row_number() OVER (PARTITION BY file_name
                           ORDER BY len(string_split(header, delimiter)) DESC, preference) = 1
"""

CROP_FILE_CHECK_SQL = f"""
SELECT file_name, delimiter, missing_columns, missing_columns = '' AS accepted,
       len([line FOR line IN lines[2:] IF line <> '']) AS data_lines
FROM ({_CHECKED_CROP_FILES})
"""

CROP_FILES_LOAD_SQL = f"""
SELECT file_name, line_no, {digits_sql("cell['codigo_ibge']", "BIGINT")} AS codigo_ibge,
       cell['municipio'] AS municipio, {digits_sql("cell['year']", "INT")} AS year,
       cell['crop'] AS crop,
       {number_cells_sql("area_planted_ha area_harvested_ha production_t yield_kg_ha")}
FROM ({csv_cells_sql(f"(SELECT * FROM ({_CHECKED_CROP_FILES}) WHERE missing_columns = '')")})
"""

CROP_CLIMATE_JOIN_SQL = f"""
SELECT * FROM ({CROP_FILES_LOAD_SQL}) JOIN ({CLIMATE_SUMMARY_SQL}) USING (codigo_ibge)
"""

CROP_CLIMATE_JOIN_BY_YEAR_SQL = f"""{WITH_GOLD}
SELECT * FROM crop_yields
JOIN (SELECT codigo_ibge, year(date)::INT AS year, {_CLIMATE_AGGREGATES} FROM gold GROUP BY ALL)
USING (codigo_ibge, year)
"""

CROP_CLIMATE_CORRELATION_SQL = f"""
SELECT crop, variable, count(*) FILTER (paired) AS pair_count,
       if(count(DISTINCT x) FILTER (paired) > 1 AND count(DISTINCT y) FILTER (paired) > 1,
          corr(x, y) FILTER (paired), NULL) AS correlation
FROM (
    SELECT *, isfinite(x) AND isfinite(y) AS paired FROM (
        SELECT crop, yield_kg_ha AS y,
               unnest(['precip_total_mm', 'rain_days', 'temp_avg', 'solar_rad_avg']) AS variable,
               unnest([precip_total_mm, rain_days, temp_avg, solar_rad_avg]) AS x
        FROM ({CROP_CLIMATE_JOIN_BY_YEAR_SQL}) WHERE crop IS NOT NULL
    )
) GROUP BY crop, variable
"""
