"""The results of :mod:`garoa.queries.ingestion`, stated in DuckDB SQL."""

_WHITESPACE_CHARS = (
    "' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160)"
)
_API_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "surface_pressure",
    "wind_speed_10m",
    "direct_normal_irradiance",
)
_HEADER_PREDICATES = {
    "date": "t LIKE '%Data%'",
    "precip": "upper(t) LIKE '%PRECIPITA%'",
    "pressure": "upper(t) LIKE '%NIVEL DA ESTACAO%' OR upper(t) LIKE '%PRESSAO ATMOSFERICA%'",
    "radiation": "upper(t) LIKE '%RADIACAO%'",
    "temp": "upper(t) LIKE '%BULBO SECO%' OR upper(t) LIKE '%TEMPERATURA DO AR%'",
    "temp_hi": "upper(t) LIKE '%MÁXIMA%' OR upper(t) LIKE '%MAXIMA%'",
    "temp_lo": "upper(t) LIKE '%MÍNIMA%' OR upper(t) LIKE '%MINIMA%'",
    "humidity": "upper(t) LIKE '%UMIDADE RELATIVA%'",
    "wind": "upper(t) LIKE '%VENTO, VELOCIDADE%'",
}


def lines_sql(text: str) -> str:
    """Build a SQL expression that splits ``text`` into a list of lines."""
    terminated = f"if({text} = '' OR suffix({text}, chr(10)), {text}, {text} || chr(13) || chr(10))"
    return rf"regexp_split_to_array({terminated}, '\r?\n')[:-2]"


def number_sql(cell: str) -> str:
    """Build SQL that parses a cell with a decimal comma or point as a double (null if invalid)."""
    pattern = r"' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *'"
    return f"if(regexp_full_match({cell}, {pattern}), replace({cell}, ',', '.')::DOUBLE, NULL)"


def digits_sql(cell: str, sql_type: str) -> str:
    """Build SQL that casts a cell of digits to the integer type ``sql_type`` (null if invalid)."""
    return rf"if(regexp_full_match({cell}, ' *\d+ *'), try_cast({cell} AS {sql_type}), NULL)"


def csv_cells_sql(relation: str) -> str:
    """Build a query that parses each CSV data line into a ``cell`` map keyed by header name.

    ``relation`` must have ``file_name``, ``lines`` and ``delimiter`` columns.
    """
    pattern = """'[' || delimiter || ']("(?:[^"]|"")*"|[^' || delimiter || ']*)'"""
    unquoted = """nullif(if(prefix(f, '"'), replace(f[2:-2], '""', '"'), f), '')"""
    return f"""
    SELECT file_name, line_no::INT AS line_no, map(titles, list_resize(fields, len(titles))) AS cell
    FROM (
        SELECT *,
               [{unquoted} FOR f IN regexp_extract_all(delimiter || line, {pattern}, 1)] AS fields,
               [coalesce(trim(t, '"'), '') FOR t IN string_split(lines[1], delimiter)] AS titles
        FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
              FROM {relation})
        WHERE line_no > 1 AND line <> ''
    )"""


_LATIN_1 = "array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(content), '..')], '')"
_COLUMN_POSITIONS = ", ".join(
    f"list_position([{predicate} FOR t IN cells], true) AS {column}_col"
    for column, predicate in _HEADER_PREDICATES.items()
)

_STATION_FILE_CTES = f"""
WITH files AS MATERIALIZED (
    SELECT file_name, {lines_sql("text")} AS lines
    FROM (SELECT file_name, coalesce({_LATIN_1}, '') AS text FROM station_files)
), lines AS MATERIALIZED (
    SELECT file_name, line_no::INT AS line_no, string_split(line, ';') AS cells
    FROM (
        SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM files WHERE suffix(file_name, '.csv') AND len(lines) >= 9
    )
), preamble AS (
    SELECT file_name, replace(trim(cells[1], {_WHITESPACE_CHARS}), ':', '') AS meta_key,
           arg_max(trim(cells[2], {_WHITESPACE_CHARS}), line_no) AS meta_value
    FROM lines WHERE line_no <= 8 AND len(cells) > 1 GROUP BY ALL
), positions AS (
    SELECT file_name, {_COLUMN_POSITIONS}
    FROM lines WHERE line_no = 9
), audit AS (
    SELECT file_name, len(lines)::INT AS line_count,
           CASE WHEN NOT suffix(file_name, '.csv') THEN 'wrong_suffix'
                WHEN len(lines) < 9 THEN 'too_short'
                WHEN {" + ".join(f"{column}_col" for column in _HEADER_PREDICATES)} IS NULL
                    THEN 'missing_column'
                WHEN file_name IN (
                    SELECT file_name FROM preamble
                    WHERE meta_key IN ('LATITUDE', 'LONGITUDE', 'ALTITUDE')
                      AND {number_sql("meta_value")} IS NULL
                ) THEN 'bad_coordinate'
                ELSE 'ok' END AS status
    FROM files LEFT JOIN positions USING (file_name)
), usable AS (
    SELECT file_name, meta,
           coalesce(meta['CODIGO (WMO)'], split_part(file_name, '_', 1)) AS station_id
    FROM audit LEFT JOIN (
        SELECT file_name, map_from_entries(list((meta_key, meta_value))) AS meta
        FROM preamble GROUP BY ALL
    ) USING (file_name)
    WHERE status = 'ok'
)"""

BRONZE_FILE_AUDIT_SQL = f"{_STATION_FILE_CTES} SELECT * FROM audit"
PREAMBLE_PARSE_SQL = f"{_STATION_FILE_CTES} SELECT * FROM preamble"
RESOLVE_COLUMNS_SQL = f"{_STATION_FILE_CTES} SELECT * FROM positions"

STATION_ATTRIBUTES_SQL = f"""{_STATION_FILE_CTES}
SELECT file_name, station_id, coalesce(codigo_ibge, 4300000) AS codigo_ibge,
       coalesce(municipio, meta['ESTACAO'], 'N/A') AS municipio,
       coalesce({number_sql("meta['LATITUDE']")}, lat, -31) AS lat,
       coalesce({number_sql("meta['LONGITUDE']")}, lon, -52) AS lon,
       coalesce({number_sql("meta['ALTITUDE']")}, 50) AS altitude
FROM usable LEFT JOIN stations USING (station_id)
"""

_MEASURE_CELLS = ", ".join(
    f"nullif({number_sql(f'cells[{column}_col]')}, -9999) AS {column}"
    for column in _HEADER_PREDICATES
    if column != "date"
)
HOURLY_PARSE_SQL = rf"""{_STATION_FILE_CTES}
SELECT file_name, line_no, station_id,
       try_cast(replace(cells[date_col], '/', '-') AS DATE) AS date, {_MEASURE_CELLS}
FROM lines JOIN usable USING (file_name) JOIN positions USING (file_name)
WHERE line_no > 9 AND regexp_full_match(cells[date_col], ' *\d\d\d\d[-/]\d\d[-/]\d\d *')
  AND year(date) > 0
"""

_API_ARRAYS = ", ".join(
    f"try_cast(hourly -> '{name}' AS DOUBLE[]) AS {name}" for name in _API_VARIABLES
)
_API_CTES = f"""
WITH arrays AS (
    SELECT *, try_cast(hourly -> 'time' AS VARCHAR[]) AS time, {_API_ARRAYS}
    FROM (
        SELECT *, json_extract(if(json_valid(body), body, NULL), '$.hourly') AS hourly
        FROM api_responses WHERE http_status = 200
    )
), usable AS (
    SELECT * FROM arrays WHERE {" AND ".join(f"len({name}) = len(time)" for name in _API_VARIABLES)}
), hours AS (
    SELECT response_id, generate_subscripts(time, 1)::INT AS position, station_id,
           strptime(unnest(time), '%Y-%m-%dT%H:%M') AS time,
           {", ".join(f"unnest({name}) AS {name}" for name in _API_VARIABLES)}, fetched_at
    FROM usable
)"""

WEATHER_API_INGEST_SQL = f"{_API_CTES} SELECT * EXCLUDE (fetched_at) FROM hours"

API_RESPONSE_AUDIT_SQL = f"""{_API_CTES}
SELECT response_id, station_id,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN response_id IN (SELECT response_id FROM usable) THEN 'ok'
            ELSE 'bad_body' END AS outcome,
       24 * greatest(end_date - start_date + 1, 0) AS hours_asked,
       coalesce(received, 0) AS hours_received, coalesce(complete, 0) AS complete_hours
FROM api_responses LEFT JOIN (
    SELECT response_id, count(*) AS received, count({" + ".join(_API_VARIABLES)}) AS complete
    FROM hours GROUP BY ALL
) USING (response_id)
"""

API_TO_HOURLY_SQL = f"""{_API_CTES}
SELECT station_id, time AS ts, response_id, precipitation AS precip, surface_pressure AS pressure,
       NULL::DOUBLE AS radiation, temperature_2m AS temp, temperature_2m AS temp_hi,
       temperature_2m AS temp_lo, relative_humidity_2m AS humidity, wind_speed_10m / 3.6 AS wind
FROM hours
QUALIFY row_number() OVER (PARTITION BY station_id, time
                           ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
"""


def number_cells_sql(names: str) -> str:
    """Build SQL that parses the space-separated columns of :func:`csv_cells_sql` as doubles."""
    return ", ".join(
        number_sql(f"cell['{name}']") + f" AS {name}" for name in names.split()
    )


_DAILY_FILES = f"(SELECT file_name, {lines_sql('content')} AS lines, ';' AS delimiter FROM daily_csv_files)"
READ_LOCALE_CSV_SQL = rf"""
SELECT file_name, line_no,
       if(regexp_full_match(cell['date'], ' *\d\d\d\d-\d\d-\d\d *'),
          try_cast(cell['date'] AS DATE), NULL) AS date,
       {number_cells_sql("precip_mm temp_min temp_max temp_avg humidity_avg pressure_avg")},
       {number_cells_sql("wind_speed solar_radiation")},
       cell['station_id'] AS station_id,
       {digits_sql("cell['codigo_ibge']", "BIGINT")} AS codigo_ibge,
       cell['municipio'] AS municipio, {number_cells_sql("lat lon altitude")}
FROM ({csv_cells_sql(_DAILY_FILES)})
"""
