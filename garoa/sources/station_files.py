"""Parse hourly station files in the format of Brazil's weather service.

Each file is Latin-1 text: eight ``KEY:;value`` lines of station metadata, a header, then one
semicolon-separated, decimal-comma line per hour. Header wording and column order vary, so each
file's columns are resolved by keyword, once per block of lines rather than once per line.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    decode,
    get,
    inline,
    isnull,
    reverse,
    size,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
)

from garoa.functions.text import (
    prevent_inlining,
    parse_date,
    parse_decimal_comma,
    replace_text,
    strip_whitespace,
)
from garoa.operators.readings import replace_sentinels_with_null
from garoa.operators.stations import DECLARED_COLUMNS
from garoa.schemas import HOURLY_MEASURES
from garoa.sources.raw_files import block_lines, file_key, file_lines, line_blocks

STATUS_OK = "ok"

_ENCODING = "ISO-8859-1"
_SEPARATOR = ";"
_PREAMBLE_LINES = 8
_HEAD_LINES = _PREAMBLE_LINES + 1

# Preamble keys to extract.
_CODE_KEY, _NAME_KEY = "CODIGO (WMO)", "ESTACAO"
_COORDINATE_KEYS = ("LATITUDE", "LONGITUDE", "ALTITUDE")

# Header patterns. The date is matched case-sensitively, measures against the upper-cased header.
_DATE_KEYWORD = "Data"
_MEASURE_KEYWORDS = {
    "precip": "PRECIPITA",
    "pressure": "NIVEL DA ESTACAO|PRESSAO ATMOSFERICA",
    "radiation": "RADIACAO",
    "temp": "BULBO SECO|TEMPERATURA DO AR",
    "temp_hi": "MÁXIMA|MAXIMA",
    "temp_lo": "MÍNIMA|MINIMA",
    "humidity": "UMIDADE RELATIVA",
    "wind": "VENTO, VELOCIDADE",
}


def has_csv_suffix() -> Column:
    """Check whether ``file_name`` has the station file suffix, ``.csv`` (case-sensitive)."""
    return col("file_name").endswith(".csv")


def station_code_from_name(file_name: Column) -> Column:
    """Extract the station code: the file name up to its first underscore."""
    return substring_index(file_name, "_", 1)


def _decode_content() -> Column:
    return decode("content", _ENCODING)


def _parse_preamble(head: Column) -> Column:
    """Parse the preamble into an array of ``meta_key`` and ``meta_value``, last line first."""
    fields = transform(
        F.slice(head, 1, _PREAMBLE_LINES), lambda line: split(line, _SEPARATOR)
    )
    return transform(
        reverse(F.filter(fields, lambda parts: size(parts) > 1)),
        lambda parts: struct(
            replace_text(strip_whitespace(parts[0]), ":", "").alias("meta_key"),
            strip_whitespace(parts[1]).alias("meta_value"),
        ),
    )


def _preamble_value(key: str) -> Column:
    """Return the last value for ``key`` in the preamble; null only if the key is absent."""
    index = array_position("about.preamble.meta_key", key).cast("int") - 1
    return get("about.preamble.meta_value", index)


def _column_positions(head: Column) -> Column:
    """Return the 1-based position of the first header matching each field's keyword, or null."""
    headers = split(get(head, _PREAMBLE_LINES), _SEPARATOR)
    upper_headers = split(upper(get(head, _PREAMBLE_LINES)), _SEPARATOR)

    def find_first_match(candidates: Column, keyword: str) -> Column:
        matches = transform(
            candidates, lambda header, i: when(header.rlike(keyword), i + 1)
        )
        return array_min(matches)

    return struct(
        find_first_match(headers, _DATE_KEYWORD).alias("date_col"),
        *(
            find_first_match(upper_headers, keyword).alias(f"{measure}_col")
            for measure, keyword in _MEASURE_KEYWORDS.items()
        ),
    )


def _status() -> Column:
    """Return ``STATUS_OK`` or the first rejection reason. Bad data lines never reject a file."""
    positions = [
        col(f"about.columns.{field}_col") for field in ("date", *HOURLY_MEASURES)
    ]
    coordinates = map(_preamble_value, _COORDINATE_KEYS)
    invalid_coordinates = [
        text.isNotNull() & parse_decimal_comma(text).isNull() for text in coordinates
    ]
    return (
        when(~has_csv_suffix(), "wrong_suffix")
        .when(col("line_count") < _HEAD_LINES, "too_short")
        .when(reduce(or_, map(isnull, positions)), "missing_column")
        .when(reduce(or_, invalid_coordinates), "bad_coordinate")
        .otherwise(STATUS_OK)
    )


def _with_file_metadata(heads: DataFrame) -> DataFrame:
    """Add ``status``, ``columns``, ``station_id`` and the station metadata parsed from ``head``."""
    head = col("head")
    metadata = struct(
        _parse_preamble(head).alias("preamble"),
        _column_positions(head).alias("columns"),
    )
    declared_values = [
        _preamble_value(_NAME_KEY),
        *map(parse_decimal_comma, map(_preamble_value, _COORDINATE_KEYS)),
    ]
    code = coalesce(
        _preamble_value(_CODE_KEY), station_code_from_name(col("file_name"))
    )
    return heads.withColumn("about", prevent_inlining(metadata)).withColumns(
        {
            "status": _status(),
            "columns": col("about.columns"),
            "station_id": code,
            **dict(zip(DECLARED_COLUMNS, declared_values, strict=True)),
        }
    )


def _extract_heads(files: DataFrame) -> DataFrame:
    """Extract the first nine lines of station files that have them, leaving the rest unsplit."""
    return (
        file_lines(
            files.filter(has_csv_suffix()), _decode_content(), limit=_HEAD_LINES + 1
        )
        .filter(col("line_count") >= _HEAD_LINES)
        .withColumn("head", F.slice("lines", 1, _HEAD_LINES))
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's ``line_count`` and ``status``: ``STATUS_OK`` or a rejection reason."""
    heads = file_lines(files, _decode_content()).withColumn(
        "head", F.slice("lines", 1, _HEAD_LINES)
    )
    return _with_file_metadata(heads).select(*file_key(files), "line_count", "status")


def preamble_entries(files: DataFrame) -> DataFrame:
    """Return one row per file and preamble key, keeping the last occurrence of a duplicate key."""
    keys = col("preamble.meta_key")
    deduped_entries = F.filter(
        "preamble", lambda entry, i: array_position(keys, entry["meta_key"]) == i + 1
    )
    return (
        _extract_heads(files)
        .withColumn("preamble", prevent_inlining(_parse_preamble(col("head"))))
        .select(*file_key(files), inline(deduped_entries))
    )


def resolve_columns(files: DataFrame) -> DataFrame:
    """Return the positions of the date and measure columns in each file's header."""
    positions = _extract_heads(files).withColumn(
        "columns", _column_positions(col("head"))
    )
    return positions.select(*file_key(files), "columns.*")


def declared_stations(files: DataFrame) -> DataFrame:
    """Return the station metadata declared in each valid file."""
    valid_df = _with_file_metadata(_extract_heads(files)).filter(
        col("status") == STATUS_OK
    )
    return valid_df.select(*file_key(files), "station_id", *DECLARED_COLUMNS)


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse the metadata and data lines of all files in a single scan.

    A valid file yields one row per data line, with a null ``date`` if it is missing or invalid and
    the raw measure values, including sentinels. A rejected file only reports its ``status``.
    """
    blocks = _with_file_metadata(line_blocks(files, _decode_content(), _HEAD_LINES))
    blocks = blocks.withColumn("block", when(col("status") == STATUS_OK, col("block")))
    metadata_cols = [*file_key(files), "status", "station_id", *DECLARED_COLUMNS]

    def get_cell(field: str) -> Column:
        return get("cells", col(f"{field}_col") - 1)

    return (
        block_lines(blocks, *metadata_cols, "columns.*")
        .withColumn("cells", prevent_inlining(split("line", _SEPARATOR)))
        .select(
            *metadata_cols,
            "line_no",
            "line",
            parse_date(replace_text(get_cell("date"), "/", "-")).alias("date"),
            *(
                parse_decimal_comma(get_cell(name)).alias(name)
                for name in HOURLY_MEASURES
            ),
        )
    )


def hourly_rows(lines: DataFrame) -> DataFrame:
    """Return the dated observations from :func:`parse_lines`, replacing sentinels with null."""
    observations_df = replace_sentinels_with_null(lines.filter(col("date").isNotNull()))
    return observations_df.select(
        *file_key(lines), "line_no", "station_id", "date", *HOURLY_MEASURES
    )


def undated_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines from :func:`parse_lines` that have no valid date."""
    undated_df = lines.filter(col("date").isNull() & col("line").rlike(r"\S"))
    return undated_df.select(*file_key(lines), "line_no", "line")
