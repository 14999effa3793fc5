"""Semicolon-separated, decimal-comma CSV: the dialect used by Brazilian spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import StructType

from garoa.functions.numeric import is_finite
from garoa.functions.text import (
    prevent_inlining,
    format_decimal_comma,
    get_parser,
    split_fields,
    unquote,
)
from garoa.operators.relational import require_columns
from garoa.schemas import DOUBLE, EMPTY_SCHEMA, select_fields, build_schema
from garoa.sources.raw_files import block_lines, line_blocks
from garoa.sources.storage import require_path

SEPARATOR = ";"

# Quotes are doubled and whitespace is preserved. Null is an empty cell; an empty string is "".
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The null marker is a Unicode non-character that never occurs in the data. The default, "", would
# also read empty strings as null.
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": chr(0xFFFF),
}

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Limits each file to about one input split, and to a size that a spreadsheet can open.
_MAX_ROWS_PER_FILE = 500_000
_RECORD = r'(?:[^"\n]++|"[^"]*+")++'


def write_locale_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files, each with a header, preserving full numeric precision."""
    formatted_cols = {
        name: format_decimal_comma(df[name])
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    writer = (
        df.withColumns(formatted_cols)
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
    )
    writer.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE).csv(path, sep=SEPARATOR)


def read_locale_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: StructType = EMPTY_SCHEMA,
) -> DataFrame:
    """Read an export whose files share a header: any ``optional`` columns, then ``schema``.

    Columns are matched by name and first read as strings, because Spark's reader parses ``1,5`` as
    null or 15. For files with different headers, see :func:`parse_locale_files`.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    raw_df = reader.csv(require_path(spark, path, "CSV export"), sep=SEPARATOR)
    require_columns(raw_df, schema.names)
    read_schema = build_schema(select_fields(optional, raw_df.columns), schema)
    return _cast_cells(
        raw_df.select(array(*read_schema.names).alias("cells")), read_schema
    )


def read_data_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read the raw records of an export of ``columns`` into ``csv_line``, excluding headers.

    A line with an odd number of quotes indicates a multiline field. Only then are the files, which
    are bounded in size, read whole to keep those records intact.
    """
    lines = spark.read.text(path, lineSep="\n")
    line = col("value")
    if not lines.filter(
        line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)
    ).isEmpty():
        records = explode(regexp_extract_all(line, lit(_RECORD), 0))
        lines = spark.read.text(path, wholetext=True).select(records.alias("value"))
    return lines.filter(line != SEPARATOR.join(columns)).select(line.alias("csv_line"))


def header_blocks(files: DataFrame) -> DataFrame:
    """Split UTF-8 files into line blocks, with the first line, minus any BOM, as ``header``."""
    header = regexp_replace(get("head", 0), f"^{_BYTE_ORDER_MARK}", "")
    return line_blocks(files, col("content").cast("string"), 1).withColumn(
        "header", header
    )


def header_titles(delimiter: Column) -> Column:
    """Return the column names in a block's ``header``."""
    return transform(split_fields(col("header"), delimiter), unquote)


def parse_blocks(blocks: DataFrame, schema: StructType, delimiter: Column) -> DataFrame:
    """Parse each non-empty line into ``file_name``, ``line_no`` and the typed ``schema`` columns.

    Columns are matched against each file's own header. Missing columns and empty, missing or
    unparseable cells become null; the row is kept.
    """
    column_names = array(*map(lit, schema.names))
    indexes = transform(
        column_names, lambda name: array_position("titles", name).cast("int") - 1
    )
    lines = block_lines(
        blocks.withColumn("titles", prevent_inlining(header_titles(delimiter))),
        "file_name",
        delimiter.alias("delimiter"),
        indexes.alias("indexes"),
    )
    raw_values = transform("indexes", lambda index: unquote(get("fields", index)))
    return (
        lines.filter(col("line") != "")
        .withColumn(
            "fields", prevent_inlining(split_fields(col("line"), col("delimiter")))
        )
        .withColumn("cells", transform(raw_values, lambda text: when(text != "", text)))
        .transform(_cast_cells, schema, keep=["file_name", "line_no"])
    )


def parse_locale_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse a table of CSV files in this dialect, each with its own header, into typed rows."""
    return parse_blocks(header_blocks(files), schema, lit(SEPARATOR))


def _cast_cells(
    rows: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast the string array ``cells`` to the ``schema`` columns by position.

    Each parser is mapped over all cells of its type. Repeating the parsers per column would make
    the generated method too large for the JVM to compile.
    """
    parsed, columns = {}, {}
    for dtype in dict.fromkeys(field.dataType for field in schema):
        names = [field.name for field in schema if field.dataType == dtype]
        cells = array(*(col("cells")[schema.names.index(name)] for name in names))
        values_col = f"{dtype.typeName()}_values"
        parsed[values_col] = transform(cells, get_parser(dtype))
        if dtype == DOUBLE:
            parsed[values_col] = transform(
                parsed[values_col], lambda x: when(is_finite(x), x)
            )
        columns |= {
            name: col(values_col)[index].alias(name) for index, name in enumerate(names)
        }
    return rows.withColumns(parsed).select(
        *keep, *(columns[name] for name in schema.names)
    )
