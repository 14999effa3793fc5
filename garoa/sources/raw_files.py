"""Read whole files as rows and split their text into lines.

Spark's CSV reader applies one header to all files and cannot skip a preamble, but these files each
have their own. Each file is therefore read as a row of ``file_name`` and ``content``, from either a
folder of raw files or a Parquet table of them, and split into lines with column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    greatest,
    inline,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
)

from garoa.functions.text import prevent_inlining, replace_text
from garoa.operators.relational import spread
from garoa.sources.storage import require_path

# Large files are split into blocks of this many lines, so tasks can parse them in parallel.
BLOCK_LINES = 1_000


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def named_files(binary_files: DataFrame, name_column: str = "file_name") -> DataFrame:
    """Select the file name and content from a ``binaryFile`` scan or stream."""
    return binary_files.select(
        substring_index("path", "/", -1).alias(name_column), "content"
    )


def read_files(
    spark: SparkSession, path: str, name_column: str = "file_name"
) -> DataFrame:
    """Read one row per file from a Parquet table of files, a single file or a folder."""
    require_path(spark, path, "input")
    if is_table(path):
        return spark.read.parquet(path)
    return named_files(spark.read.format("binaryFile").load(path), name_column)


def file_key(files: DataFrame) -> list[str]:
    """Return a file's key columns: ``archive_name``, if present, and ``file_name``."""
    return [name for name in ("archive_name", "file_name") if name in files.columns]


def file_lines(files: DataFrame, text: Column, limit: int = -1) -> DataFrame:
    """Return each file's key, ``lines`` and ``line_count``.

    Lines end in LF or CRLF, and a trailing newline does not add to the count. With a ``limit``,
    there are at most that many lines, and the last holds the unsplit remainder of the file.
    """
    lines = split(replace_text(text, "\r\n", "\n"), "\n", limit)
    has_trailing_newline = element_at("lines", -1) == ""
    return files.select(
        *file_key(files), prevent_inlining(lines).alias("lines")
    ).withColumn("line_count", size("lines") - has_trailing_newline.cast("int"))


def line_blocks(files: DataFrame, text: Column, head_lines: int) -> DataFrame:
    """Split each file into one or more rows, each with its ``head`` and a ``block`` of data lines.

    ``first_line_no`` is the 1-based number of the block's first line within its file.
    """
    last_start = greatest("line_count", lit(head_lines + 1))
    blocks = transform(
        sequence(lit(head_lines + 1), last_start, lit(BLOCK_LINES)),
        lambda start: struct(
            start.alias("first_line_no"),
            F.slice("lines", start, BLOCK_LINES).alias("block"),
        ),
    )
    lines_df = file_lines(files, text).withColumn(
        "head", F.slice("lines", 1, head_lines)
    )
    return spread(
        lines_df.select(*file_key(files), "line_count", "head", inline(blocks)), files
    )


def block_lines(blocks: DataFrame, *keep: Column | str) -> DataFrame:
    """Explode blocks into one row per line, with the ``keep`` columns, ``line_no`` and ``line``.

    An empty block yields one row with null ``line_no`` and ``line``, so no file is dropped.
    """
    projected_df = blocks.select(*keep, "first_line_no", "block")
    return (
        projected_df.select("*", posexplode_outer("block").alias("line_no", "line"))
        .withColumn("line_no", col("line_no") + col("first_line_no"))
        .drop("first_line_no", "block")
    )
