"""Validate and parse third-party crop statistics CSVs with unknown delimiter and column order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    col,
    concat,
    least,
    length,
    lit,
    size,
    struct,
    substring_index,
)

from garoa.functions.text import prevent_inlining, replace_text
from garoa.operators.climate import REQUIRED_CROP_COLUMNS
from garoa.schemas import CROPS
from garoa.sources.locale_csv import header_blocks, header_titles, parse_blocks

# Supported delimiters, in tie-breaking order.
DELIMITERS = (";", "\t", "|", ",")


def sniff_delimiter(header: Column) -> Column:
    """Detect the header's most frequent delimiter, i.e. the one whose removal shortens it most."""
    candidates = [
        struct(
            length(replace_text(header, delimiter, "")).alias("left_over"),
            lit(preference).alias("preference"),
            lit(delimiter).alias("delimiter"),
        )
        for preference, delimiter in enumerate(DELIMITERS)
    ]
    return least(*candidates)["delimiter"]


def _validate_blocks(files: DataFrame) -> DataFrame:
    required = array(*map(lit, REQUIRED_CROP_COLUMNS))
    missing = array_except(required, header_titles(col("delimiter")))
    return (
        header_blocks(files)
        .withColumn("delimiter", prevent_inlining(sniff_delimiter(col("header"))))
        .withColumn("missing_columns", array_join(missing, ","))
        .withColumn("accepted", col("missing_columns") == "")
    )


def check_crop_files(files: DataFrame) -> DataFrame:
    """Report each file's delimiter, missing required columns, accepted flag and data line count."""
    return (
        _validate_blocks(files)
        .groupBy("file_name", "delimiter", "missing_columns", "accepted")
        .agg(F.sum(size(array_remove("block", ""))).alias("data_lines"))
    )


def rejected_crop_files(files: DataFrame) -> DataFrame:
    """Return the rejected files and their missing required columns, parsing only the headers."""
    header = concat(substring_index(col("content").cast("string"), "\n", 1), lit("\n"))
    validated = _validate_blocks(files.withColumn("content", header))
    return validated.filter(~col("accepted")).select("file_name", "missing_columns")


def parse_crop_files(files: DataFrame) -> DataFrame:
    """Parse the accepted files into rows of ``file_name``, ``line_no`` and the crop columns."""
    return parse_blocks(
        _validate_blocks(files).filter("accepted"), CROPS, col("delimiter")
    )
