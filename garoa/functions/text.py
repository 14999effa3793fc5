"""Parse fields and typed values from text in Brazilian locale formats.

Spark's built-in casts are too lenient for dirty files (they accept ``NaN``, ``1d`` and ``2026-1``)
and do not support decimal commas, so each parser validates the format and returns null if invalid.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++[.,]?+\d*+|[.,]\d++)(?:[eE][+-]?\d++)?+ *+\z"
_DIGITS_PATTERN = r"^ *+\d++ *+\z"
_ISO_DATE_PATTERN = r"^ *+(?!0000)\d{4}-\d\d-\d\d *+\z"


def replace_text(text: Column, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` in ``text`` with ``new``."""
    return replace(text, lit(old), lit(new))


def parse_decimal_comma(cell: Column) -> Column:
    """Parse a double with a decimal comma or point and optional sign and exponent (``,8`` is 0.8)."""
    return when(
        cell.rlike(_NUMBER_PATTERN), replace_text(cell, ",", ".").cast("double")
    )


def format_decimal_comma(value: Column) -> Column:
    """Format a double with a decimal comma and enough precision to round-trip."""
    return replace_text(value.cast("string"), ".", ",")


def parse_date(cell: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null unless it is a valid calendar date."""
    return when(cell.rlike(_ISO_DATE_PATTERN), cell.try_cast("date"))


def get_parser(data_type: DataType) -> Callable[[Column], Column]:
    """Return the cell parser for ``data_type``. Strings pass through unchanged."""
    match data_type:
        case StringType():
            return lambda cell: cell
        case DoubleType():
            return parse_decimal_comma
        case IntegralType():
            return lambda cell: when(
                cell.rlike(_DIGITS_PATTERN), cell.try_cast(data_type)
            )
        case DateType():
            return parse_date
    raise TypeError(f"cannot read {data_type.simpleString()} from delimited text")


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. The delimiter may vary by row."""
    field_pattern = format_string('[%1$s]((?:"[^"]*+")*+[^%1$s]*+)', delimiter)
    return regexp_extract_all(concat(delimiter, line), field_pattern, 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    unquoted = regexp_replace(field, r'(?s)^"(.*)"', "$1")
    return when(field.startswith('"'), replace_text(unquoted, '""', '"')).otherwise(
        field
    )


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def prevent_inlining(value: Column) -> Column:
    """Wrap a ``select`` expression so that downstream filters and projections do not inline it.

    Predicate pushdown inlines projected expressions, so an expensive parse would be re-evaluated
    for each reference. A filter on a generator's output is never pushed below the generator.
    """
    return explode(array(value))
