"""Formatting helpers for report output."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, format_number, lit

from garoa.functions.numeric import percent


def format_date(date: Column) -> Column:
    """Format a date as ``dd/MM/yyyy``, e.g. ``31/08/2026``."""
    return date_format(date, "dd/MM/yyyy")


def count_text(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``17,033``."""
    return format_number(count, 0)


def format_percent(count: Column, total: Column) -> Column:
    """Format ``count / total`` as a percentage, e.g. ``27.90%``, or null if ``total`` is 0."""
    return concat(format_number(percent(count, total), 2), lit("%"))
