"""Missing-value handling, wet/dry classification, forecast labels and seasonal encoding."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, cos, dayofyear, lit, sin, when

from garoa.functions.numeric import is_finite

# Sentinel that station loggers write for a missing measurement.
MISSING_SENTINEL = -9999.0
# Minimum daily precipitation, in mm, for a wet day.
WET_DAY_MM = 1.0
# Minimum probability at which rain is forecast. Set below 0.5 to favor recall.
RAIN_THRESHOLD = 0.30
# Published labels for the two forecast classes.
RAIN_STATUS = "Risco de Chuva"
DRY_STATUS = "Tempo Seco"

_DAYS_PER_YEAR = 365.25


def observed(value: Column) -> Column:
    """Return the measurement, or null if it is NaN, infinite or the missing-value sentinel."""
    return when(is_finite(value) & (value != MISSING_SENTINEL), value)


def is_wet(precip: Column, wet_mm: float = WET_DAY_MM) -> Column:
    """Check whether daily precipitation is at least ``wet_mm``. Null is neither wet nor dry."""
    return coalesce(precip >= wet_mm, lit(False))


def is_dry(precip: Column, wet_mm: float = WET_DAY_MM) -> Column:
    """Check whether daily precipitation is below ``wet_mm``. Null is neither wet nor dry."""
    return coalesce(precip < wet_mm, lit(False))


def seasonal_encoding(date: Column) -> tuple[Column, Column]:
    """Encode the day of year as cyclical sine/cosine features, so 31 December is near 1 January."""
    angle = dayofyear(date) * math.tau / _DAYS_PER_YEAR
    return sin(angle), cos(angle)


def forecast_status(will_rain: Column) -> Column:
    """Map a boolean forecast to its published label, preserving nulls."""
    return when(will_rain, RAIN_STATUS).when(~will_rain, DRY_STATUS)
