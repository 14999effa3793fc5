"""Climate aggregates by municipality and their correlation with crop yields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
    year,
)

from garoa.functions.numeric import exact_sum, is_finite
from garoa.functions.weather import is_wet
from garoa.operators.ordering import with_global_row_number
from garoa.operators.relational import lookup_join, require_columns

CLIMATE_VARIABLES = ("precip_total_mm", "rain_days", "temp_avg", "solar_rad_avg")
# Columns a crop table must have. Missing columns are reported in this order.
REQUIRED_CROP_COLUMNS = ("codigo_ibge", "crop", "production_t", "year", "yield_kg_ha")


def _total_precipitation() -> Column:
    return exact_sum(col("precip_mm")).alias("precip_total_mm")


def climate_summary(days: DataFrame, *, by_year: bool = False) -> DataFrame:
    """Aggregate rain, wet station-days, and mean temperature and radiation by municipality code."""
    year_cols = [year("date").alias("year")] if by_year else []
    return days.groupBy("codigo_ibge", *year_cols).agg(
        _total_precipitation(),
        count_if(is_wet(col("precip_mm"))).alias("rain_days"),
        avg("temp_avg").alias("temp_avg"),
        avg("solar_radiation").alias("solar_rad_avg"),
    )


def precip_ranking(days: DataFrame) -> DataFrame:
    """Rank municipality names by total rain, driest first, breaking ties (to 0.01 mm) by name."""
    totals_df = days.groupBy("municipio").agg(_total_precipitation())
    return with_global_row_number(
        totals_df, [F.round("precip_total_mm", 2), "municipio"]
    )


def join_crops_with_climate(
    crops_df: DataFrame, days: DataFrame, *, by_year: bool = False
) -> DataFrame:
    """Join crop rows to their municipality's climate summary, dropping unmatched rows.

    The summary covers the whole period, or the harvest year if ``by_year`` is set. Weather is
    aggregated before the join, so multiple stations never duplicate a crop row.
    """
    require_columns(crops_df, REQUIRED_CROP_COLUMNS)
    join_keys = ["codigo_ibge", "year"] if by_year else ["codigo_ibge"]
    joined_df = lookup_join(crops_df, climate_summary(days, by_year=by_year), join_keys)
    return joined_df.select(*crops_df.columns, *CLIMATE_VARIABLES)


def compute_yield_correlation(crop_climate_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between yield and each climate variable, per crop.

    The result is null if either variable is constant or there are fewer than two valid pairs.
    """
    is_valid_pair = is_finite(col("yield_kg_ha")) & is_finite(col("value"))
    x, y = col("x"), col("y")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return (
        crop_climate_df.filter(col("crop").isNotNull())
        .unpivot(["crop", "yield_kg_ha"], list(CLIMATE_VARIABLES), "variable", "value")
        .withColumn("x", when(is_valid_pair, col("value")))
        .withColumn("y", when(is_valid_pair, col("yield_kg_ha")))
        .groupBy("crop", "variable")
        .agg(
            count(x).alias("pair_count"),
            when(has_variance, greatest(least(pearson, lit(1.0)), lit(-1.0))).alias(
                "correlation"
            ),
        )
    )
