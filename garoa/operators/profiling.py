"""Size, coverage and completeness reports for the gold table. Each scans the table once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
    zeroifnull,
)

from garoa.functions.display import count_text, format_date, format_percent
from garoa.functions.numeric import exact_sum, percent
from garoa.operators.ordering import rank_report
from garoa.schemas import DAILY_MEASURES, GOLD, LABEL, STATION

GOLD_COLUMNS = tuple(GOLD.names)


def period() -> list[Column]:
    """Return aggregate expressions for the first and last date of a group."""
    return [F.min("date").alias("first_date"), F.max("date").alias("last_date")]


def _total_null_count(columns: Sequence[str]) -> Column:
    nulls_per_row = sum(isnull(name).cast("int") for name in columns)
    return coalesce(F.sum(nulls_per_row), lit(0))


def dataset_overview(
    gold: DataFrame, columns: Sequence[str] = GOLD_COLUMNS
) -> DataFrame:
    """Return one row with the size, date range and next-day rain rate, both raw and formatted."""
    row_count = count("*")
    return gold.agg(
        row_count.alias("row_count"),
        lit(len(columns)).alias("column_count"),
        *period(),
        avg(LABEL).alias("rain_rate"),
        count_text(row_count).alias("rows_text"),
        format_date(F.min("date")).alias("first_text"),
        format_date(F.max("date")).alias("last_text"),
        format_percent(F.sum(LABEL), row_count).alias("rate_text"),
    )


def quality_summary(
    gold: DataFrame, columns: Sequence[str] = GOLD_COLUMNS
) -> DataFrame:
    """Return eight data quality indicators as strings, with their Portuguese report labels."""
    # Distinct dates per station have low cardinality, so they are safe to aggregate map-side.
    station_stats = gold.groupBy("station_id").agg(
        count("*").alias("rows"),
        collect_set("date").alias("dates"),
        collect_set("codigo_ibge").alias("codes"),
        _total_null_count(columns).alias("nulls"),
    )
    exploded_stats = station_stats.select(
        "*", posexplode_outer("codes").alias("place", "code")
    )

    def sum_once_per_station(value: Column) -> Column:
        return zeroifnull(F.sum(when(zeroifnull("place") == 0, value)))

    indicators = {
        "linhas": sum_once_per_station(col("rows")),
        "colunas": lit(len(columns)),
        "estações": sum_once_per_station(isnotnull("station_id").cast("int")),
        "municípios": count_distinct("code"),
        "data inicial": format_date(F.min(array_min("dates"))),
        "data final": format_date(F.max(array_max("dates"))),
        "duplicidades station_id + date": sum_once_per_station(
            col("rows") - size("dates")
        ),
        "valores ausentes totais": sum_once_per_station(col("nulls")),
    }
    report_rows = [
        struct(lit(name).alias("indicator"), value.cast("string").alias("value"))
        for name, value in indicators.items()
    ]
    return exploded_stats.agg(array(*report_rows).alias("lines")).select(
        inline("lines")
    )


def missing_report(df: DataFrame, columns: Sequence[str] = GOLD_COLUMNS) -> DataFrame:
    """Return the null count and percentage for each column with nulls, highest count first."""
    null_counts = [count_if(isnull(name)).alias(name) for name in columns]
    null_stats = (
        df.agg(count("*").alias("_rows"), *null_counts)
        .unpivot("_rows", list(columns), "column_name", "missing_count")
        .filter(col("missing_count") > 0)
        .withColumn("missing_pct", percent(col("missing_count"), col("_rows")))
        .drop("_rows")
    )
    return rank_report(null_stats, [desc("missing_count"), "column_name"])


def station_list(days: DataFrame) -> DataFrame:
    """List stations with municipality and location. A relocated station has a row per version."""
    return days.select(*STATION.names).distinct()


def station_coverage(days: DataFrame) -> DataFrame:
    """Return the date range and row count per station and municipality name."""
    return days.groupBy("station_id", "municipio").agg(
        *period(), count("*").alias("row_count")
    )


def station_control_totals(days: DataFrame) -> DataFrame:
    """Compute per-station control totals for reconciling two copies of a daily table."""
    return days.groupBy("station_id").agg(
        count("*").alias("row_count"),
        *period(),
        coalesce(exact_sum(col("precip_mm")), lit(0.0)).alias("precip_total_mm"),
        _total_null_count(DAILY_MEASURES).alias("null_cells"),
    )
