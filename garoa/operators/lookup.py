"""Gold row lookups for forecast requests.

Many requests share the same station and date, and traffic can be heavily skewed towards one
station. Each distinct lookup key is therefore resolved once and joined back on a salted key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    upper,
    when,
    xxhash64,
)

from garoa.operators.relational import (
    last_per_key,
    prefilter_by_keys,
    bloom_filter_by_keys,
    with_prefilter_flag,
)

STATION_NOT_FOUND = "station not found"
DATE_NOT_FOUND = "date not found"

# Number of salt buckets used to spread out requests with the same lookup key.
_SALTS = 1024
# Maximum number of station codes in an IN filter, which Parquet can use to skip row groups.
MAX_LISTED_CODES = 100


def get_latest_observations(
    gold: DataFrame, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the latest gold row for each station, regardless of its age."""
    return last_per_key(gold, ["station_id"], ["date", *tie_break])


def prefilter_latest_days(stored_df: DataFrame) -> DataFrame:
    """Return a superset of the rows on each station's latest date (case-sensitive).

    Selecting a full row per station sorts the entire input, which spills to disk in large tasks.
    """
    latest_dates_df = stored_df.groupBy("station_id").agg(F.max("date").alias("date"))
    return bloom_filter_by_keys(stored_df, latest_dates_df, ["station_id", "date"])


def collect_distinct_codes(df: DataFrame, code_col: Column) -> list[str] | None:
    """Collect distinct ``code_col`` values, or return ``None`` if too many for an IN filter."""
    codes = [
        row[0] for row in df.select(code_col).distinct().take(MAX_LISTED_CODES + 1)
    ]
    return codes if len(codes) <= MAX_LISTED_CODES else None


def prefilter_requested_stations(days: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a superset of the requested stations' rows (case-insensitive) without a shuffle.

    Apply this to silver to avoid computing the gold window functions for other stations.
    """
    code_col = upper("station_id").alias("_code")
    return prefilter_by_keys(
        days.select("*", code_col), requests.select(code_col), ["_code"]
    ).drop("_code")


def prefilter_requested_days(
    stored_df: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Return a superset of the rows on each station's latest and requested dates.

    Station codes match case-insensitively. Only codes and dates are shuffled, but they require a
    separate scan, so gold should be read from storage.
    """
    code_col = upper("station_id").alias("_code")
    keys_df = stored_df.groupBy(code_col).agg(F.max("date").alias("date"))
    if requests is not None:
        keys_df = keys_df.union(requests.select(code_col, "date"))
    return bloom_filter_by_keys(
        stored_df.select("*", code_col), keys_df, ["_code", "date"]
    ).drop("_code")


def filter_by_station(stored_df: DataFrame, station_id: str) -> DataFrame:
    """Return one station's rows (case-insensitive), scanning codes first for predicate pushdown."""
    matches_station = upper("station_id") == upper(lit(station_id))
    case_variants = collect_distinct_codes(
        stored_df.filter(matches_station), col("station_id")
    )
    return stored_df.filter(
        matches_station
        if case_variants is None
        else col("station_id").isin(case_variants)
    )


def lookup_observations(
    requests: DataFrame,
    gold: DataFrame,
    tie_break: Sequence[str] = (),
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one row per request with ``request_id``, ``error`` and the matching gold columns.

    Station codes match case-insensitively. A request with a date gets the first row on that date;
    one without gets the station's latest row. ``enrich`` may add columns, such as a forecast, to
    the matched rows. On error, all gold and enriched columns are null. ``gold`` is scanned once.
    """
    salted_requests_df = requests.select(
        "request_id",
        upper("station_id").alias("_code"),
        col("date").alias("_day"),
        pmod(xxhash64("request_id"), lit(_SALTS)).alias("_salt"),
    )
    lookup_keys_df = salted_requests_df.groupBy("_code", "_day").agg(
        collect_set("_salt").alias("_salts")
    )

    # Group unrequested dates under a null date, since only their latest row per station is needed.
    lookup_date = col("_day")
    sort_key = struct("date", *tie_break)
    keyed_gold_df = gold.withColumns(
        {"_code": upper("station_id"), "_day": col("date")}
    )
    record = struct(*gold.columns)
    candidates_df = (
        with_prefilter_flag(
            keyed_gold_df, salted_requests_df, ["_code", "_day"], "_asked"
        )
        .groupBy("_code", when(col("_asked"), lookup_date).alias("_day"))
        .agg(
            min_by(record, sort_key).alias("_first"),
            max_by(record, sort_key).alias("_last"),
        )
    )

    # A station has at most two rows per calendar day here, so window partitions stay small.
    station_window = Window.partitionBy("_code").orderBy(lookup_date)
    unbounded_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_record = max_by("_last", "_last.date").over(unbounded_window)
    record_on_date = first("_first", ignorenulls=True).over(
        station_window.rangeBetween(0, 0)
    )
    matched_record = when(lookup_date.isNull(), latest_record).otherwise(record_on_date)
    error = when(latest_record.isNull(), STATION_NOT_FOUND).when(
        matched_record.isNull(), DATE_NOT_FOUND
    )
    resolved_df = (
        lookup_keys_df.unionByName(candidates_df, allowMissingColumns=True)
        .select(
            *lookup_keys_df.columns,
            error.alias("error"),
            matched_record.alias("_found")
        )
        .filter(isnotnull("_salts"))
        .select(*lookup_keys_df.columns, "error", "_found.*")
    )
    salted_results_df = (
        enrich(resolved_df).withColumn("_salt", explode("_salts")).drop("_salts")
    )

    # A struct key makes the join null-safe; null dates would not match as plain join columns.
    key_cols = ("_code", "_day", "_salt")
    join_key = struct(*key_cols).alias("_key")
    payload_cols = [
        name for name in salted_results_df.columns if name not in (*key_cols, "error")
    ]
    null_on_error_cols = [
        when(isnull("error"), col(name)).alias(name) for name in payload_cols
    ]
    return (
        salted_requests_df.select(join_key, "request_id")
        .join(salted_results_df.select(join_key, "error", *null_on_error_cols), "_key")
        .drop("_key")
    )
