"""Jobs that merge daily history, station feed readings and weather API data into live tables."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from garoa.operators.continuity import build_backfill_requests
from garoa.operators.daily import (
    aggregate_with_api_fallback,
    deduplicate_station_days,
    aggregate_hourly_to_daily,
)
from garoa.operators.lookup import prefilter_latest_days
from garoa.operators.readings import with_date
from garoa.operators.relational import last_per_key, prefilter_by_keys, union_all
from garoa.operators.stations import with_station_attributes
from garoa.plans import live
from garoa.plans.ingestion import download_weather, ingest_api_delivery
from garoa.plans.lake import Lake, get_tie_break_columns
from garoa.schemas import (
    API_REQUESTS,
    GOLD,
    LINEAGE,
    SILVER,
    STATION_DAY_KEY,
    STATION_TIME_KEY,
)
from garoa.session import cached, materialize
from garoa.sources import storage
from garoa.sources.keyed_table import KeyedTable
from garoa.sources.weather_api import RESPONSE_VERSION


def seed_silver(history: DataFrame, lake: Lake, *, whole: bool = False) -> None:
    """Initialize live silver from a silver history, or upsert the history if already initialized.

    New days are inserted and changed days updated, but days derived from a station feed are never
    overwritten. With ``whole``, ``history`` is treated as a full snapshot: previously loaded
    history rows that are missing from it are deleted.
    """
    spark = history.sparkSession
    silver = live.live_silver(spark, lake)
    altitudes = live.live_altitudes(spark, lake)
    order_cols = ["date", *get_tie_break_columns(history)]
    altitude_candidates = prefilter_latest_days(
        history.select("station_id", *order_cols, "altitude")
    )
    latest_altitudes = last_per_key(
        altitude_candidates, ["station_id"], order_cols
    ).drop(*order_cols[1:])

    def deduplicate_history(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        source = lit(live.HISTORY).alias("source")
        return deduplicate_station_days(df, order_cols, group_cols).select(
            *group_cols, *SILVER.names, source
        )

    with lake.writing(spark):
        if whole:
            altitude_changes = latest_altitudes.join(
                altitudes.read().select("station_id"), "station_id", "full"
            )
            altitudes.upsert_or_delete(altitude_changes, isnotnull("date"))
        else:
            altitudes.upsert_newest(latest_altitudes, ["date"])

        if silver.is_loaded() or live.live_months(spark, lake).is_loaded():
            incoming = deduplicate_history(history)
            existing = silver.read() if whole else silver.read_around(history)
            existing = existing.filter(col("source") == live.HISTORY).select(
                incoming.columns
            )
            deletes = silver.without(existing, history) if whole else None
            is_from_feed = col("stored_source").isin("station", "mixed")
            live.change_silver(
                incoming.exceptAll(existing), lake, ~is_from_feed, deletes
            )
        else:
            silver.load(
                live.drop_excluded_stations(history, lake),
                lambda df, group_cols: deduplicate_history(df, group_cols).withColumn(
                    "action", lit("kept")
                ),
            )


def sync_live_from_silver(spark: SparkSession, lake: Lake) -> None:
    """Sync batch silver into the live tables as a full history snapshot, once per rebuild."""
    manifest_path = lake.live("followed")

    def is_stale() -> bool:
        return storage.read_latest_manifest(spark, manifest_path) != {
            "version": lake.silver.version(spark)
        }

    if storage.exists(spark, lake.silver.parquet) and is_stale():
        with lake.writing(spark):
            if is_stale():
                seed_silver(lake.silver.read(spark), lake, whole=True)
                storage.publish_manifest(
                    spark, manifest_path, {"version": lake.silver.version(spark)}
                )


def sync_live_if_initialized(spark: SparkSession, lake: Lake) -> None:
    """Run :func:`sync_live_from_silver` only if the lake already has live tables."""
    if live.live_silver(spark, lake).is_loaded():
        sync_live_from_silver(spark, lake)


def read_current_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the canonical gold table that all consumers of the lake should read.

    This is live gold if the lake has live tables. Otherwise it is batch gold, read from Parquet
    with a fallback to CSV.
    """
    if live.live_silver(spark, lake).is_loaded():
        return live.get_or_build_live_gold(spark, lake).drop("source")
    if storage.exists(spark, lake.gold.parquet):
        return lake.gold.read(spark)
    return lake.gold.read_with_fallback(spark, GOLD, optional=LINEAGE)[0]


def get_affected_station_days(hours: DataFrame) -> DataFrame:
    """Return the distinct station-day keys of the given hourly rows."""
    return with_date(hours).select(*STATION_DAY_KEY).distinct()


def read_hours_for_days(hours: KeyedTable, station_days: DataFrame) -> DataFrame:
    """Read the hourly rows for the given station-days, scanning only their buckets.

    The result may also include rows for other station-days.
    """
    candidate_rows = hours.read_around(
        station_days.selectExpr("station_id", "date AS ts")
    )
    return prefilter_by_keys(
        with_date(candidate_rows), station_days, STATION_DAY_KEY
    ).drop("date")


def recompute_daily_aggregates(hours: KeyedTable, station_days: DataFrame) -> DataFrame:
    """Recompute the given station-days from all their stored hourly rows.

    A full recompute is needed because a corrected reading may lower a sum or maximum.
    """
    daily = aggregate_hourly_to_daily(
        with_date(read_hours_for_days(hours, station_days)), hour_count=count("*")
    )
    # Use an inner join because the optimizer may push a semi-join below the aggregation.
    return daily.join(station_days, list(STATION_DAY_KEY))


def fold_hours(
    catalog: DataFrame,
    lake: Lake,
    readings: DataFrame | None = None,
    api_hours: DataFrame | None = None,
    *,
    known_altitudes: bool = False,
) -> None:
    """Upsert new, late or corrected hourly rows from the feed or the API into the live tables.

    Affected days are re-aggregated from all their stored hours, so a day may arrive in any number
    of batches. API data fills in hours that the station never reported, but an API-only day does
    not overwrite a recorded one. With ``known_altitudes``, a new day takes its altitude from the
    station's latest history row instead of the default.
    """
    spark = catalog.sparkSession
    if readings is None and api_hours is None:
        return
    with lake.writing(spark), ExitStack() as stack:
        if api_hours is not None:
            stack.enter_context(cached(api_hours))
        affected_days = union_all(
            get_affected_station_days(df)
            for df in (readings, api_hours)
            if df is not None
        )
        affected_days = stack.enter_context(
            live.days_in_progress(affected_days, lake, "silver")
        )
        if readings is not None:
            live.upsert_readings(readings, lake)
        if api_hours is not None:
            live.live_api_hours(spark, lake).upsert_newest(api_hours, RESPONSE_VERSION)
        _refresh_silver_days(affected_days, catalog, lake, known_altitudes)


def _refresh_silver_days(
    station_days: DataFrame, catalog: DataFrame, lake: Lake, known_altitudes: bool
) -> None:
    spark = catalog.sparkSession
    feed_table = live.live_readings(spark, lake)
    api_table = live.live_api_hours(spark, lake)
    fallback_hours = (
        read_hours_for_days(api_table, station_days)
        if api_table.is_loaded()
        else api_table.read()
    )
    measures = aggregate_with_api_fallback(
        read_hours_for_days(feed_table, station_days), fallback_hours
    )
    source = when(col("api_rows") == 0, "station").when(col("station_rows") == 0, "api")
    daily = measures.join(station_days, list(STATION_DAY_KEY)).withColumn(
        "source", source.otherwise("mixed")
    )
    daily = with_station_attributes(daily, catalog)
    if known_altitudes:
        altitudes = live.live_altitudes(spark, lake).read()
        daily = daily.join(
            altitudes.selectExpr("station_id", "altitude AS known"),
            "station_id",
            "left",
        )
        daily = daily.withColumn("altitude", coalesce("known", "altitude"))
    is_recorded = col("stored_source").isin(*live.RECORDED_SOURCES)
    live.change_silver(daily, lake, replaces=~(is_recorded & (col("source") == "api")))


def merge_api_responses(
    responses: DataFrame, catalog: DataFrame, lake: Lake, feed: DataFrame | None = None
) -> None:
    """Ingest API responses into bronze, then merge them and any ``feed`` into the live tables."""
    with lake.writing(catalog.sparkSession):
        fold_hours(
            catalog,
            lake,
            feed,
            ingest_api_delivery(responses, lake),
            known_altitudes=True,
        )


def refresh_with_api(
    responses: DataFrame, catalog: DataFrame, lake: Lake, feed: DataFrame | None = None
) -> DataFrame:
    """Run :func:`merge_api_responses` and return live gold.

    The lake may be empty, so API data alone is enough for training and forecasting.
    """
    merge_api_responses(responses, catalog, lake, feed)
    return live.get_or_build_live_gold(catalog.sparkSession, lake)


def backfill_from_api(
    catalog: DataFrame,
    lake: Lake,
    start: date,
    end: date,
    *,
    again: bool = False,
    **download_kwargs,
) -> DataFrame:
    """Backfill each station's missing hours in a date range from the API and return live gold.

    With ``again``, all hours are requested even if already stored. ``download_kwargs`` are passed
    to :func:`download_weather`.
    """
    spark = catalog.sparkSession
    dates = (
        []
        if again
        else [str(start + timedelta(n)) for n in range((end - start).days + 1)]
    )
    tables = live.live_readings(spark, lake), live.live_api_hours(spark, lake)
    existing_keys = union_all(
        table.read(dates).select(*STATION_TIME_KEY) for table in tables
    )
    requests = materialize(
        build_backfill_requests(existing_keys, catalog, start, end).select(
            API_REQUESTS.names
        )
    )
    response_log = download_weather(requests, lake, again=again, **download_kwargs)
    return refresh_with_api(
        prefilter_by_keys(response_log, requests, API_REQUESTS.names), catalog, lake
    )
