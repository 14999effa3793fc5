"""Live tables, which are maintained by incremental merges instead of full rebuilds.

Every change to live silver goes through :func:`change_silver` or :func:`delete_station_days`, which
propagate it to downstream tables while holding the lake's writer lease. Each step derives its rows
from persisted state, so changes are idempotent, and an interrupted change is completed by the next
one that runs.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, trunc, when
from pyspark.sql.types import StructType

from garoa.operators.features import (
    build_gold,
    is_complete,
    revised_features,
    station_months,
)
from garoa.operators.lookup import get_latest_observations, prefilter_latest_days
from garoa.operators.readings import get_latest_readings
from garoa.operators.relational import bloom_filter_by_keys, union_all
from garoa.plans.lake import Lake
from garoa.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    GOLD,
    LONG,
    READINGS,
    SILVER,
    STATION_DAY_KEY,
    STATION_TIME_KEY,
    TEXT,
    build_schema,
)
from garoa.session import cached, materialize, create_small_df
from garoa.sources import storage
from garoa.sources.keyed_table import (
    BY_DAY,
    BY_MONTH,
    BY_STATION_HASH,
    BY_YEAR,
    STORED,
    KeyedTable,
    Partitioning,
)
from garoa.sources.weather_api import STATION_HOURS

# Sources of rows loaded at daily grain, in order of precedence. Rows aggregated from the hourly
# sources have the source "station", "api" or "mixed".
HISTORY = "history"
RECORDED_SOURCES = (HISTORY, "archive", "file", "export")

SOURCED_SILVER = build_schema(SILVER, source=TEXT)
SOURCED_GOLD = build_schema(GOLD, source=TEXT)


def live_table(
    spark: SparkSession,
    lake: Lake,
    name: str,
    schema: StructType,
    keys: Sequence[str],
    partitioning: Partitioning,
) -> KeyedTable:
    """Return the named live table, configured with the lake's bucket size."""
    return KeyedTable(
        spark, lake.live(name), schema, keys, partitioning, lake.bucket_bytes
    )


def live_readings(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table holding the current reading for each station and timestamp."""
    return live_table(
        spark, lake, "hourly_readings", READINGS, STATION_TIME_KEY, BY_DAY
    )


def live_api_hours(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table holding the latest API response for each station and hour."""
    return live_table(spark, lake, "api_hours", STATION_HOURS, STATION_TIME_KEY, BY_DAY)


def live_silver(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the live silver table: one row per station-day, with its ``source``.

    ``action`` is ``kept`` for rows from the initial history load, and ``inserted`` or ``updated``
    once a merge has added or replaced the row.
    """
    schema = build_schema(SOURCED_SILVER, action=TEXT)
    return live_table(
        spark, lake, "fact_weather_daily", schema, STATION_DAY_KEY, BY_MONTH
    )


def live_altitudes(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table holding the date and altitude of each station's latest history row."""
    schema = build_schema(station_id=TEXT, date=DATE, altitude=DOUBLE)
    return live_table(spark, lake, "altitudes", schema, ["station_id"], BY_STATION_HASH)


def live_months(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table of :func:`station_months` aggregates for live silver."""
    schema = build_schema(station_id=TEXT, date=DATE, days=LONG, any_break=BOOLEAN)
    return live_table(spark, lake, "station_months", schema, STATION_DAY_KEY, BY_YEAR)


def live_gold(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the gold table derived from live silver."""
    return live_table(
        spark, lake, "features_rain_d1", SOURCED_GOLD, STATION_DAY_KEY, BY_MONTH
    )


def live_latest(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table holding each station's latest live gold row."""
    return live_table(
        spark, lake, "latest", SOURCED_GOLD, ["station_id"], BY_STATION_HASH
    )


def live_excluded_stations(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table of stations excluded from live silver."""
    schema = build_schema(station_id=TEXT)
    return live_table(spark, lake, "withdrawn", schema, ["station_id"], BY_STATION_HASH)


def get_or_build_live_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return live gold, built from live silver on the first call and then updated incrementally."""
    gold = live_gold(spark, lake)
    months = live_months(spark, lake)
    if not gold.is_loaded():
        with lake.writing(spark):
            silver = live_silver(spark, lake).read()
            if not months.is_loaded():
                months.load(station_months(silver))
            if not gold.is_loaded():
                gold.load_derived(silver, build_gold)
    return gold.read()


def get_or_build_latest_observations(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each station's latest gold row. Only the first call scans the full history."""
    latest = live_latest(spark, lake)
    if not latest.is_loaded():
        with lake.writing(spark):
            if not latest.is_loaded():
                latest.load(
                    get_latest_observations(
                        prefilter_latest_days(get_or_build_live_gold(spark, lake))
                    )
                )
    return latest.read()


def upsert_readings(feed: DataFrame, lake: Lake) -> None:
    """Upsert the feed into live readings. An older version never overwrites a newer one."""
    live_readings(feed.sparkSession, lake).upsert_picked(
        feed.filter(isnotnull("ts")).select(READINGS.names),
        lambda df, keys: get_latest_readings(df, keys, [STORED]),
    )


def drop_excluded_stations(days: DataFrame, lake: Lake) -> DataFrame:
    """Filter out rows from excluded stations."""
    excluded = live_excluded_stations(days.sparkSession, lake)
    return excluded.without(days, excluded.read()) if excluded.is_loaded() else days


@contextmanager
def days_in_progress(days: DataFrame, lake: Lake, step: str) -> Iterator[DataFrame]:
    """Checkpoint and yield a step's pending keys: ``days`` plus any left by an interrupted run."""
    spark = days.sparkSession
    state_dir = lake.live(f"in_progress/{step}")
    days = days.select(*STATION_DAY_KEY)
    reader = spark.read.schema(days.schema)
    last_manifest = storage.read_latest_manifest(spark, state_dir) or {
        "slot": 1,
        "finished": True,
    }
    if not last_manifest["finished"]:
        days = days.unionByName(
            reader.parquet(f"{state_dir}/days-{last_manifest['slot']}")
        )
    slot = 1 - last_manifest["slot"]
    days.distinct().write.parquet(f"{state_dir}/days-{slot}", mode="overwrite")
    storage.publish_manifest(spark, state_dir, {"slot": slot, "finished": False})
    yield reader.parquet(f"{state_dir}/days-{slot}")
    storage.publish_manifest(spark, state_dir, {"slot": slot, "finished": True})


def change_silver(
    days: DataFrame, lake: Lake, replaces: Column, delete_keys: DataFrame | None = None
) -> None:
    """Upsert deduplicated ``SOURCED_SILVER`` rows into live silver and refresh downstream tables.

    An existing row is fully overwritten, including with nulls, when ``replaces`` is true. That
    condition can reference the incoming row's ``source`` and the existing row's ``stored_source``.
    Rows from excluded stations are skipped. Pass ``delete_keys`` to delete other station-days in
    the same merge.
    """
    spark = days.sparkSession
    silver = live_silver(spark, lake)
    months = live_months(spark, lake)

    def merge_changes(changes: DataFrame) -> None:
        is_new = isnull("stored_source")
        is_delete = isnull("source")
        upserts = changes.filter(~is_delete)
        existing = bloom_filter_by_keys(
            silver.read_around(upserts), upserts, STATION_DAY_KEY
        )
        # Materialize because each upsert pass writes to silver, invalidating caches that read it.
        existing = materialize(
            existing.select(*STATION_DAY_KEY, col("source").alias("stored_source"))
        )
        accepted = changes.join(existing, list(STATION_DAY_KEY), "left").filter(
            is_new | is_delete | replaces
        )
        with_action = accepted.withColumn(
            "action", when(is_new, "inserted").otherwise("updated")
        )
        silver.upsert_or_delete(with_action.drop("stored_source"), ~is_delete)

    with lake.writing(spark):
        days = drop_excluded_stations(days, lake).select(SOURCED_SILVER.names)
        if delete_keys is not None:
            days = days.unionByName(
                delete_keys.select(*STATION_DAY_KEY), allowMissingColumns=True
            )
        days = materialize(days)
        if not months.is_loaded():
            merge_changes(days)
            return
        with days_in_progress(days, lake, "gold") as changed_keys:
            merge_changes(days)
            _refresh_monthly_counts(changed_keys, lake)
            if live_gold(spark, lake).is_loaded():
                gold_updates = revised_features(
                    silver.read_around, months.read(), changed_keys
                )
                # Deleted days have null values after this join, so they are deleted from gold too.
                gold_updates = gold_updates.join(
                    changed_keys, list(STATION_DAY_KEY), "full"
                )
                with cached(gold_updates.select(SOURCED_GOLD.names)) as gold_updates:
                    _merge_gold_updates(gold_updates, lake)


def delete_station_days(days: DataFrame, lake: Lake) -> None:
    """Delete station-days from live silver. Gold then treats the surrounding days as adjacent."""
    change_silver(
        create_small_df(days.sparkSession, [], SOURCED_SILVER), lake, lit(False), days
    )


def _refresh_monthly_counts(changed_keys: DataFrame, lake: Lake) -> None:
    spark = changed_keys.sparkSession
    affected_months = changed_keys.select(
        "station_id", trunc("date", "month").alias("date")
    ).distinct()
    monthly_counts = station_months(live_silver(spark, lake).read_around(changed_keys))
    live_months(spark, lake).upsert_or_delete(
        affected_months.join(monthly_counts, list(STATION_DAY_KEY), "left"),
        isnotnull("days"),
    )


def _merge_gold_updates(updates: DataFrame, lake: Lake) -> None:
    """Upsert complete rows into gold, delete incomplete ones and refresh the latest-row table."""
    spark = updates.sparkSession
    gold = live_gold(spark, lake)
    latest = live_latest(spark, lake)

    def recompute_latest(existing: DataFrame, stations: DataFrame) -> DataFrame:
        # Read earlier months only for stations whose latest row was deleted from gold.
        deleted_latest = existing.join(
            updates.filter(~is_complete()), list(STATION_DAY_KEY), "left_semi"
        )
        fallback_months = (
            live_months(spark, lake)
            .read()
            .join(deleted_latest, "station_id", "left_semi")
        )
        fallback_rows = gold.read_around(fallback_months).join(
            deleted_latest, "station_id", "left_semi"
        )
        candidates = (
            gold.without(existing, updates),
            updates.filter(is_complete()),
            fallback_rows,
        )
        return get_latest_observations(union_all(candidates))

    gold.upsert_or_delete(updates, is_complete())
    if latest.is_loaded():
        latest.merge(updates.select("station_id").distinct(), recompute_latest)
