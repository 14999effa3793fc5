"""Run data lake, training and forecast jobs for a weather-station network on Spark."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from garoa.models.preparation import HOLDOUT_START
from garoa.operators import climate, lookup, outages, profiling, readings
from garoa.plans import (
    backfill,
    forecasting,
    ingestion,
    layers,
    live,
    publishing,
    refresh,
    serving,
    training,
    withdrawal,
)
from garoa.plans.lake import Lake
from garoa.schemas import FORECAST_REQUESTS, READINGS
from garoa.session import build_session, materialize, create_small_df
from garoa.sources.backoff import RETRYABLE_STATUSES, RetryPolicy
from garoa.sources.catalog import read_catalog
from garoa.sources.lease import LeaseError
from garoa.sources.raw_files import read_files
from garoa.sources.storage import require_path
from garoa.sources.weather_api import MAX_CONCURRENT_CALLS
from garoa.streaming.readings import start_lake_refresh
from garoa.streaming.runner import FileStreamSource

CliOptions = argparse.Namespace
Command = Callable[[SparkSession, CliOptions], DataFrame]

_REPORTS = {
    "overview": profiling.dataset_overview,
    "quality": profiling.quality_summary,
    "missing": profiling.missing_report,
    "stations": profiling.station_list,
    "coverage": profiling.station_coverage,
    "climate": climate.climate_summary,
    "rain-ranking": climate.precip_ranking,
}

_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--lake": {"required": True, "help": "the lake folder"},
    "--wait": {
        "type": float,
        "default": Lake.wait_seconds,
        "help": "seconds to wait for a writer",
    },
    "--show": {"type": int, "default": 20, "help": "how many result rows to print"},
    "--catalog": {"required": True, "help": "the station catalog, as Parquet or CSV"},
    "--archives": {
        "help": "a ZIP archive, a folder of them, or a Parquet table of them"
    },
    "--bronze": {
        "help": "station files to use without archives; default: the lake's own"
    },
    "--gate": {
        "action": "store_true",
        "help": "leave out stations that miss over 30%% of values",
    },
    "--files": {"help": "loose station files, or a Parquet table of them"},
    "--exports": {
        "help": "older decimal-comma exports of silver, or a Parquet table of them"
    },
    "--again": {
        "action": "store_true",
        "help": "ask for the whole period, known hours included",
    },
    "--max-calls": {
        "type": int,
        "default": MAX_CONCURRENT_CALLS,
        "help": "API calls in flight at once",
    },
    "--attempts": {
        "type": int,
        "default": RetryPolicy.attempts,
        "help": "tries for each API request",
    },
    "--restore": {
        "action": "store_true",
        "help": "go back to the publication before the last",
    },
    "--start": {**_DATE_ARGUMENT, "required": True, "help": "first day"},
    "--end": {**_DATE_ARGUMENT, "required": True, "help": "last day"},
    "--live": {"action": "store_true", "help": "fail unless the lake has live tables"},
    "--name": {"required": True, "choices": _REPORTS, "help": "which report"},
    "--crops": {
        "required": True,
        "nargs": "+",
        "help": "places to look for crop files, in order",
    },
    "--by-year": {
        "action": "store_true",
        "help": "use the climate of each harvest's own year",
    },
    "--output": {"help": "a new Parquet folder for the whole result"},
    "--cutoff": {
        **_DATE_ARGUMENT,
        "default": HOLDOUT_START,
        "help": "first day of the holdout",
    },
    "--labelled-only": {
        "action": "store_true",
        "help": "skip rows whose tomorrow is unknown",
    },
    "--station": {"required": True, "help": "station code, in any case"},
    "--date": {
        **_DATE_ARGUMENT,
        "help": "the day observed; default: the station's latest",
    },
    "--requests": {
        "required": True,
        "help": "Parquet with request_id, station_id and date",
    },
    "--feed": {"required": True, "help": "Parquet of hourly readings"},
    "--interval": {"help": "keep running and look this often, such as '10 minutes'"},
}


def _read_gold(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Read the current gold table after syncing any interrupted rebuild to the live tables."""
    if options.live:
        require_path(spark, live.live_silver(spark, options.lake).path, "live silver")
    refresh.sync_live_if_initialized(spark, options.lake)
    return refresh.read_current_gold(spark, options.lake)


def _read_feed(spark: SparkSession, options: CliOptions) -> DataFrame:
    return spark.read.schema(READINGS).parquet(
        require_path(spark, options.feed, "feed")
    )


def _build_lake(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Build bronze, silver and gold from ZIP archives, or from existing station files."""
    catalog = read_catalog(spark, options.catalog)
    build = layers.build_gated_lake if options.gate else layers.build_lake
    return build(spark, options.lake, catalog, options.archives, options.bronze)


def _build_gold(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Rebuild only the gold layer from any readable copy of silver."""
    return profiling.dataset_overview(layers.rebuild_gold(spark, options.lake))


def _fetch_weather(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Fetch missing hourly readings from the weather API and merge them into live gold."""
    lake = options.lake
    catalog = read_catalog(spark, options.catalog)
    refresh.sync_live_from_silver(spark, lake)
    api_options = {
        "max_calls": options.max_calls,
        "backoff": RetryPolicy(options.attempts, RETRYABLE_STATUSES),
    }
    period = options.start, options.end
    gold = refresh.backfill_from_api(
        catalog, lake, *period, again=options.again, **api_options
    )
    return gold.groupBy("source").count()


def _backfill(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Backfill live silver and gold from historical archives, station files and exports."""

    def read_optional(path: str | None) -> DataFrame | None:
        return read_files(spark, path) if path else None

    sources = (
        options.archives,
        read_optional(options.files),
        read_optional(options.exports),
    )
    refresh.sync_live_from_silver(spark, options.lake)
    gold = backfill.backfill_history(
        read_catalog(spark, options.catalog), options.lake, *sources
    )
    return gold.groupBy("source").count()


def _refresh(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Merge new hourly readings into the live silver and gold tables."""
    lake = options.lake
    feed = FileStreamSource(options.feed, options.interval)
    refresh.sync_live_from_silver(spark, lake)
    catalog = read_catalog(spark, options.catalog)
    start_lake_refresh(feed, catalog, lake, known_altitudes=True).awaitTermination()
    return profiling.dataset_overview(
        live.get_or_build_live_gold(spark, lake).drop("source")
    )


def _purge_stations(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Purge stations whose feed fails the quality gate, including all their history."""
    feed = _read_feed(spark, options)
    refresh.sync_live_from_silver(spark, options.lake)
    return withdrawal.purge_rejected_stations(
        feed, options.lake, cutoff=options.cutoff
    ).orderBy("kept")


def _serve(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Publish, retrain and forecast from a single snapshot of gold."""
    return serving.serve_current_gold(spark, options.lake, options.cutoff)


def _report_outages(spark: SparkSession, options: CliOptions) -> DataFrame:
    """List sensors that reported no values for more than a day."""
    return outages.find_sensor_outages(
        readings.get_latest_readings(_read_feed(spark, options))
    )


def _report_drift(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Measure feature drift between newly ingested days and the training data."""
    return serving.compute_feature_drift(
        _read_gold(spark, options), options.lake, options.cutoff
    )


def _publish(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Register gold as an external table for SQL users."""
    if options.restore:
        return spark.table(publishing.rollback_publication(spark, options.lake))
    return spark.table(
        publishing.publish_gold(_read_gold(spark, options), options.lake)
    )


def _report(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Run the selected report on the gold table."""
    return _REPORTS[options.name](_read_gold(spark, options))


def _join_crops(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Join crop statistics with climate data by municipality."""
    crops = ingestion.load_crops(spark, options.crops, options.lake)
    return climate.join_crops_with_climate(
        crops, _read_gold(spark, options), by_year=options.by_year
    )


def _train(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Train and compare the three rain classifiers, report results and save the random forest."""
    gold = _read_gold(spark, options)
    # Materialize first: training is slow, and a live table snapshot survives only one more merge.
    if live.live_gold(spark, options.lake).is_loaded():
        gold = materialize(gold)
    return training.train_and_export(
        gold, options.lake, options.cutoff, labelled_only=options.labelled_only
    )


def _forecast_station(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Print one station's rain forecast as a JSON record."""
    request = create_small_df(
        spark, [(1, options.station, options.date)], FORECAST_REQUESTS
    )
    gold = lookup.filter_by_station(_read_gold(spark, options), options.station)
    return forecasting.build_forecast_records(request, gold, options.lake).select(
        forecasting.as_json()
    )


def _forecast_batch(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Process a table of forecast requests and write the responses as JSON."""
    path = require_path(spark, options.requests, "requests")
    requests = spark.read.schema(FORECAST_REQUESTS).parquet(path)
    return forecasting.write_forecast_responses(
        requests, _read_gold(spark, options), options.lake
    )


def _forecast_daily(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Merge new and late-arriving readings into the live tables and forecast for every station."""
    lake = options.lake
    catalog = read_catalog(spark, options.catalog)
    feed = _read_feed(spark, options)
    refresh.sync_live_from_silver(spark, lake)
    return forecasting.run_daily_forecast(feed, catalog, lake, known_altitudes=True)


def _verify(spark: SparkSession, options: CliOptions) -> DataFrame:
    """Verify the forecasts from all newly ingested days against observed rainfall."""
    return (
        forecasting.verify_forecasts(spark, options.lake)
        .groupBy("source", "outcome")
        .count()
    )


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "build-lake": (_build_lake, ["--catalog", "--archives", "--bronze", "--gate"]),
    "build-gold": (_build_gold, []),
    "fetch-weather": (
        _fetch_weather,
        ["--catalog", "--start", "--end", "--again", "--max-calls"],
    ),
    "backfill": (_backfill, ["--catalog", "--archives", "--files", "--exports"]),
    "refresh": (_refresh, ["--catalog", "--feed", "--interval"]),
    "purge": (_purge_stations, ["--feed", "--cutoff", "--output"]),
    "publish": (_publish, ["--live", "--restore"]),
    "serve": (_serve, ["--cutoff", "--output"]),
    "outages": (_report_outages, ["--feed", "--output"]),
    "drift": (_report_drift, ["--cutoff", "--live", "--output"]),
    "report": (_report, ["--name", "--live", "--output"]),
    "join-crops": (_join_crops, ["--crops", "--by-year", "--live", "--output"]),
    "train": (_train, ["--cutoff", "--labelled-only", "--live"]),
    "ask": (_forecast_station, ["--station", "--date", "--live"]),
    "answer": (_forecast_batch, ["--requests", "--live"]),
    "forecast-daily": (_forecast_daily, ["--catalog", "--feed"]),
    "verify": (_verify, []),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="garoa", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, output=None)
        for flag in ("--lake", *flags, "--wait", "--show"):
            subparser.add_argument(flag, **_OPTIONS[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print the first rows of its result.

    Returns 1 if the input is missing or invalid, or another job still holds the lake's write lease.
    """
    options = _build_parser().parse_args(argv)
    options.lake = Lake(options.lake, options.wait)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("garoa").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = options.command(spark, options)
    except (FileNotFoundError, ValueError, LeaseError) as error:
        print(f"garoa: {error}", file=sys.stderr)
        return 1
    if options.output:
        result.write.parquet(options.output)
        result = spark.read.parquet(options.output)
    result.show(options.show, truncate=False)
    return 0
