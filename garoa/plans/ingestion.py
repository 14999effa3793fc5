"""Jobs that ingest external data. Each records invalid input as rejected and continues."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, isnull, lit, pmod, when, xxhash64

from garoa.operators.stations import DECLARED_COLUMNS
from garoa.plans.lake import Lake
from garoa.schemas import API_REQUESTS, API_RESPONSES, TEXT_FILES
from garoa.session import cached, materialize, small_arrow_batches, create_small_df
from garoa.sources import archive_ranges, bronze, crop_files, station_files, weather_api
from garoa.sources import archives as zips
from garoa.sources.backoff import RetryPolicy
from garoa.sources.raw_files import is_table, read_files
from garoa.sources.storage import exists, first_existing, require_path


def ingest_archives(
    archives: DataFrame | str,
    catalog: DataFrame,
    lake: Lake,
    range_bytes: int = archive_ranges.RANGE_BYTES,
) -> DataFrame:
    """Append the catalog stations' files from ZIP archives to bronze and return the full table.

    ``archives`` is a DataFrame of names and content, or a path to such a table, a ZIP file or a
    directory of ZIP files. Files can be any size, as each task reads about ``range_bytes`` of one.
    Files that match their current version in bronze are skipped.
    """
    spark = catalog.sparkSession
    with lake.writing(spark), small_arrow_batches(spark):
        for extracted in _extract_new_files(
            archives, catalog, lake.bronze, range_bytes
        ):
            bronze.append_to_bronze(extracted, lake.bronze)
        unreadable = zips.unreadable_archives(
            bronze.read_archive_manifest(spark, lake.bronze)
        )
        lake.list_rejected("archives", unreadable)
    return bronze.read_bronze(spark, lake.bronze)


def _extract_new_files(
    archives: DataFrame | str, catalog: DataFrame, bronze_path: str, range_bytes: int
) -> Iterable[DataFrame]:
    if isinstance(archives, str):
        spark = catalog.sparkSession
        is_file_input = not is_table(require_path(spark, archives, "input"))
        if (
            is_file_input
            and (files := archive_ranges.list_archive_files(spark, archives))
            is not None
        ):
            return [
                archive_ranges.extract_new_files(
                    files, catalog, bronze_path, range_bytes
                )
            ]
        archives = read_files(spark, archives, "archive_name")
    return bronze.unstored_files(archives, catalog, bronze_path)


def load_hourly_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Load hourly observations from station files, quarantining lines without a valid date."""
    lines = station_files.parse_lines(files).drop("status", *DECLARED_COLUMNS)
    # Stage the lines so both outputs share one parse. Only quarantined lines keep their raw text.
    lines = lines.withColumn("line", when(isnull("date"), col("line")))
    lines.write.parquet(lake.parsed_lines, mode="overwrite")
    staged_lines = files.sparkSession.read.schema(lines.schema).parquet(
        lake.parsed_lines
    )
    lake.list_rejected("lines", station_files.undated_lines(staged_lines))
    return station_files.hourly_rows(staged_lines)


def download_weather(
    requests: DataFrame,
    lake: Lake,
    transport: weather_api.Transport = weather_api.http_get,
    *,
    again: bool = False,
    max_calls: int = weather_api.MAX_CONCURRENT_CALLS,
    backoff: RetryPolicy = RetryPolicy(),
    calls_per_commit: int = 10_000,
) -> DataFrame:
    """Call the weather API for each request, append the responses to the call log and return it.

    Responses are committed in batches of about ``calls_per_commit``. Requests that already have a
    valid response in the log are skipped unless ``again`` is set, so an interrupted download
    resumes. Downloads into the same lake run one at a time but do not block its other writers.
    """
    spark = requests.sparkSession
    reader = spark.read.schema(API_RESPONSES)
    with lake.writing(spark, "downloads"):
        if not again and exists(spark, lake.api_calls):
            requests = weather_api.find_pending_requests(
                requests, reader.parquet(lake.api_calls)
            )
        requests = materialize(requests)
        num_batches = max(1, math.ceil(requests.count() / calls_per_commit))
        for batch_index in range(num_batches):
            batch = requests.filter(
                pmod(xxhash64(*API_REQUESTS.names), lit(num_batches)) == batch_index
            )
            responses = weather_api.fetch_responses(
                batch, transport, max_calls=max_calls, backoff=backoff
            )
            responses.write.parquet(lake.api_calls, mode="append")
    return reader.parquet(lake.api_calls)


def ingest_api_responses(
    responses: DataFrame, lake: Lake, path: str | None = None
) -> DataFrame:
    """Write hourly rows from valid API responses to their own bronze directory and return them."""
    path = path or lake.api_hours
    with cached(weather_api.parse_responses(responses)) as parsed:
        weather_api.write_hours_csv(weather_api.flatten_responses(parsed), path)
        lake.list_rejected("api_responses", weather_api.unusable_responses(parsed))
    return weather_api.read_hours_csv(responses.sparkSession, path)


def ingest_api_delivery(responses: DataFrame, lake: Lake) -> DataFrame:
    """Add a batch of API responses to bronze and return them as hourly station rows.

    The output directory is named after a hash of the responses, so reruns are idempotent and
    earlier batches are preserved.
    """
    (digest,) = responses.agg(
        F.hex(bit_xor(xxhash64("response_id", "fetched_at")))
    ).first()
    hourly = ingest_api_responses(responses, lake, lake.api_delivery(digest or "empty"))
    fetch_times = responses.select("response_id", "fetched_at")
    return weather_api.as_station_hours(hourly.join(fetch_times, "response_id"))


def load_crops(
    spark: SparkSession, candidate_paths: Sequence[str], lake: Lake
) -> DataFrame:
    """Load optional crop data from the first existing path, or return no rows if none exists."""
    path = first_existing(spark, candidate_paths)
    files = read_files(spark, path) if path else create_small_df(spark, [], TEXT_FILES)
    lake.list_rejected("crop_files", crop_files.rejected_crop_files(files))
    return crop_files.parse_crop_files(files)
