"""The Open-Meteo historical weather API: the second source of hourly data."""

import http.client
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from functools import partial, reduce
from itertools import chain
from operator import and_

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    concat,
    concat_ws,
    datediff,
    format_string,
    from_json,
    get,
    greatest,
    isnull,
    lit,
    md5,
    posexplode,
    size,
    url_encode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from garoa.functions.text import prevent_inlining
from garoa.operators.relational import last_per_key, prefilter_by_keys, spread
from garoa.schemas import (
    API_REQUESTS,
    API_RESPONSES,
    DOUBLE,
    HOURLY_MEASURES,
    HOURS_PER_DAY,
    INT,
    LONG,
    STATION_TIME_KEY,
    TEXT,
    TIME,
    double_schema,
    build_schema,
)
from garoa.sources.backoff import RetryPolicy, SharedBackoff
from garoa.sources.locale_csv import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENDPOINT = "https://archive-api.open-meteo.com/v1/archive"
TIME_ZONE = "America/Sao_Paulo"
TIMEOUT_SECONDS = 20
# Maximum number of in-flight calls, regardless of cluster size.
MAX_CONCURRENT_CALLS = 16
# The hourly variables to request, as named by the API.
VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "surface_pressure",
    "wind_speed_10m",
    "direct_normal_irradiance",
)
OUTCOME_OK = "ok"

API_HOURS = build_schema(
    build_schema(response_id=LONG, position=INT, station_id=TEXT, time=TIME),
    double_schema(*VARIABLES),
)
# Deduplication order: for each station and time, keep the last row sorted by these columns.
RESPONSE_VERSION = ("fetched_at", "response_id", "position")
STATION_HOURS = build_schema(
    build_schema(
        station_id=TEXT, ts=TIME, fetched_at=TIME, response_id=LONG, position=INT
    ),
    double_schema(*HOURLY_MEASURES),
)

# A transport makes one HTTP call. It takes the request row, including ``url``, and a timeout in
# seconds, and returns the status and body, or ``None`` for both if there was no response. A
# Retry-After header, if present, is returned as a third value.
HttpResponse = tuple[int | None, str | None] | tuple[int, str, str]
Transport = Callable[[dict, float], HttpResponse]

_CALL_LOG = build_schema(API_REQUESTS, fetched_at=TIME, http_status=INT, body=TEXT)
_CALLS_PER_BATCH, _CALLS_PER_TASK = 64, 4
_HTTP_OK = 200
_KMH_PER_MS = 3.6
_CSV_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm"}

_HOURLY = build_schema(
    time=ArrayType(TEXT), **dict.fromkeys(VARIABLES, ArrayType(DOUBLE))
)
_ENVELOPE = build_schema(
    bodies=ArrayType(build_schema(hourly=_HOURLY, seal=TEXT)), junk=TEXT
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "junk",
}


def build_requests(catalog: DataFrame, start: date, end: date) -> DataFrame:
    """Build one request per catalog station for the given inclusive date range."""
    date_range = {"start_date": lit(start), "end_date": lit(end)}
    return catalog.withColumns(date_range).select(API_REQUESTS.names)


def request_url(endpoint: str = ENDPOINT) -> Column:
    """Build the URL for a request row's coordinates and inclusive date range."""
    return format_string(
        "%s?latitude=%.6f&longitude=%.6f&start_date=%s&end_date=%s&hourly=%s&timezone=%s",
        lit(endpoint),
        "lat",
        "lon",
        col("start_date").cast("string"),
        col("end_date").cast("string"),
        lit(",".join(VARIABLES)),
        url_encode(lit(TIME_ZONE)),
    )


def http_get(request: dict, timeout: float) -> HttpResponse:
    """Send a GET request (the default ``Transport``). HTTP errors are returned, not raised."""
    try:
        try:
            response = urllib.request.urlopen(request["url"], timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read()
            retry_after = response.headers.get("Retry-After")
            return (
                response.status,
                body.decode(errors="replace"),
                *filter(None, [retry_after]),
            )
    except (OSError, http.client.HTTPException):
        return None, None


def fetch_responses(
    requests: DataFrame,
    transport: Transport = http_get,
    *,
    endpoint: str = ENDPOINT,
    max_calls: int = MAX_CONCURRENT_CALLS,
    backoff: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Call the API for each distinct request and log every status and body.

    At most ``max_calls`` are in flight. A retryable failure pauses all calls in the same task and
    is retried according to ``backoff``; each attempt produces a row. The calls run every time the
    result is evaluated, so materialize it before reusing it.
    """
    calls_per_task = min(max_calls, _CALLS_PER_TASK)
    num_partitions = max_calls // calls_per_task
    call_log = (
        requests.dropDuplicates(API_REQUESTS.names)
        .withColumn("url", request_url(endpoint))
        .repartition(num_partitions, *API_REQUESTS.names)
        .mapInArrow(
            partial(_fetch_batches, transport, backoff, calls_per_task), _CALL_LOG
        )
    )
    response_id = xxhash64(*API_REQUESTS.names, "fetched_at")
    return call_log.withColumn("response_id", response_id).select(*API_RESPONSES.names)


def _fetch_batches(
    transport: Transport,
    backoff: RetryPolicy,
    num_threads: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shared_backoff = SharedBackoff()

    def fetch_with_retries(request: dict) -> list[dict]:
        call_log = []
        for attempt in range(backoff.attempts):
            shared_backoff.wait()
            status, body, *retry_after = transport(request, TIMEOUT_SECONDS)
            now = datetime.now(UTC).replace(tzinfo=None)
            call_log.append(
                {**request, "fetched_at": now, "http_status": status, "body": body}
            )
            if (delay := backoff.pause_after(attempt, status, *retry_after)) is None:
                break
            shared_backoff.hold(delay)
        return call_log

    schema = to_arrow_schema(_CALL_LOG)
    with ThreadPoolExecutor(num_threads) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, _CALLS_PER_BATCH):
                requests = batch.slice(start, _CALLS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    list(chain(*pool.map(fetch_with_retries, requests))), schema
                )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each ``body`` with an ``outcome`` and, if valid, its parsed ``hourly`` arrays.

    The functions below accept raw or parsed responses, so a job that uses several can parse once.
    """
    if "body" not in responses.columns:
        return responses
    status = col("http_status")
    sentinel = col("seal")
    # from_json stops after the first value. To check that a body is exactly one value, wrap it in
    # two sentinels. They use the body's own hash, so the body cannot contain them.
    sentinel_json = concat(lit('{"seal":"'), sentinel, lit('"}'))
    bodies = concat_ws(",", sentinel_json, "body", sentinel_json)
    envelope_json = concat(lit('{"bodies":['), bodies, lit("]}"))
    parsed = from_json(when(status == _HTTP_OK, envelope_json), _ENVELOPE, _STRICT_JSON)
    sentinels = col("parsed.bodies.seal")
    sentinels_match = (
        (size(sentinels) == 3)
        & (get(sentinels, 0) == sentinel)
        & (get(sentinels, 2) == sentinel)
    )
    well_formed = sentinels_match & isnull("parsed.junk")

    num_hours = array_size("arrays.time")
    lengths_match = reduce(
        and_, (array_size(f"arrays.{name}") == num_hours for name in VARIABLES)
    )
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status != _HTTP_OK, "http_error")
        .when(isnull("hourly"), "bad_body")
        .otherwise(OUTCOME_OK)
    )
    return (
        spread(responses)
        .withColumn("seal", prevent_inlining(md5("body")))
        .withColumn("parsed", prevent_inlining(parsed))
        .withColumn(
            "arrays",
            prevent_inlining(when(well_formed, get("parsed.bodies.hourly", 1))),
        )
        .withColumn("hourly", prevent_inlining(when(lengths_match, col("arrays"))))
        .withColumn("outcome", outcome)
        .drop("body", "seal", "parsed", "arrays")
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Report each call's outcome and its counts of requested, received and complete hours."""
    num_days = greatest(datediff("end_date", "start_date") + 1, lit(0)).cast("long")
    complete_hours = F.filter(
        _zip_hourly_arrays(),
        lambda hour: reduce(and_, (hour[name].isNotNull() for name in VARIABLES)),
    )
    return parse_responses(responses).select(
        "response_id",
        "station_id",
        "outcome",
        (num_days * HOURS_PER_DAY).alias("hours_asked"),
        zeroifnull(array_size("hourly.time")).cast("long").alias("hours_received"),
        zeroifnull(array_size(complete_hours)).cast("long").alias("complete_hours"),
    )


def _zip_hourly_arrays() -> Column:
    """Zip the parallel arrays in ``hourly`` into one array with a struct per hour."""
    return arrays_zip(*(col(f"hourly.{name}").alias(name) for name in _HOURLY.names))


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Return calls with no valid response, with their status and the fields needed to retry."""
    failed = parse_responses(responses).where(col("outcome") != OUTCOME_OK)
    return failed.select("response_id", *API_REQUESTS.names, "http_status", "outcome")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Explode valid responses into hourly rows in API units: ``API_HOURS`` plus ``fetched_at``."""
    hours = posexplode(_zip_hourly_arrays()).alias("index", "hour")
    return (
        parse_responses(responses)
        .select("response_id", "station_id", "fetched_at", hours)
        .select(
            "response_id",
            (col("index") + 1).alias("position"),
            "station_id",
            col("hour.time").try_cast(TIME).alias("time"),
            *(f"hour.{name}" for name in VARIABLES),
            "fetched_at",
        )
    )


def find_pending_requests(requests: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return the requests that have no valid response in the call log."""
    keys = API_REQUESTS.names
    logged = parse_responses(prefilter_by_keys(call_log, requests, keys))
    return requests.join(
        logged.where(col("outcome") == OUTCOME_OK).select(keys), keys, "left_anti"
    )


def station_hours(responses: DataFrame) -> DataFrame:
    """Return the latest API record per station and hour, in station measures and units."""
    return as_station_hours(flatten_responses(responses))


def as_station_hours(hours: DataFrame) -> DataFrame:
    """Compute :func:`station_hours` from the output of :func:`flatten_responses`.

    The API has one temperature per hour, also used as the hourly high and low. Radiation stays
    null: the API gives direct normal irradiance, while stations measure global radiation.
    """
    temperature = col("temperature_2m")
    converted = hours.withColumns(
        {
            "ts": col("time"),
            "precip": col("precipitation"),
            "pressure": col("surface_pressure"),
            "radiation": lit(None).cast(DOUBLE),
            "temp": temperature,
            "temp_hi": temperature,
            "temp_lo": temperature,
            "humidity": col("relative_humidity_2m"),
            "wind": col("wind_speed_10m") / _KMH_PER_MS,
        }
    )
    valid_hours = converted.where(col("ts").isNotNull()).select(*STATION_HOURS.names)
    return last_per_key(valid_hours, STATION_TIME_KEY, RESPONSE_VERSION)


def write_hours_csv(hours: DataFrame, path: str) -> None:
    """Overwrite ``path`` with API hours as comma-separated, decimal-point CSV with a header."""
    writer = hours.select(*API_HOURS.names).write.mode("overwrite")
    writer.options(**CSV_WRITE_OPTIONS, **_CSV_TIME_FORMAT).csv(path)


def read_hours_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV output of :func:`write_hours_csv`."""
    return (
        spark.read.schema(API_HOURS)
        .options(**CSV_READ_OPTIONS, **_CSV_TIME_FORMAT)
        .csv(path)
    )
