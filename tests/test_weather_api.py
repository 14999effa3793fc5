"""Tests for the weather API source. All responses are synthetic; no network calls are made."""

import io
import time
import urllib.error
import urllib.request
import urllib.response
from email.utils import formatdate
from functools import partial
from urllib.parse import parse_qsl, urlsplit

import pytest

from garoa.operators.relational import union_all
from garoa.plans.ingestion import download_weather, ingest_api_responses
from garoa.sources import weather_api
from garoa.sources.backoff import RETRYABLE_STATUSES, RetryPolicy
from tests.builders import api_body, at, catalog, day, response, responses
from tests.compare import records, tuples

GOOD_BODY = api_body(
    [at(1, 0), at(1, 1)], temperature_2m=[20.5, None], wind_speed_10m=[7.2, 36]
)
BAD_BODIES = [
    None,
    "",
    "null",
    "<html>busy</html>",
    GOOD_BODY[:-1],
    GOOD_BODY + "x",
    GOOD_BODY + "}",
    f"{GOOD_BODY},{GOOD_BODY}",
    f"[{GOOD_BODY}]",
    GOOD_BODY + '],"x":[1',
    GOOD_BODY + '],"ended":true} <html>',
    GOOD_BODY + ",{}]} <html>",
    GOOD_BODY + '],"bodies":[{},' + GOOD_BODY,
    GOOD_BODY.replace('"', "'"),
    GOOD_BODY.replace("20.5", "NaN"),
    GOOD_BODY.replace("precipitation", "rain"),
    '{"hourly": 5}',
    api_body([at(1)], precipitation=[]),
    api_body([at(1)], precipitation=None),
]


def test_body_must_be_valid_json_with_equal_length_arrays(spark):
    rows = [response(i, body) for i, body in enumerate(BAD_BODIES)]
    audit = weather_api.audit_responses(responses(spark, rows))
    expected = [(i, "bad_body", 0) for i in range(len(rows))]
    assert tuples(audit, "response_id", "outcome", "hours_received") == expected


def test_audit_counts_hours_and_checks_http_status_before_body(spark):
    rows = [
        response(1, f" {GOOD_BODY}\n", end_date=day(3)),
        response(2, api_body([]), start_date=day(5)),
        response(3, GOOD_BODY, status=503),
        response(4, GOOD_BODY, status=None),
    ]
    assert tuples(weather_api.audit_responses(responses(spark, rows))) == [
        (1, "T001", "ok", 72, 2, 1),
        (2, "T001", "ok", 0, 0, 0),
        (3, "T001", "http_error", 24, 0, 0),
        (4, "T001", "no_answer", 24, 0, 0),
    ]


def test_ingestion_writes_hourly_csv_to_bronze_and_records_failures(spark, lake):
    hourly = ingest_api_responses(
        responses(spark, [response(1, GOOD_BODY), response(2, "", 429)]), lake
    )
    temperatures = tuples(hourly, "position", "time", "temperature_2m")
    assert temperatures == [(1, at(1), 20.5), (2, at(1, 1), None)]
    assert set(tuples(spark.read.text(lake.api_hours))) == {
        (",".join(weather_api.API_HOURS.names),),
        ("1,1,T001,2026-01-01T00:00,20.5,1.0,1.0,1.0,7.2,1.0",),
        ("1,2,T001,2026-01-01T01:00,,1.0,1.0,1.0,36.0,1.0",),
    }
    failures = spark.read.parquet(lake.rejected("api_responses"))
    assert tuples(failures, "response_id", "http_status", "outcome") == [
        (2, 429, "http_error")
    ]


def test_deduplication_keeps_entire_row_from_latest_valid_response(spark):
    rows = [
        response(
            9, api_body([at(1, 0), at(1, 1)], precipitation=[9, 9]), fetched_at=at(2)
        ),
        response(
            2, api_body([at(1, 1)] * 2, precipitation=[2, None]), fetched_at=at(3)
        ),
        response(1, api_body([at(1, 1)], precipitation=[1]), fetched_at=at(3)),
        response(3, GOOD_BODY, status=500, fetched_at=at(4)),
    ]
    hourly = weather_api.station_hours(responses(spark, rows))
    assert tuples(hourly, "ts", "response_id", "precip", "radiation", "wind") == [
        (at(1, 0), 9, 9.0, None, 1 / 3.6),
        (at(1, 1), 2, None, None, 1 / 3.6),
    ]


def test_each_distinct_request_is_sent_once_and_logged(spark, lake):
    def echo(request, timeout):
        return (
            (None, None)
            if request["station_id"] == "T002"
            else (timeout, request["url"])
        )

    requests = weather_api.build_requests(catalog(spark), day(1), day(31))
    log = download_weather(requests.unionByName(requests), lake, echo)
    echoed, failed = records(log.orderBy("station_id"))
    assert (failed["http_status"], failed["body"]) == (None, None)
    assert (
        echoed["http_status"] == 20 and echoed["response_id"] != failed["response_id"]
    )
    assert dict(parse_qsl(urlsplit(echoed["body"]).query)) == {
        "latitude": "-31.500000",
        "longitude": "-52.500000",
        "start_date": "2026-01-01",
        "end_date": "2026-01-31",
        "hourly": ",".join(weather_api.VARIABLES),
        "timezone": "America/Sao_Paulo",
    }


def test_resumed_download_retries_only_requests_without_valid_response(spark, lake):
    valid_body = GOOD_BODY
    requests = weather_api.build_requests(catalog(spark), day(1), day(1))

    def download(transport, **options):
        return tuples(
            download_weather(requests, lake, transport, **options), "station_id", "body"
        )

    download(
        lambda request, _: (
            200,
            valid_body if request["station_id"] == "T001" else "cut off",
        )
    )
    expected = [("T001", GOOD_BODY), ("T002", "cut off"), ("T002", GOOD_BODY)]
    assert download(lambda *_: (200, valid_body), calls_per_commit=1) == expected
    assert download(lambda *_: (200, valid_body)) == expected
    assert len(download(lambda *_: (200, valid_body), again=True)) == 5


def test_request_concurrency_is_limited_regardless_of_core_count(spark):
    def timed_transport(request, timeout):
        start = time.time()
        time.sleep(0.05)
        return 200, f"{start} {time.time()}"

    requests = responses(
        spark, [response(n, None, start_date=day(n)) for n in range(30)]
    )
    log = weather_api.fetch_responses(requests, timed_transport, max_calls=3)
    intervals = [tuple(map(float, body.split())) for (body,) in tuples(log, "body")]
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        == 3
    )


def test_http_get_forwards_url_and_timeout(monkeypatch):
    def fake_urlopen(url, timeout):
        return urllib.response.addinfourl(
            io.BytesIO(f"{url} {timeout} °C".encode()), {}, url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    status, body = weather_api.http_get({"url": "https://api.invalid"}, 20)
    assert (status, body) == (200, "https://api.invalid 20 °C")


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (
            urllib.error.HTTPError("url", 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (TimeoutError(), (None, None)),
        (urllib.error.URLError("no route"), (None, None)),
    ],
)
def test_http_get_returns_failures_instead_of_raising(monkeypatch, failure, expected):
    def fake_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert weather_api.http_get({"url": "https://api.invalid"}, 20) == expected


def test_rate_limit_throttles_all_requests_in_task_and_every_attempt_is_logged(
    spark, lake
):
    calls, valid_body = [], GOOD_BODY

    def rate_limit_first_call(request, timeout):
        calls.append(request)
        if len(calls) == 1:
            return 429, "slow down", "2"
        time.sleep(0.3)
        return 200, valid_body

    stations = catalog(spark)
    requests = union_all(
        weather_api.build_requests(stations, day(n), day(n)) for n in (1, 2, 3)
    )
    log = download_weather(requests, lake, rate_limit_first_call, max_calls=2)
    throttled, *succeeded = records(log.orderBy("fetched_at"))
    assert [row["http_status"] for row in (throttled, *succeeded)] == [429] + [200] * 6
    delays = [
        (row["fetched_at"] - throttled["fetched_at"]).total_seconds()
        for row in succeeded
    ]
    # Only a request already in flight may finish before the Retry-After delay elapses.
    assert min(delays[1:]) >= 2


def test_retries_use_exponential_backoff_until_attempts_are_exhausted(spark, lake):
    backoff = RetryPolicy(attempts=3, statuses=RETRYABLE_STATUSES, first_seconds=0.2)
    errors = {"T001": (503, ""), "T002": (404, "")}
    requests = weather_api.build_requests(catalog(spark), day(1), day(1))
    log = download_weather(
        requests, lake, lambda req, _: errors[req["station_id"]], backoff=backoff
    )
    assert tuples(log, "http_status") == [(404,), (503,), (503,), (503,)]
    (first,), (second,), (third,) = tuples(
        log.filter("http_status = 503"), "fetched_at"
    )
    assert (second - first).total_seconds() >= 0.2 and (
        third - second
    ).total_seconds() >= 0.4


def test_retry_after_is_parsed_as_seconds_or_http_date(monkeypatch):
    def fake_urlopen(url, timeout):
        raise urllib.error.HTTPError(
            url, 503, "busy", {"Retry-After": "120"}, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert weather_api.http_get({"url": "https://example.org"}, 1) == (
        503,
        "later",
        "120",
    )
    delay = partial(RetryPolicy().pause_after, 0)
    assert (delay(503, "120"), delay(503, "999999")) == (120, 900)
    assert 55 < delay(503, formatdate(time.time() + 60, usegmt=True)) <= 60
    assert (
        delay(503, "soon") is delay(200, "120") is None
        and 1 <= delay(429, "soon") <= 1.25
    )
