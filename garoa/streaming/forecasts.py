"""Streaming job that serves forecast requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from garoa.models.bundle import load_bundle
from garoa.operators.lookup import lookup_observations
from garoa.plans.lake import Lake, get_tie_break_columns
from garoa.schemas import (
    BOOLEAN,
    DOUBLE,
    FORECAST_REQUESTS,
    LONG,
    STATION_DAY_KEY,
    TEXT,
    build_schema,
)
from garoa.sources.batch_log import BatchLog
from garoa.sources.serving import ServedGold
from garoa.streaming.runner import FileStreamSource


def answer_log(gold: DataFrame, lake: Lake) -> BatchLog:
    """Return the log with one row per request: an error, or the matched gold key and forecast."""
    schema = build_schema(
        build_schema(request_id=LONG, error=TEXT),
        gold.select(*get_tie_break_columns(gold), *STATION_DAY_KEY).schema,
        build_schema(probability=DOUBLE, will_rain=BOOLEAN, status=TEXT),
    )
    return BatchLog(gold.sparkSession, lake.forecasts("answer_log"), schema)


def start_forecast_serving(
    requests: FileStreamSource,
    gold: DataFrame,
    lake: Lake,
    gold_version: str | None = None,
) -> StreamingQuery:
    """Serve each incoming request exactly once, using gold and the model bundle as of startup.

    Gold is first prepared for lookups. A restart with the same ``gold_version`` skips that step.
    """
    spark = gold.sparkSession
    model = load_bundle(spark, lake.bundle)
    response_log = answer_log(gold, lake)
    tie_break = get_tie_break_columns(gold)
    served_gold = ServedGold.prepare(
        gold, tie_break, lake.forecasts("served_gold"), gold_version
    )

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        responses = lookup_observations(
            batch, served_gold.rows_for(batch), tie_break, model.score
        )
        response_log.append(responses, batch_id)

    stream = requests.rows(spark, FORECAST_REQUESTS)
    return requests.start(stream, serve_batch, lake.checkpoint("answer_log"))
