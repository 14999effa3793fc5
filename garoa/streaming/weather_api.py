"""Streaming ingestion of logged weather API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from garoa.plans.lake import Lake
from garoa.plans.live import live_api_hours, live_table
from garoa.plans.refresh import get_affected_station_days, recompute_daily_aggregates
from garoa.schemas import (
    API_RESPONSES,
    DAILY_MEASURES,
    DATE,
    LONG,
    STATION_DAY_KEY,
    TEXT,
    double_schema,
    build_schema,
)
from garoa.session import cached
from garoa.sources import weather_api
from garoa.sources.keyed_table import BY_MONTH, KeyedTable
from garoa.streaming.runner import FileStreamSource

_DAYS = build_schema(
    build_schema(station_id=TEXT, date=DATE, hour_count=LONG),
    double_schema(*DAILY_MEASURES),
)


def api_days(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table of daily measures built from the latest API record per station and hour."""
    return live_table(spark, lake, "api_days", _DAYS, STATION_DAY_KEY, BY_MONTH)


def start_api_refresh(
    spark: SparkSession, responses: FileStreamSource, lake: Lake
) -> StreamingQuery:
    """Upsert the latest hourly records, refresh :func:`api_days` and record unusable responses."""
    hourly_table = live_api_hours(spark, lake)
    daily_table = api_days(spark, lake)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(weather_api.parse_responses(batch)) as parsed:
            rejected = weather_api.unusable_responses(parsed)
            lake.list_rejected("arriving_responses", rejected, batch_id)
            with lake.writing(spark), cached(
                weather_api.station_hours(parsed)
            ) as updates:
                hourly_table.upsert_newest(updates, weather_api.RESPONSE_VERSION)
                daily_table.upsert(
                    recompute_daily_aggregates(
                        hourly_table, get_affected_station_days(updates)
                    )
                )

    stream = responses.rows(spark, API_RESPONSES)
    return responses.start(stream, upsert_batch, lake.checkpoint("api_days"))
