"""Streaming ingestion of station files that land in a bronze folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from garoa.plans.lake import Lake
from garoa.plans.layers import cleaned_files
from garoa.schemas import SILVER, TEXT, build_schema
from garoa.sources.batch_log import BatchLog
from garoa.streaming.runner import FileStreamSource


def file_silver(spark: SparkSession, lake: Lake) -> BatchLog:
    """Return the silver table with one row per loaded file and date."""
    return BatchLog(
        spark,
        lake.live("file_days"),
        build_schema(build_schema(file_name=TEXT), SILVER),
    )


def start_file_loads(
    bronze: FileStreamSource, catalog: DataFrame, lake: Lake
) -> StreamingQuery:
    """Load each incoming file into :func:`file_silver` exactly once and record rejected files."""
    spark = catalog.sparkSession
    silver = file_silver(spark, lake)

    def load_batch(files: DataFrame, batch_id: int) -> None:
        with cleaned_files(files, catalog) as cleaned:
            lake.list_rejected("arriving_files", cleaned.rejected, batch_id)
            silver.append(cleaned.silver, batch_id)

    return bronze.start(bronze.files(spark), load_batch, lake.checkpoint("file_days"))
