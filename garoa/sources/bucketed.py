"""Parquet tables bucketed and sorted by station, so that per-station windows need no shuffle.

Spark only recognises bucketing through a catalog table. A temporary one is registered to plan each
write or scan, and the bucket count is stored in the data directory. Any session can therefore use
the buckets without a metastore, and other readers still see plain Parquet.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from garoa.operators.ordering import repartition_and_sort_series
from garoa.schemas import STATION_DAY_KEY
from garoa.sources import storage

# Approximate row limits per bucket, each of which is read by one task. The minimum avoids creating
# tiny buckets just to use more cores.
_MOST_ROWS, _FEWEST_ROWS = 2_000_000, 5_000
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


def choose_bucket_count(spark: SparkSession, num_rows: int) -> int:
    """Choose a bucket count based on the row count and the default parallelism."""
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // _FEWEST_ROWS)
    num_buckets = max(1, parallelism, math.ceil(num_rows / _MOST_ROWS))
    return min(num_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING)))


def write_bucketed(df: DataFrame, path: str, num_buckets: int) -> None:
    """Overwrite ``path`` with ``df``, bucketed by station and sorted by station and date."""
    spark = df.sparkSession
    writer = repartition_and_sort_series(df, num_buckets).write
    writer = writer.bucketBy(num_buckets, "station_id").sortBy(*STATION_DAY_KEY)
    with _temp_external_table(spark) as table_name:
        location = storage.qualify_path(spark, path)
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=location, compression="snappy"
        )
    storage.publish_manifest(spark, _notes(path), {"buckets": num_buckets})


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a station-day table, using its bucketing if :func:`write_bucketed` last wrote it."""
    if (manifest := storage.read_latest_manifest(spark, _notes(path))) is None:
        return spark.read.schema(schema).parquet(path)
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            " CLUSTERED BY (station_id) SORTED BY (station_id, date)"
            f" INTO {manifest['buckets']:d} BUCKETS LOCATION :folder",
            {"folder": storage.qualify_path(spark, path)},
        )
        return spark.table(table_name).select(schema.names)


def _notes(path: str) -> str:
    # Keep the manifest inside the table directory so that any overwrite also removes it.
    return f"{path}/_buckets"


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"garoa_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
