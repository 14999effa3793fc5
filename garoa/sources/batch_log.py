"""A Parquet streaming sink with exactly-once appends per micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from garoa.session import create_small_df
from garoa.sources.storage import exists


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by batch ID, so a replayed batch overwrites only its own rows."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the partition for ``batch_id``, rebalancing to avoid small files."""
        batch_path = f"{self.path}/batch_id={batch_id}"
        df.select(self.schema.names).hint("rebalance").write.parquet(
            batch_path, mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read all batches written so far."""
        if not exists(self.spark, self.path):
            return create_small_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )
