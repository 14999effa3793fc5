"""Open file streams and start streaming queries.

No stream has a watermark, because late data must always be counted. Spark replays a batch if the
query stopped before committing it, so every batch handler is idempotent.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from garoa.schemas import RAW_FILES
from garoa.sources.raw_files import is_table, named_files
from garoa.sources.storage import require_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# By default Spark skips a file whose modification time is a week behind the newest it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileStreamSource:
    """A landing folder to stream from, with its trigger interval and batch size limit."""

    path: str
    interval: str | None = None
    """Trigger interval, such as ``"10 minutes"``. ``None`` processes available files and stops."""
    max_batch_bytes: int = 64 << 30
    """Soft limit on the size of a micro-batch; each batch contains at least one file."""

    def rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream rows from incoming Parquet files using the given schema."""
        return self._open(spark, "parquet", schema)

    def files(self, spark: SparkSession) -> DataFrame:
        """Stream file names and contents from individual files or rows of a Parquet table."""
        if is_table(self.path):
            return self.rows(spark, RAW_FILES)
        return named_files(self._open(spark, "binaryFile", _BINARY_FILE_SCHEMA))

    def start(
        self,
        stream: DataFrame,
        handle_batch: Callable[[DataFrame, int], None],
        checkpoint: str,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run ``handle_batch`` on each micro-batch, resuming from ``checkpoint`` if it exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(handle_batch).outputMode(output_mode)
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

    def _open(
        self, spark: SparkSession, file_format: str, schema: StructType | str
    ) -> DataFrame:
        # A file stream rejects a path to a single file but accepts any glob. Wrapping the last
        # path component in braces makes a glob that matches only that name.
        pattern = re.sub(
            r"([^/]+)/*$", r"{\1}", require_path(spark, self.path, "inbox")
        )
        reader = spark.readStream.format(file_format).schema(schema)
        limits = {
            "maxBytesPerTrigger": self.max_batch_bytes,
            "maxFileAge": _MAX_FILE_AGE,
        }
        return reader.options(**limits).load(pattern)
