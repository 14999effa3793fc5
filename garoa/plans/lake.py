"""Directory layout of the data lake."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from garoa.schemas import LINEAGE, select_fields
from garoa.session import new_scratch_path, eager_shuffle_cleanup
from garoa.sources.keyed_table import BUCKET_BYTES
from garoa.sources.layers import Layer
from garoa.sources.lease import writer_lease

logger = logging.getLogger(__name__)


def get_tie_break_columns(df: DataFrame) -> list[str]:
    """Return a stored silver or gold table's tie-break columns; empty if station-days are unique."""
    return select_fields(LINEAGE, df.columns).names


@dataclass(frozen=True)
class Lake:
    """Root directory for the layers and job outputs, on any file system shared by all executors."""

    root: str
    wait_seconds: float = 600
    """How long a job waits to acquire the writer lease before failing."""
    bucket_bytes: int = BUCKET_BYTES
    """Approximate number of bytes rewritten in a live table partition when one station changes."""

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the session's shared scratch directory."""
        return cls(new_scratch_path(spark))

    @contextmanager
    def writing(self, spark: SparkSession, resource: str = "tables") -> Iterator[None]:
        """Hold the exclusive writer lease on ``resource`` for the block; see ``writer_lease``.

        Each step of a write job persists its result, so its shuffle files are freed when it ends.
        """
        lease = writer_lease(spark, f"{self.root}/leases/{resource}", self.wait_seconds)
        with lease, eager_shuffle_cleanup(spark):
            yield

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/station_files.parquet"

    @property
    def api_calls(self) -> str:
        return f"{self.root}/bronze/weather_api/responses.parquet"

    @property
    def api_hours(self) -> str:
        return f"{self.root}/bronze/weather_api/hours.csv"

    def api_delivery(self, name: str) -> str:
        return f"{self.root}/bronze/weather_api/deliveries/{name}.csv"

    @property
    def parsed_lines(self) -> str:
        return f"{self.root}/silver/parsed_lines.parquet"

    @property
    def silver(self) -> Layer:
        return Layer(f"{self.root}/silver/fact_weather_daily")

    @property
    def silver_by_source(self) -> Layer:
        return Layer(f"{self.root}/silver/weather_daily_by_source")

    @property
    def gold(self) -> Layer:
        return Layer(f"{self.root}/gold/features_rain_d1")

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    @property
    def bundle(self) -> str:
        return f"{self.root}/models/rain_forest"

    def model_report(self, name: str) -> str:
        return f"{self.root}/models/reports/{name}.parquet"

    def live(self, name: str) -> str:
        """Return the path of a live table, which is maintained by upserts instead of rebuilds."""
        return f"{self.root}/live/{name}"

    def forecasts(self, name: str) -> str:
        return f"{self.root}/forecasts/{name}"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}"

    def rejected(self, kind: str) -> str:
        return f"{self.root}/rejected/{kind}"

    def list_rejected(
        self, kind: str, df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Write rejected records, overwriting earlier ones from the same job or micro-batch."""
        path = self.rejected(kind) + (
            "" if batch_id is None else f"/batch_id={batch_id}"
        )
        df.hint("rebalance").write.parquet(path, mode="overwrite")
        if count := df.sparkSession.read.schema(df.schema).parquet(path).count():
            logger.warning("Rejected %s: %d, listed in %s", kind, count, path)
