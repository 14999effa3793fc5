"""A table stored in two formats: Parquet for jobs and CSV for spreadsheets."""

import hashlib
import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from garoa.operators.relational import require_columns
from garoa.schemas import EMPTY_SCHEMA, select_fields, build_schema
from garoa.sources import bucketed
from garoa.sources.locale_csv import read_locale_csv, write_locale_csv
from garoa.sources.storage import exists, read_text, require_path, write_text

logger = logging.getLogger(__name__)

# Spark error conditions for Parquet files that are unreadable or have unexpected types. Other
# failures, such as a lost cluster, must not trigger the CSV fallback.
_CORRUPTION_ERROR_CONDITIONS = (
    "FAILED_READ_FILE",
    "UNABLE_TO_INFER_SCHEMA",
    "PARQUET_TYPE_ILLEGAL",
)
_CURRENT = "current"


@dataclass(frozen=True)
class Layer:
    """A table stored as both ``<stem>.parquet`` and ``<stem>.csv``."""

    stem: str

    @property
    def parquet(self) -> str:
        return f"{self.stem}.parquet"

    @property
    def csv(self) -> str:
        return f"{self.stem}.csv"

    @property
    def _csv_state(self) -> str:
        return f"{self.stem}.csv.state"

    def write_parquet(self, df: DataFrame, buckets: int | None = None) -> DataFrame:
        """Overwrite only the Parquet copy and read it back. The CSV is marked as stale.

        With ``buckets``, the output is bucketed by station and sorted by station and date.
        """
        write_text(df.sparkSession, self._csv_state, "out of date")
        if buckets is None:
            df.write.parquet(self.parquet, mode="overwrite", compression="snappy")
        else:
            bucketed.write_bucketed(df, self.parquet, buckets)
        return bucketed.read_parquet(df.sparkSession, self.parquet, df.schema)

    def write(self, df: DataFrame, buckets: int | None = None) -> DataFrame:
        """Overwrite both copies, computing ``df`` once, and return the stored table.

        A failed write raises, so downstream steps never run on stale data from an earlier run.
        """
        stored_df = self.write_parquet(df, buckets)
        write_locale_csv(stored_df, self.csv)
        write_text(df.sparkSession, self._csv_state, _CURRENT)
        return stored_df

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all columns of the Parquet copy."""
        return spark.read.parquet(require_path(spark, self.parquet, "table"))

    def version(self, spark: SparkSession) -> str:
        """Return a hash of the Parquet file names, which change on every write."""
        return hashlib.sha256(
            "\n".join(sorted(self.read(spark).inputFiles())).encode()
        ).hexdigest()

    def read_with_fallback(
        self,
        spark: SparkSession,
        schema: StructType,
        optional: StructType = EMPTY_SCHEMA,
    ) -> tuple[DataFrame, str]:
        """Return the table and the format used: ``parquet`` if readable, otherwise ``csv``.

        The result has any stored ``optional`` columns, followed by those of ``schema``. Scans are
        lazy, so the Parquet is decoded once up front; otherwise a corrupt page would only surface
        in the middle of a later job. A stale CSV is never used.
        """
        try:
            stored_df = require_columns(self.read(spark), schema.names)
            read_schema = build_schema(
                select_fields(optional, stored_df.columns), schema
            )
            df = bucketed.read_parquet(spark, self.parquet, read_schema)
            df.write.format("noop").mode("append").save()
            return df, "parquet"
        except (FileNotFoundError, ValueError) as error:
            reason = str(error)
        except (PySparkException, Py4JJavaError) as error:
            reason = next(
                (name for name in _CORRUPTION_ERROR_CONDITIONS if name in str(error)),
                None,
            )
            if reason is None:
                raise
        if not exists(spark, self.csv):
            raise FileNotFoundError(
                f"no readable copy of {self.stem}: {reason}, and no CSV"
            )
        if (
            exists(spark, self._csv_state)
            and read_text(spark, self._csv_state) != _CURRENT
        ):
            raise FileNotFoundError(
                f"no readable copy of {self.stem}: {reason}, and the CSV is out of date"
            )
        logger.warning("Cannot read %s (%s); using %s", self.parquet, reason, self.csv)
        return read_locale_csv(spark, self.csv, schema, optional), "csv"
