"""A serving copy of the gold table, optimized for many small batches of lookup requests."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, upper

from garoa.operators.lookup import collect_distinct_codes, prefilter_requested_days
from garoa.operators.relational import last_per_key
from garoa.sources.keyed_table import BY_MONTH
from garoa.sources.storage import read_latest_manifest, publish_manifest

_LATEST = "latest"


@dataclass(frozen=True)
class ServedGold:
    """The gold table, partitioned by month and sorted by upper-cased station code.

    An extra partition holds the latest row for each station.
    """

    rows: DataFrame

    @classmethod
    def prepare(
        cls,
        gold: DataFrame,
        tie_break: list[str],
        path: str,
        version: str | None = None,
    ) -> Self:
        """Overwrite the copy at ``path``, unless it was built from this ``version`` of gold."""
        spark = gold.sparkSession
        data_path = f"{path}/rows"
        manifest_path = f"{path}/versions"
        normalized_df = gold.withColumn("code", upper("station_id"))
        latest_df = last_per_key(
            prefilter_requested_days(normalized_df), ["code"], ["date", *tie_break]
        )
        serving_df = normalized_df.select("*", BY_MONTH.value).union(
            latest_df.select("*", lit(_LATEST))
        )
        if version is None or read_latest_manifest(spark, manifest_path) != {
            "version": version
        }:
            publish_manifest(spark, manifest_path, {"version": None})
            sorted_df = serving_df.hint("rebalance", "month").sortWithinPartitions(
                "month", "code", "date"
            )
            writer = sorted_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(data_path, mode="overwrite", partitionBy="month")
            publish_manifest(spark, manifest_path, {"version": version})
        return cls(spark.read.schema(serving_df.schema).parquet(data_path))

    def rows_for(self, requests: DataFrame) -> DataFrame:
        """Prefilter gold for ``requests``, keeping at least the latest rows and requested dates."""
        # Dates are user input, so this list is bounded only by the year range 1 to 9999.
        months = [
            row[0]
            for row in requests.select(BY_MONTH.value).dropna().distinct().collect()
        ]
        df = self.rows.filter(col("month").isin(_LATEST, *months))
        codes = collect_distinct_codes(requests, upper("station_id"))
        if codes is None:
            df = prefilter_requested_days(df, requests)
        else:
            df = df.filter(col("code").isin(codes))
        return df.drop("code", "month")
