"""The bronze table: the raw bytes of extracted station files, stored in Parquet.

The table is append-only and loaded archive by archive. It also holds a manifest row per archive,
which lets later runs skip archives that are already loaded. When an archive is reprocessed (the
current year's archive keeps growing), only new or changed files are appended, with a higher
``load_no`` that supersedes their earlier versions.

Current versions are resolved from metadata alone. Readers then skip whole Parquet files or select
rows by index, so file content is not shuffled regardless of table size.
"""

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, pmod, sha2, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from garoa.operators.relational import last_per_key, prefilter_by_keys
from garoa.schemas import LONG, select_fields, build_schema
from garoa.session import materialize, create_small_df
from garoa.sources import task_files
from garoa.sources.archives import (
    EXTRACTED,
    VERSION,
    extract_in_passes,
    file_names,
    version_digest,
)
from garoa.sources.storage import exists, require_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BRONZE = build_schema(EXTRACTED, load_no=LONG)
# Limits the broadcast of stored file digests to tens of megabytes.
VERSIONS_PER_PASS = 1_000_000

_FILES = select_fields(EXTRACTED, {*VERSION, "size_bytes", "content"})
_FILE = ["archive_name", "station_id"]
# Readers decode all files in a row group together, so row groups are well under the default size.
# Records per file are capped too, because a Parquet file's row indices are collected into one row.
_WRITE_OPTIONS = {"parquet.block.size": 16 << 20, "maxRecordsPerFile": 10_000}
_FILES_PER_BATCH = 64


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BRONZE).parquet(path).where(col("station_id").isNotNull())


def current_versions(spark: SparkSession, path: str) -> DataFrame:
    """Return the names and checksum of the latest version of each stored file."""
    if not exists(spark, path):
        return create_small_df(spark, [], _FILES).select(*VERSION)
    versions = _files(spark, path).select(*VERSION, "load_no")
    return last_per_key(versions, _FILE, ["load_no"]).drop("load_no")


def read_archive_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest ``sha256``, ``codes``, ``error`` and ``load_no`` for each archive."""
    archive_rows = (
        spark.read.schema(BRONZE).parquet(path).where(col("station_id").isNull())
    )
    manifest = archive_rows.select(
        "archive_name", "sha256", "codes", "error", "load_no"
    )
    return last_per_key(manifest, ["archive_name"], ["load_no"])


def find_archives_to_extract(
    checksums: DataFrame, catalog: DataFrame, path: str
) -> DataFrame:
    """Find archives that are new, changed (by ``sha256``) or have a station missing from bronze."""
    spark = checksums.sparkSession
    if not exists(spark, path):
        return checksums.select("archive_name")
    manifest = read_archive_manifest(spark, path)
    changed = checksums.join(manifest, ["archive_name", "sha256"], "left_anti")
    incomplete = (
        manifest.select("archive_name", explode("codes").alias("station_id"))
        .join(file_names(catalog), "station_id")
        .join(current_versions(spark, path), [*_FILE, "file_name"], "left_anti")
    )
    return changed.select("archive_name").union(incomplete.select("archive_name"))


def unstored_files(
    archives: DataFrame, catalog: DataFrame, path: str
) -> Iterator[DataFrame]:
    """Yield the ``EXTRACTED`` rows missing from bronze, for archives with a ``content`` column.

    The task that opens an archive compares its files against the digests of the stored files. If
    there are too many digests to broadcast, the archives are processed in several passes.
    """
    spark = archives.sparkSession
    if not exists(spark, path):
        yield from extract_in_passes(archives, catalog)
        return
    # Materialize, or the optimizer would push the join below the hashing and shuffle the content.
    checksums = materialize(
        archives.select("archive_name", sha2("content", 256).alias("sha256"))
    )
    to_extract = materialize(find_archives_to_extract(checksums, catalog, path))
    pending = prefilter_by_keys(archives, to_extract, ["archive_name"])
    existing = current_versions(spark, path).join(pending, "archive_name", "left_semi")
    existing = materialize(
        existing.select("archive_name", version_digest().alias("digest"))
    )
    num_passes = max(1, math.ceil(existing.count() / VERSIONS_PER_PASS))
    for pass_index in range(num_passes):
        in_pass = pmod(xxhash64("archive_name"), lit(num_passes)) == pass_index
        digests = frozenset(
            existing.where(in_pass).select("digest").toArrow()[0].to_pylist()
        )
        yield from extract_in_passes(pending.where(in_pass), catalog, held=digests)


def append_to_bronze(extracted: DataFrame, path: str) -> None:
    """Append extracted files and archive manifest rows in a single write, without a shuffle."""
    spark, last_load = extracted.sparkSession, 0
    if exists(spark, path):
        last_load = (
            spark.read.schema(BRONZE).parquet(path).agg(F.max("load_no")).first()[0]
            or 0
        )
    bronze_rows = extracted.withColumn("load_no", lit(last_load + 1)).to(BRONZE)
    bronze_rows.write.options(**_WRITE_OPTIONS).parquet(path, mode="append")


def stored_versions(spark: SparkSession, path: str) -> DataFrame:
    """Return metadata for every file version, including its location and ``is_current`` flag."""
    location_cols = col("_metadata.file_path").alias("part"), col(
        "_metadata.row_index"
    ).alias("row")
    files = _files(spark, require_path(spark, path, "bronze"))
    # A file has at most one version per load.
    is_current = col("load_no") == F.max("load_no").over(Window.partitionBy(_FILE))
    return files.select(
        *VERSION,
        "size_bytes",
        "load_no",
        *location_cols,
        is_current.alias("is_current"),
    )


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of every stored file."""
    versions = stored_versions(spark, path)
    files = _files(spark, path)
    # Safe to collect: this is a subset of the Parquet paths the driver lists for any table scan.
    stale_parts = [
        row[0]
        for row in versions.where("NOT is_current").select("part").distinct().collect()
    ]
    if not stale_parts:
        return files.select(_FILES.names)
    in_stale_part = col("_metadata.file_path").isin(stale_parts)
    live_versions = versions.where(col("is_current") & col("part").isin(stale_parts))
    if task_files.can_open(stale_parts[0]):
        by_part = live_versions.repartition(len(stale_parts), "part").groupBy("part")
        live_files = by_part.agg(collect_list("row").alias("rows")).mapInArrow(
            _read_selected_rows, _FILES
        )
    else:
        live_files = files.where(in_stale_part).join(
            live_versions, [*_FILE, "load_no"], "left_semi"
        )
    return (
        files.where(~in_stale_part)
        .select(_FILES.names)
        .union(live_files.select(_FILES.names))
    )


def _read_selected_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each ``part`` file at the indices in ``rows``, skipping row groups that contain none."""
    for selection in (row for batch in batches for row in batch.to_pylist()):
        with task_files.open_seekable(selection["part"]) as stream:
            part, offset = pq.ParquetFile(stream), 0
            mask = np.isin(np.arange(part.metadata.num_rows), selection["rows"])
            group_sizes = [
                part.metadata.row_group(n).num_rows for n in range(part.num_row_groups)
            ]
            group_masks = enumerate(np.split(mask, np.cumsum(group_sizes)))
            row_groups = {
                index: group_mask
                for index, group_mask in group_masks
                if group_mask.any()
            }
            mask = np.concatenate(list(row_groups.values()))
            for rows in part.iter_batches(
                _FILES_PER_BATCH, list(row_groups), _FILES.names
            ):
                yield rows.filter(mask[offset : offset + len(rows)]).cast(
                    to_arrow_schema(_FILES)
                )
                offset += len(rows)
