"""Upserts and deletes on a Parquet table partitioned by period and bucketed by station.

Each partition is split into enough station buckets to keep them near a target size. A merge
rewrites only the affected buckets, and writes them once. Buckets are double-buffered in two slots:
a merge overwrites the inactive slot, then publishes a manifest listing the active slots. A failure
at any point therefore loses no data, and storage is at most twice the table size.

Loads and upserts shuffle each row at most once, because deduplication runs in the write task. When
a large table receives few changes, its unchanged rows are not shuffled at all. Deduplication leaves
the rows sorted, so the write needs no additional sort, which would spill in a large task.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import chain
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_set,
    concat_ws,
    create_map,
    expr,
    isnull,
    lit,
    nullifzero,
    pmod,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from garoa.operators.relational import MAX_BROADCAST_HASHES, last_per_key
from garoa.schemas import INT, TEXT, build_schema
from garoa.session import cached, create_small_df, concurrent_output_writers
from garoa.sources import storage
from garoa.sources.lease import LeaseError, check_leases

BUCKET_BYTES = 32 << 20
# Bucket counts are powers of two up to this limit, which bounds driver state per partition.
MAX_BUCKETS = 4096
# Flag column that distinguishes stored rows from incoming changes during deduplication.
STORED = "_stored"

_EMPTY = "-"
# Approximate maximum bytes sorted per task, and the minimum that justifies using another core.
_MOST_TASK_BYTES = 192 << 20
_FEWEST_TASK_BYTES = 16 << 20
# Approximate sort overhead per row and per string value, on top of eight bytes per column.
_SORTED_ROW_BYTES, _SORTED_TEXT_BYTES = 48, 16
# Stored rows bypass the shuffle at or above this size. Each bypass adds a file per bucket, so they
# are shuffled again once the average file count per bucket reaches this limit.
_BYPASS_BYTES, _BYPASS_FILES = 4 << 20, 16

# Returns one row per key. It also groups by the given columns, which avoids a shuffle.
DeduplicateFn = Callable[[DataFrame, list[str]], DataFrame]


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression that derives its string value from the key."""

    name: str
    expression: str

    @property
    def value(self) -> Column:
        return expr(self.expression).alias(self.name)


BY_DAY = Partitioning("day", "string(date(ts))")
BY_MONTH = Partitioning("month", "left(string(date), 7)")
BY_YEAR = Partitioning("year", "string(year(date))")
BY_STATION_HASH = Partitioning("bucket", "string(pmod(xxhash64(station_id), 16))")


class _PartitionState(NamedTuple):
    """A partition's active slots, one character per bucket, and their total size in bytes."""

    slots: str = _EMPTY
    size: int = 0


class _PartitionRewrite(NamedTuple):
    """A partition's merge plan: its new bucket count and each affected bucket's ``spare`` slot."""

    changes: int
    buckets: int
    spare: dict[int, str]
    stored_bytes: int
    stored_files: int


@dataclass(frozen=True)
class KeyedTable:
    """A persisted table with one row per key. The key includes ``station_id``.

    It reads as empty until the first write. Writers are serialized by a ``writer_lease``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partitioning: Partitioning
    bucket_bytes: int = BUCKET_BYTES

    def is_loaded(self) -> bool:
        """Return whether a load or merge has completed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the table version, which increases with every load and merge."""
        return storage.latest_manifest_version(self.spark, self._notes)

    def load(self, df: DataFrame, deduplicate: DeduplicateFn | None = None) -> None:
        """Run the initial load from ``df``, applying ``deduplicate`` if given."""

        def distribute(buckets: Mapping[str, int], count: int) -> DataFrame:
            bucketed_df = self._with_cell(df, buckets)
            if deduplicate is None:
                return self._rebalanced(bucketed_df)
            return deduplicate(
                self._in_ranges(bucketed_df, count), [self.partitioning.name]
            )

        self._load(df, distribute, in_order=deduplicate is not None)

    def load_derived(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Load ``transform(df)``. The transform must work per station and add no partitions.

        Each task receives complete stations from a single bucket and writes its output directly.
        """

        def distribute(buckets: Mapping[str, int], count: int) -> DataFrame:
            num_tasks = _next_power_of_two(
                max([self._tasks_for(self._bytes_of(count)), *buckets.values()])
            )
            return self._with_cell(
                transform(df.repartition(num_tasks, "station_id")), buckets
            )

        self._load(df, distribute, in_order=False)

    def partitions(self) -> list[str]:
        """Return the table's partition values in sorted order."""
        return sorted(self._layout()[1])

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. The result stays valid through one more merge."""
        _, layout = self._layout()
        selected = layout if partitions is None else layout.keys() & set(partitions)
        return self._read(
            layout, {name: range(len(layout[name].slots)) for name in selected}
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the buckets ``df`` maps to: at least its stations' rows in its partitions."""
        _, layout = self._layout()
        affected = self._touched(df) if layout else []
        return self._read(layout, {name: hashes for name, _, hashes in affected})

    def upsert(self, changes: DataFrame) -> None:
        """Upsert ``changes``, one row per key, fully replacing any stored row with the same key."""
        self.upsert_or_delete(changes, lit(True))

    def upsert_newest(self, changes: DataFrame, version: Sequence[str]) -> None:
        """Like :meth:`upsert`, except that only a later ``version`` replaces a stored row."""
        with cached(changes):
            self.upsert_picked(
                changes,
                lambda df, group_cols: last_per_key(
                    df, [*group_cols, *self.keys], [*version, STORED]
                ),
            )

    def upsert_or_delete(self, changes: DataFrame, kept: Column) -> None:
        """:meth:`upsert` the ``changes`` that satisfy ``kept``, and delete the keys of the rest."""

        def deduplicate(df: DataFrame, group_cols: list[str]) -> DataFrame:
            df = df.withColumn("_changed", ~col(STORED))
            return last_per_key(df, [*group_cols, *self.keys], ["_changed"]).filter(
                col(STORED) | kept
            )

        with cached(changes):
            self.upsert_picked(changes, deduplicate)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with the given keys. Keys not in the table are ignored."""
        self.upsert_or_delete(keys, lit(False))

    def upsert_picked(self, changes: DataFrame, deduplicate: DeduplicateFn) -> None:
        """Upsert, using ``deduplicate`` to choose among each key's changes and its ``STORED`` row.

        It must keep unchanged stored rows. As in a join, a key containing a null never matches a
        stored key. ``changes`` is read several times, so it should be materialized or cached.
        """
        partition_col = self.partitioning.name
        key_hash = xxhash64(*self.keys)
        has_null_key = array_contains(array(*map(isnull, self.keys)), True)

        def apply_changes(
            stored_df: DataFrame,
            changes_df: DataFrame,
            rewrites: Mapping[str, _PartitionRewrite],
        ) -> DataFrame:
            buckets = {name: rewrite.buckets for name, rewrite in rewrites.items()}
            row_count = sum(rewrite.changes for rewrite in rewrites.values())
            has_stored = any(rewrite.stored_files for rewrite in rewrites.values())
            stored_df, unchanged_df = self._with_cell(stored_df, buckets), None
            if _should_broadcast_keys(rewrites.values()):
                changed_hashes = broadcast(changes_df.select(key_hash.alias("_digest")))
                stored_df, unchanged_df = (
                    stored_df.join(changed_hashes, key_hash == col("_digest"), how)
                    for how in ("left_semi", "left_anti")
                )
                # Each change may add one matching stored row to the sort.
                row_count *= 2
            elif has_stored:
                # File size is a poor proxy for row count, as compression varies widely by table.
                row_count += stored_df.count()
            changes_df = self._with_cell(changes_df, buckets).withColumn(
                STORED, lit(False)
            )
            df = stored_df.withColumn(STORED, lit(True)).unionByName(
                changes_df, allowMissingColumns=True
            )
            df = self._in_ranges(df, row_count)
            group_cols = [partition_col]
            # Without stored rows this column is constant, and grouping by it makes Spark sort twice.
            if has_stored:
                df = df.withColumn("_apart", has_null_key & col(STORED))
                group_cols = [partition_col, "_apart"]
            deduped_df = deduplicate(df, group_cols).select(
                *self.schema.names, partition_col
            )
            return (
                deduped_df
                if unchanged_df is None
                else deduped_df.unionByName(unchanged_df)
            )

        self._rewrite(changes, apply_changes, _plan_merge_passes, in_order=True)

    def without(self, df: DataFrame, excluded_df: DataFrame) -> DataFrame:
        """Anti-join ``df`` against ``excluded_df`` on the table's keys."""
        return df.join(excluded_df.select(*self.keys), list(self.keys), "left_anti")

    def merge(
        self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Replace the buckets affected by ``changes`` with ``combine(stored rows, changes)``.

        A partition that outgrows its buckets is fully rewritten into at least twice as many.
        """

        def apply_changes(
            stored_df: DataFrame,
            changes_df: DataFrame,
            rewrites: Mapping[str, _PartitionRewrite],
        ) -> DataFrame:
            buckets = {name: rewrite.buckets for name, rewrite in rewrites.items()}
            return self._rebalanced(
                self._with_cell(combine(stored_df, changes_df), buckets)
            )

        with cached(changes):
            self._rewrite(
                changes, apply_changes, lambda rewrites: [rewrites], in_order=False
            )

    def _load(
        self,
        df: DataFrame,
        place: Callable[[Mapping[str, int], int], DataFrame],
        in_order: bool,
    ) -> None:
        if self.is_loaded():
            raise FileExistsError(f"the table at {self.path} is loaded already")
        row_counts = dict(df.groupBy(self.partitioning.value).count().collect())
        buckets = {
            name: self._buckets_for(_PartitionState(), count)
            for name, count in row_counts.items()
        }
        self._write(place(buckets, sum(row_counts.values())), [], "static", in_order)
        layout = {}
        for name, count in buckets.items():
            sizes = [
                sum(self._files(name, bucket, "0").values()) for bucket in range(count)
            ]
            slots = "".join("0" if size else _EMPTY for size in sizes)
            layout[name] = _PartitionState(slots, sum(sizes))
        self._publish(layout, after=0)

    def _rewrite(
        self,
        changes: DataFrame,
        place: Callable[
            [DataFrame, DataFrame, Mapping[str, _PartitionRewrite]], DataFrame
        ],
        plan_passes: Callable[
            [dict[str, _PartitionRewrite]], Iterable[dict[str, _PartitionRewrite]]
        ],
        in_order: bool,
    ) -> None:
        """Write the inactive slots, one batch of partitions per pass, then commit atomically."""
        version, layout = self._layout()
        slots, rewrites = {}, {}
        for name, count, hashes in self._touched(changes):
            state = layout.setdefault(name, _PartitionState())
            buckets = self._buckets_for(state, count)
            slots[name] = list(state.slots.ljust(buckets, _EMPTY))
            needs_rebucketing = buckets > len(state.slots)
            affected = (
                range(buckets)
                if needs_rebucketing
                else {station_hash % buckets for station_hash in hashes}
            )
            inactive_slots = {
                bucket: "1" if slots[name][bucket] == "0" else "0"
                for bucket in affected
            }
            file_sizes = [
                *chain(
                    *(
                        self._files(name, bucket, slots[name][bucket]).values()
                        for bucket in inactive_slots
                    )
                )
            ]
            rewrites[name] = _PartitionRewrite(
                count, buckets, inactive_slots, sum(file_sizes), len(file_sizes)
            )
        if not rewrites:
            return
        targets = [
            (name, *bucket_slot)
            for name in rewrites
            for bucket_slot in rewrites[name].spare.items()
        ]
        files_before_write = [self._files(*target) for target in targets]
        second_slot_buckets = [
            _partition_bucket_name(name, bucket)
            for name, bucket, slot in targets
            if slot == "1"
        ]
        for batch in plan_passes(rewrites):
            stored_df = self._read(
                layout, {name: rewrite.spare for name, rewrite in batch.items()}
            )
            in_batch = expr(self.partitioning.expression).isin(list(batch))
            merged_df = place(
                stored_df,
                changes if batch == rewrites else changes.filter(in_batch),
                batch,
            )
            if self.version() != version:
                raise LeaseError(f"another writer has changed the table at {self.path}")
            self._write(merged_df, second_slot_buckets, "dynamic", in_order)

        sizes = {
            name: layout[name].size - rewrites[name].stored_bytes for name in rewrites
        }
        for (name, bucket, slot), stale_files in zip(targets, files_before_write):
            # Dynamic partition overwrite skips buckets that no longer have any rows.
            if (files := self._files(name, bucket, slot)) == stale_files:
                slots[name][bucket] = _EMPTY
            else:
                slots[name][bucket], sizes[name] = slot, sizes[name] + sum(
                    files.values()
                )
        layout |= {
            name: _PartitionState("".join(slots[name]), sizes[name]) for name in slots
        }
        self._publish(layout, after=version)

    @property
    def _notes(self) -> str:
        return f"{self.path}/_current"

    @property
    def _data(self) -> str:
        # The underscore hides the data from a direct read of the path, which would see both slots.
        return f"{self.path}/_slots"

    def _layout(self) -> tuple[int, dict[str, _PartitionState]]:
        version, manifest = storage.read_latest_manifest_with_version(
            self.spark, self._notes
        )

        def parse_entry(name: str, entry: list | int) -> _PartitionState:
            # Legacy manifests that predate bucketing record only a slot.
            if isinstance(entry, int):
                entry = str(entry), sum(self._files(name, 0, str(entry)).values())
            return _PartitionState(*entry)

        return version, {
            name: parse_entry(name, entry) for name, entry in (manifest or {}).items()
        }

    def _publish(self, layout: Mapping[str, _PartitionState], after: int) -> None:
        check_leases()
        non_empty = {
            name: state for name, state in layout.items() if state.slots.strip(_EMPTY)
        }
        storage.publish_manifest(self.spark, self._notes, non_empty, after)

    def _touched(self, df: DataFrame) -> list[tuple[str, int, list[int]]]:
        """Collect each partition's row count and station hashes. The date range bounds the size."""
        hashes = collect_set(pmod(F.hash("station_id"), lit(MAX_BUCKETS)))
        return df.groupBy(self.partitioning.value).agg(F.count("*"), hashes).collect()

    def _buckets_for(self, state: _PartitionState, num_changes: int) -> int:
        """Return the bucket count. Changes may replace or delete rows, so sizes are not summed."""
        min_buckets = max(state.size, self._bytes_of(num_changes)) / self.bucket_bytes
        return min(_next_power_of_two(max(min_buckets, len(state.slots))), MAX_BUCKETS)

    def _bytes_of(self, row_count: int) -> int:
        return row_count * 8 * len(self.schema)

    def _tasks_for(self, size: int) -> int:
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, size // _FEWEST_TASK_BYTES
        )
        return max(1, parallelism, math.ceil(size / _MOST_TASK_BYTES))

    def _folder(self, partition: str, bucket: int, slot: str) -> str:
        return f"{self._data}/slot={slot}/{self.partitioning.name}={_partition_bucket_name(partition, bucket)}"

    def _files(self, partition: str, bucket: int, slot: str) -> dict[str, int]:
        if slot == _EMPTY:
            return {}
        return storage.file_sizes(self.spark, self._folder(partition, bucket, slot))

    def _read(
        self, layout: Mapping[str, _PartitionState], hashes: Mapping[str, Iterable[int]]
    ) -> DataFrame:
        folders = set()
        for name in layout.keys() & hashes.keys():
            slots = layout[name].slots
            buckets = (station_hash % len(slots) for station_hash in hashes[name])
            folders |= {
                self._folder(name, bucket, slots[bucket])
                for bucket in buckets
                if slots[bucket] != _EMPTY
            }
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        # Pass explicit paths so that Spark does not list the files in every other folder.
        schema = build_schema(self.schema, slot=INT, **{self.partitioning.name: TEXT})
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*sorted(folders)).select(self.schema.names)

    def _with_cell(self, df: DataFrame, buckets: Mapping[str, int]) -> DataFrame:
        """Add the partition column, whose value also encodes the row's bucket."""
        partition_value = expr(self.partitioning.expression)
        if multi_bucket := [entry for entry in buckets.items() if entry[1] > 1]:
            num_buckets = try_element_at(
                create_map(*map(lit, chain(*multi_bucket))), partition_value
            )
            partition_value = concat_ws(
                "_",
                partition_value,
                nullifzero(pmod(F.hash("station_id"), num_buckets)),
            )
        return df.withColumn(self.partitioning.name, partition_value)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so a small bucket gets one file and a skewed one is split across tasks."""
        partition_col = self.partitioning.name
        return df.select(*self.schema.names, partition_col).hint(
            "rebalance", partition_col
        )

    def _in_ranges(self, df: DataFrame, count: int) -> DataFrame:
        """Range-partition ``df``, which has at most ``count`` rows, co-locating each key's rows."""
        num_tasks = self._tasks_for(_estimate_sort_bytes(df, count))
        return df.repartitionByRange(num_tasks, self.partitioning.name, *self.keys)

    def _write(
        self,
        df: DataFrame,
        second_slot_buckets: list[str],
        scope: Literal["static", "dynamic"],
        in_order: bool,
    ) -> None:
        check_leases()
        partition_col = self.partitioning.name
        slot = col(partition_col).isin(second_slot_buckets).cast("int")
        output_df = df.select(*self.schema.names, partition_col).withColumn(
            "slot", slot
        )
        if not in_order:
            output_df = output_df.sortWithinPartitions(
                "slot", partition_col, *self.keys
            )
        writer = output_df.write.option("partitionOverwriteMode", scope).option(
            "compression", "zstd"
        )
        with (
            concurrent_output_writers(output_df.sparkSession)
            if in_order
            else nullcontext()
        ):
            writer.parquet(
                self._data, mode="overwrite", partitionBy=["slot", partition_col]
            )


def _should_broadcast_keys(rewrites: Iterable[_PartitionRewrite]) -> bool:
    """Return whether the changed keys fit in a broadcast and bypassing the shuffle is worthwhile."""
    num_changes, stored_bytes, num_files, num_buckets = map(
        sum,
        zip(
            *(
                (
                    rewrite.changes,
                    rewrite.stored_bytes,
                    rewrite.stored_files,
                    len(rewrite.spare),
                )
                for rewrite in rewrites
            )
        ),
    )
    fits_broadcast = num_changes <= MAX_BROADCAST_HASHES
    return (
        fits_broadcast
        and stored_bytes >= _BYPASS_BYTES
        and num_files < _BYPASS_FILES * num_buckets
    )


def _plan_merge_passes(
    rewrites: Mapping[str, _PartitionRewrite],
) -> Iterator[dict[str, _PartitionRewrite]]:
    """Yield batches of existing partitions whose changes fit in a broadcast, then all the rest."""
    if (
        None in rewrites
        or sum(rewrite.changes for rewrite in rewrites.values()) <= MAX_BROADCAST_HASHES
    ):
        yield dict(rewrites)
        return
    batch, num_changes, remaining = {}, 0, {}
    for name, rewrite in sorted(rewrites.items()):
        if not rewrite.stored_bytes or rewrite.changes > MAX_BROADCAST_HASHES:
            remaining[name] = rewrite
            continue
        if num_changes + rewrite.changes > MAX_BROADCAST_HASHES:
            yield batch
            batch, num_changes = {}, 0
        batch[name], num_changes = rewrite, num_changes + rewrite.changes
    yield from filter(None, (batch, remaining))


def _estimate_sort_bytes(df: DataFrame, count: int) -> int:
    """Estimate the memory needed to sort ``count`` rows with the schema of ``df``."""
    num_string_cols = sum(field.dataType == TEXT for field in df.schema)
    return count * (
        _SORTED_ROW_BYTES + 8 * len(df.columns) + _SORTED_TEXT_BYTES * num_string_cols
    )


def _next_power_of_two(least: float) -> int:
    return 1 << math.ceil(math.log2(least))


def _partition_bucket_name(partition: str, bucket: int) -> str:
    return f"{partition}_{bucket}" if bucket else partition
