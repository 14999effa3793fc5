"""K-means on quantized vectors, with distances computed from lookup tables.

After quantization, each dimension has low cardinality, so vectors are written once as
dictionary-encoded blocks with two-byte codes. Each iteration builds a lookup table of squared
differences between dictionary values and centroids. A distance sums one entry per dimension.

Each iteration shuffles only the per-task partial sums for each centroid. All arithmetic is exact,
so the result does not depend on partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    sha2,
    transform,
)
from pyspark.sql.types import ArrayType

from garoa.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from garoa.llm.corpus import build_record_batch, scratch_dir, stored
from garoa.schemas import BYTES, INT, LONG, build_schema
from garoa.session import create_small_df

_LONGS = ArrayType(LONG)
# Dimension ``d`` has a dictionary starting at ``values[offsets[d]]`` and a row of uint16 ``codes``.
_BLOCKS = build_schema(
    vec_ids=_LONGS, values=_LONGS, offsets=_LONGS, codes=BYTES, low=LONG, high=LONG
)
_TOTALS = build_schema(cluster=INT, dimension=INT, total=LONG, size=LONG)
_ASSIGNMENTS = build_schema(vec_id=LONG, cluster=INT, distance=LONG)
_CLUSTERS = build_schema(cluster=INT, centroid=_LONGS, size=LONG, inertia=LONG)

_BLOCK_VECTORS = 1 << 14
# Approximate maximum entries per lookup table. Centroids are processed in chunks to fit.
_TABLE_ENTRIES = 1 << 22
# Centroids are sent to every task. This limit caps them at 64 MB.
MAX_CENTROID_COMPONENTS = 1 << 23


@dataclass(frozen=True)
class ClusteringResult:
    """Result of ``cluster_vectors``."""

    assignments: DataFrame
    """Each valid row's ``vec_id``, its ``cluster`` and the squared ``distance`` to the centroid."""

    clusters: DataFrame
    """Each ``cluster``'s ``centroid``, ``size`` and ``inertia`` (sum of squared distances)."""


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Quantize each valid ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    An embedding is valid if it has exactly ``dimensions`` components and all of them are finite.
    """
    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < math.inf)
    vector = transform(components, lambda x: floor(x * scale)).alias("vector")
    valid_embeddings = embeddings.filter(
        (F.size(components) == dimensions) & all_finite
    )
    return valid_embeddings.select(col("vec_id").cast("long"), vector)


def cluster_vectors(
    embeddings: DataFrame,
    k: int,
    dimensions: int,
    *,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
) -> ClusteringResult:
    """Run k-means on a table of ``vec_id`` and ``embedding``, after ``quantize_embeddings``.

    Centroids are initialized to the first ``k`` vectors ordered by SHA-256 of ``seed:vec_id``. Each
    iteration assigns vectors to the nearest centroid (lowest index on ties) and updates centroids
    to the floored cluster mean. Empty clusters keep their centroid. A final assignment pass follows.

    Every valid row is counted and assigned, including duplicates. Rows with a null id seed a
    centroid only if too few rows have an id. Fewer than ``k`` vectors give one cluster per vector,
    and empty input gives none. Raises ``ValueError`` if a distance could overflow 64 bits.
    """
    if not 0 < k * dimensions <= MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"centroids must have 1 to {MAX_CENTROID_COMPONENTS} components in all"
        )
    spark = embeddings.sparkSession
    vectors = quantize_embeddings(embeddings, dimensions, scale)
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    seed_rows = (
        vectors.orderBy(sample_key.asc_nulls_last(), "vector").limit(k).collect()
    )
    centroids = np.array([row["vector"] for row in seed_rows], np.int64).reshape(
        -1, dimensions
    )
    with scratch_dir(spark) as tmp_dir:
        blocks = stored(
            vectors.mapInArrow(_encode_blocks, _BLOCKS), f"{tmp_dir}/blocks"
        )
        low, high = blocks.agg(F.min("low"), F.max("high")).first()
        if seed_rows and dimensions * (2 * max(-low, high)) ** 2 >= 2**63:
            raise ValueError(
                "the components are too large for exact distances; lower the scale"
            )
        for _ in range(rounds):
            prev_centroids, centroids = centroids, _update_centroids(blocks, centroids)
            if np.array_equal(prev_centroids, centroids):
                break
        assignments = stored(_assign_clusters(blocks, centroids))

    cluster_stats = (
        assignments.groupBy("cluster").agg(count("*"), F.sum("distance")).collect()
    )
    cluster_stats = {cluster: stats for cluster, *stats in cluster_stats}
    rows = [
        (cluster, centroid, *cluster_stats.get(cluster, (0, 0)))
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    return ClusteringResult(assignments, create_small_df(spark, rows, _CLUSTERS))


@dataclass(frozen=True)
class CodedBlock:
    """Dictionary-encoded vectors. Each row of ``codes`` indexes one dimension's ``values``."""

    values: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "CodedBlock":
        """Encode a matrix of at most 65,536 row vectors as a block."""
        dictionaries, codes = zip(
            *(np.unique(column, return_inverse=True) for column in vectors.T)
        )
        offsets = lengths_to_offsets([len(dictionary) for dictionary in dictionaries])
        return cls(np.concatenate(dictionaries), offsets, np.array(codes, "<u2"))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest centroid and the squared distance to it."""
        num_vectors = self.codes.shape[1]
        value_dims = offsets_to_row_indices(self.offsets)
        cluster = np.zeros(num_vectors, np.int32)
        min_dist = np.full(num_vectors, np.iinfo(np.int64).max)
        chunk_size = max(1, _TABLE_ENTRIES // max(len(self.values), num_vectors))
        for start in range(0, len(centroids), chunk_size):
            lookup_table = (
                self.values[:, None]
                - centroids[start : start + chunk_size].T[value_dims]
            ) ** 2
            distances = np.zeros((num_vectors, lookup_table.shape[1]), np.int64)
            for offset, codes in zip(self.offsets, self.codes):
                distances += lookup_table[offset:].take(codes, axis=0)
            chunk_min = distances.min(axis=1)
            closer = chunk_min < min_dist
            cluster[closer], min_dist[closer] = (
                start + distances.argmin(axis=1)[closer],
                chunk_min[closer],
            )
        return cluster, min_dist

    def add_to(self, totals: np.ndarray, cluster: np.ndarray) -> None:
        """Add each vector to its cluster's row of ``totals``."""
        for column, offset, codes in zip(totals.T, self.offsets, self.codes):
            np.add.at(column, cluster, self.values[offset:].take(codes))


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_VECTORS):
            rows = batch.slice(start, _BLOCK_VECTORS)
            block = CodedBlock.of(
                rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
            )
            yield build_record_batch(
                _BLOCKS,
                vec_ids=[rows["vec_id"].to_pylist()],
                values=[block.values],
                offsets=[block.offsets],
                codes=[block.codes.tobytes()],
                low=[block.values.min()],
                high=[block.values.max()],
            )


def _read_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, CodedBlock]]:
    for batch in batches:
        for ids, values, offsets, codes in zip(
            *(batch[name] for name in _BLOCKS.names[:4])
        ):
            code_matrix = np.frombuffer(codes.as_buffer(), "<u2").reshape(-1, len(ids))
            yield ids.values, CodedBlock(
                values.values.to_numpy(), offsets.values.to_numpy(), code_matrix
            )


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for _, block in _read_blocks(batches):
            cluster, _ = block.nearest(centroids)
            block.add_to(totals, cluster)
            sizes += np.bincount(cluster, minlength=len(sizes))
        cluster, dimension = np.nonzero(np.broadcast_to(sizes[:, None], totals.shape))
        total = totals[cluster, dimension]
        size = sizes[cluster]
        yield build_record_batch(
            _TOTALS, cluster=cluster, dimension=dimension, total=total, size=size
        )

    partial_sums = blocks.mapInArrow(compute_partial_sums, _TOTALS).groupBy(
        "cluster", "dimension"
    )
    cluster, dimension, total, size = map(
        np.array, partial_sums.sum("total", "size").toArrow().columns
    )
    new_centroids = centroids.copy()
    new_centroids[cluster, dimension] = total // size
    return new_centroids


def _assign_clusters(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_ids, block in _read_blocks(batches):
            cluster, distance = block.nearest(centroids)
            yield build_record_batch(
                _ASSIGNMENTS, vec_id=vec_ids, cluster=cluster, distance=distance
            )

    return blocks.mapInArrow(assign, _ASSIGNMENTS)
