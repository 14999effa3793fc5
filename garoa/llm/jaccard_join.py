"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Documents with equal shingle sets are exact duplicates. Only their representative, the one with
   the smallest id, is processed further, so a million duplicates cost no more than one.
2. Representatives whose MinHash signatures match in a band share an LSH bucket.
3. Documents in shared buckets are partitioned into bounded-size blocks, keeping similar ones
   together. Two blocks that share a bucket form a tile. However large a bucket is, a task processes
   only tiles, and every candidate pair belongs to exactly one. Candidate pairs are never
   materialized as rows, and buckets are never capped.
4. Within a tile, signatures are compared incrementally, and a pair is pruned once it is very
   unlikely to reach the threshold. The remaining pairs are verified on their full shingle sets.
5. Verified pairs are links, and their connected components are the duplicate classes.

Finding every link in a group of near duplicates takes quadratic work, but deduplication does not.
It first uses a few tiles per block to connect the bulk of each large group, called its core. The
join then skips pairs within a core, since they cannot change the connected components.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType
from xxhash import xxh3_128_digest

from garoa.llm.arrays import (
    bounded_slices,
    build_list_array,
    lengths_to_offsets,
    run_offsets,
)
from garoa.llm.components import connected_components
from garoa.llm.corpus import (
    build_record_batch,
    deduplicate_by_id,
    scratch_dir,
    stored,
    text_slices,
    select_texts,
)
from garoa.llm.minhash import (
    JoinSettings,
    band_keys,
    prune_candidate_pairs,
    shingle_sets,
    minhash_signatures,
)
from garoa.operators.relational import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
)
from garoa.schemas import BYTES, DOUBLE, LONG, build_schema

_SKETCHES = build_schema(
    doc_id=LONG, digest=BYTES, n_shingles=LONG, buckets=ArrayType(LONG)
)
# A document's links within one tile; ``root`` is the smallest id in its tile-local component.
_LINKS = build_schema(doc_id=LONG, root=LONG, linked_docs=LONG)
_LISTED_LINKS = build_schema(
    _LINKS, partners=ArrayType(LONG), similarities=ArrayType(DOUBLE)
)
# Minimum document weight in shingles. Bounds the number of pairs in a block of tiny documents.
_LEAST_WEIGHT = 500
# Up to this many blocks per hub, comparing all of them is cheaper than finding the core first.
_FEW_BLOCKS = 4


@dataclass(frozen=True)
class JaccardJoinResult:
    """The exact-duplicate groups and similarity links found by ``jaccard_join``."""

    members: DataFrame
    """Each ``doc_id`` with its exact-duplicate group's ``representative`` and size (``copies``)."""

    links: DataFrame
    """One row per tile and linked representative, with the number of documents it links to."""

    def pairs(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``similarity`` once per linked representative pair."""
        if "partners" not in self.links.columns:
            raise ValueError("pairs are kept only by a join with keep_pairs=True")
        links = self.links.select(
            "doc_id", inline(arrays_zip("partners", "similarities"))
        )
        return links.toDF("doc_id", "other_id", "similarity")

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id`` (the class's smallest id) and ``n_links``.

        ``n_links`` counts all other documents that meet the threshold, including exact duplicates.
        """
        link_counts = self.links.groupBy("doc_id").agg(
            F.sum("linked_docs").alias("linked_docs")
        )
        components = connected_components(_build_star_edges(self.links)).join(
            link_counts, "doc_id"
        )
        components = components.withColumnRenamed("doc_id", "representative")
        return lookup_join(self.members, components, ["representative"], "left").select(
            "doc_id",
            coalesce("class_id", "representative").alias("class_id"),
            (col("copies") - 1 + coalesce("linked_docs", lit(0))).alias("n_links"),
        )


def jaccard_join(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    *,
    keep_pairs: bool = False,
) -> JaccardJoinResult:
    """Link documents whose word shingle sets have a similarity of at least ``settings.threshold``.

    Full texts are compared, ignoring case and ASCII punctuation. Texts shorter than a shingle match
    only if they have the same words, and texts without words only if they are identical; null is
    treated as empty. The input is deduplicated with ``deduplicate_by_id``, and an empty input
    produces empty results.

    Links are counted within each tile. Individual pairs are stored only with ``keep_pairs``, which
    needs storage quadratic in the size of a near-duplicate group.
    """
    with scratch_dir(docs.sparkSession) as folder:
        corpus = _BucketedCorpus(
            select_texts(deduplicate_by_id(docs)), settings, folder
        )
        candidate_blocks = _find_candidate_blocks(
            corpus.shared, _assign_blocks(_assign_hubs(corpus.shared), settings)
        )
        return JaccardJoinResult(
            corpus.members, stored(corpus.link(candidate_blocks, "all", keep_pairs))
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep only the document with the smallest id in each ``jaccard_join`` class.

    For a group in which most documents are similar, the cost is linear in the group's size.
    """
    docs = deduplicate_by_id(docs)
    with scratch_dir(docs.sparkSession) as folder:
        duplicate_ids = stored(
            _BucketedCorpus(select_texts(docs), settings, folder).surplus()
        )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


class _BucketedCorpus:
    """A corpus's ``members`` and ``shared`` LSH buckets, with intermediate tables in ``folder``."""

    def __init__(self, texts: DataFrame, settings: JoinSettings, folder: str) -> None:
        self._texts = texts
        self._settings = settings
        self._folder = folder
        sketches = self._stored(_compute_sketches(texts, settings), "sketches")
        duplicate_groups = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("representative"), count("*").alias("copies")
        )
        members = lookup_join(
            sketches.select("doc_id", "digest"), duplicate_groups, ["digest"]
        )
        self.members = stored(members.drop("digest"))
        self._later_copies = self.members.filter("doc_id != representative").select(
            "doc_id"
        )
        representatives = sketches.join(
            broadcast_if_small(self._later_copies), "doc_id", "left_anti"
        )
        self.shared = self._stored(_find_shared_buckets(representatives), "buckets")

    def link(self, places: DataFrame, name: str, keep_pairs: bool = False) -> DataFrame:
        """Find links in the tiles that pair each document's ``block`` with those in ``meets``."""
        representatives = self.members.filter("doc_id = representative").select(
            "doc_id", "copies"
        )
        tile_assignments = self._stored(
            _seats(places).join(representatives, "doc_id"), f"{name}-seats"
        )
        texts = prefilter_by_keys(self._texts, tile_assignments, ["doc_id"])
        return _link(
            texts.join(broadcast_if_small(tile_assignments), "doc_id"),
            self._settings,
            keep_pairs,
        )

    def surplus(self) -> DataFrame:
        """Return the ``doc_id`` of each duplicate to drop: all but the smallest id in each class."""
        hubs = self._with_cores(self._stored(_assign_hubs(self.shared), "hubs"))
        candidate_blocks = _find_candidate_blocks(
            self.shared, _assign_blocks(hubs, self._settings)
        )
        core_edges = hubs.filter(col("core") != col("doc_id")).select("core", "doc_id")
        edges = self._stored(
            _build_star_edges(self.link(candidate_blocks, "rest")).union(core_edges),
            "edges",
        )
        near_duplicates = connected_components(edges).filter(
            col("class_id") != col("doc_id")
        )
        return near_duplicates.select("doc_id").union(self._later_copies)

    def _with_cores(self, hubs: DataFrame) -> DataFrame:
        """Assign a ``core`` and a dedicated hub to large components found from a subset of tiles.

        The blocks of a large hub form a ring, and each is compared with its two neighbours. A group
        may span several hubs, so the first blocks of those hubs are also compared with each other.
        """
        part = col("part")
        max_block_weight = self._settings.block_shingles
        large_hubs = _assign_blocks(hubs, self._settings).filter(
            col("parts") > _FEW_BLOCKS
        )
        if large_hubs.isEmpty():
            return hubs
        neighbours = array(_block(part - 1), _block(part + 1)).alias("meets")
        ring = large_hubs.select("doc_id", "block", neighbours)
        candidate_blocks = ring.unionByName(
            _find_candidate_blocks(self.shared, large_hubs.filter(part == 0))
        )
        edges = self._stored(
            _build_star_edges(self.link(candidate_blocks, "rings")), "ring-edges"
        )

        components = connected_components(edges)
        weights = (
            components.join(hubs, "doc_id")
            .groupBy("class_id")
            .agg(F.sum("weight").alias("total"))
        )
        cores = lookup_join(
            components, weights.filter(col("total") > max_block_weight), ["class_id"]
        )
        core = col("class_id")
        hub = when(core.isNull(), col("hub")).otherwise(xxhash64(core))
        regrouped = hubs.join(cores, "doc_id", "left").withColumns(
            {"hub": hub, "core": core}
        )
        return self._stored(regrouped.select(hubs.columns), "cores")

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        return stored(df, f"{self._folder}/{name}")


def _build_star_edges(links: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` that preserve connectivity, at most one per document and tile."""
    return (
        links.filter(col("root") != col("doc_id"))
        .select("root", "doc_id")
        .toDF("a", "b")
    )


def _compute_sketches(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], settings.shingle_words)
            keys = band_keys(minhash_signatures(sets, settings.hashes), settings.bands)
            yield build_record_batch(
                _SKETCHES,
                doc_id=batch["doc_id"],
                digest=[xxh3_128_digest(shingles) for shingles in sets],
                n_shingles=[len(shingles) for shingles in sets],
                buckets=build_list_array(
                    keys.ravel(), np.arange(len(sets) + 1) * settings.bands
                ),
            )

    return texts.mapInArrow(sketch_batches, _SKETCHES)


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with its smallest id as ``first``."""
    entries = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    return lookup_join(entries, bucket_stats.filter(col("n") > 1).drop("n"), ["bucket"])


def _assign_hubs(shared_buckets: DataFrame) -> DataFrame:
    """Return each document's ``hub`` (smallest id in its buckets), ``weight`` and a null ``core``.

    Similar documents usually share a hub, so partitioning each hub into blocks keeps the number of
    candidate blocks per document small.
    """
    hubs = shared_buckets.groupBy("doc_id").agg(
        F.min("first").alias("hub"),
        greatest(F.max("n_shingles"), lit(_LEAST_WEIGHT)).alias("weight"),
    )
    return hubs.withColumn("core", lit(None).cast(LONG))


def _assign_blocks(hubs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Hash-partition each hub, adding the block count ``parts``, index ``part`` and id ``block``."""
    num_parts = ceil(F.sum("weight") / settings.block_shingles).alias("parts")
    return (
        lookup_join(hubs, hubs.groupBy("hub").agg(num_parts), ["hub"])
        .withColumn("part", pmod(xxhash64("doc_id"), "parts"))
        .withColumn("block", _block(col("part")))
    )


def _block(part: Column) -> Column:
    return xxhash64("hub", pmod(part, "parts"))


def _find_candidate_blocks(shared_buckets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each document's ``block`` and, as ``meets``, the blocks it shares a bucket with.

    Blocks in the document's own core are excluded.
    """
    entries = shared_buckets.select("bucket", "doc_id").join(blocks, "doc_id")
    by_core = entries.groupBy("bucket", col("core").alias("their_core"))
    bucket_blocks = by_core.agg(collect_set("block").alias("present"))
    return (
        lookup_join(entries, bucket_blocks, ["bucket"])
        .filter("core IS NULL OR core IS DISTINCT FROM their_core")
        .groupBy("doc_id", "block")
        .agg(array_distinct(flatten(collect_list("present"))).alias("meets"))
    )


def _seats(places: DataFrame) -> DataFrame:
    """Return one row per document and tile ``(low, high)``, with the ``side`` its block is on."""
    return places.select("*", explode("meets").alias("other")).select(
        "doc_id",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        expr("int(block > other) - int(block < other)").alias("side"),
    )


def _link(
    tiled_texts: DataFrame, settings: JoinSettings, keep_pairs: bool
) -> DataFrame:
    """Repartition the texts by tile and find the links within each tile."""
    checkpoints = settings.checkpoints()

    def find_tile_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in _iter_tile_batches(batches):
            sets = shingle_sets(batch["text"], settings.shingle_words)
            signatures = minhash_signatures(sets, settings.hashes)
            keys = band_keys(signatures, settings.bands)
            sides = batch["side"].to_numpy()
            matches = []
            for start, end in pairwise(tile_offsets):
                left, right = _find_candidate_pairs(keys[start:end], sides[start:end])
                left, right = prune_candidate_pairs(
                    signatures, left + start, right + start, checkpoints
                )
                similarity = _jaccard(sets, left, right)
                is_match = similarity >= settings.threshold
                matches.append((left[is_match], right[is_match], similarity[is_match]))
            yield _build_link_batch(
                batch, *map(np.concatenate, zip(*matches)), keep_pairs
            )

    # Tiles have from two to hundreds of rows, so range partitioning gives less skew than hashing.
    partitioned = tiled_texts.repartitionByRange("low", "high").sortWithinPartitions(
        "low", "high"
    )
    return partitioned.mapInArrow(
        find_tile_links, _LISTED_LINKS if keep_pairs else _LINKS
    )


def _iter_tile_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with its tile offsets."""
    pending = []
    for batch in text_slices(batches, 256 << 10):
        batch = pa.concat_batches([*pending, batch])
        tile_offsets = run_offsets(batch["low"].to_numpy(), batch["high"].to_numpy())[
            :-1
        ]
        if tile_offsets[-1]:
            yield batch[: tile_offsets[-1]], tile_offsets
        pending = [batch[tile_offsets[-1] :]]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def _find_candidate_pairs(
    keys: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that share a bucket, across a tile's two blocks or within its only block."""
    low = np.flatnonzero(sides <= 0)
    high = np.flatnonzero(sides >= 0)
    shares_bucket = (keys[low, None] == keys[None, high]).any(axis=2)
    left, right = np.nonzero(
        shares_bucket if sides.any() else np.triu(shares_bucket, 1)
    )
    return low[left], high[right]


def _jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of pairs of sets, using bitmaps of shared shingles."""
    if not len(left):
        return np.zeros(0)
    set_indices, (left, right) = np.unique([left, right], return_inverse=True)
    sizes = np.array([len(sets[row]) for row in set_indices])
    all_shingles = np.sort(np.concatenate([sets[row] for row in set_indices]))
    runs = run_offsets(all_shingles)
    shared_shingles = all_shingles[runs[:-1][np.diff(runs) > 1]]

    bitmaps = np.empty((len(set_indices), len(shared_shingles) // 64 + 1), np.uint64)
    for bitmap, row in zip(bitmaps, set_indices):
        bits = np.zeros(64 * len(bitmap), bool)
        positions = np.searchsorted(shared_shingles, sets[row])
        bits[
            positions[positions < np.searchsorted(shared_shingles, sets[row], "right")]
        ] = True
        bitmap[:] = np.packbits(bits).view(np.uint64)

    intersection_sizes = np.empty(len(left), np.int64)
    for chunk in bounded_slices(np.full(len(left), bitmaps.shape[1]), 1 << 20):
        intersection_sizes[chunk] = np.bitwise_count(
            bitmaps[left[chunk]] & bitmaps[right[chunk]]
        ).sum(axis=1)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def _build_link_batch(
    batch: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    similarity: np.ndarray,
    keep_pairs: bool,
) -> pa.RecordBatch:
    """Aggregate linked pairs per row. With ``keep_pairs``, also list partners with a larger id."""
    doc_ids = batch["doc_id"].to_numpy()
    copies = batch["copies"].to_numpy()
    source = np.concatenate([left, right])
    target = np.concatenate([right, left])
    order = np.argsort(source)
    source, target = source[order], target[order]
    linked_rows, degrees = np.unique(source, return_counts=True)
    offsets = lengths_to_offsets(degrees)

    roots = doc_ids.copy()
    while (
        (min_roots := np.minimum.reduceat(roots[target], offsets[:-1]))
        < roots[linked_rows]
    ).any():
        roots[linked_rows] = np.minimum(roots[linked_rows], min_roots)
    linked_docs = np.add.reduceat(copies[target], offsets[:-1])
    columns = {
        "doc_id": doc_ids[linked_rows],
        "root": roots[linked_rows],
        "linked_docs": linked_docs,
    }
    if not keep_pairs:
        return build_record_batch(_LINKS, **columns)
    is_forward_edge = doc_ids[target] > doc_ids[source]
    offsets = lengths_to_offsets(is_forward_edge)[offsets]
    return build_record_batch(
        _LISTED_LINKS,
        **columns,
        partners=build_list_array(doc_ids[target[is_forward_edge]], offsets),
        similarities=build_list_array(
            np.tile(similarity, 2)[order[is_forward_edge]], offsets
        ),
    )
