"""Search other blocks for sources of the words left unmatched in an excerpt's own block.

Spark counts the blocks that contain each token. A part of an excerpt stays pending while the tokens
it shares with unsearched blocks could still cover another of its words. Each round checks the
pending parts against more of those blocks. Rare tokens exhaust their blocks first, which quickly
resolves parts that are merely adjacent to a common line. A part with only common tokens would be
checked against most blocks, so after the first round the search is limited to blocks where a single
excerpt meets the part's requirements (``compute_source_requirements``). That filter runs on tiles
of many parts and many blocks, so a (part, block) pair is materialized only if it passes. Rounds
continue until no parts are pending, so the search is never truncated.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from garoa.llm.arrays import (
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from garoa.llm.compact_windows import coverage
from garoa.llm.corpus import build_record_batch, stored, text_slices
from garoa.llm.excerpt_block import MATCH, ExcerptBlock
from garoa.llm.excerpts import EXCERPTS_SCHEMA, PassageSettings
from garoa.llm.source_needs import (
    find_eligible_pairs,
    compute_source_requirements,
    hash_tokens,
)
from garoa.llm.words import lower_words, ngram_hashes
from garoa.operators.relational import (
    MAX_BROADCAST_HASHES,
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
)
from garoa.schemas import INT, LONG, build_schema

# ``cuts`` holds alternating start and end word offsets of the covered spans. For each word,
# ``spread`` is the number of blocks containing its token, or 0 if no candidate blocks remain.
_OPEN = build_schema(
    EXCERPTS_SCHEMA, cuts=ArrayType(INT), spread=ArrayType(LONG), probes=ArrayType(LONG)
)
_STILL_OPEN = build_schema(_OPEN, roles=ArrayType(INT), least=INT)
_VISITS = build_schema(doc_id=LONG, first_word=INT, words=INT, block=LONG)
_FOUND = build_schema(doc_id=LONG, first_word=INT, matches=ArrayType(MATCH))
_PART = ["doc_id", "first_word"]
# Approximate number of blocks searched per token in round one, and the growth factor per round.
_FIRST_TURNS, _GROWTH = 4, 16
_TOKENS = build_schema(block=LONG, doc_id=LONG, tokens=ArrayType(LONG))
# Tile size on the part side and on the source side, as multiples of ``block_words``.
_TILE_PARTS, _TILE_HOLDERS = 4, 4


def find_cross_block_matches(
    excerpts: DataFrame, settings: PassageSettings, folder: str
) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``doc_id`` and ``matches`` for each search round.

    ``excerpts`` must include the ``matches`` and ``first_tokens`` computed within their own blocks.
    Intermediate tables are written to ``folder``.
    """
    token_index = stored(
        _build_shared_token_index(excerpts, folder), f"{folder}/holdings"
    )
    parts = _select_pending_parts(excerpts, token_index, settings)
    turn_range = range(_FIRST_TURNS)
    while not (parts := stored(parts, f"{folder}/open-{turn_range.stop}")).isEmpty():
        if not turn_range.start:
            candidates = _find_candidate_blocks(
                parts, token_index.where(col("turn") < turn_range.stop)
            )
        else:
            if turn_range.start == _FIRST_TURNS:
                probe_sources = stored(
                    _find_probe_sources(parts, excerpts, settings), f"{folder}/holders"
                )
            candidates = _find_eligible_blocks(
                parts, probe_sources, turn_range, settings
            )
        candidates = stored(candidates, f"{folder}/visits-{turn_range.stop}")
        matches = stored(
            _visit(parts, candidates, excerpts, settings),
            f"{folder}/found-{turn_range.stop}",
        )
        yield matches.select("doc_id", "matches")
        parts = _update_pending_parts(parts, matches, turn_range.stop, settings)
        turn_range = range(turn_range.stop, turn_range.stop * _GROWTH)


def _build_shared_token_index(excerpts: DataFrame, folder: str) -> DataFrame:
    """Build an inverted index of the tokens that occur in multiple blocks.

    ``holder`` is the first document containing ``token`` in a block, and ``turn`` is its search
    order. The earliest document overall gets turn 0. The rest are ordered by a hash of the block,
    so the tokens of a passage lead to the same few blocks.
    """
    token = explode("first_tokens").alias("token")
    holder = col("doc_id").alias("holder")
    postings = excerpts.select("block", holder, token)
    aggregations = F.count("*").alias("spread"), F.min("holder").alias("first_holder")
    shared_tokens = stored(
        postings.groupBy("token").agg(*aggregations).where("spread > 1"),
        f"{folder}/tokens",
    )
    random_turn = floor(_block_random_value() * col("spread"))
    turn = when(col("holder") == col("first_holder"), 0).otherwise(random_turn)
    postings = lookup_join(
        prefilter_by_keys(postings, shared_tokens, ["token"]), shared_tokens, ["token"]
    )
    return postings.withColumn("turn", turn)


def _block_random_value() -> Column:
    return shiftrightunsigned(xxhash64("block"), 32) / 2**32


def _select_pending_parts(
    excerpts: DataFrame, token_index: DataFrame, settings: PassageSettings
) -> DataFrame:
    def select_parts(rows: pa.Table, shared_tokens: pa.Table) -> pa.Table:
        block = _block_with_cuts(rows, settings)
        shared_idx = pd.Index(shared_tokens["token"].to_numpy()).get_indexer(
            block.tokens
        )[block.code]
        positions = block.places[shared_idx[block.places] >= 0]
        positions = positions[
            shared_tokens["first_holder"].to_numpy()[shared_idx[positions]]
            < block.doc_id[positions]
        ]
        spread = np.zeros(len(shared_idx), np.int64)
        spread[positions] = shared_tokens["spread"].to_numpy()[shared_idx[positions]]
        return pa.Table.from_batches([_find_candidate_parts(block, spread)])

    with_cuts = excerpts.select(
        *EXCERPTS_SCHEMA.names, _match_boundaries().alias("cuts")
    )
    return (
        with_cuts.groupBy("block")
        .cogroup(token_index.groupBy("block"))
        .applyInArrow(select_parts, _OPEN)
    )


def _update_pending_parts(
    parts: DataFrame,
    matches: DataFrame,
    completed_turns: int,
    settings: PassageSettings,
) -> DataFrame:
    def select_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            block = _block_with_cuts(pa.Table.from_batches([batch]), settings)
            spread, _ = unpack_list_array(block.rows["spread"])
            candidate_parts = _find_candidate_parts(
                block, np.where(spread > completed_turns, spread, 0)
            )
            if len(candidate_parts):
                yield _with_source_requirements(candidate_parts, settings)

    new_cuts = matches.groupBy(_PART).agg(
        flatten(collect_set(_match_boundaries())).alias("more")
    )
    return (
        parts.where(array_max("spread") > completed_turns)
        .join(new_cuts, _PART, "left")
        .withColumn("cuts", concat("cuts", coalesce("more", array())))
        .drop("probes", "roles", "least", "more")
        .mapInArrow(select_parts, _STILL_OPEN)
    )


def _with_source_requirements(
    parts: pa.RecordBatch, settings: PassageSettings
) -> pa.RecordBatch:
    """Return the parts that can still be matched, with the requirements a source must meet."""
    block = _block_with_cuts(pa.Table.from_batches([parts]), settings)
    is_shared = unpack_list_array(block.rows["spread"])[0] > 0
    tail_words = settings.shingle_words - 1
    requirements = [
        compute_source_requirements(
            block.code[start:end],
            is_shared[start:end],
            block.cut[start : end + tail_words],
            settings,
        )
        for start, end in zip(block.offsets[:-1], block.offsets[1:] - tail_words)
    ]
    rows = block.rows.filter(pa.array([req is not None for req in requirements]))
    requirements = [req for req in requirements if req is not None]
    return build_record_batch(
        _STILL_OPEN,
        **{name: rows[name] for name in _OPEN.names if name != "probes"},
        probes=[block.tokens[req.probes] for req in requirements],
        roles=[req.roles for req in requirements],
        least=[req.least for req in requirements],
    )


def _find_candidate_blocks(parts: DataFrame, token_index: DataFrame) -> DataFrame:
    """Pair each part with every other ``block`` where an earlier document has one of its probes."""
    posting_list = sort_array(collect_list(struct("block", "holder")))
    postings_by_token = token_index.groupBy("token").agg(posting_list.alias("hosts"))
    # Repartition: the parts occupy few files, but each probe's posting list grows with the corpus.
    num_partitions = parts.sparkSession.sparkContext.defaultParallelism
    probes = parts.repartition(num_partitions, *_PART).select(
        *_PART, "block", size("spread").alias("words"), explode("probes").alias("token")
    )
    earlier_postings = F.filter(
        "hosts",
        lambda posting: (posting["holder"] < col("doc_id"))
        & (posting["block"] != col("block")),
    )
    return (
        lookup_join(probes, postings_by_token, ["token"])
        .groupBy(*_PART, "words")
        .agg(
            array_distinct(flatten(collect_set(earlier_postings["block"]))).alias(
                "blocks"
            )
        )
        .select(*_PART, "words", explode("blocks").alias("block"))
    )


def _find_probe_sources(
    parts: DataFrame, excerpts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return each distinct set of probes found in an excerpt, with its lowest ``doc_id`` per block.

    If there are too many probes to broadcast, the sets also include the excerpts' other tokens.
    """
    probes = parts.select(explode("probes")).distinct().limit(MAX_BROADCAST_HASHES + 1)
    probes = parts.sparkSession.sparkContext.broadcast(probes.toArrow()[0].to_numpy())

    def extract_probe_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probe_index = pd.Index(probes.value)
        for batch in text_slices(batches):
            tokens = hash_tokens(batch["text"], settings)
            if len(probe_index) <= MAX_BROADCAST_HASHES:
                values, offsets = unpack_list_array(tokens)
                is_probe = probe_index.get_indexer(values) >= 0
                tokens = build_list_array(
                    values[is_probe], lengths_to_offsets(is_probe)[offsets]
                )
            yield build_record_batch(
                _TOKENS, block=batch["block"], doc_id=batch["doc_id"], tokens=tokens
            )

    return (
        excerpts.select("block", "doc_id", "text")
        .mapInArrow(extract_probe_tokens, _TOKENS)
        .withColumn("tokens", sort_array(array_distinct("tokens")))
        .where(size("tokens") >= parts.agg(F.min("least")).first()[0])
        .groupBy("block", "tokens")
        .agg(F.min("doc_id").alias("doc_id"))
    )


def _find_eligible_blocks(
    parts: DataFrame,
    probe_sources: DataFrame,
    turn_range: range,
    settings: PassageSettings,
) -> DataFrame:
    """Pair each part with the other blocks that meet its source requirements.

    Only blocks whose turn may fall within ``turn_range`` are included.
    """

    def select_pairs(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["least"].is_valid())
        sources = tile.filter(tile["least"].is_null())
        query_blocks, min_spread, max_spread = (
            queries[name].to_numpy() for name in ("block", "rare", "common")
        )
        (block_codes, block_ids), random_values = (
            pd.factorize(sources["block"].to_numpy()),
            sources["draw"].to_numpy(),
        )
        pair_keys = [np.empty(0, np.int64)]
        for query_idx, source_idx in (
            find_eligible_pairs(queries, sources)
            if len(queries) and len(sources)
            else ()
        ):
            in_round = (
                random_values[source_idx] * min_spread[query_idx] < turn_range.stop
            ) & (block_ids[block_codes[source_idx]] != query_blocks[query_idx])
            in_round &= (
                random_values[source_idx] * max_spread[query_idx] >= turn_range.start
            )
            pair_keys.append(
                np.unique(query_idx[in_round] << 32 | block_codes[source_idx[in_round]])
            )
        query_idx, block_codes = np.divmod(
            np.unique(np.concatenate(pair_keys)), 1 << 32
        )
        keys = {
            name: queries[name].take(query_idx).combine_chunks()
            for name in (*_PART, "words")
        }
        return pa.Table.from_batches(
            [build_record_batch(_VISITS, **keys, block=block_ids[block_codes])]
        )

    def count_buckets(df: DataFrame, column: str, blocks_per_bucket: int) -> int:
        total_size = df.agg(F.sum(size(column))).first()[0] or 1
        return math.ceil(total_size / (blocks_per_bucket * settings.block_words))

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1).cast("long")))

    num_query_buckets = count_buckets(parts, "spread", _TILE_PARTS)
    num_source_buckets = count_buckets(probe_sources, "tokens", _TILE_HOLDERS)
    queries = parts.select(
        *("block", *_PART, "probes", "roles", "least"),
        size("spread").alias("words"),
        array_min(array_remove("spread", 0)).alias("rare"),
        array_max("spread").alias("common"),
        pmod(xxhash64(*_PART), lit(num_query_buckets)).alias("lot"),
        explode_range(num_source_buckets).alias("band"),
    )
    source_bucket = pmod(xxhash64("block"), lit(num_source_buckets)).alias("band")
    sources = probe_sources.select(
        "*",
        _block_random_value().alias("draw"),
        source_bucket,
        explode_range(num_query_buckets).alias("lot"),
    )
    tiles = queries.unionByName(sources, allowMissingColumns=True)
    tiles = tiles.repartition(
        num_query_buckets * num_source_buckets, "lot", "band"
    ).groupBy("lot", "band")
    return tiles.applyInArrow(select_pairs, _VISITS)


def _batch_candidates(
    candidates: DataFrame, excerpts: DataFrame, words: int
) -> tuple[DataFrame, DataFrame]:
    """Split each block's candidates into batches of about ``words`` words, keyed by ``lot``.

    Return the batched candidates and the block's excerpts replicated for each batch.
    """
    batch_counts = candidates.groupBy("block").agg(
        ceil(F.sum("words") / words).alias("lots")
    )
    batch_id = pmod(xxhash64(*_PART), "lots")
    assignments = lookup_join(candidates, batch_counts, ["block"]).withColumn(
        "lot", batch_id
    )
    return assignments, excerpts.join(
        broadcast_if_small(assignments.select("block", "lot").distinct()), "block"
    )


def _visit(
    parts: DataFrame,
    candidates: DataFrame,
    excerpts: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Verify parts against their candidate blocks, splitting skewed blocks' parts across tasks."""

    def verify_batch(rows: pa.Table) -> pa.Table:
        block = _block_with_cuts(_filter_by_probes(rows, settings), settings)
        keys = {name: block.rows[name] for name in _PART}
        return pa.Table.from_batches(
            [build_record_batch(_FOUND, **keys, matches=block.find_matches())]
        )

    assignments, sources = _batch_candidates(candidates, excerpts, settings.block_words)
    queries = assignments.join(parts.drop("block"), _PART)
    # Mark source excerpts as fully covered so that no matches are searched for them.
    full_range = array("first_word", lit(2**31 - 1))
    sources = sources.withColumns({"cuts": full_range, "probes": array()})
    columns = [*EXCERPTS_SCHEMA.names, "lot", "cuts", "probes"]
    grouped = (
        queries.select(columns).union(sources.select(columns)).groupBy("block", "lot")
    )
    return grouped.applyInArrow(verify_batch, _FOUND).where(size("matches") > 0)


def _filter_by_probes(rows: pa.Table, settings: PassageSettings) -> pa.Table:
    """Keep the rows that contain a probe token: the query parts and their potential sources."""
    words = lower_words(rows["text"].combine_chunks())
    tokens, offsets = ngram_hashes(
        words.hashes(), words.offsets, settings.shingle_words
    )
    probes = pd.Index(rows["probes"].combine_chunks().flatten().unique().to_numpy())
    hits_before = lengths_to_offsets(probes.get_indexer(tokens.view(np.int64)) >= 0)
    return rows.filter(np.diff(hits_before[offsets]) > 0)


def _match_boundaries() -> Column:
    return flatten(
        transform("matches", lambda span: array(span["first_word"], span["end_word"]))
    )


def _block_with_cuts(rows: pa.Table, settings: PassageSettings) -> ExcerptBlock:
    block = ExcerptBlock(rows, settings)
    boundaries, list_offsets = unpack_list_array(block.rows["cuts"])
    row_idx = offsets_to_row_indices(list_offsets)
    first_words = block.rows["first_word"].to_numpy()
    boundaries = np.minimum(
        block.offsets[row_idx] + boundaries - first_words[row_idx],
        block.offsets[row_idx + 1],
    )
    block.cut = coverage(boundaries[::2], boundaries[1::2], len(block.cut)) > 0
    return block


def _find_candidate_parts(block: ExcerptBlock, spread: np.ndarray) -> pa.RecordBatch:
    """Return the excerpt parts where tokens with nonzero ``spread`` could cover another word."""
    positions, (byte_starts, byte_ends) = np.flatnonzero(spread), block.word_bytes
    slice_starts, slice_ends = block.hopeful(positions)
    tail_words = block.settings.shingle_words - 1
    word_starts = positions[slice_starts]
    word_ends = positions[slice_ends - 1] + 1 + tail_words
    row_idx = block.row[word_starts]
    parts = list(map(slice, word_starts, word_ends))
    base_offsets = block.rows["first_byte"].to_numpy()[row_idx]
    texts = block.rows["text"]
    byte_ranges = zip(
        row_idx,
        byte_starts[word_starts] - base_offsets,
        byte_ends[word_ends - 1] - base_offsets,
    )
    first_words = (
        block.rows["first_word"].to_numpy()[row_idx]
        + word_starts
        - block.offsets[row_idx]
    )
    cuts = (
        np.flatnonzero(np.diff(block.cut[part], prepend=False, append=False))
        for part in parts
    )
    return build_record_batch(
        _OPEN,
        block=block.rows["block"].take(row_idx),
        doc_id=block.doc_id[word_starts],
        first_word=first_words,
        first_byte=byte_starts[word_starts],
        text=[
            texts[i].as_buffer()[start:stop].to_pybytes()
            for i, start, stop in byte_ranges
        ],
        cuts=[
            (boundaries + shift).tolist()
            for boundaries, shift in zip(cuts, first_words)
        ],
        spread=[
            np.pad(spread[part], (0, tail_words))
            for part in map(slice, word_starts, word_ends - tail_words)
        ],
        probes=[
            block.tokens[np.unique(block.code[positions[part]])]
            for part in map(slice, slice_starts, slice_ends)
        ],
    )
