"""The Jaccard join finds the same similar pairs and clusters as an all-pairs comparison."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from garoa.llm import jaccard_join as join_module
from garoa.llm import minhash, queries
from garoa.llm.components import connected_components
from garoa.llm.jaccard_join import drop_near_duplicates, jaccard_join
from garoa.llm.minhash import JoinSettings
from garoa.llm.tables import read_table
from garoa.schemas import LONG, build_schema
from garoa.session import create_small_df
from tests.compare import tuples
from tests.llm import texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    jaccard,
    split_words,
    generate_text,
    shingles,
)


def brute_force_similar_pairs(docs: dict[int, str]) -> dict[tuple[int, int], float]:
    def shingle_set(text):
        return shingles(split_words(text)) or {tuple(split_words(text)) or text or ""}

    sets = {doc_id: shingle_set(text) for doc_id, text in docs.items()}
    pairs = (
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    return {
        (a, b): similarity
        for a, b in pairs
        if (similarity := jaccard(sets[a], sets[b])) >= 0.8
    }


def least_connected(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_clusters(docs: dict[int, str]) -> list[tuple]:
    pairs = brute_force_similar_pairs(docs)
    cluster_ids = least_connected(docs, pairs)
    return [
        (doc, cluster_ids[doc], sum(doc in pair for pair in pairs))
        for doc in sorted(docs)
    ]


def make_near_duplicates(size: int, seed: str) -> list[str]:
    """Generate a base text and variants, each replacing up to two words of an earlier text."""
    rng = random.Random(seed)
    variants = [generate_text(130, seed)]
    while len(variants) < size:
        variants.append(
            replace_words(
                rng.choice(variants), *rng.sample(range(130), rng.randint(0, 2))
            )
        )
    return variants


def test_finds_all_pairs_when_large_clusters_span_many_blocks(spark):
    doc_texts = (
        make_near_duplicates(150, "a")
        + make_near_duplicates(40, "b")
        + [generate_text(90, seed) for seed in range(10)]
    )
    random.Random(0).shuffle(doc_texts)
    docs = dict(enumerate(doc_texts))
    small_blocks = replace(JoinSettings(), block_shingles=6000)
    joined = jaccard_join(documents(spark, doc_texts, 3), small_blocks, keep_pairs=True)
    assert tuples(joined.classes()) == reference_duplicate_clusters(docs)

    representatives = {row[0] for row in tuples(joined.members, "representative")}
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(docs).items()
        if representatives >= set(pair)
    ]
    assert tuples(joined.pairs()) == expected


def test_counts_links_without_materializing_pairs(spark):
    doc_texts = make_near_duplicates(120, "a")
    joined = jaccard_join(documents(spark, doc_texts))
    assert tuples(joined.classes()) == reference_duplicate_clusters(
        dict(enumerate(doc_texts))
    )
    assert {dtype for _, dtype in joined.links.dtypes} == {"bigint"}
    assert joined.links.count() < 5 * len(doc_texts)
    with pytest.raises(ValueError, match="keep_pairs"):
        joined.pairs()


def test_dedup_keeps_min_id_of_dense_and_loosely_connected_clusters(spark):
    doc_texts = (
        make_near_duplicates(200, "a")
        + make_near_duplicates(90, "b")
        + [generate_text(90, seed) for seed in range(10)]
    )
    # Two dense clusters that share buckets but no similar pair, without and with a bridging text.
    for seed, bridged in ("apart", False), ("bridged", True):
        left = generate_text(400, seed)
        right = replace_words(left, *range(10, 130, 10))
        doc_texts += [
            replace_words(base, pos)
            for base in (left, right)
            for pos in range(200, 260)
        ]
        doc_texts += [replace_words(left, *range(10, 70, 10))] * bridged
    random.Random(1).shuffle(doc_texts)
    deduped_df = drop_near_duplicates(
        documents(spark, doc_texts, 3), JoinSettings(block_shingles=6000)
    )
    docs = dict(enumerate(doc_texts))
    expected_ids = set(least_connected(docs, brute_force_similar_pairs(docs)).values())
    assert [row[0] for row in tuples(deduped_df, "doc_id")] == sorted(expected_ids)


def test_dedup_limits_replication_of_near_duplicates_across_tiles(spark, monkeypatch):
    row_counts, original_link = [], join_module._link

    def link_spy(assignments, settings, keep_pairs):
        row_counts.append(assignments.count())
        return original_link(assignments, settings, keep_pairs)

    monkeypatch.setattr(join_module, "_link", link_spy)
    base = generate_text(480, "many")
    # The document with the lowest id shares buckets with the others but is similar to none of them.
    doc_texts = [replace_words(base, *range(10, 160, 10))] + [
        replace_words(base, pos) for pos in range(480)
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, doc_texts, 3), JoinSettings(block_shingles=6000)
    )
    assert tuples(deduped_df, "doc_id") == [(0,), (1,)]
    assert sum(row_counts) < 4 * len(doc_texts)


def test_threshold_is_inclusive_and_case_and_punctuation_are_ignored(spark):
    tokens = [f"w{i}" for i in range(104)]
    doc_texts = [
        *map(" ".join, (tokens, tokens[:84], tokens[21:])),
        ", ".join(tokens).upper(),
    ]
    assert tuples(jaccard_join(documents(spark, doc_texts)).classes()) == [
        (0, 0, 2),
        (1, 0, 2),
        (2, 2, 0),
        (3, 0, 2),
    ]


def test_dedup_of_edge_case_rows_keeps_one_document_per_cluster_and_all_columns(spark):
    extra_rows = [
        (8, "So short!"),
        (9, "so short"),
        (10, "so long"),
        (11, replace_words(texts.LONG_TEXT, 9)),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    rows = tuples(deduped_df)
    assert [row[0] for row in rows] == [-7, 1, 3, 4, 5, 6, 8, 10, 11]
    assert rows[5][1] == max(text for doc_id, text in EDGE_CASE_ROWS if doc_id == 6)


def test_empty_input_returns_no_clusters(spark):
    assert tuples(jaccard_join(documents(spark, [])).classes()) == []
    assert tuples(drop_near_duplicates(documents(spark, []))) == []


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    density = grid**20 * (1 - grid) ** 12
    tail = density[grid >= 0.8].sum() / density.sum()
    assert minhash.posterior_tail_probability(0.8, 20, 32) == pytest.approx(
        tail, rel=1e-6
    )


@pytest.mark.parametrize(("kept_words", "surviving"), [(84, 300), (34, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    kept_words, surviving
):
    word_lists = [texts.words(104, seed) for seed in range(300)]
    doc_texts = [" ".join(words) for words in word_lists] + [
        " ".join(words[:kept_words]) for words in word_lists
    ]
    signatures = minhash.minhash_signatures(
        minhash.shingle_sets(pa.array(doc_texts), 5), JoinSettings().hashes
    )
    left = np.arange(300)
    assert (signatures[:300] == signatures[300:]).mean() == pytest.approx(
        (kept_words - 4) / 100, abs=0.01
    )
    candidates, _ = minhash.prune_candidate_pairs(
        signatures, left, left + 300, JoinSettings().checkpoints()
    )
    assert len(candidates) == surviving


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(999, i) for i in range(100, 200)]
        + [(-5, -5)]
    )
    result = connected_components(
        create_small_df(spark, edges, build_schema(a=LONG, b=LONG))
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(tuples(result)) == least_connected(nodes, edges)


def test_query_matches_all_pairs_comparison(spark, data_dir):
    docs = dict(tuples(read_table(spark, data_dir, "documents"), "doc_id", "text"))
    assert tuples(
        queries.near_duplicate_classes(spark, data_dir)
    ) == reference_duplicate_clusters(docs)
