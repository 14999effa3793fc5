"""Tests that BM25 top-k search matches exhaustive scoring while pruning most documents."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from garoa.llm import ranked_search
from garoa.llm.ranked_search import (
    Bm25,
    ScoredPostingList,
    top_k_documents,
    rank_documents,
)
from tests.compare import tuples
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def terms(text: str | None) -> list[bytes]:
    byte_map = bytes(
        byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
    )
    return (text or "").encode().lower().translate(byte_map).split()


def reference_bm25_ranking(
    docs: dict, items: dict, k: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    tf_by_doc = {
        doc_id: Counter(terms(text)) for doc_id, text in docs.items() if terms(text)
    }
    doc_freq = Counter(term for tf in tf_by_doc.values() for term in tf)
    total_terms = sum(tf.total() for tf in tf_by_doc.values())
    rows = []
    for item_id, text in items.items():
        scores = Counter()
        for doc_id, tf in tf_by_doc.items():
            length_norm = 100 - b + b * tf.total() * len(tf_by_doc) // total_terms
            for term in set(terms(text)) & tf.keys():
                idf = math.floor(
                    1000 * math.log((2 * len(tf_by_doc) + 2) / (2 * doc_freq[term] + 1))
                )
                scores[doc_id] += idf * (
                    10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm)
                )
        top_k = sorted((-score, doc_id) for doc_id, score in scores.items() if score)[
            :k
        ]
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
        ]
    return sort_rows(rows)


def make_items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def scored_list(scores: dict[int, int]) -> ScoredPostingList:
    return ScoredPostingList(
        *np.array(sorted(scores.items()), np.int64).reshape(-1, 2).T
    )


@given(
    st.lists(st.dictionaries(st.integers(0, 24), st.integers(0, 4)), max_size=6),
    st.integers(1, 30),
    st.integers(0, 25),
)
def test_pruned_top_k_matches_exhaustive_scoring(postings, k, short_length):
    totals = sum(map(Counter, postings), Counter())
    expected = [
        (totals[doc], doc) for doc in sorted(totals, key=lambda i: (-totals[i], i))
    ]
    assert (
        top_k_documents(list(map(scored_list, postings)), 25, k, short_length)
        == expected[:k]
    )


def test_long_posting_list_is_probed_only_for_top_k_candidates(monkeypatch):
    common = scored_list({doc: 1 + doc % 3 for doc in range(100_000)})
    rare = scored_list({doc: doc // 100 for doc in range(500, 100_000, 1000)})
    probes, bisect = [], ranked_search.bisect_left
    monkeypatch.setattr(
        ranked_search, "bisect_left", lambda *args: probes.append(args) or bisect(*args)
    )
    top_k = top_k_documents([common, rare], 100_000, 3, 1000)
    assert [doc for _, doc in top_k] == [99_500, 98_500, 97_500] and len(probes) < 10


@pytest.mark.parametrize("short_share", [0, 0.2, 1])
def test_ranking_is_independent_of_segments_blocks_and_short_share(
    spark, tmp_path, short_share
):
    corpus = [generate_text(5 + i % 90, i) for i in range(200)] + [
        generate_text(30, "copy")
    ] * 100
    items = {i: generate_text(1 + 3 * i, f"item {i}") for i in range(12)} | {
        99: generate_text(9, "copy")
    }
    path = str(tmp_path / "index")
    ranked_search.build_ranked_index(
        documents(spark, corpus, 3), path, segment_bytes=8_000
    )
    ranked_df = ranked_search.open_ranked_index(spark, path).search(
        make_items(spark, list(items.items())),
        7,
        Bm25(12, 75),
        short_share=short_share,
        block_size=5,
    )
    assert tuples(ranked_df) == reference_bm25_ranking(
        dict(enumerate(corpus)), items, 7, 12, 75
    )


def test_ranking_handles_edge_case_documents_and_items(spark):
    edge_text = "".join(texts.FRAGMENTS)
    items = [
        (1, None),
        (2, "?!"),
        (3, edge_text),
        (4, "BA"),
        (4, "ke"),
        (None, "mi mi"),
        (5, "unheard"),
    ]
    docs = dict(sort_rows(row for row in EDGE_CASE_ROWS if row[0]))
    ranked_df = rank_documents(
        documents(spark, EDGE_CASE_ROWS), make_items(spark, items)
    )
    assert tuples(ranked_df) == reference_bm25_ranking(
        docs, {3: edge_text, 4: "ba ke", None: "mi"}
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], ["ba"]), ([None, "..."], ["ba"]), (["ba"], []), (["ba"], ["ke"])],
)
def test_ranking_is_empty_without_shared_terms(spark, docs, items):
    ranked_df = rank_documents(documents(spark, docs), make_items(spark, items))
    assert (
        ranked_df.columns == ["item_id", "rank", "doc_id", "score"]
        and ranked_df.isEmpty()
    )
