"""Phrase index search and index-based decontamination match a brute-force scan."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType

from garoa.llm import queries
from garoa.llm.decontamination import drop_contaminated, find_contamination
from garoa.llm.phrase_index import PhraseIndex, build_index
from garoa.llm.tables import read_table
from garoa.llm.words import find_words, lower_words
from garoa.schemas import LONG, TEXT, build_schema
from garoa.session import create_small_df
from tests.compare import tuples
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(docs, items) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        tokens = terms(text)
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            ngram_index.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    rows = []
    sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in docs:
        tokens = terms(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        rows.append((doc_id, len(tokens), len(matched_positions), sorted(matched_ids)))
    return sort_rows(rows)


def benchmark(spark, items):
    return create_small_df(spark, items, build_schema(item_id=LONG, text=TEXT))


@given(st.lists(texts.tricky_texts | st.text(), min_size=1, max_size=4))
def test_words_are_split_and_hashed_by_their_bytes(doc_texts):
    words = find_words(pa.array(doc_texts))
    expected = [re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text) for text in doc_texts]
    strings = words.strings().to_pylist()
    assert [strings[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == expected
    word_hashes = set(zip(strings, words.hashes().tolist()))
    assert (
        len(word_hashes)
        == len(set(strings))
        == len({value for _, value in word_hashes})
    )
    assert lower_words(pa.array(doc_texts)).offsets.tolist() == words.offsets.tolist()


@pytest.mark.parametrize("slop", [0, 2])
def test_phrases_are_found_across_segments_and_blocks(spark, tmp_path, slop):
    rng = random.Random(slop)
    docs = [
        rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randint(0, 30))
        for _ in range(40)
    ]
    phrases = [rng.choices("abcdefz", k=rng.randint(0, 4)) for _ in range(40)]
    index = build_index(
        documents(spark, map(" ".join, docs)), str(tmp_path / "index"), 200
    )
    phrases_df = create_small_df(
        spark, enumerate(phrases), build_schema(phrase_id=LONG, terms=ArrayType(TEXT))
    )

    def matches_at(phrase, doc, start):
        windows = (
            doc[max(start + i - slop, 0) : start + i + slop + 1]
            for i in range(len(phrase))
        )
        return phrase[:1] == [doc[start]] and all(
            map(list.__contains__, windows, phrase)
        )

    assert tuples(
        index.search(phrases_df, slop, block_size=15), "phrase_id", "doc_id", "start"
    ) == [
        (phrase_id, doc_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, doc in enumerate(docs)
        for start in range(len(doc))
        if matches_at(phrase, doc, start)
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, generate_text(80, "twice")[100:300].upper()),
        (2, " ".join(texts.LONG_TEXT.split()[-12:])),
        (2, "Three short words"),
        (10, "three, short words"),
        (3, None),
        (4, "?!"),
        (None, generate_text(60, "no id")),
    ]
    rows = EDGE_CASE_ROWS + [(8, "THREE-short words, three short"), (9, "words")]
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert tuples(result) == reference_contamination(rows, items)
    assert (8, 5, 3, [2, 10]) in tuples(result)


def test_empty_tables(spark):
    docs = documents(spark, [generate_text(20, "clean"), None])
    assert tuples(drop_contaminated(docs, benchmark(spark, []))) == tuples(docs)
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "item")])
    ).isEmpty()


def test_query_matches_brute_force_scan(spark, data_dir):
    docs = tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    items = tuples(read_table(spark, data_dir, "benchmark"), "item_id", "text")

    def build_expected_row(doc_id, n_words, n_matched, item_ids):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        return doc_id, n_words, n_matched, len(item_ids), digest, n_matched > 0

    expected = [
        build_expected_row(*row) for row in reference_contamination(docs, items)
    ]
    assert tuples(queries.benchmark_contamination(spark, data_dir)) == expected


def test_prompt_shared_by_many_items_is_searched_once(spark, monkeypatch):
    match_counts = []
    original_search = PhraseIndex.search

    def search_spy(*args):
        result = original_search(*args)
        match_counts.append(result.count())
        return result

    monkeypatch.setattr(PhraseIndex, "search", search_spy)
    docs = [(i, f"doc{i} {generate_text(13, 'prompt')} end") for i in range(30)]
    items = [(i, f"{generate_text(13, 'prompt')} item{i}") for i in range(200)]
    benchmark_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    result = find_contamination(documents(spark, docs), benchmark_df)
    assert tuples(result) == [(i, 15, 13, list(range(200))) for i in range(30)]
    assert match_counts == [4 * len(docs)]
