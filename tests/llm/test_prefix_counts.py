"""Prefix token counts match encoding each prefix separately with the tokenizers library."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, size
from tokenizers import Tokenizer

from garoa.llm import prefix_counts, queries
from garoa.llm.arrays import unpack_string_array
from garoa.llm.corpus import tokenizer_path
from garoa.llm.prefix_counts import PrefixCounter, build_prefix_tables
from garoa.llm.tables import read_table
from tests.compare import tuples
from tests.llm import texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    WORD_TOKENIZER,
    documents,
    sort_rows,
    tokenizer_file,
)

TABLE = "prefix_tokens"


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(tokenizer_file(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=400)
@given(st.lists(texts.tricky_texts | st.text(), min_size=1, max_size=3))
@example(
    ["a" * 200, "e\u0301" * 60, "!" * 70 + "'re" + "?" * 9 + "<|endoftext|>they'll"]
)
@example(
    [texts.generate_text(150, "spaced"), "".join(texts.words(60, "unspaced")) + "'ve"]
)
def test_prefix_counts_match_reference_tokenizer(counter, count, doc_texts):
    tables, offsets = counter.count(*unpack_string_array(pa.array(doc_texts)))
    expected = [
        [count(text[: end + 1]) for end in range(len(text))] for text in doc_texts
    ]
    assert [table.tolist() for table in np.split(tables, offsets[1:-1])] == expected


# Marks from several combining classes: some compose, some decompose, and some are never reordered.
COMBINING_MARKS = "\u0301\u0302\u0307\u0313\u0323\u0327\u0338\u0344\u0345\u0f73\u0e48\u093e\u1161\u1df9"


@settings(deadline=None, max_examples=150)
@given(
    st.sampled_from(
        ["", "e", "caf", "I", "\u03b1", "!<", " ", "\u2003", "\u1100", "they'r"]
    ),
    st.sets(st.sampled_from(COMBINING_MARKS), min_size=1, max_size=6).flatmap(
        lambda marks: st.text(sorted(marks), min_size=30, max_size=70)
    ),
)
def test_prefix_counts_match_reference_for_long_combining_mark_runs(
    counter, count, base, marks
):
    text = f"{base}{marks}!e"
    table, _ = counter.count(*unpack_string_array(pa.array([text])))
    assert table.tolist() == [count(text[: end + 1]) for end in range(len(text))]


@pytest.mark.parametrize(
    "marks", ["\u0301", "\u0301\u0323\u0302\u0327", "\u1161\u0301"]
)
def test_counts_100k_combining_marks_within_time_limit(counter, count, marks):
    text = "e" + "".join(random.Random(0).choices(marks, k=100_000))
    start_time = time.process_time()
    table, _ = counter.count(*unpack_string_array(pa.array([text])))
    assert time.process_time() - start_time < 30
    assert all(table[end] == count(text[: end + 1]) for end in (777, 50_000, 100_000))


def test_builds_complete_prefix_table_for_each_edge_case_row(spark, count):
    tables = build_prefix_tables(
        documents(spark, EDGE_CASE_ROWS), tokenizer_path(WORD_TOKENIZER)
    )
    total = prefix_counts.total_tokens(col(TABLE))
    assert tuples(tables.select("doc_id", "n_bytes", size(TABLE), total)) == sort_rows(
        (doc_id, len((text or "").encode()), len(text or ""), count(text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert build_prefix_tables(
        documents(spark, []), tokenizer_path(WORD_TOKENIZER)
    ).isEmpty()


def test_budget_truncation_and_prefix_lookups_match_reference(spark, count):
    doc_texts = ["Unbelievably heavy rainfall, they're saying.", "\U0001d4b3", "", "go"]
    docs = documents(spark, doc_texts)
    table = col(TABLE)
    joined_df = build_prefix_tables(docs, tokenizer_path(WORD_TOKENIZER)).join(
        docs, "doc_id"
    )
    limit = col("limit")
    result = joined_df.withColumn("limit", explode(lit(list(range(12))))).select(
        "text",
        limit,
        prefix_counts.truncate_to_budget(col("text"), table, limit),
        prefix_counts.tokens_in_prefix(table, limit),
    )
    for text, limit, truncated, n_tokens in tuples(result):
        prefixes = (text[:end] for end in range(len(text) + 1))
        assert truncated == max(
            (prefix for prefix in prefixes if count(prefix) <= limit), key=len
        )
        assert n_tokens == count(text[:limit])


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="white space"):
        PrefixCounter(tokenizer_file(texts.BYTE_TOKENIZER))


def test_query_counts_match_reference_tokenizer(spark, data_dir, count):
    docs = tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [(doc_id, len(text.encode()), count(text)) for doc_id, text in docs]
    result = tuples(queries.token_counts(spark, data_dir))
    assert result == [(*row, row[2] > 2048) for row in expected]
