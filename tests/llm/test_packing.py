"""Sequence packing preserves every token and matches global best-fit-decreasing bin packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from garoa.llm import queries
from garoa.llm.corpus import tokenizer_path
from garoa.llm.packing import best_fit_steps, pack_documents
from garoa.llm.tables import read_table
from garoa.llm.word_encoder import encoder_for
from tests.compare import records, tuples
from tests.llm import texts
from tests.llm.texts import (
    BYTE_TOKENIZER,
    EDGE_CASE_ROWS,
    WORD_TOKENIZER,
    documents,
    sort_rows,
    generate_text,
)


def reference_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.fixture(scope="module")
def ids_of():
    return reference_encoder(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encoder():
    return encoder_for(texts.tokenizer_file(WORD_TOKENIZER), 1)


def reference_bin_loads(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def assert_best_fit(placements: list[tuple[int, int, int]], capacity: int) -> None:
    """Assert that the (sequence, offset, length) placements form a contiguous best-fit packing."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == reference_bin_loads(
        [row[2] for row in placements], capacity
    )


@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
@example((10, [6] * 5 + [3] * 9 + [2] * 20 + [1] * 7))
def test_best_fit_steps_match_brute_force(case):
    capacity, lengths = case
    placements = [
        (step.first + sequence, step.offset + slot * step.length, step.length)
        for step in best_fit_steps(Counter(lengths), capacity)
        for sequence in range(step.sequences)
        for slot in range(step.each)
    ]
    assert [length for _, _, length in placements] == sorted(lengths, reverse=True)
    assert_best_fit(placements, capacity)


def test_step_count_stays_small_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9 // 2, 4096).tolist()
    steps = list(best_fit_steps(dict(enumerate(counts, 1)), 4096))
    assert (
        sum(step.sequences * step.each for step in steps) == sum(counts)
        and len(steps) < 20_000
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(texts.tricky_texts | st.text(), min_size=1, max_size=4))
@example([" Ba İke mi\nΣΑΣ 가 they're. a,b <|endoftext|>x"])
def test_word_encoder_matches_reference_token_ids(encoder, ids_of, doc_texts):
    ids, offsets = encoder.encode(pa.array(doc_texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, doc_texts)
    )


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_sequences_preserve_all_tokens_of_edge_case_documents(spark, tokenizer):
    rows = EDGE_CASE_ROWS + [(20 + i, "a " * (254 + i)) for i in range(4)]
    packed = pack_documents(documents(spark, rows), tokenizer_path(tokenizer), 1, 256)
    pieces = defaultdict(dict)
    for sequence in records(packed.sequences()):
        ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(ids) == sequence["length"] <= 256
        chunks = np.split(ids, [part["offset"] for part in sequence["parts"]])[1:]
        for part, chunk in zip(sequence["parts"], chunks):
            pieces[part["doc_id"]][part["piece"]] = chunk.tolist()
    docs = dict(sort_rows(row for row in rows if row[0]))
    encode = reference_encoder(tokenizer)
    assert pieces.keys() == docs.keys()
    for doc_id, ids in zip(docs, map(encode, docs.values())):
        assert pieces[doc_id] == {
            i // 256: ids[i : i + 256] for i in range(0, len(ids), 256)
        }


def test_packing_is_independent_of_partitioning_with_tied_lengths(spark):
    doc_texts = [
        generate_text(i % 40, i) if i % 3 == 0 else "all alike" for i in range(600)
    ]
    packings = [
        pack_documents(
            documents(spark, doc_texts, partitions),
            tokenizer_path(WORD_TOKENIZER),
            1,
            64,
        )
        for partitions in (1, 7)
    ]
    assert tuples(packings[0].places) == tuples(packings[1].places)
    placements = packings[0].places.join(packings[0].pieces, ["doc_id", "piece"])
    assert_best_fit(tuples(placements, "sequence_id", "offset", "length"), 64)


def test_empty_input_returns_no_sequences(spark):
    packed = pack_documents(documents(spark, []), tokenizer_path(WORD_TOKENIZER), 1, 64)
    assert packed.sequences().isEmpty()


def test_query_packs_every_piece_of_every_document(spark, data_dir, ids_of):
    expected = []
    for doc_id, text in tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(ids_of(text), "<u4")
        for piece, chunk in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (doc_id, piece, 4096 * piece, len(chunk), zlib.crc32(chunk))
            )
    result = tuples(queries.packed_sequences(spark, data_dir))
    assert [row[:5] for row in result] == expected
    assert_best_fit([(*row[5:], row[3]) for row in result], 4096)
