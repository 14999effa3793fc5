"""SentencePiece encoding and decoding match the sentencepiece library."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from garoa.llm import queries
from garoa.llm.corpus import tokenizer_path
from garoa.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from garoa.llm.tables import read_table
from tests.compare import tuples
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    PIECE_MODEL,
    documents,
    sort_rows,
    tokenizer_file,
    tricky_texts,
)


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(tokenizer_file(PIECE_MODEL))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(texts)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=200)
@given(st.lists(tricky_texts | st.text(), min_size=1, max_size=4))
def test_bpe_merges_match_sentencepiece(encoder, texts):
    assert encode_texts(encoder, texts) == encoder.library.encode(texts)


@pytest.mark.parametrize("unit", [" ", "a", "ab", "=", "\U0001f327"])
def test_tied_scores_merge_leftmost_first_in_short_and_long_words(encoder, unit):
    texts = [unit * count + "x" for count in range(130)]
    assert encode_texts(encoder, texts) == encoder.library.encode(texts)


def test_vocabulary_pieces_are_not_split(encoder):
    processor = encoder.library
    vocab = processor.id_to_piece(list(range(processor.get_piece_size())))
    texts = [f"{piece} 7{piece},\n{piece}" for piece in vocab]
    assert encode_texts(encoder, texts) == processor.encode(texts)


def test_encodes_and_decodes_every_edge_case_row(spark, encoder):
    processor = encoder.library
    path = tokenizer_path(PIECE_MODEL)
    expected = sort_rows(
        (doc_id, processor.encode(text or "") + [2]) for doc_id, text in EDGE_CASE_ROWS
    )
    result = encode_pieces(documents(spark, EDGE_CASE_ROWS), path).cache()
    assert tuples(result) == expected
    expected_decoded = sort_rows(
        (doc_id, processor.decode(ids)) for doc_id, ids in expected
    )
    assert tuples(decode_pieces(result, path)) == expected_decoded


def test_handles_empty_input_and_nulls(spark):
    path = tokenizer_path(PIECE_MODEL)
    assert tuples(encode_pieces(documents(spark, []), path)) == []
    assert tuples(encode_pieces(documents(spark, [None]), path, add_end=False)) == [
        (0, [])
    ]
    null_ids_df = spark.sql("VALUES (1, NULL), (2, array(NULL, 2)) AS t(doc_id, ids)")
    assert tuples(decode_pieces(null_ids_df, path)) == [(1, ""), (2, "")]


def test_mismatch_with_sentencepiece_fails_the_job(spark, monkeypatch):
    monkeypatch.setattr(PieceEncoder, "_merge_long", lambda self, symbols: symbols)
    with pytest.raises(Exception, match="encodes document 0 differently"):
        encode_pieces(
            documents(spark, ["the" * 30]), tokenizer_path(PIECE_MODEL)
        ).collect()


def test_query_digests_match_sentencepiece_ids_and_text(spark, data_dir, encoder):
    def build_expected_row(doc_id, text):
        ids = encoder.library.encode(text or "", add_eos=True)
        parts = " ".join(map(str, ids)), encoder.library.decode(ids)
        return doc_id, len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    docs = tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert tuples(queries.piece_round_trip(spark, data_dir)) == [
        build_expected_row(*doc) for doc in docs
    ]
