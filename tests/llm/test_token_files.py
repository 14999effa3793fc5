"""Tests that token files store the reference tokenizer's IDs, in order, in the documented layout."""

import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from garoa.llm import queries, stream_vbyte
from garoa.llm.arrays import unpack_string_array
from garoa.llm.corpus import tokenizer_path
from garoa.llm.tables import read_table
from garoa.llm.text_encoder import TextEncoder
from garoa.llm.token_files import read_token_files, write_token_files
from garoa.llm.word_memo import WordCache
from tests.compare import tuples
from tests.llm import texts
from tests.llm.texts import (
    BYTE_TOKENIZER,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    tokenizer_file,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, texts.WORD_TOKENIZER])
def encoder_and_library(request):
    tokenizer_bytes = tokenizer_file(request.param)
    return TextEncoder(tokenizer_bytes, 0), Tokenizer.from_buffer(tokenizer_bytes)


def expected_token_layout(tokenizer, rows):
    rows = sort_rows((doc_id, text or "") for doc_id, text in rows)
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids + [0] for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, ids)
    ]


def write(docs, folder, **options):
    return write_token_files(
        docs, str(folder), tokenizer_path(BYTE_TOKENIZER), 0, **options
    )


def test_stream_vbyte_uses_minimal_byte_width():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0203, 0x040506, 0x0708090A, 255])
    )
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([1, 3, 2, 6, 5, 4, 10, 9, 8, 7, 255, 0, 0, 0])


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


@settings(deadline=None, max_examples=300)
@given(st.lists(texts.tricky_texts | st.text(), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder_and_library, samples):
    encoder, tokenizer = encoder_and_library
    ids, offsets = encoder.encode(pa.array(samples))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in samples
    ]
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


def test_word_cache_eviction_does_not_change_output():
    def encode_utf8(words):
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_utf8, max_bytes=2000)
    for seed in range(20):
        data, offsets = unpack_string_array(
            pa.array([texts.generate_text(40, seed % 7), "", "end"])
        )
        values, value_offsets = cache.expand(
            data, offsets, np.flatnonzero(data == ord(" "))
        )
        assert (
            values.tolist() == data.tolist()
            and value_offsets.tolist() == offsets.tolist()
        )


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, library, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    folder = tmp_path / "with space%20and#more"
    assert write(documents(spark, EDGE_CASE_ROWS), folder).count() > 1
    assert tuples(read_token_files(spark, str(folder))) == expected_token_layout(
        library, EDGE_CASE_ROWS
    )


def test_task_rolls_over_to_new_file_at_token_limit(spark, tmp_path, spark_settings):
    spark_settings({"spark.sql.shuffle.partitions": "1"})
    docs = spark.sql(
        "SELECT id AS doc_id, repeat(' the', 1000000) AS text FROM range(3)"
    )
    assert write(docs, tmp_path / "tokens", file_tokens=1).count() == 3
    offsets = tuples(
        read_token_files(spark, str(tmp_path / "tokens")), "doc_id", "start"
    )
    assert offsets == [(0, 0), (1, 1_000_001), (2, 2_000_002)]


def test_ids_are_ranked_by_frequency_and_corruption_is_detected(
    spark, tmp_path, library
):
    rows = [(0, texts.generate_text(300, "ranked"))]
    write(documents(spark, rows), tmp_path / "tokens")
    (file,) = (tmp_path / "tokens").glob("*.tok")
    content = file.read_bytes()
    counts = Counter(expected_token_layout(library, rows)[0][3])
    ranked = sorted(counts, key=lambda token: (-counts[token], token))
    assert content.startswith(
        struct.pack(f"<8sI{len(ranked)}I", b"GTOK0001", len(ranked), *ranked)
    )

    # Flip one bit to simulate file corruption.
    file.write_bytes(content[:-9] + bytes([content[-9] ^ 1]) + content[-8:])
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(tmp_path / "tokens")).collect()


def test_empty_input_writes_no_files_and_overwrite_is_rejected(spark, tmp_path):
    assert write(documents(spark, []), tmp_path / "tokens").isEmpty()
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
    with pytest.raises(FileExistsError):
        write(documents(spark, ["more"]), tmp_path / "tokens")


def test_round_trip_query_returns_offsets_and_checksums(spark, data_dir, library):
    docs = tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4")))
        for row in expected_token_layout(library, docs)
    ]
    assert tuples(queries.token_file_round_trip(spark, data_dir)) == expected
