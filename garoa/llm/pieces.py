"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

A word starts as one symbol per character. Every adjacent pair that forms a piece is a merge
candidate, prioritized by that piece's score. The best pair is merged (leftmost on ties) and its two
new neighbouring pairs become candidates, until no candidates remain. Text is split into words
before a space, and between any two characters that are not adjacent in any piece. No merge can
cross either boundary, so each distinct word is encoded once. No shuffle is required.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, concat_ws, sha2, size
from pyspark.sql.types import ArrayType
from sentencepiece import SentencePieceProcessor

from garoa.llm.arrays import (
    bounded_slices,
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    unpack_string_array,
)
from garoa.llm.corpus import (
    SLICE_BYTES,
    WorkerCachedTokenizer,
    build_record_batch,
    text_slices,
    select_texts,
)
from garoa.llm.word_memo import WordCache
from garoa.schemas import INT, LONG, TEXT, build_schema

_ENCODED_SCHEMA = build_schema(doc_id=LONG, ids=ArrayType(INT))
_DECODED_SCHEMA = build_schema(doc_id=LONG, text=TEXT)

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NUM_CODE_POINTS = 0x110000
# A merge candidate packs the piece's score rank into the upper 32 bits and its id into the lower.
_ID_MASK = 0xFFFFFFFF
_NO_PIECE = np.iinfo(np.int64).max
# Up to this length, a vectorized scan of many words' candidates is faster than a heap per word.
_SHORT_WORD_LENGTH = 48


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    add_end: bool = True,
    with_decoded: bool = False,
    slice_bytes: int = 2 * SLICE_BYTES,
) -> DataFrame:
    """Encode each text in full, returning ``doc_id``, piece ``ids`` and optionally ``decoded``.

    Every text's ids are verified against the sentencepiece library, and a mismatch fails the job.
    Each input row produces one output row, including duplicates and rows with a null id. A null
    text is treated as empty, and an empty text encodes to just the EOS id. A worker processes
    ``slice_bytes`` of text at a time: larger values are faster, smaller ones use less memory, and
    the ids are unaffected.
    """
    cached_encoder = WorkerCachedTokenizer(docs.sparkSession, PieceEncoder, model_path)
    schema = (
        build_schema(_ENCODED_SCHEMA, decoded=TEXT) if with_decoded else _ENCODED_SCHEMA
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, slice_bytes):
            encoder = cached_encoder.get()
            texts = batch["text"].to_pylist()
            ids, offsets = encoder.encode(texts)
            _verify_encoding(
                encoder.library, batch["doc_id"], texts, np.split(ids, offsets[1:-1])
            )
            if add_end:
                ids = np.insert(ids, offsets[1:], encoder.library.eos_id())
                offsets = offsets + np.arange(len(offsets))
            columns = {"doc_id": batch["doc_id"], "ids": build_list_array(ids, offsets)}
            if with_decoded:
                columns["decoded"] = _decode(encoder.library, ids, offsets)
            yield build_record_batch(schema, **columns)

    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Nulls decode to empty text."""
    cached_processor = WorkerCachedTokenizer(
        encoded.sparkSession, _load_processor, model_path
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(
                batch["ids"].value_lengths().to_numpy(), SLICE_BYTES
            ):
                texts = _decode(
                    cached_processor.get(), *unpack_list_array(batch["ids"][chunk])
                )
                yield build_record_batch(
                    _DECODED_SCHEMA, doc_id=batch["doc_id"][chunk], text=texts
                )

    ids = coalesce(array_compact("ids"), array()).cast("array<int>").alias("ids")
    return encoded.select(F.col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, _DECODED_SCHEMA
    )


def with_digests(encoded: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, two checksums and ``ids`` for rows encoded ``with_decoded``.

    The checksums are the SHA-256 of the space-separated decimal ids and of the decoded text.
    """
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _decode(
    processor: SentencePieceProcessor, ids: np.ndarray, offsets: np.ndarray
) -> list[str]:
    return [processor.decode(ids[start:end]) for start, end in pairwise(offsets)]


def _verify_encoding(
    processor: SentencePieceProcessor,
    doc_ids: pa.Array,
    texts: list[str],
    encoded: list[np.ndarray],
) -> None:
    expected = processor.encode(texts, return_type="numpy", num_threads=1)
    for doc_id, expected_ids, actual_ids in zip(
        doc_ids, expected, encoded, strict=True
    ):
        if not np.array_equal(expected_ids, actual_ids):
            raise ValueError(
                f"the sentencepiece library encodes document {doc_id} differently; "
                "the model must be of the merge type, without user-defined pieces"
            )


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a 16-bit integer."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _separable_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that never occur inside a piece or a UTF-8 character."""
    separable = np.ones(1 << 16, bool)
    piece_bytes = b"\xff".join(piece.encode() for piece in pieces)
    separable[_byte_pairs(np.frombuffer(piece_bytes, np.uint8))] = False
    separable.reshape(256, 256)[:, 0x80:0xC0] = False
    return separable


class PieceEncoder:
    """BPE encoder backed by a lookup table from symbol pairs to merge candidates.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code
    point.
    """

    def __init__(self, model: bytes) -> None:
        self.library = processor = _load_processor(model)
        self._size = processor.get_piece_size()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        pieces = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(self._size)
            if not any(check(piece_id) for check in reserved_checks)
        }
        if not processor.is_byte(int(self._byte_ids[0])):
            raise ValueError("the model has no byte fallback")
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
            raise ValueError("the model has pieces that reach across words")

        self._symbols = np.arange(
            self._size, self._size + _NUM_CODE_POINTS, dtype=np.int32
        )
        symbol_ids = {
            char: self._size + ord(char) for piece in pieces for char in piece
        } | pieces
        for char in (piece for piece in pieces if len(piece) == 1):
            self._symbols[ord(char)] = pieces[char]

        costs = [-processor.get_score(piece_id) for piece_id in pieces.values()]
        ranks = np.unique(costs, return_inverse=True)[1].tolist()
        self._merges = {
            symbol_ids[piece[:split]] << 32
            | symbol_ids[piece[split:]]: rank << 32
            | piece_id
            for (piece, piece_id), rank in zip(pieces.items(), ranks)
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._entries = np.array([*self._merges.values(), _NO_PIECE])
        self._separable = _separable_pairs(pieces)
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts and each text's offset."""
        data, offsets = unpack_string_array(
            pa.array(self.library.normalize(texts), pa.large_string())
        )
        first, second, third = _SPACE_MARKER.encode()
        spaces = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        safe_splits = np.flatnonzero(self._separable[_byte_pairs(data)]) + 1
        split_points = np.append(spaces[np.diff(spaces, prepend=-4) > 3], safe_splits)
        return self._memo.expand(data, offsets, split_points)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.to_pylist()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._symbols[code_points].astype(np.int64)

        results = list(self._merge_short(symbols, starts, lengths))
        for word_index in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            merged = self._merge_long(
                symbols[starts[word_index] : starts[word_index + 1]].tolist()
            )
            results.append((np.array([word_index]), np.array([merged])))
        for word_indices, rows in results:
            lengths[word_indices] = rows.shape[1]
        offsets = lengths_to_offsets(lengths)
        ids = np.empty(offsets[-1], np.int32)
        for word_indices, rows in results:
            ids[offsets[word_indices, None] + np.arange(rows.shape[1])] = rows
        return build_list_array(*self._spell_unknown(ids, offsets))

    def _agenda(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer((left << 32 | right).ravel())
        return self._entries[indices].reshape(left.shape)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and their merged symbols, as matrices with one row per word.

        All words of the same width are processed in one vectorized step. Words that merged a pair
        shrink by one symbol and are batched with the words that started at that width.
        """
        max_width = min(int(lengths.max()), _SHORT_WORD_LENGTH)
        word_indices = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int64)
        candidates = np.empty((0, max_width - 1), np.int64)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_rows = symbols[starts[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate([word_indices, new_indices])
            rows = np.concatenate([rows, new_rows])
            if width == 1:
                break
            candidates = np.concatenate(
                [candidates, self._agenda(new_rows[:, :-1], new_rows[:, 1:])]
            )
            best_pos = (candidates >> 32).argmin(axis=1)
            best_candidate = candidates[np.arange(len(best_pos)), best_pos]
            can_merge = best_candidate != _NO_PIECE
            yield word_indices[~can_merge], rows[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(width) != best_pos[:, None])
            word_indices = word_indices[can_merge]
            best_pos = best_pos[can_merge]
            rows = rows[keep_mask].reshape(len(best_pos), width - 1)
            candidates = candidates[keep_mask[:, :-1]].reshape(len(best_pos), width - 2)
            rows[np.arange(len(best_pos)), best_pos] = (
                best_candidate[can_merge] & _ID_MASK
            )
            for pair_pos in (best_pos - 1, best_pos):
                row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                col = pair_pos[row]
                candidates[row, col] = self._agenda(rows[row, col], rows[row, col + 1])
        yield word_indices, rows

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word's symbols using a heap of candidates and a linked list of symbols."""
        end, heap = len(symbols), []
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def get_candidate(left: int) -> int | None:
            if left < 0 or symbols[left] < 0 or next_pos[left] == end:
                return None
            return self._merges.get(symbols[left] << 32 | symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if (candidate := get_candidate(left)) is not None:
                heapq.heappush(heap, candidate & ~_ID_MASK | left)

        for left in range(end):
            push_candidate(left)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            candidate = get_candidate(left)
            if candidate is not None and candidate >> 32 == rank:
                right = next_pos[left]
                symbols[left], symbols[right] = candidate & _ID_MASK, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]

    def _spell_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace out-of-vocabulary characters with UTF-8 byte pieces."""
        unknown = np.flatnonzero(ids >= self._size)
        char_bytes = [
            chr(code_point).encode()
            for code_point in (ids[unknown] - self._size).tolist()
        ]
        widths = np.ones(len(ids), np.int64)
        widths[unknown] = list(map(len, char_bytes))
        new_offsets, ids = lengths_to_offsets(widths), np.repeat(ids, widths)
        raw_bytes = np.frombuffer(b"".join(char_bytes), np.uint8)
        ids[concat_ranges(new_offsets[unknown], widths[unknown])] = self._byte_ids[
            raw_bytes
        ]
        return ids, new_offsets[offsets]
