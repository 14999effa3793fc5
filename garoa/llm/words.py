"""Split a batch of texts into words, represented as byte ranges and 64-bit hashes.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Everything else
(whitespace and ASCII punctuation) is treated as a delimiter.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from garoa.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    unpack_string_array,
    build_string_array,
)

_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# Hashing is vectorized in 8-byte lanes; rare words that exceed _MAX_LANES are hashed individually.
_LANE, _MAX_LANES = 8, 4
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_LANE + 1)], np.uint64
)
# The multipliers of the SplitMix64 finalizer, and that generator's increment.
_MIX_A, _MIX_B, _STEP = map(
    np.uint64, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)
)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values. Each seed gives a different bijection."""
    values = values + np.uint64(seed * int(_STEP) % 2**64)
    values = (values ^ values >> 30) * _MIX_A
    values = (values ^ values >> 27) * _MIX_B
    return values ^ values >> 31


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at word index ``offsets[t]`` and byte offset ``text_starts[t]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as a string array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return build_string_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return each word's hash, which depends only on its bytes."""
        lanes = np.ndarray(
            max(len(self.data) - _LANE + 1, 0), "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            lanes[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, _LANE)]
        )
        pending = np.flatnonzero(lengths > _LANE)
        for byte_offset in range(_LANE, _LANE * _MAX_LANES, _LANE):
            remaining_bytes = lengths[pending] - byte_offset
            lane = (
                lanes[self.starts[pending] + byte_offset]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, _LANE)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > _LANE]
        for word_index in pending:
            hashes[word_index] = xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def find_words(texts: pa.Array) -> WordSpans:
    """Split texts into words, preserving case. ``texts`` must not contain nulls."""
    padding = pa.scalar(" " * _LANE, texts.type)
    empty_string = pa.scalar("", texts.type)
    data, byte_offsets = unpack_string_array(
        pc.binary_join_element_wise(texts, empty_string, padding)
    )
    in_word = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return WordSpans(
        data, byte_offsets[:-1], starts, ends, np.searchsorted(starts, byte_offsets)
    )


def lower_words(texts: pa.Array) -> WordSpans:
    """Return the same words as ``find_words``, lowercased."""
    return find_words(pc.utf8_lower(texts))


def ngram_hashes(
    values: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each window of ``size`` uint64 hashes within a row; return hashes and row offsets."""
    n_windows = max(len(values) - size + 1, 0)
    rolling_hashes = values[:n_windows].copy()
    for shift in range(1, size):
        rolling_hashes *= _STEP
        rolling_hashes += values[shift : shift + n_windows]
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return mix64(
        rolling_hashes[concat_ranges(offsets[:-1], counts)]
    ), lengths_to_offsets(counts)
