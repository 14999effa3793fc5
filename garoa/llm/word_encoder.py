"""Encode text with a tokenizer that drops whitespace and uses an end-of-word suffix."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from garoa.llm.arrays import bounded_slices, build_list_array, unpack_string_array
from garoa.llm.text_encoder import TextEncoder
from garoa.llm.word_memo import WordCache

# The tokenizers library uses about 100 bytes of memory per token, so keep each call small.
_BYTES_PER_CALL = 2 << 10
_SINGLE_WORD_PATTERN = r"^[ \n]\pL+$"


def encoder_for(file: bytes, end_id: int) -> "WordEncoder | TextEncoder":
    """Return the fastest encoder that matches the tokenizers library's ids for a tokenizer file."""
    tokenizer = Tokenizer.from_buffer(file)
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    can_encode_by_word = (
        word_suffix
        and pre_tokenizer
        and [piece for piece, _ in pre_tokenizer.pre_tokenize_str(" a,\nb.")]
        == ["a", ",", "b", "."]
        and not any(
            token.single_word or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
    )
    return (
        WordEncoder(tokenizer, word_suffix, end_id)
        if can_encode_by_word
        else TextEncoder(file, end_id)
    )


class WordEncoder:
    """Encoder that caches token ids per distinct word and appends ``end_id`` to each text."""

    def __init__(self, tokenizer: Tokenizer, word_suffix: str, end_id: int) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._end_id = tokenizer, end_id
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._ends_word = np.array(
            [(token or "").endswith(word_suffix) for token in tokens]
        )
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and per-text offsets."""
        data, byte_offsets = unpack_string_array(texts)
        after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
        is_whitespace = (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        split_points = (
            np.flatnonzero(is_whitespace | (is_punctuation & after_letter)) + 1
        )
        ids, offsets = self._memo.expand(data, byte_offsets, split_points)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, words.to_pylist()), pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching alphabetic ones and splitting their ids at end-of-word tokens."""
        is_alphabetic = pc.match_substring_regex(words, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        alphabetic_words = words.filter(is_alphabetic)
        encoded_chunks = [self._encode_each(words.filter(~is_alphabetic))]
        data, byte_offsets = unpack_string_array(alphabetic_words)
        for chunk in bounded_slices(np.diff(byte_offsets), _BYTES_PER_CALL):
            text = (
                data[byte_offsets[chunk.start] : byte_offsets[chunk.stop]]
                .tobytes()
                .decode()
            )
            ids = np.array(self._ids(text), np.int32)
            offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
            # Lowercasing can split a word, for example at a dotted capital I.
            word_count_matches = len(offsets) - 1 == chunk.stop - chunk.start
            encoded_chunks.append(
                build_list_array(ids, offsets)
                if word_count_matches
                else self._encode_each(alphabetic_words[chunk])
            )
        return pa.concat_arrays(encoded_chunks).take(
            np.argsort(np.argsort(is_alphabetic, kind="stable"))
        )
