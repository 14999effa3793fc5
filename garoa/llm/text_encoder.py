"""Encode text as token ids with the tokenizers library, caching the ids of each distinct word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from garoa.llm.arrays import (
    bounded_slices,
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    unpack_string_array,
)
from garoa.llm.word_memo import WordCache

# Limit the input size per call, as the library uses about 100 bytes of memory per token.
_BYTES_PER_CALL = 8 << 10
# A space or newline followed by non-whitespace. Concatenating such words doesn't change their ids.
_PLAIN_WORD_PATTERN = r"^[ \n][!-~\pL]+$"


class TextEncoder:
    """A tokenizer that appends ``end_id`` to each text.

    Word-level caching is only enabled for plain byte-level tokenizers, whose split pattern never
    merges a word with the following space or punctuation. The ids are the same either way.
    """

    def __init__(self, file: bytes, end_id: int) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        use_cache = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or set(token.content) & set(" \n.,")
                for token in added_tokens
            )
        )
        self._memo = WordCache(self._encode_words) if use_cache else None
        self._end_id = end_id
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        for token in added_tokens:
            self._token_bytes[tokenizer.token_to_id(token.content)] = len(
                token.content.encode()
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset."""
        if self._memo:
            data, byte_offsets = unpack_string_array(texts)
            ids, offsets = self._memo.expand(data, byte_offsets, _word_ends(data))
        else:
            ids, offsets = unpack_list_array(self._encode_each(texts))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating plain ones in batches and splitting the ids by byte length."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        data, byte_offsets = unpack_string_array(words.filter(is_plain))
        chunks = [self._encode_each(words.filter(~is_plain))]
        for batch in bounded_slices(np.diff(byte_offsets), _BYTES_PER_CALL):
            bounds = byte_offsets[batch.start : batch.stop + 1]
            ids = np.array(
                self._ids(data[bounds[0] : bounds[-1]].tobytes().decode()), np.int32
            )
            offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), bounds - bounds[0]
            )
            chunks.append(build_list_array(ids, offsets))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Find word boundaries: a space or newline after non-whitespace, or "," or "." after a-z.

    In UTF-8, non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    """
    tail = data[3:]
    space_pos = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n"))) + 3
    lead_byte = data[space_pos - 3]
    after_unicode_space = (data[space_pos - 2] == 0xC2) | (
        (lead_byte >= 0xE1) & (lead_byte <= 0xE3)
    )
    punct_pos = np.flatnonzero((tail == ord(",")) | (tail == ord("."))) + 3
    after_letter = (data[punct_pos - 1] >= ord("a")) & (data[punct_pos - 1] <= ord("z"))
    return np.append(
        space_pos[(data[space_pos - 1] > ord(" ")) & ~after_unicode_space],
        punct_pos[after_letter],
    )
