"""Exact token counts for every prefix of a text, for a BPE tokenizer that drops whitespace.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
its own text. Of the tokens that end at a position, exactly one is therefore compatible with the last
token of the preceding prefix, and the count there is that prefix's count plus one. This dynamic
program fills a table for each word without performing any merges. A text's table accumulates the
tables of its words.

The table is an ordinary array column. Once it is stored, lengths, budgets and truncation are column
expressions on it. Counts are not monotonic, since a longer word may have fewer tokens.
"""

import json
import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import accumulate, chain, takewhile, zip_longest
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    least,
    lit,
    reverse,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer

from garoa.llm.arrays import build_list_array, lengths_to_offsets, unpack_string_array
from garoa.llm.corpus import (
    WorkerCachedTokenizer,
    build_record_batch,
    text_slices,
    select_texts,
)
from garoa.llm.word_memo import WordCache
from garoa.schemas import INT, LONG, build_schema

_PREFIX_TABLES_SCHEMA = build_schema(
    doc_id=LONG, n_bytes=LONG, prefix_tokens=ArrayType(INT)
)

# A character plus the combining marks and Hangul vowels and finals that may compose with it.
_CLUSTER_PATTERN = regex.compile(r"(?s).[\p{M}\u1160-\u11FF]*")
# Contractions that the pre-tokenizer keeps whole when complete, but splits in two when truncated.
_LONG_CONTRACTION_PATTERN = regex.compile("'re|'ve|'ll")
# Appending text can only change the pre-tokenization of this many trailing characters.
_UNSTABLE_TAIL_LENGTH = 3
# Fewer than _COMPOSABLE marks can compose with one character. Clusters of up to _SHORT_CLUSTER
# characters are recomputed for each prefix.
_COMPOSABLE, _SHORT_CLUSTER = 4, 16
# The combining mark that sorts last in canonical ordering.
_LAST_MARK = "\u0345"

# One entry of a word's table: the longest suffix that is also a token prefix; the last token and
# the count if the word continues; the count if it ends here.
Entry = tuple[str, int, int, int]
_START_ENTRY: Entry = ("", -1, 0, 0)


def build_prefix_tables(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens``, the token count of every prefix.

    Prefixes are the first 1, 2, ... code points. Counts match the tokenizers library on that prefix
    alone, without added special tokens. Each input row produces one output row, including
    duplicates and rows with a null id. A null or empty text has an empty table, and long texts are
    never truncated. No shuffle is required.
    """
    cached_counter = WorkerCachedTokenizer(
        docs.sparkSession, PrefixCounter, tokenizer_path
    )

    def count_prefix_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, byte_offsets = unpack_string_array(batch["text"])
            tables = build_list_array(*cached_counter.get().count(data, byte_offsets))
            yield build_record_batch(
                _PREFIX_TABLES_SCHEMA,
                doc_id=batch["doc_id"],
                n_bytes=np.diff(byte_offsets),
                prefix_tokens=tables,
            )

    return select_texts(docs).mapInArrow(count_prefix_tokens, _PREFIX_TABLES_SCHEMA)


def tokens_in_prefix(table: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or the whole text if shorter."""
    last_index = least(lit(n_chars), size(table)).cast("int") - 1
    return coalesce(get(table, last_index), lit(0)).cast("long")


def total_tokens(table: Column) -> Column:
    """Return the token count of the whole text."""
    return tokens_in_prefix(table, size(table))


def max_prefix_length(table: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix that has at most ``budget`` tokens."""
    pos_from_end = array_position(
        reverse(transform(table, lambda count: count <= budget)), True
    )
    return (
        when(pos_from_end > 0, size(table) + 1 - pos_from_end).otherwise(0).cast("int")
    )


def truncate_to_budget(text: Column, table: Column, budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` that has at most ``budget`` tokens."""
    return F.left(text, max_prefix_length(table, budget))


class _IncrementalBpe:
    """Dynamic program over one word's symbols, built from a tokenizer file's ``model`` section."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(model["merges"])
        }
        merged = {left + right for left, right in model["merges"]}
        self._tokens = {
            text: token for text, token in vocabulary.items() if text not in merged
        }
        # The merge rank and token pair that produce each token. Some tokens are unreachable.
        self._origins = dict.fromkeys(self._tokens.values(), (-1, -1, -1))
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self._tokens.get(left), self._tokens.get(right)
            if None not in pair and self._stay_apart(*pair, until=rank):
                self._tokens[left + right] = vocabulary[left + right]
                self._origins[vocabulary[left + right]] = rank, *pair
        token_texts = [text.removesuffix(self._word_end) for text in self._tokens]
        self._stems = {
            text[:end] for text in token_texts for end in range(len(text) + 1)
        }
        self._fit = lru_cache(1 << 18)(self._stay_apart)
        self._endings = cache(self._tokens_ending)

    def extend(self, table: list[Entry], symbols: Sequence[str]) -> list[Entry]:
        """Append an entry for each symbol to a word's table."""
        suffix, is_compatible = table[-1][0], self._fit
        for symbol in symbols:
            suffix += symbol
            while suffix not in self._stems:
                suffix = suffix[1:]
            inner_tokens, final_tokens = self._endings(suffix)
            for final_token, length in final_tokens:
                _, prev_token, count_before_final, _ = table[-length]
                if (
                    prev_token < 0
                    or length == 1
                    or is_compatible(prev_token, final_token)
                ):
                    break
            for token, length in inner_tokens:
                _, prev_token, count_before, _ = table[-length]
                if prev_token < 0 or length == 1 or is_compatible(prev_token, token):
                    break
            table.append((suffix, token, count_before + 1, count_before_final + 1))
        return table

    def resume(
        self, table: list[Entry], symbols: Sequence[str], checkpoints: dict
    ) -> tuple[int, list[Entry]]:
        """Like ``extend``, but resume from ``checkpoints`` saved for a prefix of ``symbols``.

        Only a table's tail determines later entries, so work is reused across identical tails.
        Returns a base token count and the tail of the new table, with counts relative to that base.
        """
        suffix, _, base, _ = table[-1]
        tail = tuple(
            (*entry[:2], entry[2] - base, entry[3] - base)
            for entry in table[-len(suffix) - 1 :]
        )
        n_processed, table = checkpoints.get(tail) or (0, list(tail))
        self.extend(table, symbols[n_processed:])
        del table[: -len(table[-1][0]) - 1]
        checkpoints[tail] = len(symbols), table
        return base, table

    def _tokens_ending(self, text: str) -> list[list[tuple[int, int]]]:
        """Return the word-internal and word-final tokens that end ``text``, longest first."""
        suffixes = [text[start:] for start in range(len(text))]
        return [
            [
                (self._tokens[suffix + marker], len(suffix))
                for suffix in suffixes
                if suffix + marker in self._tokens
            ]
            for marker in ("", self._word_end)
        ]

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return whether no merge ranked below ``until`` crosses the boundary between two tokens.

        Undoes the tokens' own merges in reverse order, checking the boundary pair at each step.
        """
        while self._ranks.get((left, right), math.inf) >= until:
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                left, until = left_end, left_rank
            elif right_rank >= 0:
                right, until = right_start, right_rank + 1
            else:
                return True
        return False


class PrefixCounter:
    """Builds prefix tables for a tokenizer file. The library only normalizes and pre-tokenizes."""

    def __init__(self, file: bytes) -> None:
        config = json.loads(file)
        minimal_config = {
            **config,
            "model": {**config["model"], "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(
            json.dumps({**minimal_config, "added_tokens": []})
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        if [piece for piece, _ in self._split(" a, b.")] != ["a", ",", "b", "."]:
            raise ValueError(
                "the tokenizer must drop white space and split off punctuation"
            )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        special_pattern = "|".join(
            regex.escape(token["content"]) for token in config["added_tokens"]
        )
        self._special = regex.compile(f"({special_pattern or '(?!)'})")
        self._merges = _IncrementalBpe(config["model"])
        self._longest = max(map(len, config["model"]["vocab"]))
        self._memo = WordCache(self._steps_of_words)
        self._symbols, self._table = "", [_START_ENTRY]
        self._marks_in = cache(self._decomposed)

    def count(
        self, data: np.ndarray, byte_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated prefix tables of UTF-8 texts and each table's offset."""
        after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
        is_whitespace = (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        split_points = (
            np.flatnonzero(is_whitespace | (is_punctuation & after_letter)) + 1
        )
        deltas, offsets = self._memo.expand(data, byte_offsets, split_points)
        cumulative = lengths_to_offsets(deltas).astype(np.int32)
        return (
            cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets)),
            offsets,
        )

    def _steps_of_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token count delta for each character of each word."""
        words = words.to_pylist()
        # Sort so that each word reuses the previous word's table for their common prefix.
        order = sorted(
            range(len(words)), key=[word.lower().lstrip() for word in words].__getitem__
        )
        offsets = lengths_to_offsets([len(words[index]) for index in order])
        counts = chain.from_iterable(self._counts(words[index]) for index in order)
        counts = np.fromiter(counts, np.int32, offsets[-1])
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return build_list_array(deltas, offsets).take(np.argsort(order))

    def _counts(self, word: str) -> Iterable[int]:
        normalized = self._normalize(word)
        is_aligned = len(normalized) == len(word) and (
            word.isascii()
            or (
                len(word.lower()) == len(word)
                and unicodedata.is_normalized("NFC", word)
            )
        )
        has_unstable_splits = not word.lstrip().isalnum() and (
            self._special.search(word) or _LONG_CONTRACTION_PATTERN.search(normalized)
        )
        if has_unstable_splits or not is_aligned:
            return self._counts_as_it_grows(word)

        counts = [0]
        for symbols, (start, end) in self._split(normalized):
            n_common = len(commonprefix([symbols, self._symbols]))
            self._table = self._merges.extend(
                self._table[: n_common + 1], symbols[n_common:]
            )
            self._symbols, entries, base_count = symbols, self._table[1:], counts[-1]
            if len(symbols) > end - start:
                char_ends = accumulate(map(len, map(str.encode, normalized[start:end])))
                entries = map(self._table.__getitem__, char_ends)
            counts += [base_count] * (start + 1 - len(counts)) + [
                base_count + entry[3] for entry in entries
            ]
        return counts[1:] + [counts[-1]] * (len(word) + 1 - len(counts))

    def _counts_as_it_grows(self, word: str) -> Iterator[int]:
        """Yield counts for a word whose prefixes normalize or split differently from the full word.

        The table covers everything before a short ``tail``, which is re-split for each prefix.
        """
        base_count, table, tail = 0, [_START_ENTRY], ""

        def count_with_suffix(suffix: str) -> int:
            count, state = base_count, table[-self._longest :]
            for symbols, _ in self._split(tail + self._normalize(suffix)):
                count = count + self._merges.extend(state, symbols)[-1][3]
                state = [_START_ENTRY]
            return count

        parts = self._special.split(word)
        for text, special_token in zip_longest(parts[::2], parts[1::2]):
            for cluster in self._clusters(text):
                if len(cluster) > _SHORT_CLUSTER:
                    yield from self._counts_of_marks(
                        cluster, base_count, table[-self._longest :], tail
                    )
                else:
                    yield from (
                        count_with_suffix(cluster[: end + 1])
                        for end in range(len(cluster))
                    )
                tail, stable_end = tail + self._normalize(cluster), 0
                for symbols, (start, end) in self._split(tail):
                    if end <= len(tail) - _UNSTABLE_TAIL_LENGTH:
                        base_count += self._merges.extend(table, symbols)[-1][3]
                        table, stable_end = [_START_ENTRY], end
                        continue
                    stable_end = max(start, end - _UNSTABLE_TAIL_LENGTH)
                    self._merges.extend(
                        table, symbols[: len(tail[start:stable_end].encode())]
                    )
                    break
                else:
                    stable_end = len(tail)
                tail = tail[stable_end:]
            if special_token:
                yield from (
                    count_with_suffix(special_token[:end])
                    for end in range(1, len(special_token))
                )
                base_count, table, tail = count_with_suffix("") + 1, [_START_ENTRY], ""
                yield base_count

    def _clusters(self, text: str) -> Iterator[str]:
        """Yield clusters that normalize independently: composing characters and reordered marks."""
        for cluster in _CLUSTER_PATTERN.findall(text):
            start = 0
            for end in range(1, len(cluster) if len(cluster) > _SHORT_CLUSTER else 1):
                if not self._marks_in(cluster[end]):
                    normalized_parts = self._normalize(
                        cluster[start:end]
                    ) + self._normalize(cluster[end])
                    if normalized_parts == self._normalize(cluster[start : end + 1]):
                        yield cluster[start:end]
                        start = end
            yield cluster[start:]

    def _decomposed(self, char: str) -> list[tuple[int, str, str]]:
        """Return (combining class, mark, symbols) for each reorderable mark in ``char``."""
        if char != _LAST_MARK and not self._normalize(_LAST_MARK + char).endswith(
            _LAST_MARK
        ):
            return []
        marks = self._normalize(char)
        return [
            (unicodedata.combining(mark), mark, self._split(mark)[0][0])
            for mark in marks
        ]

    def _counts_of_marks(
        self, cluster: str, base_count: int, table: list[Entry], tail: str
    ) -> Iterator[int]:
        """Yield counts for a character with many combining marks, which normalization may reorder.

        The first few marks of each combining class are added to ``head``, which is re-normalized.
        Later ones are appended to a per-class buffer, placed after the head's last mark of that
        class.
        """
        head = ""
        prev_head = None
        class_counts = Counter()
        buffers = defaultdict(list)
        checkpoints = defaultdict(dict)
        for char in cluster:
            for mark_class, mark, symbols in self._marks_in(char) or [(0, char, "")]:
                class_counts[mark_class] += 1
                if mark_class and class_counts[mark_class] > _COMPOSABLE:
                    buffers[mark_class] += symbols
                else:
                    head += mark
            if head != prev_head:
                normalized, start_count, start_state, prev_head = (
                    tail + self._normalize(head),
                    base_count,
                    table,
                    head,
                )
                *words, remainder = [
                    symbols for symbols, _ in self._split(normalized)
                ] or [""]
                for symbols in words:
                    start_count = (
                        start_count
                        + self._merges.extend(start_state[:], symbols)[-1][3]
                    )
                    start_state = [_START_ENTRY]
                segments, n_trailing = [], 0
                for marks in takewhile(bool, map(self._marks_in, reversed(normalized))):
                    mark_class, _, symbols = marks[0]
                    if not segments or mark_class < segments[0][0]:
                        split = len(remainder) - n_trailing
                        segments[:0] = (mark_class, buffers[mark_class]), (
                            remainder[split:],
                            remainder[split:],
                        )
                        remainder, n_trailing = remainder[:split], 0
                    n_trailing += len(symbols)
                start_state = self._merges.extend(start_state[:], remainder)
            count, state = start_count, start_state
            for key, symbols in segments:
                delta, state = self._merges.resume(state, symbols, checkpoints[key])
                count += delta
            yield count + state[-1][3]
