"""Cache tokenization results per distinct word, since most words in a text are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from garoa.llm.arrays import unpack_list_array, build_string_array


class WordCache:
    """LRU cache of the integer list ``compute`` returns per word, limited to about ``max_bytes``.

    Keys are compared as strings, so results never depend on the cache contents.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.ListArray], max_bytes: int = 40 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._values = pa.array([], pa.list_(pa.int32()))
        self._last_use = np.zeros(0, np.int32)
        self._clock = 0

    def expand(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into words before the byte positions in ``split_points``.

        Return the concatenated values of all words and per-text offsets.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[split_points] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(build_string_array(data, boundaries))
        values, word_offsets = unpack_list_array(
            self._look_up(words.dictionary).take(words.indices)
        )
        return values, word_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        query_indices = pc.index_in(self._words, value_set=distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[query_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            query_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = len(self._words) + np.arange(len(misses))
            uncached_words = distinct_words.take(misses)
            self._values = pa.concat_arrays(
                [self._values, self._compute(uncached_words)]
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._last_use = np.pad(self._last_use, (0, len(misses)))
        self._clock += 1
        self._last_use[slots] = self._clock
        values = self._values.take(slots)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            is_recent = self._last_use > np.median(self._last_use)
            self._words, self._values = self._words.filter(
                is_recent
            ), self._values.filter(is_recent)
            self._last_use = self._last_use[is_recent]
        # Each call leaves the old cache buffers in the pool, slightly too small to be reused.
        pa.default_memory_pool().release_unused()
        return values
