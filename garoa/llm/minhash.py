"""MinHash signatures of shingle sets, and Bayesian early pruning of candidate pairs."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from garoa.llm.arrays import lengths_to_offsets, run_offsets
from garoa.llm.words import lower_words, mix64, ngram_hashes


@dataclass(frozen=True)
class JoinSettings:
    """The similarity threshold and LSH parameters of the Jaccard join.

    A pair is a candidate if it matches in any of ``bands`` bands of ``band_rows`` MinHash values.
    The defaults miss three in a million pairs that lie exactly at the threshold, and fewer above.
    Values are then compared ``step`` at a time, and a pair is pruned once its probability of
    reaching the threshold falls below ``tolerance``. A task compares two blocks of about
    ``block_shingles`` shingles each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    step: int = 32
    tolerance: float = 1e-6
    block_shingles: int = 128_000

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def checkpoints(self) -> list[tuple[int, int]]:
        """Return the pruning checkpoints as (values compared, minimum matches required)."""
        compared_counts = [*range(self.step, self.hashes, self.step), self.hashes]
        return [
            (
                n,
                sum(
                    posterior_tail_probability(self.threshold, m, n) < self.tolerance
                    for m in range(n)
                ),
            )
            for n in compared_counts
        ]


def posterior_tail_probability(
    threshold: float, num_matches: int, num_compared: int
) -> float:
    """Return the posterior probability that similarity >= ``threshold``, under a uniform prior.

    The posterior is Beta(matches + 1, mismatches + 1), whose tail is a binomial sum. This is the
    test used by BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
    """
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(num_matches + 1)
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    Sets are never empty: a text with fewer than ``shingle_size`` words gets a single shingle of all
    its words, and a text without words gets a hash of its raw content.
    """
    words = lower_words(texts)
    word_hashes = words.hashes()
    shingles, offsets = ngram_hashes(word_hashes, words.offsets, shingle_size)
    sets = []
    for row in range(len(texts)):
        sorted_shingles = np.sort(shingles[offsets[row] : offsets[row + 1]])
        if len(sorted_shingles):
            sets.append(sorted_shingles[run_offsets(sorted_shingles)[:-1]])
        else:
            hash_bytes = word_hashes[
                words.offsets[row] : words.offsets[row + 1]
            ].tobytes()
            fallback_hash = xxh3_64_intdigest(hash_bytes or texts[row].as_py().encode())
            sets.append(np.array([fallback_hash], np.uint64))
    return sets


def minhash_signatures(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute a row of ``num_hashes`` MinHash values per set, using 32-bit affine permutations."""
    values = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
    permutations = (
        mix64(np.arange(num_hashes, dtype=np.uint64), 1)
        .view(np.uint32)
        .reshape(num_hashes, 2)
    )
    signatures = np.empty((len(sets), num_hashes), np.uint32)
    permuted = np.empty_like(values)
    for i, (factor, shift) in enumerate(permutations):
        np.multiply(values, factor | 1, out=permuted)
        permuted += shift
        signatures[:, i] = np.minimum.reduceat(permuted, starts)
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket key. Different bands do not share keys."""
    keys = mix64(np.arange(num_bands, dtype=np.uint64))
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys + values)
    return keys.view(np.int64)


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    checkpoints: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that have enough matching MinHash values at every checkpoint."""
    match_counts = np.zeros(len(left), np.int64)
    start = 0
    for end, min_matches in checkpoints:
        match_counts += (
            signatures[left, start:end] == signatures[right, start:end]
        ).sum(axis=1)
        keep = match_counts >= min_matches
        left = left[keep]
        right = right[keep]
        match_counts = match_counts[keep]
        start = end
    return left, right
