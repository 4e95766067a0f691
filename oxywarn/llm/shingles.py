"""Word shingle sets and their min-max hash signatures (Ji et al. 2013).

Texts are ASCII-lowercased and split on ASCII whitespace. A shingle set holds a 64-bit hash of each
distinct sequence of ``width`` consecutive words. A text with fewer words produces a single shingle,
and a text with no words produces an empty set.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Number of shingles permuted per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1024


def compute_shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    word_hashes, offsets = _hash_words(texts)
    shingle_hashes = _hash_shingles(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            shingle_sets.append(
                _hash_shingles(word_hashes[start:end], max(1, end - start))
            )
    return shingle_sets


@dataclass(frozen=True)
class MinMaxHash:
    """MinHash variant that keeps both the minimum and the maximum of each random permutation.

    Each value collides for two sets with probability equal to their Jaccard similarity, which
    halves the number of permutations needed. Minimum and maximum collisions are negatively
    correlated, so their mean has lower variance than an estimate from two minima.

    An LSH band holds only minima or only maxima, so its values are independent. With the default
    48 bands, the false negative rate for a pair with similarity 0.75 is about two in a million.
    """

    n_permutations: int = 120
    band_size: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.n_permutations, self.band_size) < 1
            or self.n_permutations % self.band_size
        ):
            raise ValueError("n_permutations must be a positive multiple of band_size")

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: all minima followed by all maxima."""
        seeds = np.arange(
            2 * self.n_permutations, dtype=np.uint64
        ) * _GOLDEN_RATIO_64 + np.uint64(self.seed)
        multipliers, increments = (
            _splitmix64_finalize(seeds).astype(np.uint32).reshape(2, -1, 1)
        )
        multipliers |= 1
        minima = np.full((len(shingle_sets), self.n_permutations), 2**32 - 1, np.uint32)
        maxima = np.zeros_like(minima)
        for shingles, row_minima, row_maxima in zip(shingle_sets, minima, maxima):
            for start in range(0, len(shingles), _CHUNK_SIZE):
                permuted = multipliers * shingles[start : start + _CHUNK_SIZE].astype(
                    np.uint32
                )
                permuted += increments
                np.minimum(row_minima, permuted.min(axis=1), out=row_minima)
                np.maximum(row_maxima, permuted.max(axis=1), out=row_maxima)
        return np.hstack([minima, maxima])

    def bands(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set, with a 64-bit bucket key for each LSH band of its signature."""
        n_bands = 2 * self.n_permutations // self.band_size
        band_values = self.signatures(shingle_sets).reshape(
            len(shingle_sets), n_bands, self.band_size
        )
        keys = np.arange(n_bands, dtype=np.uint64) * _GOLDEN_RATIO_64
        for position in range(self.band_size):
            keys = _splitmix64_finalize(keys ^ band_values[:, :, position])
        return keys.view(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in input order, and each text's offset into it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(word_lists.flatten())
    unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    word_ids = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_positions = np.flatnonzero(word_ids == encoded.dictionary.index("").as_py())
    return hashes[
        np.delete(word_ids, empty_positions)
    ], offsets - empty_positions.searchsorted(offsets)


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive words."""
    n_shingles = max(0, len(word_hashes) - width + 1)
    shingle_hashes = np.zeros(n_shingles, np.uint64)
    for position in range(width):
        shingle_hashes *= _GOLDEN_RATIO_64
        shingle_hashes += word_hashes[position : position + n_shingles]
    return _splitmix64_finalize(shingle_hashes)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
