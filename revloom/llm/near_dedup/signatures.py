"""Shingle sets and tensored MinHash signatures."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from revloom.llm.support.arrays import (
    RollingHash,
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from revloom.llm.support.words import LOWER_CASE, Words


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes in ascending order.

    A text with at least one word but fewer than `shingle_words` produces a single shingle.
    """
    words = Words(texts, LOWER_CASE)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.first[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, shingle_words), counts)
    hashes = mix64(RollingHash(words.hashes()).spans(starts, ends)).view(np.int64)
    return [
        distinct(shingles)
        for shingles in np.split(hashes, lengths_to_offsets(counts)[1:-1])
    ]


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding in which every combination of a left and a right half key forms a table key.

    Each side has `halves` half keys of `rows` minhashes each.
    The defaults give 256 tables of 4 minhashes from only 64 minhashes, where standard banding would compute 1,024
    (Christiani 2019, "Fast locality-sensitive hashing frameworks for approximate near neighbor search").
    """

    halves: int = 16
    rows: int = 2

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide in no table.

        With the defaults, this false negative rate is about 4e-6 at a similarity of 0.75 and 2e-7 at 0.8.
        """
        return 1 - (1 - (1 - similarity**self.rows) ** self.halves) ** 2

    def fewest_equal_halves(self, similarity: float) -> int:
        """Return a lower bound on matching half keys at this similarity, violated with at most `miss_probability`."""
        match_prob = similarity**self.rows
        num_keys = 2 * self.halves
        pmf = (
            comb(num_keys, k) * match_prob**k * (1 - match_prob) ** (num_keys - k)
            for k in range(num_keys)
        )
        return sum(
            cumulative_prob <= self.miss_probability(similarity)
            for cumulative_prob in accumulate(pmf)
        )

    def half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per non-empty set, containing its left half keys followed by its right half keys."""
        sizes = np.array(
            [len(shingles) for shingles in shingle_sets if len(shingles)], np.int64
        )
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1]
        seeds = mix64(np.arange(1, 2 * self.halves * self.rows + 1)).reshape(
            -1, self.rows
        )
        keys = np.repeat(seeds[:, :1], len(sizes), axis=1)
        permuted = np.empty_like(values)
        # The values are already uniformly distributed, so multiplying by an odd number is a sufficient permutation.
        for half_index, multipliers in enumerate(
            seeds.astype(np.uint32) | np.uint32(1)
        ):
            for multiplier in multipliers:
                minhashes = np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
                keys[half_index] = mix64(keys[half_index] ^ minhashes)
        return keys.T.view(np.int64)
