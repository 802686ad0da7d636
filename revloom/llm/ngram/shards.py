"""Hash-partition n-grams into shards, and build and query each shard's trie."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from revloom.llm.ngram.corpus import BOUNDARY, TokenCounts
from revloom.llm.ngram.smoothing import smooth, score_unseen_bigrams
from revloom.llm.ngram.trie import Bigrams, Trie, Trigrams
from revloom.llm.support.arrays import (
    HASH_BASE,
    SECONDARY_HASH_BASE,
    mix64,
    factorize,
    is_run_start,
    find_sorted_indices,
    sum_by_key,
)
from revloom.llm.support.parcels import Records, concatenate

# Tries are built and queried in this many waves, so only a fraction of the n-grams is shuffled at a time.
NUM_WAVES = 3


def extract_trigrams(tokens: np.ndarray) -> Records:
    """Return (older, previous, word) ids for each token of complete documents. Contexts never cross documents."""
    previous = np.roll(tokens, 1)
    return [
        np.where(previous == BOUNDARY, BOUNDARY, np.roll(tokens, 2)),
        previous,
        tokens,
    ]


@dataclass(frozen=True)
class Shards:
    """The partitioning of a model into `count` tries, keyed by the last two words of each n-gram.

    The few hot bigrams would cause skew, so their trigrams are salted with the older word and the bigram itself is
    replicated to every trie. `hot_keys` lists them in ascending order, as encoded by `pair_keys`.
    """

    count: int
    tokens: TokenCounts
    hot_id_limit: int
    hot_keys: list[int]
    hot_counts: list[int]

    def of(
        self, older: np.ndarray, previous: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        """Return the shard id of each trigram."""
        indices, keys = pair_keys(previous, word, self.hot_id_limit)
        hot_indices = indices[
            find_sorted_indices(np.array(self.hot_keys, np.int64), keys) >= 0
        ]
        hashes = previous.view(np.uint64) * np.uint64(HASH_BASE)
        hashes += word.view(np.uint64) * np.uint64(SECONDARY_HASH_BASE)
        hashes[hot_indices] += mix64(older[hot_indices])
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.count) >> np.uint64(32)
        ).view(np.int64)

    def in_wave(self, shard_ids: np.ndarray, wave: int) -> np.ndarray:
        """Return the indices of the shard ids that are processed in `wave`."""
        return np.flatnonzero(
            (shard_ids >= wave * self.count // NUM_WAVES)
            & (shard_ids < (wave + 1) * self.count // NUM_WAVES)
        )

    def merge(
        self,
        older: np.ndarray,
        previous: np.ndarray,
        word: np.ndarray,
        counts: np.ndarray,
    ) -> Records:
        """Sum the counts per trigram and sort by (previous, word, older)."""
        id_bits = self.tokens.id_limit.bit_length()
        # Factorizing the prefixes keeps the sort keys within 64 bits for any vocabulary.
        contexts, context_codes = factorize(previous)
        pairs, pair_codes = factorize(context_codes << id_bits | word)
        trigram_keys, counts = sum_by_key(pair_codes << id_bits | older, counts)
        bigram_keys = pairs[trigram_keys >> id_bits]
        id_mask = (1 << id_bits) - 1
        return [
            trigram_keys & id_mask,
            contexts[bigram_keys >> id_bits],
            bigram_keys & id_mask,
            counts,
        ]

    def build(self, chunks: Iterable[Records]) -> bytes:
        """Build one shard's encoded trie from partial trigram counts."""
        hot_keys = np.array(self.hot_keys, np.int64)
        hot_counts = np.array(self.hot_counts, np.int64)
        merged = [
            np.zeros_like(hot_keys),
            *np.divmod(hot_keys, self.hot_id_limit),
            np.zeros_like(hot_keys),
        ]
        for chunk in chunks:
            merged = self.merge(*concatenate([merged, chunk]))
        older, previous, word, counts = merged

        is_bigram_start = is_run_start(previous) | is_run_start(word)
        bigrams = Bigrams(
            previous[is_bigram_start],
            word[is_bigram_start],
            np.add.reduceat(counts, np.flatnonzero(is_bigram_start)),
        )
        indices, keys = pair_keys(bigrams.previous, bigrams.word, self.hot_id_limit)
        bigrams.values[indices[np.searchsorted(keys, hot_keys)]] = hot_counts
        is_trigram = (counts > 0) & (previous != BOUNDARY)
        trigrams = Trigrams(
            (np.cumsum(is_bigram_start) - 1)[is_trigram],
            older[is_trigram],
            counts[is_trigram],
        )
        return Trie.encode(*smooth(self.tokens, bigrams, trigrams))

    def values(
        self, trie: Trie, older: np.ndarray, previous: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        """Return each token's contribution to its document's score. The tokens must belong to this trie's shard."""
        scores, is_found = trie.longest_matches(older, previous, word)
        scores[~is_found] = score_unseen_bigrams(
            self.tokens, previous[~is_found], word[~is_found]
        )
        return scores


def pair_keys(
    previous: np.ndarray, word: np.ndarray, id_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and integer keys of the bigrams whose ids are both below `id_limit`."""
    indices = np.flatnonzero((previous < id_limit) & (word < id_limit))
    return indices, previous[indices] * id_limit + word[indices]
