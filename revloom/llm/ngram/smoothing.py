"""Smoothed, quantised probabilities, precomputed so that scoring a token takes one lookup in one shard.

Uses hierarchical Dirichlet smoothing (MacKay and Peto 1995) on top of the add-one unigram model:

    P(w | v)    = (c(v w)   + a(v)   P(w))     / (c(v)   + a(v))
    P(w | u, v) = (c(u v w) + a(u v) P(w | v)) / (c(u v) + a(u v))

A context's prior strength a grows with its expected count under the unigram model, as does its number of distinct
successors. The backoff weight a / (c + a) of a two-word context is applied to the token that completes the context
rather than to the next one (Heafield, Koehn and Lavie 2012, "Language model rest costs and space-efficient storage").
The document's total is unchanged, and a token's score depends only on the n-grams that end in its last two words.
"""

import numpy as np

from revloom.llm.ngram.corpus import BOUNDARY, TokenCounts
from revloom.llm.ngram.trie import Bigrams, Trigrams

STEPS_PER_LOG10 = 256
STRENGTH, STRENGTH_EXPONENT = 4.0, 0.75


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return fixed-point log10 values, which sum exactly in any order. Rounding down keeps every total <= 0."""
    return np.floor(np.log10(probabilities) * STEPS_PER_LOG10).astype(np.int64)


def smoothing_strength(expected_count: np.ndarray) -> np.ndarray:
    return STRENGTH * (1.0 + expected_count) ** STRENGTH_EXPONENT


def smooth(
    token_counts: TokenCounts, bigrams: Bigrams, trigrams: Trigrams
) -> tuple[Bigrams, Trigrams]:
    """Convert n-gram counts to smoothed, quantised log probabilities."""
    previous_count = token_counts.of(bigrams.previous)
    previous_frequency = previous_count / max(token_counts.total, 1)
    prior = smoothing_strength(previous_count)
    bigram_prob = (bigrams.values + prior * token_counts.probability(bigrams.word)) / (
        previous_count + prior
    )

    next_prior = smoothing_strength(previous_frequency * token_counts.of(bigrams.word))
    next_backoff = np.where(
        bigrams.word == BOUNDARY, 1.0, next_prior / (bigrams.values + next_prior)
    )

    bigram_ids = trigrams.pair
    unnormalised_prob = bigram_prob[bigram_ids] + trigrams.values / smoothing_strength(
        previous_frequency[bigram_ids] * token_counts.of(trigrams.older)
    )
    return (
        Bigrams(bigrams.previous, bigrams.word, quantise(bigram_prob * next_backoff)),
        Trigrams(
            bigram_ids,
            trigrams.older,
            quantise(unnormalised_prob * next_backoff[bigram_ids]),
        ),
    )


def score_unseen_bigrams(
    token_counts: TokenCounts, previous: np.ndarray, word: np.ndarray
) -> np.ndarray:
    """Return quantised log probabilities for bigrams not seen in training."""
    previous_count = token_counts.of(previous)
    prior = smoothing_strength(previous_count)
    return quantise(prior * token_counts.probability(word) / (previous_count + prior))
