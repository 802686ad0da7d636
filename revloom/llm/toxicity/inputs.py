"""Input features for the network: each word's own embedding and the sum of its character n-gram embeddings."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from revloom.llm.support.arrays import (
    RollingHash,
    distinct,
    mix64,
    lengths_to_offsets,
    parent_indices,
    find_sorted_indices,
    concat_ranges,
    sum_by_key,
)
from revloom.llm.support.batches import iter_text_slices
from revloom.llm.support.spelling import LetterWords
from revloom.llm.toxicity.network import PADDING_INDEX, scatter_add_rows, sigmoid

NGRAM_SIZES = (3, 4, 5)
# Input row shared by all out-of-vocabulary words (those with no embedded feature).
UNKNOWN_INDEX = PADDING_INDEX + 1
# Embed the most frequent words, which provide context, and the features most predictive of the label.
COMMON_WORDS, TELLING_FEATURES = 1000, 20_000
# G-statistic thresholds: the minimum for feature selection, and the value at which signal and noise are equally likely.
MIN_SURPRISE, EVEN_ODDS_SURPRISE = 15.0, 20.0
# An n-gram in several distinct words of a text suggests a stem rather than noise, so count it up to this many times.
MAX_SPELLINGS_PER_TEXT = 4
_COUNTING_SLICE_BYTES = 500_000
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class Encoded:
    """Texts encoded as a `sequence` of input row indices, where text `i` is `sequence[first[i]:first[i + 1]]`.

    Input row `r` has `counts[r]` entries in both `features` (embedding indices) and `channels` (0 for the whole word,
    1 for an n-gram).
    """

    sequence: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    features: np.ndarray
    channels: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocab_keys: np.ndarray) -> "Encoded":
        """Encode texts using `vocab_keys`, the keys of the embedded features in ascending order."""
        # Most n-grams have no embedding, and a lookup table on the leading bits rejects them faster than binary search.
        shift = np.uint64(64 - _PREFILTER_BITS)
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[vocab_keys >> shift] = True
        parts, next_row = [], UNKNOWN_INDEX + 1
        for rows in iter_text_slices(texts):
            words, entries = LetterWords(texts[rows]), []
            for feature_type, (feature_keys, word_ids) in enumerate(_features(words)):
                candidate_idx = np.flatnonzero(prefilter[feature_keys >> shift])
                entries.append(
                    [
                        word_ids[candidate_idx],
                        find_sorted_indices(vocab_keys, feature_keys[candidate_idx]),
                        np.full(len(candidate_idx), feature_type > 0),
                    ]
                )
            entries = np.hstack(entries)
            entries = entries[:, entries[1] >= 0]
            word_ids, features, channels = entries[
                :, np.argsort(entries[0], kind="stable")
            ]
            embedded_word_ids, counts = np.unique(word_ids, return_counts=True)
            input_rows = np.full(words.spellings, UNKNOWN_INDEX, np.int32)
            input_rows[embedded_word_ids] = next_row + np.arange(len(embedded_word_ids))
            parts.append(
                [
                    input_rows[words.sequence],
                    np.diff(words.first),
                    counts,
                    features,
                    channels,
                ]
            )
            next_row += len(embedded_word_ids)
        sequence, lengths, counts, features, channels = map(np.concatenate, zip(*parts))
        return cls(
            sequence,
            lengths_to_offsets(lengths),
            np.pad(counts, (UNKNOWN_INDEX + 1, 0)),
            features,
            channels,
        )

    def window_starts(self, width: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of overlapping windows that cover every word.

        The last window of each text is aligned to the end of that text.
        """
        lengths = np.diff(self.first)
        max_starts = np.maximum(lengths - width, 0)
        counts = (lengths > 0) * (1 - (-max_starts // stride))
        text_idx = parent_indices(counts)
        return text_idx, self.first[text_idx] + np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride, max_starts[text_idx]
        )


class WindowBatch:
    """A batch of windows, reindexed to only the input rows they reference."""

    def __init__(
        self, encoded: Encoded, text: np.ndarray, starts: np.ndarray, width: int
    ):
        positions = starts + np.arange(width)[:, None]
        rows = np.where(
            positions < encoded.first[text + 1],
            encoded.sequence.take(positions, mode="clip"),
            PADDING_INDEX,
        )
        is_used = np.zeros(len(encoded.counts), bool)
        is_used[rows] = is_used[PADDING_INDEX] = True
        self.windows = (np.cumsum(is_used) - 1)[rows]
        counts = encoded.counts[is_used]
        entries = concat_ranges(
            lengths_to_offsets(encoded.counts)[:-1][is_used], counts
        )
        self._features = encoded.features[entries]
        self._cells = 2 * parent_indices(counts) + encoded.channels[entries]
        self._rows = len(counts)

    def inputs(self, embeddings: np.ndarray) -> np.ndarray:
        return scatter_add_rows(
            self._cells, embeddings[self._features], 2 * self._rows
        ).reshape(self._rows, -1)

    def embedding_gradient(
        self, input_grad: np.ndarray, num_features: int
    ) -> np.ndarray:
        return scatter_add_rows(
            self._features,
            input_grad.reshape(2 * self._rows, -1)[self._cells],
            num_features,
        )


def compute_duplicate_weights(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return sample weights that sum to about 1 for each group of near-duplicate texts.

    This stops incidental words in duplicated texts from appearing predictive.
    """
    fingerprints = []
    for rows in iter_text_slices(texts):
        words = LetterWords(texts[rows])
        starts = np.arange(len(words.sequence))
        ends = np.minimum(starts + 5, np.repeat(words.first[1:], np.diff(words.first)))
        shingles = mix64(
            RollingHash(words.word_keys()[words.sequence]).spans(starts, ends)
        )
        fingerprints += [
            part.max(initial=0) for part in np.split(shingles, words.first[1:-1])
        ]
    _, group_ids, group_sizes = np.unique(
        np.array(fingerprints) + labels.astype(np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    return 1 / group_sizes[group_ids]


def select_features(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of the features to embed and their toxicity log odds, shrunk where evidence is weak."""
    keys = np.zeros(0, np.uint64)
    doc_freqs = np.zeros((0, 3), np.float32)
    for rows in iter_text_slices(texts, _COUNTING_SLICE_BYTES):
        slice_keys, slice_doc_freqs = _compute_document_frequencies(
            LetterWords(texts[rows]), labels[rows], weights[rows]
        )
        keys, doc_freqs = sum_by_key(
            np.concatenate([keys, slice_keys]),
            np.concatenate([doc_freqs, slice_doc_freqs]),
        )

    clean_freq, toxic_freq, word_freq = doc_freqs.astype(np.float64).T
    prior = (toxic_freq.sum() + 1) / (clean_freq.sum() + toxic_freq.sum() + 2)
    expected = (clean_freq + toxic_freq) * np.array([[1 - prior], [prior]])
    g_statistic = 2 * (
        np.log(np.maximum([clean_freq, toxic_freq], 1e-9) / expected)
        * [clean_freq, toxic_freq]
    ).sum(axis=0)
    log_odds = np.log(
        (toxic_freq + prior) / (clean_freq + 1 - prior) * (1 - prior) / prior
    )

    predictive_idx = _top_k_indices(
        np.where(log_odds > 0, g_statistic, 0), TELLING_FEATURES, MIN_SURPRISE
    )
    selected_idx = np.union1d(
        predictive_idx, _top_k_indices(word_freq, COMMON_WORDS, 0.01 * weights.sum())
    )
    return (
        keys[selected_idx],
        (np.maximum(log_odds, 0) * sigmoid((g_statistic - EVEN_ODDS_SURPRISE) / 2))[
            selected_idx
        ],
    )


def _features(words: LetterWords) -> Iterator[Sequence[np.ndarray]]:
    """Yield (feature keys, word ids), first for whole words and then for each n-gram size."""
    yield words.word_keys(), np.arange(words.spellings)
    yield from map(words.gram_keys, NGRAM_SIZES)


def _compute_document_frequencies(
    words: LetterWords, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature keys and their weighted document frequencies: clean, toxic and (whole words only) total."""
    feature_keys, word_ids = map(np.concatenate, zip(*_features(words)))
    keys, features = np.unique(feature_keys, return_inverse=True)
    is_word = np.isin(np.arange(len(keys)), features[: words.spellings])
    counts = np.bincount(word_ids)
    features = features[np.argsort(word_ids, kind="stable")]

    text_word_pairs = distinct(
        parent_indices(np.diff(words.first)) << 32 | words.sequence
    )
    text_idx = text_word_pairs >> 32
    word_idx = text_word_pairs & 0xFFFFFFFF
    entries = concat_ranges(lengths_to_offsets(counts)[word_idx], counts[word_idx])
    text_feature_pairs, pair_counts = np.unique(
        np.repeat(text_idx, counts[word_idx]) << 32 | features[entries],
        return_counts=True,
    )
    text_idx = text_feature_pairs >> 32
    feature_idx = text_feature_pairs & 0xFFFFFFFF
    weighted_counts = weights[text_idx] * np.minimum(
        pair_counts, MAX_SPELLINGS_PER_TEXT
    )
    doc_freqs = np.bincount(
        2 * feature_idx + labels[text_idx], weighted_counts, 2 * len(keys)
    ).reshape(-1, 2)
    return keys, np.column_stack([doc_freqs, is_word * doc_freqs.sum(axis=1)]).astype(
        np.float32
    )


def _top_k_indices(values: np.ndarray, k: int, threshold: float) -> np.ndarray:
    eligible = np.flatnonzero(values > threshold)
    return eligible[np.argsort(-values[eligible], kind="stable")[:k]]
