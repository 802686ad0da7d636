"""Identify a text's language from word frequencies, backing off to character n-grams for out-of-vocabulary words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from revloom.llm.support.arrays import (
    parent_indices,
    find_sorted_indices,
    concat_ranges,
    find_runs,
)
from revloom.llm.support.batches import with_computed_columns, slice_batches
from revloom.llm.support.sampling import sample_training_data
from revloom.llm.support.spelling import LetterWords

UNDETERMINED = "und"
# Lookup order: the whole word (size 0), then its character n-grams of these sizes.
BACKOFF_SIZES = (0, 6, 5, 4, 3, 2, 1)
# The log10 frequency assigned to a feature that was seen only in other languages.
UNSEEN_LOG_FREQUENCY = -7.0


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log frequencies of words and n-grams, stored as `gains` relative to an unseen feature.

    Feature `keys[i]` has `counts[i]` entries starting at `starts[i]`; each entry is a language index and a gain.
    """

    names: list[str]
    keys: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def word_gains(self, words: LetterWords) -> np.ndarray:
        """Return the mean gain of known features per distinct word and language, at the first matching backoff size."""
        gains = np.zeros((words.spellings, len(self.names)))
        pending = np.arange(words.spellings)
        for size in BACKOFF_SIZES:
            keys, word_ids = (
                words.gram_keys(size, pending) if size else (words.word_keys(), pending)
            )
            features = find_sorted_indices(self.keys, keys.view(np.int64))
            features, word_ids = features[features >= 0], word_ids[features >= 0]
            match_counts = np.bincount(word_ids, minlength=words.spellings)
            entries = concat_ranges(self.starts[features], self.counts[features])
            entry_word_ids = np.repeat(word_ids, self.counts[features])
            flat_indices = entry_word_ids * len(self.names) + self.languages[entries]
            np.add.at(
                gains.reshape(-1),
                flat_indices,
                self.gains[entries] / match_counts[entry_word_ids],
            )
            pending = pending[match_counts[pending] == 0]
        return gains

    def predict(self, texts: pa.Array) -> dict:
        if not self.names:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = LetterWords(texts)
        counts = np.diff(words.first)
        rows = parent_indices(counts)
        gains = self.word_gains(words).T
        totals = np.stack(
            [np.bincount(rows, gain[words.sequence], len(texts)) for gain in gains],
            axis=1,
        )
        # Words are not independent, so assume the evidence grows with the square root of the word count.
        odds = 10.0 ** (
            (totals - totals.max(axis=1, keepdims=True))
            / np.sqrt(np.maximum(counts, 1))[:, None]
        )
        predictions = np.array(self.names, object)[totals.argmax(axis=1)]
        return {
            "lang_pred": np.where(counts > 0, predictions, UNDETERMINED),
            "score": (counts > 0) / odds.sum(axis=1),
        }


def train_language_profiles(
    docs: DataFrame, max_documents: int = 20_000, max_bytes: int = 8_000_000
) -> LanguageProfiles:
    """Build language profiles by counting words and character n-grams per `lang` in a sample of whole texts.

    The `max_documents` and `max_bytes` limits are split equally across languages to balance rare and common ones. The
    profiles have at most a few entries per sampled byte, which bounds their broadcast size. Rows with a null `lang` or
    `text` are ignored, and duplicate texts count once. `doc_id` is used only for sampling.
    """
    rows = docs.select(
        xxhash64("doc_id", "lang").alias("key"),
        col("lang").cast("string").alias("label"),
        "text",
    )
    sample = sample_training_data(
        rows.select("key", "label"),
        rows.select("key", "text"),
        max_documents,
        max_bytes,
    )
    feature_counts = sample.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "draw"
    ).mapInArrow(_count_features, "label string, size long, key long, count long")
    table = (
        feature_counts.groupBy("label", "size", "key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    names = sorted(table["label"].unique().to_pylist())
    table = table.set_column(
        0, "language", pc.index_in(table["label"], pa.array(names, pa.string()))
    ).sort_by("key")
    languages, sizes, keys, counts = (column.to_numpy() for column in table.columns)
    group_ids = sizes * len(names) + languages
    gains = np.maximum(
        np.log10(counts / np.bincount(group_ids, counts)[group_ids])
        - UNSEEN_LOG_FREQUENCY,
        0,
    )
    starts, lengths = find_runs(keys)
    return LanguageProfiles(
        names,
        keys[starts],
        np.int32(starts),
        np.int32(lengths),
        languages,
        np.float32(gains),
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace `lang_pred` and `score`, the confidence from 0 to 1, without a shuffle.

    Uses every word in `text` and no other column. In-vocabulary words are scored by their log frequency in each
    language, and other words by their longest known character n-grams. Ties go to the first language name. Null texts
    and texts without letters get `und` with score 0, as do all texts if the profiles are empty.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(vars(profiles))
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs,
        lambda texts: LanguageProfiles(**broadcast_profiles.value).predict(texts),
        schema,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for label in batch["label"].unique():
            words = LetterWords(batch["text"].filter(pc.equal(batch["label"], label)))
            word_counts = np.bincount(words.sequence, minlength=words.spellings)
            for size in BACKOFF_SIZES:
                keys, word_ids = (
                    words.gram_keys(size)
                    if size
                    else (words.word_keys(), np.arange(words.spellings))
                )
                constants = {
                    "label": pa.repeat(label, len(keys)),
                    "size": np.full(len(keys), size),
                }
                yield pa.record_batch(
                    {
                        **constants,
                        "key": keys.view(np.int64),
                        "count": word_counts[word_ids],
                    }
                )
