"""Substring deduplication: remove passages that already appear in an earlier document."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, flatten

from revloom.llm.support.arrays import (
    SECONDARY_HASH_BASE,
    RollingHash,
    from_list_array,
    merge_intervals,
    lengths_to_offsets,
    find_sorted_indices,
)
from revloom.llm.support.batches import (
    with_computed_columns,
    slice_batches,
    total_text_bytes,
)
from revloom.llm.support.collisions import find_shared_keys
from revloom.llm.support.parcels import Records, choose_bucket_count
from revloom.llm.support.words import Words
from revloom.operators.skew import lookup
from revloom.storage.scratch import Steps, materialize

TYPICAL_WORD_BYTES = 6
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every span of `window` consecutive words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Every window gets two Rabin-Karp hashes: one is the
    shuffle key, and the other is used to count the documents containing it. A false positive requires a 64-bit
    collision within a bucket of about a million windows, at any corpus size. Duplicates are detected on the original
    input, and duplicate windows are merged into maximal intervals.

    Returns, per input row, `doc_id`, the `text` with those intervals removed and otherwise unchanged, `n_words`,
    `n_removed` and `removed`, the intervals as half-open ranges of zero-based word indices.

    A null text stays null and, like an empty one, has no words. Duplicates within a document, or across rows with the
    same id, are ignored. Rows with a null id are left unchanged and never matched against. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), "text")
    num_buckets = choose_bucket_count(
        spark, total_text_bytes(texts) // TYPICAL_WORD_BYTES
    )
    with Steps(spark):
        docs_with_id = texts.filter(col("doc_id").isNotNull())
        duplicates = materialize(
            find_shared_keys(docs_with_id, partial(_hash_windows, window), num_buckets)
        )
    keys_by_doc = duplicates.groupBy(col("owner").alias("doc_id")).agg(
        flatten(collect_list("keys")).alias("keys")
    )
    return with_computed_columns(
        lookup(texts, keys_by_doc, "doc_id"),
        partial(_remove_duplicate_spans, window),
        _RESULT_SCHEMA,
        "keys",
    ).drop("keys")


def _hash_windows(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        word_hashes, (starts, counts) = words.hashes(), words.windows(window)
        shuffle_keys = RollingHash(word_hashes, SECONDARY_HASH_BASE).spans(
            starts, starts + window
        )
        keys = RollingHash(word_hashes).spans(starts, starts + window)
        yield shuffle_keys, keys, np.repeat(batch["doc_id"].to_numpy(), counts)


def _remove_duplicate_spans(
    window: int, texts: pa.Array, repeated_keys: pa.Array
) -> dict:
    words = Words(texts)
    starts, counts = words.windows(window)
    keys = np.split(
        RollingHash(words.hashes()).spans(starts, starts + window).view(np.int64),
        lengths_to_offsets(counts)[1:],
    )
    duplicate_keys, duplicate_counts = from_list_array(repeated_keys)
    duplicate_keys = np.split(duplicate_keys, lengths_to_offsets(duplicate_counts)[1:])

    output_texts = list(words.texts)
    n_removed = np.zeros(len(texts), np.int64)
    removed = [[]] * len(texts)
    for row in np.flatnonzero(duplicate_counts):
        match_starts = np.flatnonzero(
            find_sorted_indices(np.sort(duplicate_keys[row]), keys[row]) >= 0
        )
        span_starts, span_ends = merge_intervals(match_starts, match_starts + window)
        n_removed[row], removed[row] = (span_ends - span_starts).sum(), list(
            zip(span_starts.tolist(), span_ends.tolist())
        )
        byte_offsets = [
            0,
            *(
                offset
                for span in words.byte_spans(row, span_starts, span_ends)
                for offset in span
            ),
            None,
        ]
        output_texts[row] = b"".join(
            output_texts[row][start:end]
            for start, end in zip(byte_offsets[0::2], byte_offsets[1::2])
        )
    text = pa.array(
        output_texts, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    ).view(pa.string())
    return {
        "text": text,
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": removed,
    }
