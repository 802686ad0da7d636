"""Detect benchmark questions and answers in training documents."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, nvl, pmod, xxhash64

from revloom.llm.support.arrays import merge_intervals
from revloom.llm.support.batches import with_computed_columns, slice_batches
from revloom.llm.support.words import ALPHANUMERIC, Words
from revloom.storage.scratch import Steps

_HITS_TYPE = (
    "array<struct<start_word: long, end_word: long, start_char: long, end_char: long>>"
)
_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, hits {_HITS_TYPE}"
# Use one character per byte so that the automaton's match offsets are byte offsets.
_BYTE_ENCODING = "latin-1"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    max_pattern_bytes: int = 4_000_000,
) -> DataFrame:
    """Flag the words in `docs` covered by an n-gram of `window` words from a benchmark item.

    `benchmark` has `item_id` and `text`; a question and its answers can be rows with the same id. Both inputs are
    normalised the same way: A to Z are lower-cased, and non-alphanumeric ASCII characters separate words. An item
    shorter than `window` words forms a single n-gram. All n-grams go into one Aho-Corasick automaton, which scans each
    text once. The documents are not shuffled.

    The n-grams' total size is checked before broadcasting. An automaton takes about 50 times that size in every Python
    worker, so above `max_pattern_bytes` they are sharded across automata that scan sequentially with the same result.

    Returns every input row with these columns added or replaced: `n_words`; `n_hit`; `item_ids`, the matched items as
    sorted strings; `hits`, the maximal spans of matched words as half-open word and character ranges in the original
    text; and `contaminated`, true if there is a match and at least `min_percent` of the words are matched.

    Null and empty texts in either input have no words. Matching uses only the text, so ids may be null or duplicated.
    Duplicate items count once, and an item with a null id produces hits but is omitted from `item_ids`.
    """
    spark = docs.sparkSession
    items = benchmark.select(col("item_id").cast("string"), "text")
    source = docs.withColumns(
        {"item_ids": array().cast("array<string>"), "hits": array().cast(_HITS_TYPE)}
    )
    with Steps(spark) as steps:
        patterns = steps.store(
            items.mapInArrow(
                partial(_generate_patterns, window), "pattern binary, item_id string"
            )
        )
        total_bytes = (
            patterns.agg(
                F.sum(length("pattern") + nvl(length("item_id"), lit(0)))
            ).first()[0]
            or 1
        )
        num_shards = ceil(total_bytes / max_pattern_bytes)
        for shard_index in range(num_shards):
            shard = patterns.filter(
                pmod(xxhash64("pattern", "item_id"), num_shards) == shard_index
            )
            automaton = spark.sparkContext.broadcast(
                _build_automaton(shard.distinct().toArrow())
            )
            scanned = with_computed_columns(
                source,
                partial(_scan_texts, automaton),
                _RESULT_SCHEMA,
                "item_ids",
                "hits",
            )
            if shard_index < num_shards - 1:
                source = steps.store(scanned, replacing=source)
        steps.keep(source)
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    return scanned.withColumn("contaminated", is_contaminated)


def _generate_patterns(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's word n-grams, padded with spaces so they match whole words only."""
    for batch in slice_batches(batches):
        patterns, item_ids = [], []
        for item_id, text in zip(
            batch["item_id"].to_pylist(),
            batch["text"].cast(pa.large_binary()).to_pylist(),
        ):
            words = (text or b"").translate(ALPHANUMERIC).split()
            for start in range(max(len(words) - window + 1, bool(words))):
                patterns.append(b" ".join([b"", *words[start : start + window], b""]))
                item_ids.append(item_id)
        yield pa.record_batch(
            {
                "pattern": pa.array(patterns, pa.binary()),
                "item_id": pa.array(item_ids, pa.string()),
            }
        )


def _build_automaton(
    patterns: pa.Table,
) -> tuple[ahocorasick.Automaton, np.ndarray, list[set[str]]]:
    """Build an automaton that reports pattern ids, and return it with each pattern's word count and item ids."""
    items = defaultdict(set)
    for pattern, item_id in zip(
        patterns["pattern"].to_pylist(), patterns["item_id"].to_pylist()
    ):
        items[pattern].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(items):
        automaton.add_word(pattern.decode(_BYTE_ENCODING), pattern_id)
    automaton.make_automaton()
    return (
        automaton,
        np.array([pattern.count(b" ") - 1 for pattern in items]),
        [ids - {None} for ids in items.values()],
    )


def _scan_texts(
    shared: Broadcast, texts: pa.Array, earlier_items: pa.Array, earlier_hits: pa.Array
) -> dict:
    automaton, lengths, items = shared.value
    words = Words(texts, ALPHANUMERIC)
    data, offsets = words.spaced()
    # With a leading space, `offsets` points at the space before each word, which is where a match ends.
    normalised = " " + data.tobytes().decode(_BYTE_ENCODING)
    item_ids = earlier_items.to_pylist()
    hits = earlier_hits.to_pylist()
    for row, (start, end) in enumerate(
        pairwise(offsets[words.first].tolist() if items else [])
    ):
        if matches := list(automaton.iter(normalised[start : end + 1])):
            end_offsets, pattern_ids = np.array(matches).T
            ends = np.searchsorted(offsets, start + end_offsets) - words.first[row]
            prior = np.array(
                [(hit["start_word"], hit["end_word"]) for hit in hits[row]], np.int64
            ).reshape(-1, 2)
            spans = merge_intervals(
                np.append(ends - lengths[pattern_ids], prior[:, 0]),
                np.append(ends, prior[:, 1]),
            )
            hits[row] = _add_char_offsets(words, row, *spans)
            item_ids[row] = sorted(
                set(item_ids[row]).union(*[items[i] for i in set(pattern_ids.tolist())])
            )
    n_hit = [
        sum(hit["end_word"] - hit["start_word"] for hit in row_hits)
        for row_hits in hits
    ]
    return {"n_words": words.counts, "n_hit": n_hit, "item_ids": item_ids, "hits": hits}


def _add_char_offsets(
    words: Words, row: int, starts: np.ndarray, ends: np.ndarray
) -> list[dict]:
    """Add character offsets to one text's word ranges, which must be in ascending order."""
    text = words.texts[row]
    byte_offsets = [
        0,
        *(pos for span in words.byte_spans(row, starts, ends) for pos in span),
    ]
    offsets = list(
        accumulate(
            len(text[start:end].decode(errors="replace"))
            for start, end in pairwise(byte_offsets)
        )
    )
    return [
        {
            "start_word": start,
            "end_word": end,
            "start_char": start_char,
            "end_char": end_char,
        }
        for start, end, start_char, end_char in zip(
            starts.tolist(), ends.tolist(), offsets[0::2], offsets[1::2]
        )
    ]
