"""Encode documents as blocks of token ids. The vocabulary stays in a DataFrame, so it can grow to any size."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    shiftleft,
)

from revloom.llm.support.arrays import lengths_to_offsets
from revloom.llm.support.batches import slice_batches
from revloom.llm.support.parcels import pack_records, unpack_records
from revloom.llm.support.words import LOWER_CASE, Words
from revloom.operators.ranking import with_exclusive_running_totals
from revloom.operators.skew import lookup
from revloom.storage.scratch import Steps, materialize

# BOUNDARY ends a document and is the context of its first word. UNKNOWN is any out-of-vocabulary word. Word ids follow.
BOUNDARY, UNKNOWN, FIRST_WORD_ID = 0, 1, 2
# A row id packs the partition id, the block index within the partition and the row index within the block. A block of
# 2**23 bytes has at most that many rows.
ROW_BITS, _BLOCK_BITS = 23, 16
# A word's block-local id is packed into the low bits, below its global id.
_LOCAL_ID_BITS = 27
_MAX_LISTED_IDS = 1 << 17

_ROW_METADATA_SCHEMA = "first_row long, doc_ids array<long>, is_training array<boolean>, lengths array<long>"


@dataclass(frozen=True)
class TokenCounts:
    """Run-length encoded training token counts. Ids are ordered by descending count, giving one run per distinct count.

    N tokens have fewer than sqrt(2 N) distinct counts, so this fits in every task's memory.
    """

    first_ids: list[int]
    counts: list[int]
    id_limit: int
    total: int
    distinct: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's count. Most tokens are frequent words, which use a lookup table to avoid a binary search."""
        counts = np.array(self.counts)
        bounds = np.array([*self.first_ids, self.id_limit])
        result = np.repeat(counts, np.diff(np.minimum(bounds, _MAX_LISTED_IDS))).take(
            ids, mode="clip"
        )
        rare_indices = np.flatnonzero(ids >= _MAX_LISTED_IDS)
        result[rare_indices] = counts[
            np.searchsorted(bounds, ids[rare_indices], "right") - 1
        ]
        return result

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities, treating all unknown words as one extra token."""
        return (self.of(ids) + 1) / (self.total + self.distinct + 1)

    def ids_above(self, threshold: int) -> int:
        """Return an exclusive upper bound on the ids of tokens that occur more than `threshold` times."""
        runs = zip(self.first_ids[FIRST_WORD_ID:], self.counts[FIRST_WORD_ID:])
        return next(
            (first_id for first_id, count in runs if count <= threshold), self.id_limit
        )


@dataclass(frozen=True)
class Vocabulary:
    """The mapping from each training `word` to its `word_id`, plus the token counts."""

    words: DataFrame
    counts: TokenCounts


@dataclass(frozen=True)
class Corpus:
    """An encoded corpus with one row per block of documents. Read the blocks with `Block.all_in`."""

    blocks: DataFrame
    vocabulary: Vocabulary


class Block:
    """Consecutive documents as a flat token id array. Document `i` has `lengths[i]` tokens, ending in `BOUNDARY`."""

    def __init__(self, row: pa.RecordBatch):
        self.doc_ids = row["doc_ids"].flatten()
        self.rows = row["first_row"][0].as_py() + np.arange(len(self.doc_ids))
        self.is_training = row["is_training"].flatten().to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"].flatten().to_numpy()
        (self.tokens,) = unpack_records(row["tokens"][0].as_py())

    @classmethod
    def all_in(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Block"]:
        return map(cls, _iter_rows(batches))

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, lengths_to_offsets(self.lengths)[:-1])

    def training_tokens(self) -> np.ndarray:
        return self.tokens[np.repeat(self.is_training, self.lengths)]


def encode_corpus(
    docs: DataFrame, is_training: Column, vocabulary: Vocabulary | None = None
) -> Corpus:
    """Encode documents as token ids: split on ASCII whitespace, lowercase A to Z and append `BOUNDARY`.

    If no `vocabulary` is given, one is built from the rows where `is_training` is true. Only each block's distinct
    words are shuffled for the vocabulary join. A null text is treated as empty and encodes to just `BOUNDARY`. Every
    row is included, even if its `doc_id` is null or duplicated. Other columns are ignored.
    """
    input_df = docs.select(
        col("doc_id").cast("long"),
        is_training.eqNullSafe(True).alias("is_training"),
        "text",
    )
    with Steps(docs.sparkSession) as steps:
        blocks = steps.store(
            input_df.mapInArrow(
                _tokenize_batches,
                f"{_ROW_METADATA_SCHEMA}, tokens binary, words array<binary>, uses array<long>",
            )
        )
        vocabulary = vocabulary or _build_vocabulary(blocks)
        block_words = blocks.select(
            "first_row", posexplode("words").alias("number", "word")
        )
        matches_by_block = lookup(
            block_words, vocabulary.words, "word", "inner"
        ).groupBy("first_row")
        packed_id = shiftleft("word_id", _LOCAL_ID_BITS) + col("number")
        id_mappings = steps.store(
            matches_by_block.agg(collect_list(packed_id).alias("ids"))
        )
        blocks_with_ids = blocks.drop("words", "uses").join(
            id_mappings, "first_row", "left"
        )
        return Corpus(
            materialize(
                blocks_with_ids.mapInArrow(
                    _remap_token_ids, f"{_ROW_METADATA_SCHEMA}, tokens binary"
                )
            ),
            vocabulary,
        )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield dictionary-encoded blocks, whose tokens index into the block's own list of distinct `words`."""
    for block_id, batch in enumerate(
        slice_batches(batches, 2**ROW_BITS),
        TaskContext.get().partitionId() << _BLOCK_BITS,
    ):
        words = Words(batch["text"], LOWER_CASE)
        distinct_words, local_ids = words.dictionary()
        training_mask = np.repeat(
            batch["is_training"].to_numpy(zero_copy_only=False), words.counts
        )
        yield pa.record_batch(
            {
                "first_row": [block_id << ROW_BITS],
                "doc_ids": _to_single_list_array(batch["doc_id"]),
                "is_training": _to_single_list_array(batch["is_training"]),
                "lengths": _to_single_list_array(words.counts + 1),
                "tokens": [pack_records([local_ids])],
                "words": _to_single_list_array(
                    pc.binary_slice(distinct_words, 0, -1).cast(pa.binary())
                ),
                "uses": _to_single_list_array(
                    np.bincount(local_ids[training_mask], minlength=len(distinct_words))
                ),
            }
        )


def _build_vocabulary(blocks: DataFrame) -> Vocabulary:
    partial_counts = blocks.select(
        inline(arrays_zip("words", "uses")).alias("word", "uses")
    ).filter("uses > 0")
    with Steps(blocks.sparkSession) as steps:
        word_counts = steps.store(
            partial_counts.groupBy("word").agg(F.sum("uses").alias("count"))
        )
        ranked = with_exclusive_running_totals(
            word_counts, [desc("count"), "word"], {"rank": lit(1)}, steps.store
        )
        words = materialize(
            ranked.select(
                "word", (col("rank") + FIRST_WORD_ID).alias("word_id"), "count"
            )
        )

    runs = words.groupBy("count").agg(
        F.min("word_id").alias("first_id"), F.count("*").alias("words")
    )
    runs = sorted((first_id, count, size) for count, first_id, size in runs.collect())
    num_training_docs = (
        blocks.select(explode("is_training").alias("flag")).filter("flag").count()
    )
    vocab_size = sum(size for _, _, size in runs)
    counts = TokenCounts(
        first_ids=[BOUNDARY, UNKNOWN, *(first_id for first_id, _, _ in runs)],
        counts=[num_training_docs, 0, *(count for _, count, _ in runs)],
        id_limit=FIRST_WORD_ID + vocab_size,
        total=num_training_docs + sum(count * size for _, count, size in runs),
        distinct=vocab_size + bool(num_training_docs),
    )
    return Vocabulary(words, counts)


def _remap_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        (local_ids,), packed_ids = (
            unpack_records(row["tokens"][0].as_py()),
            row["ids"].flatten().to_numpy(),
        )
        word_ids = np.full(local_ids.max(initial=0) + 1, UNKNOWN)
        word_ids[packed_ids & (1 << _LOCAL_ID_BITS) - 1] = packed_ids >> _LOCAL_ID_BITS
        tokens = np.insert(
            word_ids[local_ids],
            np.cumsum(row["lengths"].flatten().to_numpy() - 1),
            BOUNDARY,
        )
        yield row.drop_columns(["tokens", "ids"]).append_column(
            "tokens", pa.array([pack_records([tokens])])
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
