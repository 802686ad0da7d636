"""Training the sharded trigram model and scoring texts with it."""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from revloom.llm.ngram.corpus import (
    ROW_BITS,
    Block,
    Corpus,
    TokenCounts,
    Vocabulary,
    encode_corpus,
)
from revloom.llm.ngram.shards import NUM_WAVES, Shards, pair_keys, extract_trigrams
from revloom.llm.ngram.smoothing import STEPS_PER_LOG10
from revloom.llm.ngram.trie import open_trie, write_trie
from revloom.llm.support import parcels
from revloom.llm.support.arrays import mix64, sum_by_key
from revloom.llm.support.parcels import Records
from revloom.operators.stacking import union_by_name
from revloom.storage.files import Folder
from revloom.storage.scratch import Steps, materialize

# A bigram is a hot key only if its count exceeds this fraction of all tokens, which bounds the number of hot keys.
MIN_HOT_SHARE = 1 / 250_000


@dataclass(frozen=True)
class TrigramModel:
    """A model folder with the vocabulary, one trie file per shard and `model.json`. All executors need access to it."""

    uri: str
    shards: Shards
    vocabulary: Vocabulary

    @classmethod
    def train(
        cls, corpus: Corpus, model_dir: str, shard_tokens: int = 1_000_000
    ) -> "TrigramModel":
        """Count every trigram in the training documents, without pruning, and save the model to a new folder.

        The number of tries grows with the corpus, and each is built by one task from about `shard_tokens` tokens.
        With no training documents, the model assigns probability 1 to every document.
        """
        spark = corpus.blocks.sparkSession
        tokens = corpus.vocabulary.counts
        corpus.vocabulary.words.write.parquet(f"{model_dir}/vocabulary")
        hot_threshold = max(shard_tokens // 4, int(tokens.total * MIN_HOT_SHARE))
        num_shards = parcels.choose_bucket_count(spark, tokens.total, shard_tokens)
        shards = Shards(
            num_shards,
            tokens,
            *_find_hot_pairs(
                corpus.blocks, tokens.ids_above(hot_threshold), hot_threshold
            ),
        )

        build = partial(_build_shard, shards, Folder(spark, model_dir).uri())
        with Steps(spark) as steps:
            waves = (
                parcels.bucket_records(
                    corpus.blocks, partial(_count_trigrams, shards, wave), num_shards
                )
                for wave in range(NUM_WAVES)
            )
            built_shards = union_by_name(
                [
                    steps.store(parcels.shuffle_and_reduce(counts, build, "id long"))
                    for counts in waves
                ]
            )
            if built_shards.count() < num_shards:
                empty_shards = spark.range(num_shards).join(
                    built_shards, "id", "left_anti"
                )
                steps.store(
                    empty_shards.mapInArrow(
                        partial(_build_empty_shards, build), "id long"
                    )
                )
        Folder(spark, model_dir).create_text("model.json", json.dumps(asdict(shards)))
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TrigramModel":
        metadata = json.loads(Folder(spark, model_dir).read_text("model.json"))
        shards = Shards(**{**metadata, "tokens": TokenCounts(**metadata["tokens"])})
        vocabulary = Vocabulary(
            spark.read.parquet(f"{model_dir}/vocabulary"), shards.tokens
        )
        return cls(Folder(spark, model_dir).uri(), shards, vocabulary)

    def score(self, docs: DataFrame | Corpus) -> DataFrame:
        """Score raw documents, or a corpus already encoded with this model's vocabulary.

        Tokens are shuffled by shard and tasks memory-map one trie at a time, so the model is never broadcast.

        Returns, per input row, `doc_id`; `n_tokens`; `n_known`, the number of in-vocabulary tokens; `train_tokens`;
        `base_score`, the add-one unigram log10 probability; and `score`, the trigram log10 probability.
        """
        corpus = (
            docs
            if isinstance(docs, Corpus)
            else encode_corpus(docs, lit(False), self.vocabulary)
        )
        if corpus.vocabulary.counts != self.shards.tokens:
            raise ValueError("the corpus was encoded with another vocabulary")
        blocks, shards = corpus.blocks, self.shards
        num_result_buckets = parcels.choose_bucket_count(
            blocks.sparkSession, blocks.count(), per_bucket=1
        )
        lookup_fn = partial(_look_up_trigrams, shards, self.uri, num_result_buckets)
        with Steps(blocks.sparkSession) as steps:
            partial_scores = []
            for wave in range(NUM_WAVES):
                requests = parcels.bucket_records(
                    blocks, partial(_emit_lookup_requests, shards, wave), shards.count
                )
                results = parcels.shuffle_and_rebucket(
                    requests, lookup_fn, num_result_buckets, whole_buckets=False
                )
                partial_scores.append(
                    steps.store(
                        parcels.shuffle_and_reduce(
                            results, _sum_scores_by_row, "row long, steps long"
                        )
                    )
                )
            scores = (
                union_by_name(partial_scores)
                .groupBy("row")
                .agg((F.sum("steps") / STEPS_PER_LOG10).alias("score"))
            )
            schema = "row long, doc_id long, n_tokens long, n_known long, train_tokens long, base_score double"
            unigram_scores = blocks.mapInArrow(
                partial(_score_unigrams, shards.tokens), schema
            )
            return materialize(unigram_scores.join(scores, "row").drop("row"))


def _find_hot_pairs(
    blocks: DataFrame, id_limit: int, threshold: int
) -> tuple[int, list[int], list[int]]:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.all_in(batches):
            _, keys = pair_keys(
                *extract_trigrams(block.training_tokens())[1:], id_limit
            )
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), ["key", "uses"]
            )

    pair_counts = (
        blocks.mapInArrow(count_pairs, "key long, uses long")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"))
    )
    hot_pairs = sorted(pair_counts.filter(col("uses") > threshold).collect())
    return id_limit, [key for key, _ in hot_pairs], [count for _, count in hot_pairs]


def _count_trigrams(
    shards: Shards, wave: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Records]:
    for block in Block.all_in(batches):
        trigrams = extract_trigrams(block.training_tokens())
        wave_indices = shards.in_wave(shards.of(*trigrams), wave)
        *trigrams, counts = shards.merge(
            *parcels.take(trigrams, wave_indices), np.ones_like(wave_indices)
        )
        yield [shards.of(*trigrams), *trigrams, counts]


def _build_shard(
    shards: Shards, uri: str, shard: int, chunks: Iterator[Records]
) -> Iterator[pa.RecordBatch]:
    write_trie(f"{uri}/{shard}.trie", shards.build(chunks))
    yield pa.record_batch({"id": [shard]})


def _build_empty_shards(
    build: partial, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            yield from build(shard, [])


def _emit_lookup_requests(
    shards: Shards, wave: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Records]:
    for block in Block.all_in(batches):
        trigrams = extract_trigrams(block.tokens)
        shard_ids = shards.of(*trigrams)
        wave_indices = shards.in_wave(shard_ids, wave)
        yield parcels.take(
            [shard_ids, np.repeat(block.rows, block.lengths), *trigrams], wave_indices
        )


def _look_up_trigrams(
    shards: Shards, uri: str, homes: int, shard: int, chunks: Iterator[Records]
) -> Iterator[Records]:
    trie = open_trie(f"{uri}/{shard}.trie")
    for token_row_ids, *trigrams in chunks:
        row_ids, quantised_scores = sum_by_key(
            token_row_ids, shards.values(trie, *trigrams)
        )
        yield [mix64(row_ids >> ROW_BITS) % np.uint64(homes), row_ids, quantised_scores]


def _sum_scores_by_row(_: int, chunks: Iterator[Records]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        yield pa.record_batch(list(sum_by_key(*chunk)), ["row", "steps"])


def _score_unigrams(
    tokens: TokenCounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in Block.all_in(batches):
        yield pa.record_batch(
            {
                "row": block.rows,
                "doc_id": block.doc_ids,
                "n_tokens": block.lengths,
                "n_known": block.sums((tokens.of(block.tokens) > 0).astype(np.int64)),
                "train_tokens": np.full(len(block.rows), tokens.total),
                "base_score": block.sums(np.log10(tokens.probability(block.tokens))),
            }
        )
