"""Queries that run each operator on its full table with production parameters and return per-row summaries.

`source` is a folder containing `documents`, `labels`, `benchmark` and `embeddings` as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_distinct,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from revloom.llm.decontamination import find_contamination
from revloom.llm.language_id import identify_language, train_language_profiles
from revloom.llm.line_dedup import remove_repeated_lines
from revloom.llm.mixing.mixture import assign_cyclic_weights, mix_sources
from revloom.llm.near_dedup.groups import find_near_duplicate_groups
from revloom.llm.ngram.corpus import encode_corpus
from revloom.llm.ngram.model import TrigramModel
from revloom.llm.substring_dedup import remove_repeated_windows
from revloom.llm.top_k import quantise, top_inner_products
from revloom.llm.toxicity.jobs import score_toxicity, train_toxicity
from revloom.operators.skew import spread
from revloom.storage.scratch import ScratchFolder


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return spread(read_table(spark, source, "documents"), "doc_id")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words duplicated from an earlier document, and hash the remaining words."""
    deduplicated = remove_repeated_windows(read_documents(spark, source))
    normalised_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def is_toxicity_holdout() -> Column:
    return in_fold(2, 4)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` fold (1 of 4)."""
    labels = read_table(spark, source, "labels").filter(~is_toxicity_holdout())
    model = train_toxicity(read_table(spark, source, "documents"), labels)
    scored = score_toxicity(read_documents(spark, source), model)
    return scored.select(
        "doc_id", is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    return find_near_duplicate_groups(read_documents(spark, source))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """How probable each document is under a trigram model of all but the `held_out` seventh of them."""
    held_out = in_fold(2, 7)
    corpus = encode_corpus(read_documents(spark, source), ~held_out)
    with ScratchFolder(spark) as model_dir:
        scored = TrigramModel.train(corpus, model_dir).score(corpus)
    return scored.select(
        "doc_id", held_out.alias("held_out"), *scored.drop("doc_id").columns
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 inner-product matches among all embeddings for each one whose id is divisible by 20."""
    vectors = quantise(read_table(spark, source, "embeddings"))
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and hash of the matching item ids."""
    contamination = find_contamination(
        read_documents(spark, source), read_table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with profiles trained on all but the `held_out` fold (1 of 5)."""
    held_out = in_fold(0, 5)
    profiles = train_language_profiles(
        read_table(spark, source, "documents").filter(~held_out)
    )
    predictions = identify_language(read_documents(spark, source), profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and return each document's sampled word count and shard count."""
    docs = read_table(spark, source, "documents")
    mixture = mix_sources(docs, assign_cyclic_weights(docs))
    draws_by_row = mixture.draws.groupBy("row_id")
    draw_stats = draws_by_row.agg(
        F.sum("words").alias("taken"), count_distinct("shard").alias("n_shards")
    )
    return (
        mixture.documents.join(draw_stats, "row_id", "left")
        .fillna(0, ["taken", "n_shards"])
        .drop("row_id", "source")
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with duplicates of earlier lines removed."""
    return remove_repeated_lines(read_documents(spark, source).select("doc_id", "text"))
