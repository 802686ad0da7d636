"""Pipeline that turns raw documents into a shuffled training mixture.

Each stage takes the previous stage's output and `sf_dir`, the directory containing the `labels` and `benchmark`
tables. All stages except the last preserve the input columns. Stages accept null IDs and text, duplicate rows and
empty tables; a document without text passes every filter and contributes nothing to the mixture.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from revloom.llm.decontamination import find_contamination
from revloom.llm.line_dedup import remove_repeated_lines
from revloom.llm.mixing.mixture import assign_cyclic_weights, mix_sources
from revloom.llm.near_dedup.groups import drop_near_duplicates
from revloom.llm.queries import read_documents, read_table, is_toxicity_holdout
from revloom.llm.support.words import WORD_PATTERN
from revloom.llm.toxicity.jobs import score_toxicity, train_toxicity
from revloom.storage.scratch import Steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the documents it predicts are toxic.

    A document of any length is dropped if any of its windows is toxic. Predictions depend only on the text, so
    duplicate rows get the same result.
    """
    model = train_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_toxicity_holdout())
    )
    return (
        score_toxicity(_wrap_rows(docs), model)
        .filter("predicted = 0")
        .select("document.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words as a result.

    `n_chars` is recomputed when the text changes. Duplicate rows get the same result; rows with a null ID are unchanged.
    """
    deduplicated = remove_repeated_lines(_wrap_rows(docs))
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = col("n_lines_removed") == 0
    document = when(is_unchanged, col("document")).otherwise(document).alias("document")
    return (
        deduplicated.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .select(document)
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the first document of each near-duplicate group. All rows with a null ID are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Nothing is dropped if the benchmark is empty."""
    contamination = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.filter("NOT contaminated").select("document.*")


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample into shuffled shards, using the corpus word count as the budget and cyclic source weights of 1, 2, 3.

    The null source sorts last, and each row is treated as a separate document. Only its ID, source and text are kept.
    """
    return mix_sources(docs, assign_cyclic_weights(docs)).shards()


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is written to the checkpoint directory as Parquet and read back."""
    docs = read_documents(spark, sf_dir)
    with Steps(spark) as steps:
        for _, stage in STAGES:
            docs = steps.store(stage(spark, docs, sf_dir), replacing=docs)
        steps.keep(docs)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the ID, the text and the full row as a struct, so operator outputs cannot collide with input columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
