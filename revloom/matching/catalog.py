"""The column catalog of the semantic models, and the term index over its descriptions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    arrays_zip,
    col,
    concat,
    element_at,
    get,
    inline,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    zip_with,
)

from revloom.functions.arithmetic import coalesce_zero
from revloom.functions.text import word_tokens
from revloom.session import shuffle_partitions
from revloom.sources.raw import Source, Sources


def explode_model_columns(models: DataFrame) -> DataFrame:
    """Explode `model_columns` into one row per entry, with its 1-based `ordinal` and the model's column count."""
    total_columns = size("model_columns").alias("total_columns")
    entries = models.select(
        "model_id",
        total_columns,
        posexplode("model_columns").alias("position", "entry"),
    )
    return entries.select(
        "model_id", (col("position") + 1).alias("ordinal"), "entry.*", "total_columns"
    )


def count_terms(texts: DataFrame, id_cols: Sequence[str], text_col: str) -> DataFrame:
    """Return one row per text and `term`, with its `term_count` and the text's sum of squares, `squared_counts`.

    Terms are word unigrams and bigrams. They are counted within each row by run-length encoding the sorted term array.
    """
    words = col("words")
    terms = col("terms")
    run_ends = col("run_ends")
    bigrams = zip_with(
        words,
        F.slice(words, 2, size(words)),
        lambda left, right: concat(left, lit(" "), right),
    )
    end_positions = transform(
        terms, lambda term, i: when(~term.eqNullSafe(get(terms, i + 1)), i + 1)
    )
    counts = transform(
        run_ends, lambda end, i: end - coalesce_zero(get(run_ends, i - 1))
    )
    squared_counts = aggregate("counts", lit(0.0), lambda acc, count: acc + count**2)
    return (
        texts.select(*id_cols, word_tokens(text_col).alias("words"))
        .withColumn("terms", sort_array(concat(words, array_compact(bigrams))))
        .withColumn("run_ends", array_compact(end_positions))
        .withColumn("counts", counts)
        .withColumn("squared_counts", squared_counts)
        .select(
            "*",
            inline(
                arrays_zip(run_ends.alias("end"), col("counts").alias("term_count"))
            ),
        )
        .select(
            *id_cols,
            element_at(terms, col("end")).alias("term"),
            "term_count",
            "squared_counts"
        )
    )


def idf(doc_freq: Column) -> Column:
    """Compute the smoothed inverse document frequency over a corpus of a model's descriptions plus one question."""
    return log((col("total_columns") + 2) / (doc_freq + 1)) + 1


def compute_term_weights(models: DataFrame) -> DataFrame:
    """Compute each description's per-term TF-IDF `weight` and squared norm, assuming the question shares no terms.

    Each model is a single source row, so its statistics fit in one task and only the model rows are shuffled.
    """
    partitioned_models = models.repartition(
        shuffle_partitions(models.sparkSession), "model_id"
    )
    return (
        count_terms(
            explode_model_columns(partitioned_models),
            ["model_id", "total_columns", "ordinal"],
            "description",
        )
        .withColumn(
            "description_count",
            F.count("*").over(Window.partitionBy("term", "model_id")).cast("int"),
        )
        .withColumn("weight", col("term_count") * idf(col("description_count")))
        .withColumn(
            "squared_length",
            F.sum(col("weight") ** 2).over(Window.partitionBy("ordinal", "model_id")),
        )
    )


def flatten_semantic_models(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full column catalog, with one row per model column, numbered in list order."""
    return explode_model_columns(Sources.open(spark, source).raw("semantic_models"))


def description_term_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Index column descriptions by unigram and bigram, with raw and L2-normalised TF-IDF weights."""
    return compute_term_weights(
        Sources.open(spark, source).raw("semantic_models")
    ).select(
        "model_id",
        "ordinal",
        "term",
        "term_count",
        "description_count",
        "weight",
        (col("weight") / sqrt("squared_length")).alias("unit_weight"),
    )
