"""TF-IDF cosine similarity between each question and the column descriptions of its model.

A question's corpus is its model's descriptions plus the question itself, so in principle the weights differ for every
question. However, a question only increments the document frequency (`holders`) of its own terms by one. The index
therefore stores each description's squared norm assuming no shared terms, and each shared term adds a correction:

    dot product  = sum over shared terms of  question count * description count * idf(holders + 1)^2
    |descr.|^2   = indexed norm^2 + sum over shared terms of  count^2 * (idf(holders + 1)^2 - idf(holders)^2)

A single join on model and term then covers all questions, and never generates pairs with no shared terms.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    desc,
    inline,
    length,
    lit,
    map_from_entries,
    nvl,
    sign,
    sqrt,
    struct,
    transform,
)

from revloom.functions.arithmetic import coalesce_zero
from revloom.matching.catalog import (
    explode_model_columns,
    idf,
    count_terms,
    compute_term_weights,
)
from revloom.operators.skew import lookup
from revloom.session import shuffle_partitions
from revloom.storage.scratch import materialize

SCORE_SCALE = 10_000

# Descriptions of this total length have under 700,000 terms, which keeps the index under 150 MB.
MAX_BROADCAST_CHARACTERS = 1_000_000


def relevance(questions: DataFrame, models: DataFrame) -> DataFrame:
    """Compute `shared_terms` and `match_score` for every (`query_id`, `ordinal`) pair that shares a term."""
    terms = _question_terms(questions, _term_index(models))
    return _scores(_aggregate_pair_sums(terms.select("*", inline("postings"))))


def pruned_relevance(
    questions: DataFrame, models: DataFrame, floor: float
) -> DataFrame:
    """Compute the same exact scores as `relevance`, but prune many of the pairs that score below `floor`.

    A question's most common terms are "minor" while their cumulative share of its norm is below `floor`: by the
    Cauchy-Schwarz inequality, a description that shares only these terms scores below `floor`. They have the longest
    posting lists and can be identified from counts alone, so their postings are never fetched. The remaining terms
    generate the candidates. Minor terms are then looked up only for candidates whose upper bound reaches `floor`.
    """
    floor -= 1 / SCORE_SCALE
    index = _description_term_index(models)
    doc_freq_window = Window.partitionBy("query_id").orderBy(desc("holders"))
    cumulative_share = sqrt(
        F.sum("squared_weight").over(doc_freq_window) / col("question_squared_length")
    )
    doc_freqs = index.select("model_id", "term", "total_columns", "holders").distinct()
    terms = materialize(
        _question_terms(questions, doc_freqs).withColumn("share", cumulative_share)
    )
    minor_terms = (
        terms.filter(col("share") < floor)
        .groupBy("query_id", "model_id")
        .agg(
            F.max("share").alias("minor_share"),
            F.max(idf(col("holders")) / idf(col("holders") + 1)).alias("stretch"),
            collect_list(struct("term", "gain", "correction")).alias("minor_terms"),
        )
    )

    posting = struct("ordinal", "count", "squared_length", "commoner_weight")
    posting_lists = index.groupBy("model_id", "term").agg(
        collect_list(posting).alias("postings")
    )
    major_terms = lookup(
        terms.filter(col("share") >= floor),
        posting_lists,
        ["model_id", "term"],
        "inner",
    )
    hits = major_terms.repartition(
        shuffle_partitions(major_terms.sparkSession), "query_id"
    ).select("*", inline("postings"))
    sums = _aggregate_pair_sums(
        hits, F.min("commoner_weight").alias("commoner_weight")
    ).join(minor_terms, "query_id", "left")
    # Minor terms can only match the description's more common terms, and shrink its norm by at most a `stretch` factor.
    max_minor_score = coalesce_zero("minor_share") * sqrt(
        col("commoner_weight") / col("squared_length")
    )
    candidates = sums.filter(
        (_cosine() + max_minor_score) * nvl("stretch", lit(1.0)) >= floor
    )
    return _scores(_add_minor_terms(candidates, index))


def _description_term_index(models: DataFrame) -> DataFrame:
    """Return one row per description and term, with the total squared weight of its more common terms, rounded up."""
    doc_freq_window = Window.partitionBy("ordinal", "model_id").orderBy(desc("holders"))
    prefix_weight = F.sum(col("weight") ** 2).over(
        doc_freq_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    index = compute_term_weights(models).withColumnsRenamed(
        {"term_count": "count", "description_count": "holders"}
    )
    return materialize(
        index.withColumn("commoner_weight", ceil(coalesce_zero(prefix_weight))).drop(
            "weight"
        )
    )


def _add_minor_terms(sums: DataFrame, index: DataFrame) -> DataFrame:
    """Update each pair's sums with the question's `minor_terms` that occur in the description."""
    term_counts = map_from_entries(
        collect_list(struct("term", col("count").cast("double")))
    ).alias("counts")
    with_counts = lookup(
        sums,
        index.groupBy("model_id", "ordinal").agg(term_counts),
        ["model_id", "ordinal"],
    )

    def add_contributions(
        col_name: str, delta_fn: Callable[[Column, Column], Column]
    ) -> Column:
        deltas = transform(
            "minor_terms",
            lambda entry: coalesce_zero(delta_fn(entry, col("counts")[entry.term])),
        )
        return col(col_name) + coalesce_zero(
            aggregate(deltas, lit(0.0), lambda acc, x: acc + x)
        )

    return with_counts.withColumns(
        {
            "shared_terms": add_contributions(
                "shared_terms", lambda entry, count: sign(count)
            ),
            "dot": add_contributions("dot", lambda entry, count: count * entry.gain),
            "squared_length": add_contributions(
                "squared_length", lambda entry, count: count * count * entry.correction
            ),
        }
    )


def _term_index(models: DataFrame) -> DataFrame:
    """Build an inverted index with one row per model and term. `postings` is bounded by the model's column count.

    The planner would underestimate the index size from the compressed descriptions, so their measured length
    determines the join strategy: a broadcast join for a small index, otherwise a sort-merge join.
    """
    (total_chars,) = (
        explode_model_columns(models)
        .agg(coalesce_zero(F.sum(length("description"))))
        .first()
    )
    posting = struct("ordinal", col("term_count").alias("count"), "squared_length")
    by_term = compute_term_weights(models).groupBy("term", "model_id", "total_columns")
    index = by_term.agg(
        F.count("*").alias("holders"), collect_list(posting).alias("postings")
    )
    return index.hint(
        "broadcast" if total_chars <= MAX_BROADCAST_CHARACTERS else "merge"
    )


def _question_terms(questions: DataFrame, index: DataFrame) -> DataFrame:
    """Inner-join each question's terms to its model's index, and add the question's squared norm.

    The result is partitioned by question, so downstream steps, including exploding the postings, need no
    shuffle and are not skewed by popular models.
    """
    terms = count_terms(questions, ["query_id", "model_id"], "prompt")
    shared_terms = lookup(terms, index, ["model_id", "term"], "inner")
    count = col("term_count")
    doc_freq = col("holders")
    question_window = Window.partitionBy("query_id")
    squared_idf = idf(doc_freq + 1) ** 2
    unseen_squared_idf = idf(lit(1)) ** 2
    # Compute the question's squared norm as if no term were shared, then correct for the lower IDF of shared terms.
    norm_correction = F.sum(count**2 * (unseen_squared_idf - squared_idf)).over(
        question_window
    )
    return shared_terms.repartition(
        shuffle_partitions(questions.sparkSession), "query_id"
    ).withColumns(
        {
            "squared_weight": count**2 * squared_idf,
            "gain": count * squared_idf,
            "correction": squared_idf - idf(doc_freq) ** 2,
            "question_squared_length": col("squared_counts") * unseen_squared_idf
            - norm_correction,
        }
    )


def _aggregate_pair_sums(hits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `hits` (one row per question, description and shared term) into each pair's cosine components."""
    count = col("count").cast("double")
    return hits.groupBy("query_id", "ordinal").agg(
        F.count("*").alias("shared_terms"),
        F.sum(count * col("gain")).alias("dot"),
        (F.max("squared_length") + F.sum(count * count * col("correction"))).alias(
            "squared_length"
        ),
        F.max("question_squared_length").alias("question_squared_length"),
        *extra_aggs,
    )


def _cosine() -> Column:
    return col("dot") / sqrt(col("question_squared_length") * col("squared_length"))


def _scores(sums: DataFrame) -> DataFrame:
    """Compute each pair's cosine similarity, rounded to four decimal places."""
    score = F.floor(_cosine() * SCORE_SCALE + 0.5) / SCORE_SCALE
    return sums.select(
        "query_id",
        "ordinal",
        col("shared_terms").cast("int"),
        score.alias("match_score"),
    )
