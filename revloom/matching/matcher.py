"""Suggest the best-matching columns for each logged question, and evaluate the suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    element_at,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from revloom.functions import not_null
from revloom.functions.arithmetic import coalesce_zero, ratio
from revloom.functions.text import find_all, word_tokens
from revloom.matching.relevance import pruned_relevance, relevance
from revloom.operators.columns import with_computed
from revloom.operators.ranking import top_per_key
from revloom.operators.skew import lookup, spread
from revloom.scoring.rules import DEFAULT_RULES, ScoringRules
from revloom.scoring.scorer import eligible_queries, score_queries
from revloom.session import shuffle_partitions
from revloom.sources.raw import Source, Sources

DEFAULT_MATCHES = 10


def get_logged_questions(query_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated queries that reference a model, repartitioned because each row explodes into many terms."""
    questions = (
        query_log.filter(not_null("query_id", "model_id"))
        .select("query_id", "model_id", "prompt", *extra_cols)
        .distinct()
    )
    return questions.repartition(shuffle_partitions(query_log.sparkSession), "query_id")


def with_best_columns(questions: DataFrame, models: DataFrame, count: int) -> DataFrame:
    """Add each question's `model_columns`, the `ordinals` of its top `count` matches, and their positive `scores`.

    Ties are broken by lowest ordinal, so short lists are padded with zero-score columns in catalog order. Questions
    whose model is unknown or has no columns get null.
    """
    # The collected list is bounded by the number of columns in the model's source row.
    candidate = struct(
        col("match_score").alias("score"), (-col("ordinal")).alias("tie"), "ordinal"
    )
    top_k = F.slice(sort_array(collect_list(candidate), asc=False), 1, count)
    ranked = (
        relevance(questions, models)
        .filter(col("match_score") > 0)
        .groupBy("query_id")
        .agg(top_k.alias("best"))
    )

    total_columns = size("model_columns")
    fallback_ordinals = when(
        total_columns > 0, sequence(lit(1), least(total_columns, lit(count)))
    )
    ordinals = F.slice(
        coalesce(array_union("best.ordinal", fallback_ordinals), fallback_ordinals),
        1,
        count,
    )
    with_model = lookup(
        questions.join(ranked.hint("merge"), "query_id", "left"), models, "model_id"
    )
    return with_model.withColumns(
        {"ordinals": ordinals, "scores": col("best.score")}
    ).drop("best")


def match_columns(
    questions: DataFrame, models: DataFrame, count: int = DEFAULT_MATCHES
) -> DataFrame:
    """Return the top `count` columns per (`query_id`, `model_id`, `prompt`) row, one row per match, with metadata."""
    query_tokens = array_join(word_tokens("prompt"), " ")
    matches = with_best_columns(questions, models, count).withColumn(
        "query_tokens", query_tokens
    )
    entry = element_at("model_columns", col("ordinal"))
    return matches.select("*", posexplode("ordinals").alias("at", "ordinal")).select(
        "query_id",
        (col("at") + 1).alias("match_rank"),
        "model_id",
        "ordinal",
        *[
            entry[name].alias(name)
            for name in ("column_name", "data_type", "verified_sql")
        ],
        coalesce_zero(get("scores", col("at"))).alias("match_score"),
        size("model_columns").alias("total_columns"),
        "query_tokens",
    )


def match_prompts_to_columns(
    spark: SparkSession, source: Source, count: int = DEFAULT_MATCHES
) -> DataFrame:
    """Return the top `count` columns of each logged question's model, ranked by description similarity."""
    sources = Sources.open(spark, source)
    return match_columns(
        get_logged_questions(sources.raw("query_log")),
        sources.raw("semantic_models"),
        count,
    )


def column_relevance(spark: SparkSession, source: Source) -> DataFrame:
    """Score every logged question against each column of its model that shares a term with it."""
    sources = Sources.open(spark, source)
    return relevance(
        get_logged_questions(sources.raw("query_log")), sources.raw("semantic_models")
    )


def approx_column_matches(
    spark: SparkSession,
    source: Source,
    count: int = DEFAULT_MATCHES,
    floor: float = 0.2,
) -> DataFrame:
    """Return up to `count` columns per question. Only scores below `floor` are pruned, to cut cost on large models."""
    sources = Sources.open(spark, source)
    scores = pruned_relevance(
        get_logged_questions(sources.raw("query_log")),
        sources.raw("semantic_models"),
        floor,
    )
    top_matches = top_per_key(
        scores, ["query_id"], [desc("match_score"), "ordinal"], count, "match_rank"
    )
    return top_matches.select("query_id", "ordinal", "match_rank", "match_score")


def matcher_column_coverage(
    spark: SparkSession,
    source: Source,
    count: int = DEFAULT_MATCHES,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute recall per model: the fraction of columns referenced by eligible queries that the matcher suggests."""
    references = _column_references(Sources.open(spark, source), count, rules)
    totals = references.groupBy("model_id").agg(
        count_if(col("use_no") == 0).alias("query_count"),
        F.count("*").alias("used_columns"),
        count_if("is_found").alias("found_columns"),
    )
    return totals.withColumn("coverage", ratio("found_columns", "used_columns"))


def missed_columns(
    spark: SparkSession,
    source: Source,
    count: int = DEFAULT_MATCHES,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Return columns that eligible queries referenced but the matcher missed, to flag descriptions worth rewriting."""
    references = _column_references(Sources.open(spark, source), count, rules)
    column_stats = references.groupBy(
        "model_id", "ordinal", "entry.column_name", "entry.description"
    ).agg(
        F.count("*").alias("used_by_queries"),
        count_if(~col("is_found")).alias("missed_queries"),
    )
    return column_stats.filter(col("missed_queries") > 0)


def _column_references(sources: Sources, count: int, rules: ScoringRules) -> DataFrame:
    """Return one row per eligible query and model column in its SQL, with `is_found` marking suggested columns."""
    eligible = eligible_queries(
        score_queries(spread(sources.raw("query_log"), "query_id"), rules)
    )
    identifiers = array_distinct(find_all(upper("query_text"), "[A-Z0-9_]+"))
    questions = get_logged_questions(
        eligible.withColumn("identifiers", identifiers), "identifiers"
    )
    upper_names = transform("model_columns", lambda entry: upper(entry["column_name"]))
    matches = with_best_columns(
        questions,
        sources.raw("semantic_models").withColumn("names", upper_names),
        count,
    )

    with_references = with_computed(
        matches, {"named": array_intersect("names", "identifiers")}
    )
    used_ordinals = array_compact(
        transform("names", lambda name, i: when(array_contains("named", name), i + 1))
    )
    return with_references.select(
        "*", posexplode(used_ordinals).alias("use_no", "ordinal")
    ).select(
        "model_id",
        "use_no",
        "ordinal",
        element_at("model_columns", col("ordinal")).alias("entry"),
        array_contains("ordinals", col("ordinal")).alias("is_found"),
    )
