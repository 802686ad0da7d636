"""Reports on the scored query log and audits of individual quality signals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    upper,
    when,
)
from pyspark.sql.types import DecimalType

from revloom.functions.dates import month_start
from revloom.functions.money import total
from revloom.functions.text import normalize_sql
from revloom.operators.ranking import number_rows
from revloom.scoring import signals
from revloom.scoring.rules import DEFAULT_RULES, SIGNALS, STOP_WORDS, ScoringRules
from revloom.scoring.scorer import (
    score_band,
    eligible_queries,
    failed_signals,
    open_log,
    score_queries,
    scores_by_query,
)
from revloom.sources.raw import Source


def rank_scored_queries(
    spark: SparkSession, source: Source, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Rank queries by score, with each query's verdict, score band and, if ineligible, failed signals."""
    scores = scores_by_query(
        open_log(spark, source), rules, *SIGNALS, "total_score", "eligible"
    )
    return number_rows(scores, [desc("total_score"), "query_id"]).select(
        "place",
        "query_id",
        "total_score",
        when(col("eligible"), "YES").otherwise("NO").alias("verdict"),
        score_band(rules).alias("band"),
        when(~col("eligible"), failed_signals()).alias("fixes"),
    )


def score_summary(
    spark: SparkSession,
    source: Source,
    rules: ScoringRules = DEFAULT_RULES,
    thresholds: Sequence[int] = (70, 80, 90, 100),
) -> DataFrame:
    """For each threshold, count all queries, eligible queries, and eligible queries that failed to run."""
    summaries = [
        struct(
            lit(threshold).alias("threshold"),
            count("*").alias("total_queries"),
            count_if(col("total_score") >= threshold).alias("eligible_queries"),
            count_if(
                (col("total_score") >= threshold) & ~col("execution_success")
            ).alias("eligible_failed_runs"),
        )
        for threshold in thresholds
    ]
    scores = scores_by_query(
        open_log(spark, source), rules, "total_score", "execution_success"
    )
    return scores.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def signal_failure_summary(
    spark: SparkSession, source: Source, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """For each signal, count the failing queries and those that would become eligible by fixing only that signal."""

    def summarize_signal(signal: str) -> Column:
        would_pass = ~col("eligible") & (
            col("total_score") + rules.weights[signal] >= rules.threshold
        )
        return struct(
            lit(signal).alias("signal_name"),
            count_if(~col(signal)).alias("failed_queries"),
            count_if(~col(signal) & would_pass).alias("one_fix_away"),
        )

    scores = scores_by_query(
        open_log(spark, source), rules, *SIGNALS, "total_score", "eligible"
    )
    return scores.agg(array(*map(summarize_signal, SIGNALS)).alias("summaries")).select(
        inline("summaries")
    )


def eligible_query_list(
    spark: SparkSession, source: Source, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct queries eligible for publishing, with their prompt, SQL, status and score."""
    eligible = eligible_queries(score_queries(open_log(spark, source), rules))
    return eligible.select(
        "query_id", "prompt", "query_text", "execution_status", "total_score"
    ).distinct()


def scan_cost_by_score_band(
    spark: SparkSession, source: Source, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate bytes scanned and rows produced by compute warehouse, month and score band."""
    metrics = ("bytes_scanned", "rows_produced")
    scores = scores_by_query(
        open_log(spark, source),
        rules,
        "warehouse_name",
        "start_time",
        "total_score",
        *metrics,
    )
    groups = scores.groupBy(
        "warehouse_name",
        month_start("start_time").alias("start_month"),
        score_band(rules).alias("band"),
    )
    return groups.agg(
        count("*").alias("query_count"),
        avg("total_score").alias("mean_score"),
        *[
            total(col(name).cast(DecimalType(20, 0)), scale=0).alias(name)
            for name in metrics
        ],
    )


def large_table_filter_audit(
    spark: SparkSession, source: Source, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """List the large tables each query references and whether its SQL contains WHERE or ON anywhere."""
    sql = col("sql")
    large_table = explode(
        signals.referenced_large_tables(sql, rules.large_tables)
    ).alias("large_table")
    has_filter = signals.has_filter(sql).alias("has_filter")
    return (
        _read_normalized_sql(spark, source)
        .select("query_id", large_table, has_filter)
        .distinct()
    )


def table_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List each query's table references with their position and whether they are fully qualified."""
    tables = posexplode(signals.extract_table_references(col("sql"))).alias(
        "position", "table_reference"
    )
    return (
        _read_normalized_sql(spark, source)
        .select("query_id", tables)
        .distinct()
        .select(
            "query_id",
            (col("position") + 1).alias("reference_no"),
            "table_reference",
            signals.is_qualified(col("table_reference")).alias("fully_qualified"),
        )
    )


def prompt_keyword_match(
    spark: SparkSession,
    source: Source,
    rules: ScoringRules = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Count the prompt keywords matched in each query's SQL, both with and without stop words."""

    def build_count_columns(prefix: str) -> list[Column]:
        prompt_stems = col(f"{prefix}stems")
        return [
            size(prompt_stems).alias(f"{prefix}keyword_count"),
            signals.count_matched_stems(prompt_stems, col("sql_stems")).alias(
                f"{prefix}matched_count"
            ),
        ]

    def build_result_columns(prefix: str) -> list[Column]:
        keyword_count = col(f"{prefix}keyword_count")
        matched_count = col(f"{prefix}matched_count")
        passed = signals.table_names_match_prompt(
            keyword_count, matched_count, rules.min_keyword_percent
        )
        return [keyword_count, matched_count, passed.alias(f"{prefix}passed")]

    stems = open_log(spark, source).select(
        "query_id",
        signals.extract_stems(upper("query_text")).alias("sql_stems"),
        signals.extract_stems(upper("prompt")).alias("stems"),
        signals.extract_stems(upper("prompt"), stop_words).alias("content_stems"),
    )
    counts = stems.select(
        "query_id", *build_count_columns(""), *build_count_columns("content_")
    ).distinct()
    return counts.select(
        "query_id", *build_result_columns(""), *build_result_columns("content_")
    )


def _read_normalized_sql(spark: SparkSession, source: Source) -> DataFrame:
    return open_log(spark, source).select(
        "query_id", normalize_sql("query_text").alias("sql")
    )
