"""Derive scores, bands and recommendations from signals. Scoring is a projection and needs no shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    size,
    struct,
    upper,
    when,
)

from revloom.functions.text import normalize_sql, coalesce_empty
from revloom.operators.columns import with_computed
from revloom.operators.skew import spread
from revloom.scoring import signals
from revloom.scoring.rules import DEFAULT_RULES, SIGNALS, ScoringRules
from revloom.sources.raw import Source, Sources


def open_log(spark: SparkSession, source: Source) -> DataFrame:
    """Read the raw query log with enough partitions to parallelize downstream pattern matching."""
    return spread(Sources.open(spark, source).raw("query_log"), "query_id")


def score_queries(
    query_log: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add the six signals, `total_score` and `eligible` to rows with `prompt`, `query_text` and `execution_status`.

    Also adds the underlying features (`large_tables`, `tables`, `keyword_count`, `matched_count`).
    """
    sql, keywords = col("_sql"), col("_keywords")
    normalized_df = query_log.withColumns(
        {
            "_sql": normalize_sql("query_text"),
            "_keywords": signals.extract_stems(upper("prompt"), rules.stop_words),
        }
    )
    features_df = normalized_df.withColumns(
        {
            "large_tables": signals.referenced_large_tables(sql, rules.large_tables),
            "tables": signals.extract_table_references(sql),
            "keyword_count": size(keywords),
            "matched_count": signals.count_matched_stems(
                keywords, signals.extract_stems(sql)
            ),
        }
    )
    signal_columns = {
        "no_cross_join": signals.no_cross_join(sql),
        "filters_on_large_tables": signals.filters_on_large_tables(
            sql, col("large_tables")
        ),
        "fully_qualified_names": signals.fully_qualified_names(col("tables")),
        "table_names_match_prompt": signals.table_names_match_prompt(
            col("keyword_count"), col("matched_count"), rules.min_keyword_percent
        ),
        "no_select_star": signals.no_select_star(sql),
        "execution_success": signals.execution_success(col("execution_status")),
    }
    signals_df = with_computed(features_df, signal_columns).drop("_sql", "_keywords")
    total_score = sum(_points(name, rules) for name in SIGNALS)
    return signals_df.withColumns(
        {"total_score": total_score, "eligible": total_score >= rules.threshold}
    )


def scores_by_query(
    query_log: DataFrame, rules: ScoringRules, *columns: str
) -> DataFrame:
    """Return the given score or log columns per `query_id`. Deduplicates after scoring to avoid shuffling text."""
    return score_queries(query_log, rules).select("query_id", *columns).distinct()


def eligible_queries(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter("eligible")


def score_band(rules: ScoringRules) -> Column:
    score = col("total_score")
    return (
        when(score >= rules.threshold, "eligible")
        .when(score >= rules.near_threshold, "near")
        .otherwise("below")
    )


def failed_signals() -> Column:
    """Return a scored query's failed signal names as a comma-separated string, in reporting order."""
    return concat_ws(", ", *[when(~col(name), name) for name in SIGNALS])


def recommendation(rules: ScoringRules) -> Column:
    fix_message = format_string(
        "Scores %s the threshold; fix: %s", score_band(rules), failed_signals()
    )
    return when(col("eligible"), "Ready to publish").otherwise(fix_message)


def signal_breakdown(rules: ScoringRules) -> Column:
    """Return a scored query's six signals as an array of (name, passed, weight, score, detail) structs."""
    details = _details(rules)
    return array(
        *[
            struct(
                lit(name).alias("name"),
                col(name).alias("passed"),
                lit(rules.weights[name]).alias("weight"),
                _points(name, rules).alias("score"),
                details[name].alias("detail"),
            )
            for name in SIGNALS
        ]
    )


def _points(signal: str, rules: ScoringRules) -> Column:
    return when(col(signal), rules.weights[signal]).otherwise(0)


def _details(rules: ScoringRules) -> dict[str, Column]:
    def format_list(label: str, names: Column) -> Column:
        return concat(lit(f"{label}: "), array_join(array_distinct(names), ", "))

    large_tables = col("large_tables")
    tables = col("tables")
    return {
        "no_cross_join": when(col("no_cross_join"), "Has no cross join").otherwise(
            "Has a cross join, which multiplies rows"
        ),
        "filters_on_large_tables": when(size(large_tables) == 0, "Reads no large table")
        .when(
            col("filters_on_large_tables"),
            format_list("Filters its large tables", large_tables),
        )
        .otherwise(format_list("Scans large tables without WHERE or ON", large_tables)),
        "fully_qualified_names": when(size(tables) == 0, "Names no table")
        .when(
            col("fully_qualified_names"),
            "Names every table with its database and schema",
        )
        .otherwise(
            format_list(
                "Lacks a database or schema",
                F.filter(tables, lambda name: ~signals.is_qualified(name)),
            )
        ),
        "table_names_match_prompt": format_string(
            f"Uses %d of the prompt's %d keywords; {rules.min_keyword_percent}%% are needed",
            "matched_count",
            "keyword_count",
        ),
        "no_select_star": when(col("no_select_star"), "Lists its columns").otherwise(
            "Selects all columns"
        ),
        "execution_success": format_string(
            "Ended with status '%s'", coalesce_empty("execution_status")
        ),
    }
