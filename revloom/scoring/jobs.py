"""Jobs that score a full query log and store the results."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, posexplode

from revloom.operators.skew import spread
from revloom.scoring.rules import DEFAULT_RULES, SIGNALS, ScoringRules
from revloom.scoring.scorer import (
    open_log,
    recommendation,
    score_queries,
    scores_by_query,
    signal_breakdown,
)
from revloom.sources.csv_files import QUERY_LOG_FIELDS, read_query_log
from revloom.sources.raw import Source, current_rows
from revloom.storage.tables import Store

log = logging.getLogger(__name__)


def score_query_log(
    spark: SparkSession,
    source: Source | None = None,
    target: str | None = None,
    rules: ScoringRules = DEFAULT_RULES,
    csv_exports: Sequence[str] = (),
) -> DataFrame:
    """Score either the `query_log` table of `source` or the given CSV exports, and write to `query_scores`.

    Returns the stored scores. The total and eligible query counts are logged and written to `query_score_counts`.
    """
    if (source is None) == (not csv_exports):
        raise ValueError("give either a source or CSV exports")
    queries = (
        spread(read_query_log(spark, *csv_exports), "query_id")
        if csv_exports
        else open_log(spark, source)
    )
    scores = scores_by_query(queries, rules, *SIGNALS, "total_score", "eligible")
    store = Store(spark, target)
    stored_scores = store.table("query_scores").replace(scores)
    counts = stored_scores.agg(
        count("*").alias("total_queries"),
        count_if("eligible").alias("eligible_queries"),
    )
    log.info(
        "scored %d queries, of which %d are eligible",
        *store.table("query_score_counts").replace(counts).first(),
    )
    return stored_scores


def export_score_breakdown(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Export each query with its recommendation and nested signals as JSON Lines, and read back one row per signal."""
    records = score_queries(
        current_rows("query_log", open_log(spark, source)), rules
    ).select(
        *QUERY_LOG_FIELDS,
        "total_score",
        "eligible",
        recommendation(rules).alias("recommendation"),
        signal_breakdown(rules).alias("signals"),
    )
    exported = (
        Store(spark, target)
        .table("score_breakdown", file_format="json")
        .replace(records)
    )
    return exported.select(
        "query_id", "total_score", posexplode("signals").alias("position", "signal")
    ).select(
        "query_id",
        (col("position") + 1).alias("signal_no"),
        col("signal.name").alias("signal_name"),
        "signal.passed",
        "signal.weight",
        "signal.score",
        "total_score",
        "signal.detail",
    )
