"""Command-line interface for the recurring jobs: `python -m revloom JOB --source FOLDER --target FOLDER`."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from revloom.crm.stored_reports import refresh_wide_table_reports
from revloom.crm.wide_table import build_crm_wide_table
from revloom.defaults import LOOKBACK_DAYS
from revloom.ingest.usage_feed import load_usage_feed
from revloom.matching.matcher import DEFAULT_MATCHES, match_prompts_to_columns
from revloom.plans.dashboards import refresh_dashboards
from revloom.plans.warehouse import build_warehouse, run_warehouse
from revloom.quality.profile import profile_columns
from revloom.quality.queries import run_source_tests
from revloom.quality.stored import reconcile_facts, run_stored_tests
from revloom.scoring.jobs import score_query_log
from revloom.scoring.publishing import (
    PublishConfig,
    preview_verified_queries,
    publish_queries,
)
from revloom.scoring.rules import DEFAULT_RULES, ScoringRules
from revloom.session import build_session
from revloom.sources.csv_files import load_extracts, read_query_log
from revloom.sources.raw import Sources
from revloom.storage.tables import Store
from revloom.warehouse.history import build_account_history

OPTIONS = {
    "--day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the report day, as yyyy-mm-dd",
    },
    "--lookback": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "days to look back for late changes",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the facts instead of merging changes",
    },
    "--threshold": {
        "type": int,
        "default": DEFAULT_RULES.threshold,
        "help": "the lowest eligible score",
    },
    "--csv": {
        "action": "store_true",
        "help": "the source is a CSV export of the query history",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "store only publishing_preview, not the verified queries",
    },
    "--matches": {
        "type": int,
        "default": DEFAULT_MATCHES,
        "help": "columns to suggest per question",
    },
}
MAX_DISPLAY_ROWS = 30


def _load_extracts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of CSV extracts into typed tables."""
    return profile_columns(spark, load_extracts(args.source, Store(spark, args.target)))


def _test_sources(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the data tests on the raw tables."""
    return run_source_tests(spark, args.source, args.target)


def _build_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the dimension and the facts, and test them."""
    return build_warehouse(spark, args.source, args.target, args.day)


def _run_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge recent changes into the facts."""
    runs = run_warehouse(
        spark, args.source, args.target, args.day, args.lookback, args.full_refresh
    )
    return runs.filter(runs.run_date == args.day)


def _test_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the data tests on the stored dimension and facts."""
    return run_stored_tests(spark, args.target, args.day)


def _reconcile_facts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the rows in which the facts have drifted from a full refresh."""
    drift = reconcile_facts(spark, args.source, args.target, args.day)
    return Store(spark, args.target).table("fact_drift").replace(drift)


def _merge_account_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge account changes into the stored history."""
    return build_account_history(spark, args.source, args.target, earlier_runs=())


def _refresh_wide_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the nine standard reports on the stored wide CRM table."""
    return refresh_wide_table_reports(spark, args.source, args.target, args.day)


def _build_wide_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the wide CRM table."""
    return build_crm_wide_table(spark, args.source, args.target)


def _refresh_dashboards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the sixteen metric tables."""
    return refresh_dashboards(spark, args.source, args.target, args.day)


def _load_usage_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the usage records fetched since the last run."""
    store = Store(spark, args.target)
    load_usage_feed(Sources.open(spark, args.source).raw("usage_feed"), store, args.day)
    runs = store.read("usage_control")
    return runs.filter(runs.run_date == args.day)


def _score_queries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the query log."""
    return score_query_log(
        spark,
        _get_query_sources(spark, args),
        args.target,
        ScoringRules(threshold=args.threshold),
    )


def _publish_queries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the eligible queries to the verified store."""
    sources = _get_query_sources(spark, args)
    config = PublishConfig(
        rules=ScoringRules(threshold=args.threshold),
        scored_at=datetime.now(timezone.utc),
    )
    if args.dry_run:
        preview = preview_verified_queries(spark, sources, config)
        return Store(spark, args.target).table("publishing_preview").replace(preview)
    return (
        publish_queries(sources.raw("query_log"), Store(spark, args.target), config)
        .groupBy("status")
        .count()
    )


def _match_columns(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the best columns for every logged question."""
    matches = match_prompts_to_columns(spark, args.source, args.matches)
    return Store(spark, args.target).table("column_matches").replace(matches)


def _get_query_sources(spark: SparkSession, args: Namespace) -> Sources:
    return (
        Sources.of(query_log=read_query_log(spark, args.source))
        if args.csv
        else Sources.open(spark, args.source)
    )


JOBS: dict[str, tuple[Callable[[SparkSession, Namespace], DataFrame], list[str]]] = {
    "load-extracts": (_load_extracts, []),
    "test-sources": (_test_sources, []),
    "build-warehouse": (_build_warehouse, ["--day"]),
    "run-warehouse": (_run_warehouse, ["--day", "--lookback", "--full-refresh"]),
    "test-warehouse": (_test_warehouse, ["--day"]),
    "reconcile-facts": (_reconcile_facts, ["--day"]),
    "merge-account-history": (_merge_account_history, []),
    "build-wide-table": (_build_wide_table, []),
    "refresh-wide-reports": (_refresh_wide_reports, ["--day"]),
    "refresh-dashboards": (_refresh_dashboards, ["--day"]),
    "load-usage-feed": (_load_usage_feed, ["--day"]),
    "score-queries": (_score_queries, ["--threshold", "--csv"]),
    "publish-queries": (_publish_queries, ["--threshold", "--csv", "--dry-run"]),
    "match-columns": (_match_columns, ["--matches"]),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        prog="revloom", description="Run one of the recurring analytics jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source", required=job is not _test_warehouse, help="the folder to read"
        )
        subparser.add_argument(
            "--target", required=True, help="the folder of stored tables"
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main() -> None:
    """Run the job specified on the command line and show the first rows of its stored report."""
    args = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("revloom").setLevel(logging.INFO)
    with build_session() as spark:
        args.job(spark, args).show(MAX_DISPLAY_ROWS, truncate=40)
