"""Load the usage feed into daily recipe and connection tables, quarantining invalid records."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from revloom.defaults import FEED_RUN_DAYS, REPORT_DAY
from revloom.functions.dates import load_timestamp
from revloom.ingest.usage_records import (
    ASSET_KEY,
    ASSET_KINDS,
    ASSET_VERSION,
    select_counts_for_kind,
    daily_asset_counts,
    validate_records,
    revalidate_malformed_records,
)
from revloom.ingest.watermarks import ControlTable
from revloom.operators.quarantine import quarantine
from revloom.operators.ranking import latest_rows
from revloom.operators.skew import spread
from revloom.operators.stacking import union_by_name
from revloom.session import run_concurrently
from revloom.sources.raw import Source, Sources
from revloom.storage.scratch import materialize, materialized
from revloom.storage.tables import PeriodPartitioning, Store

DAILY_PARTITIONING = PeriodPartitioning("usage_date", "day", gather=True)
DAY_KEY = ("workspace_id", "usage_date")


@contextmanager
def split_feed(feed: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse the feed once and yield typed valid records, and rejected records with their reason and payload."""
    with materialized(validate_records(spread(feed, "record_id"))) as validated:
        valid, rejected = quarantine(revalidate_malformed_records(validated))
        yield valid.drop("payload"), rejected.select(
            "record_id", "fetched_at", "reason", "payload"
        )


def quarantine_usage_records(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write valid records to `usage_records` and invalid ones to `usage_rejects`, and return the rejects."""
    store = Store(spark, target)
    records = store.table("usage_records")
    rejects = store.table("usage_rejects")
    with split_feed(Sources.open(spark, source).raw("usage_feed")) as (valid, rejected):
        run_concurrently(
            spark, [partial(records.replace, valid), partial(rejects.replace, rejected)]
        )
    return rejects.read()


def daily_recipe_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count active and total recipes per workspace and day from the full feed, without writing any tables."""
    return select_counts_for_kind(
        _count_feed_assets(Sources.open(spark, source).raw("usage_feed")), "recipe"
    )


def daily_connection_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count active and total connections per workspace and day from the full feed."""
    return select_counts_for_kind(
        _count_feed_assets(Sources.open(spark, source).raw("usage_feed")), "connection"
    )


def _count_feed_assets(feed: DataFrame) -> DataFrame:
    with split_feed(feed) as (valid, _):
        return materialize(
            daily_asset_counts(latest_rows(valid, ASSET_KEY, ASSET_VERSION))
        )


def apply_usage_batch(store: Store, records: DataFrame, batch: str) -> None:
    """Report a batch's rejected records, upsert its valid ones, and recompute counts for affected workspace-days.

    `usage_assets` keeps the latest record per asset and day, so corrections and stale duplicates are handled
    correctly regardless of which batch they arrive in. Applying a batch is idempotent.
    """
    assets = store.table("usage_assets", DAILY_PARTITIONING)
    loaded_at = load_timestamp()

    def write_counts(counts: DataFrame, kind: str) -> None:
        rows = select_counts_for_kind(counts, kind).withColumn("loaded_at", loaded_at)
        store.table(f"daily_{kind}s", DAILY_PARTITIONING).replace_keys(
            rows.select(*DAY_KEY), rows
        )

    with split_feed(records) as (valid, rejected):
        report = partial(
            store.table("usage_job_report").put_batch,
            rejected.withColumn("batch", lit(batch)),
            batch,
        )
        upsert = partial(
            assets.keep_latest, valid.drop("fetched_at"), ASSET_KEY, ASSET_VERSION
        )
        run_concurrently(store.spark, [report, upsert])
        with materialized(
            daily_asset_counts(assets.matching(valid.select(*DAY_KEY).distinct()))
        ) as counts:
            run_concurrently(
                store.spark,
                [partial(write_counts, counts, kind) for kind in ASSET_KINDS],
            )


def load_usage_feed(feed: DataFrame, store: Store, run_date: date) -> None:
    """Incrementally load records fetched after the watermark in `usage_control`, then advance the watermark.

    Invalid records never fail the run. A failed write does, and the next run retries the same records.
    """
    control = ControlTable(store, "usage_control", "fetched_at", "timestamp_ntz")
    control.run("usage_assets", run_date, feed, partial(apply_usage_batch, store))


def read_daily_asset_counts(store: Store) -> DataFrame:
    """Return the union of both daily tables, with one row per workspace, kind and day."""
    return union_by_name(
        store.read(f"daily_{kind}s").select(
            "workspace_id",
            lit(kind).alias("kind"),
            "usage_date",
            col(f"active_{kind}s").alias("active_assets"),
            col(f"total_{kind}s").alias("total_assets"),
        )
        for kind in ASSET_KINDS
    )


def ingest_usage_feed(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    earlier_runs: Sequence[date] = FEED_RUN_DAYS,
    run_date: date = REPORT_DAY,
) -> DataFrame:
    """Ingest the feed incrementally: the records fetched before each date in `earlier_runs`, then the remainder."""
    feed = Sources.open(spark, source).raw("usage_feed")
    store = Store(spark, target)
    for day in earlier_runs:
        load_usage_feed(
            feed.filter(col("fetched_at") < lit(day).cast("timestamp_ntz")), store, day
        )
    load_usage_feed(feed, store, run_date)
    return read_daily_asset_counts(store)
