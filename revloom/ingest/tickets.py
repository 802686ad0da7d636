"""Incremental replication of help desk tickets."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from revloom.defaults import TICKET_RUN_DAYS
from revloom.operators.quarantine import first_failed_rule, quarantine
from revloom.session import literal_rows, run_concurrently
from revloom.sources.picklists import TICKET_PRIORITIES, TICKET_STATUSES
from revloom.sources.raw import Source, Sources, landed_batches
from revloom.storage.tables import PeriodPartitioning, Store


def apply_ticket_batch(store: Store, changes: DataFrame, batch_id: str) -> None:
    """Upsert a batch's valid rows into `tickets` and quarantine invalid rows, with a reason, in `ticket_job_report`.

    An existing ticket is replaced only by a row with a later `updated_at`. Both writes are idempotent.
    """
    rejection_reason = first_failed_rule(
        {
            "missing_account": col("account_id").isNotNull(),
            "bad_priority": col("priority").isNull()
            | col("priority").isin(*TICKET_PRIORITIES),
            "bad_status": col("status").isNull() | col("status").isin(*TICKET_STATUSES),
        }
    )
    valid_df, invalid_df = quarantine(changes.withColumn("reason", rejection_reason))
    tickets_table = store.table(
        "tickets", PeriodPartitioning("created_at", "month", gather=True)
    )
    batch_key_df = literal_rows(store.spark, [(batch_id,)], "batch string")
    write_report = partial(
        store.table("ticket_job_report").replace_keys,
        batch_key_df,
        invalid_df.withColumn("batch", lit(batch_id)),
    )
    upsert_tickets = partial(
        tickets_table.keep_latest,
        valid_df.drop("landed_on"),
        ["ticket_id"],
        ["updated_at"],
    )
    run_concurrently(store.spark, [write_report, upsert_tickets])


def replicate_support_tickets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    earlier_runs: Sequence[date] = TICKET_RUN_DAYS,
) -> DataFrame:
    """Replicate the change log in batches: one per landing-date cutoff in `earlier_runs`, then the remaining rows."""
    store = Store(spark, target)
    for batch_id, batch_df in landed_batches(
        Sources.open(spark, source).raw("support_tickets"), earlier_runs
    ):
        apply_ticket_batch(store, batch_df, batch_id)
    return store.read("tickets")
