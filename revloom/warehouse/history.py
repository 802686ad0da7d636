"""Account history as a type 2 slowly changing dimension (SCD2): an audit trail for point-in-time reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, lit, row_number, struct

from revloom.defaults import BACKFILL_DAYS
from revloom.operators.ranking import first_rows
from revloom.operators.stacking import union_by_name
from revloom.sources.raw import Source, Sources, landed_batches
from revloom.storage.tables import PeriodPartitioning, Store

VERSION_KEY = ("account_id", "valid_from")
ATTRIBUTES = """account_name account_type industry employee_count billing_country billing_state annual_revenue_usd
    owner_id created_at is_deleted""".split()


def merge_account_history(store: Store, changes: DataFrame) -> None:
    """Merge raw account rows into `account_history`, where each version is valid over [`valid_from`, `valid_to`).

    Late-arriving versions are inserted in order. Only the batch's accounts are renumbered, and only versions that
    are new or whose validity period or version number changed are written, so the merge is idempotent.
    """
    history = store.table(
        "account_history", PeriodPartitioning("valid_from", "quarter", gather=True)
    )
    versions = changes.select(
        "account_id", col("updated_at").alias("valid_from"), *ATTRIBUTES
    )
    scd_fields = struct("valid_to", "version_no")
    stored_scd_fields = lit(None)
    if history.exists():
        existing = history.matching(changes.select("account_id"))
        versions = union_by_name(
            [
                versions,
                existing.select(*versions.columns, scd_fields.alias("stored_place")),
            ]
        )
        stored_scd_fields = col("stored_place")

    # After deduplication, an account has at most one version per day.
    window = Window.partitionBy("account_id").orderBy("valid_from")
    periods = first_rows(
        versions, VERSION_KEY, [stored_scd_fields.isNull(), "valid_from"]
    ).withColumns(
        {
            "valid_to": lead("valid_from").over(window),
            "version_no": row_number().over(window),
        }
    )
    updates = periods.filter(~scd_fields.eqNullSafe(stored_scd_fields))
    is_current = col("valid_to").isNull().alias("is_current")
    history.upsert(
        updates.select(*VERSION_KEY, "valid_to", "version_no", is_current, *ATTRIBUTES),
        VERSION_KEY,
    )


def build_account_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    earlier_runs: Sequence[date] = BACKFILL_DAYS[:-1],
) -> DataFrame:
    """Build the history in batches: one per landing date cutoff in `earlier_runs`, then one for the remaining rows."""
    store = Store(spark, target)
    for _, batch in landed_batches(
        Sources.open(spark, source).raw("accounts"), earlier_runs
    ):
        merge_account_history(store, batch)
    return store.read("account_history")


def accounts_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the version of each account that was valid on `as_of`."""
    return history.filter(
        (col("valid_from") <= as_of) & (col("is_current") | (col("valid_to") > as_of))
    )
