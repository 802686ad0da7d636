"""Full and incremental loads of the dimension and fact tables.

An incremental load selects records whose `updated_at` is after the fact table's high-water mark (its maximum
`updated_at`) minus a lookback window. Late changes outside that window are missed, and account changes propagate
only to reloaded rows; a full refresh fixes both.
"""

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from revloom.defaults import FIRST_REVENUE_MONTH, LOOKBACK_DAYS, REPORT_DAY
from revloom.functions.dates import load_timestamp
from revloom.operators.merging import changed_since
from revloom.operators.skew import prune_lookup_table
from revloom.sources.raw import Sources
from revloom.storage.scratch import materialized
from revloom.storage.tables import PeriodPartitioning, Store, Table
from revloom.warehouse import models, staging
from revloom.warehouse.revenue import revenue_spans

# Partitioning by update month isolates cold records in partitions that a merge rarely has to rewrite.
PARTITION_BY_UPDATE_MONTH = PeriodPartitioning("updated_at", "month", gather=True)
PARTITION_BY_SNAPSHOT_MONTH = PeriodPartitioning("snapshot_date", "month")


@dataclass(frozen=True)
class Run:
    """Configuration for one load. Each table records the `label` of the last run that wrote it."""

    report_day: date = REPORT_DAY
    first_month: date = FIRST_REVENUE_MONTH
    lookback_days: int = LOOKBACK_DAYS
    full_refresh: bool = False
    label: str = ""
    loaded_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("loaded_at", load_timestamp(self.loaded_at))

    def months(self) -> tuple[date, date]:
        """Return the first and last month of the reporting period."""
        return self.first_month.replace(day=1), self.report_day.replace(day=1)

    def notes(self) -> dict[str, str]:
        first_month, last_month = self.months()
        return {
            "run": self.label,
            "first_month": str(first_month),
            "last_month": str(last_month),
        }


def load_dim_accounts(sources: Sources, store: Store, run: Run) -> DataFrame:
    """Overwrite the account dimension table."""
    accounts = models.dim_accounts(staging.stage_accounts(sources.raw("accounts")))
    return store.table("dim_accounts").replace(accounts, run.notes())


def load_fact_opportunities(
    sources: Sources, accounts: DataFrame, store: Store, run: Run
) -> DataFrame:
    """Load the opportunity fact table."""
    table = store.table("fact_opportunities", PARTITION_BY_UPDATE_MONTH)
    raw = sources.raw("opportunities")
    leads = sources.raw("leads")

    def build_fact(df: DataFrame, dimension: DataFrame) -> DataFrame:
        return run.stamp(
            models.fact_opportunities(staging.stage_opportunities(df), dimension, leads)
        )

    if (is_recent := _incremental_filter(table, run)) is None:
        return table.replace(build_fact(raw, accounts), run.notes())
    recent = raw.filter(is_recent)
    table.upsert(
        build_fact(recent, _referenced_accounts(recent, accounts)),
        ["opportunity_id"],
        run.notes(),
    )
    return table.read()


def load_fact_usage(
    sources: Sources, accounts: DataFrame, store: Store, run: Run
) -> DataFrame:
    """Load the usage fact table. Incremental loads rewrite only the months with a new or corrected snapshot."""
    table = store.table("fact_usage", PARTITION_BY_SNAPSHOT_MONTH)
    raw = sources.raw("platform_usage")

    def build_fact(df: DataFrame, dimension: DataFrame) -> DataFrame:
        return run.stamp(models.fact_usage(staging.stage_usage(df), dimension))

    if (is_recent := _incremental_filter(table, run)) is None:
        return table.replace(build_fact(raw, accounts), run.notes())
    recent = raw.filter(is_recent)
    table.upsert(
        build_fact(recent, _referenced_accounts(recent, accounts)),
        ["workspace_id", "snapshot_date"],
        run.notes(),
    )
    return table.read()


def load_fact_arr(
    sources: Sources, accounts: DataFrame, store: Store, run: Run
) -> DataFrame:
    """Load the recurring revenue fact table.

    A contract is rebuilt if it changed recently, or if it has revenue in a month that the previous run did not cover.
    All its existing rows are replaced, so a shortened or terminated contract loses some or all of its months.
    """
    table = store.table("fact_arr", PARTITION_BY_UPDATE_MONTH)
    raw = sources.raw("contracts")

    def build_fact(contracts: DataFrame, dimension: DataFrame) -> DataFrame:
        return run.stamp(
            models.fact_arr(contracts, dimension, run.first_month, run.report_day)
        )

    if (is_recent := _incremental_filter(table, run)) is None:
        return table.replace(
            build_fact(staging.stage_contracts(raw), accounts), run.notes()
        )

    to_rebuild = staging.stage_contracts(raw.filter(is_recent))
    first_covered, last_covered = (
        date.fromisoformat(table.notes()[key]) for key in ("first_month", "last_month")
    )
    # Unchanged contracts only need to be scanned when the reporting period changes.
    if run.months() != (first_covered, last_covered):
        spans = revenue_spans(
            staging.stage_contracts(raw).filter(~is_recent),
            run.first_month,
            run.report_day,
        )
        extended = spans.filter(
            (col("from_month") < first_covered) | (col("through_month") > last_covered)
        )
        to_rebuild = to_rebuild.unionByName(extended.select(*to_rebuild.columns))
    with materialized(to_rebuild) as batch:
        table.replace_keys(
            batch.select("contract_id"),
            build_fact(batch, _referenced_accounts(batch, accounts)),
            run.notes(),
        )
    return table.read()


FACT_LOADS = {
    "fact_opportunities": load_fact_opportunities,
    "fact_arr": load_fact_arr,
    "fact_usage": load_fact_usage,
}


def _referenced_accounts(batch: DataFrame, accounts: DataFrame) -> DataFrame:
    """Prune the account dimension to the rows and columns that the batch needs."""
    return prune_lookup_table(
        accounts.select("account_id", *models.ACCOUNT_CONTEXT), batch, "account_id"
    )


def _incremental_filter(table: Table, run: Run) -> Column | None:
    """Return the incremental load predicate, or None if a full load is required.

    It is applied to raw rows to allow predicate pushdown. This is safe because a record has a recent row if and
    only if its latest row is recent.
    """
    if run.full_refresh or not table.exists():
        return None
    (high_water_mark,) = table.read().agg(F.max("updated_at")).first()
    return (
        None
        if high_water_mark is None
        else changed_since(lit(high_water_mark), run.lookback_days)
    )
