"""Entry points that build or refresh one warehouse model. `revloom.plans.warehouse` runs them all together."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from revloom.defaults import FIRST_REVENUE_MONTH, PREVIOUS_CLOSE, REPORT_DAY
from revloom.functions.dates import boundary_diff
from revloom.functions.money import cents_to_dollars, dollars_to_cents
from revloom.sources.raw import Source, Sources
from revloom.storage.tables import Store
from revloom.warehouse import loads, models, staging
from revloom.warehouse.loads import Run


def stage_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Register the view `stg_accounts` with the latest version of each account."""
    return staging.publish_view(Sources.open(spark, source), "stg_accounts")


def stage_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Register the view `stg_leads` with deduplicated leads."""
    return staging.publish_view(Sources.open(spark, source), "stg_leads")


def stage_opportunities(spark: SparkSession, source: Source) -> DataFrame:
    """Register the view `stg_opportunities` with the latest version of each opportunity."""
    return staging.publish_view(Sources.open(spark, source), "stg_opportunities")


def stage_contracts(spark: SparkSession, source: Source) -> DataFrame:
    """Register the view `stg_contracts` with the latest version of each contract."""
    return staging.publish_view(Sources.open(spark, source), "stg_contracts")


def stage_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Register the view `stg_usage` with the latest version of each workspace snapshot."""
    return staging.publish_view(Sources.open(spark, source), "stg_usage")


def stage_support_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Register the view `stg_tickets` with each ticket's response minutes, resolution hours and resolved flag."""
    return staging.publish_view(Sources.open(spark, source), "stg_tickets")


def account_lead_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Count each account's leads and conversions, and identify its first converted lead."""
    sources = Sources.open(spark, source)
    accounts = sources.raw("accounts").select("account_id").distinct()
    return models.lead_conversion(accounts, staging.stage_leads(sources.raw("leads")))


def convert_money_units(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each contract's value to whole cents, back to dollars, and to cents per month of its term."""
    months = boundary_diff("month", "start_date", "end_date")
    cents = dollars_to_cents("total_contract_value")
    contracts = Sources.open(spark, source).latest("contracts")
    return contracts.select(
        "contract_id",
        cents.alias("value_cents"),
        cents_to_dollars(cents).alias("value_dollars"),
        cents_to_dollars(cents, scale=0).alias("whole_dollars"),
        when(months > 0, dollars_to_cents(col("total_contract_value") / months)).alias(
            "monthly_cents"
        ),
    )


def build_dim_accounts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the latest state of every account to the account dimension and return the table."""
    return loads.load_dim_accounts(
        Sources.open(spark, source), Store(spark, target), Run()
    )


def build_fact_opportunities(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Fully refresh the opportunity fact table and return it."""
    return _load(
        "fact_opportunities",
        Sources.open(spark, source),
        Store(spark, target),
        Run(full_refresh=True),
    )


def build_fact_arr(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_month: date = FIRST_REVENUE_MONTH,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Fully refresh the recurring revenue fact table, from `first_month` through the month of `report_day`."""
    run = Run(report_day, first_month, full_refresh=True)
    return _load("fact_arr", Sources.open(spark, source), Store(spark, target), run)


def build_fact_usage(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Fully refresh the platform usage fact table and return it."""
    return _load(
        "fact_usage",
        Sources.open(spark, source),
        Store(spark, target),
        Run(full_refresh=True),
    )


def refresh_fact_opportunities(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    initial_load_date: date = PREVIOUS_CLOSE,
) -> DataFrame:
    """Upsert recently changed opportunities. A missing table is first loaded as of `initial_load_date`."""
    return _refresh(
        "fact_opportunities",
        Sources.open(spark, source),
        Store(spark, target),
        initial_load_date,
        Run(),
    )


def refresh_fact_arr(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    initial_load_date: date = PREVIOUS_CLOSE,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Replace changed contracts and add new months. A missing table is first loaded as of `initial_load_date`."""
    return _refresh(
        "fact_arr",
        Sources.open(spark, source),
        Store(spark, target),
        initial_load_date,
        Run(report_day),
    )


def refresh_fact_usage(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    initial_load_date: date = PREVIOUS_CLOSE,
) -> DataFrame:
    """Upsert new and corrected snapshots. A missing table is first loaded as of `initial_load_date`."""
    return _refresh(
        "fact_usage",
        Sources.open(spark, source),
        Store(spark, target),
        initial_load_date,
        Run(),
    )


def _load(table_name: str, sources: Sources, store: Store, run: Run) -> DataFrame:
    """Load a single fact table and return it without the `loaded_at` column."""
    accounts = staging.stage_accounts(sources.raw("accounts"))
    return loads.FACT_LOADS[table_name](sources, accounts, store, run).drop("loaded_at")


def _refresh(
    table_name: str, sources: Sources, store: Store, initial_load_date: date, run: Run
) -> DataFrame:
    if not store.table(table_name).exists():
        _load(
            table_name,
            sources.landed_by(initial_load_date),
            store,
            Run(initial_load_date),
        )
    return _load(table_name, sources, store, run)
