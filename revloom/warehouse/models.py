"""Transformations from staged DataFrames to the account dimension, lead conversion summary and three fact tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, min_by, struct, when

from revloom.functions import not_null
from revloom.functions.arithmetic import coalesce_zero
from revloom.functions.dates import boundary_diff
from revloom.operators.ranking import first_rows
from revloom.operators.skew import lookup
from revloom.warehouse.revenue import contract_months, revenue_spans

ACCOUNT_CONTEXT = ("account_name", "account_type", "industry")
MODEL_KEYS = {
    "dim_accounts": ("account_id",),
    "fact_opportunities": ("opportunity_id",),
    "fact_arr": ("contract_id", "arr_month"),
    "fact_usage": ("workspace_id", "snapshot_date"),
}
# The column summed as a control total to check each fact table for completeness.
CONTROL_COLUMNS = {
    "fact_opportunities": "arr_usd",
    "fact_arr": "arr_usd",
    "fact_usage": "recipe_runs",
}


def dim_accounts(accounts: DataFrame) -> DataFrame:
    """Return the latest state of every account. Deleted accounts are retained so their facts still have a name."""
    return accounts.select(
        "account_id",
        *ACCOUNT_CONTEXT,
        "employee_count",
        "billing_country",
        "billing_state",
        "annual_revenue_usd",
        "owner_id",
        "created_at",
        "updated_at",
    )


def with_account(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join the account's name, type and industry. Rows with a null or unmatched `account_id` get nulls."""
    return lookup(facts, accounts.select("account_id", *ACCOUNT_CONTEXT), "account_id")


def with_lead(opportunities: DataFrame, leads: DataFrame) -> DataFrame:
    """Add the ID, source and type of each opportunity's earliest converted lead."""
    converted = leads.withColumnRenamed(
        "converted_opportunity_id", "opportunity_id"
    ).filter(not_null("opportunity_id"))
    first_leads = first_rows(converted, ["opportunity_id"], _conversion_order())
    return opportunities.join(
        first_leads.select("opportunity_id", "lead_id", "lead_source", "lead_type"),
        "opportunity_id",
        "left",
    )


def _conversion_order() -> list[Column]:
    """Return sort keys for `converted_at` ascending, nulls last, with `lead_id` as the tiebreaker."""
    return [col("converted_at").isNull(), col("converted_at"), col("lead_id")]


def opportunity_status(is_won: Column, is_closed: Column) -> Column:
    """Classify an opportunity as Won, Lost or Open. A null `is_won` yields Open, even if the opportunity is closed."""
    return when(is_won, "Won").when(is_closed & ~is_won, "Lost").otherwise("Open")


def lead_conversion(accounts: DataFrame, leads: DataFrame) -> DataFrame:
    """Return one row per account with its lead count, conversion count and first converted lead."""
    details = struct(
        "lead_id",
        "lead_source",
        "lead_type",
        "converted_opportunity_id",
        "converted_at",
    )
    summary = leads.groupBy("account_id").agg(
        count("*").alias("lead_count"),
        count_if("is_converted").alias("converted_count"),
        min_by(details, when(col("is_converted"), struct(*_conversion_order()))).alias(
            "first"
        ),
    )
    counts = [
        coalesce_zero(name).alias(name) for name in ("lead_count", "converted_count")
    ]
    return (
        accounts.select("account_id")
        .join(summary, "account_id", "left")
        .select("account_id", *counts, "first.*")
    )


def fact_opportunities(
    opportunities: DataFrame, accounts: DataFrame, leads: DataFrame
) -> DataFrame:
    """Return one row per opportunity with its account, originating lead, status and days to close."""
    return with_account(with_lead(opportunities, leads), accounts).select(
        "opportunity_id",
        "account_id",
        "account_name",
        col("account_type").alias("opportunity_from_account_type"),
        "industry",
        "lead_id",
        "lead_source",
        col("lead_type").alias("opportunity_from_lead_type"),
        "opportunity_name",
        "stage_name",
        "is_won",
        "is_closed",
        "close_date",
        col("created_at").alias("opportunity_created_at"),
        col("amount").alias("arr_usd"),
        boundary_diff("day", "created_at", "close_date").alias("days_to_close"),
        opportunity_status(col("is_won"), col("is_closed")).alias("opportunity_status"),
        "updated_at",
    )


def fact_arr(
    contracts: DataFrame, accounts: DataFrame, first_month: date, report_day: date
) -> DataFrame:
    """Return one row per contract and revenue month. Months are exploded after the join to avoid shuffling them."""
    spans = with_account(revenue_spans(contracts, first_month, report_day), accounts)
    return contract_months(spans).select(
        "contract_id",
        "arr_month",
        "account_id",
        *ACCOUNT_CONTEXT,
        "contract_name",
        "contract_status",
        "start_date",
        "end_date",
        "arr_usd",
        "total_contract_value",
        "is_new_arr",
        "is_churning_arr",
        "updated_at",
    )


def fact_usage(usage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per workspace and snapshot date with its latest counter values and account attributes."""
    return with_account(usage, accounts).select(
        "workspace_id",
        "snapshot_date",
        "account_id",
        *ACCOUNT_CONTEXT,
        "active_recipes",
        "total_recipes",
        "active_connections",
        "total_connections",
        "recipe_runs",
        "updated_at",
    )
