"""Reports defined on the wide CRM table, computed from its sources.

Results match a query on the wide table, but are derived from its four inputs and per-account counts. Cost scales
with input and output size rather than with the fan-out of joining each account's child tables.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, lit

from revloom.crm.wide_table import WideParts, fanout_row_count
from revloom.defaults import QUARTER_START, REPORT_DAY
from revloom.functions import not_null
from revloom.functions.arithmetic import coalesce_zero
from revloom.functions.dates import month_start
from revloom.functions.money import cast_to_total_type
from revloom.operators.fanout import count_distinct_entities, repeat_rows
from revloom.operators.ranking import number_rows, top_rows
from revloom.operators.skew import lookup
from revloom.operators.stacking import union_by_name
from revloom.sources.raw import Source, current_rows
from revloom.warehouse.revenue import revenue_contracts

LARGE_CONTRACT_THRESHOLD = Decimal(100_000)
TOP_ACCOUNTS_LIMIT = 10


def converted_account_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the account for each wide-table row with a converted lead, including duplicates."""
    parts = WideParts.open(spark, source)
    converted = parts.leads.filter("account_to_lead_conversion")
    accounts = parts.counted(
        ["account_name"],
        {"leads": converted, "deals": parts.deals, "contracts": parts.contracts},
    )
    report = accounts.select(
        "account_id",
        "account_name",
        lit(True).alias("account_to_lead_conversion"),
        (col("leads") * fanout_row_count("deals", "contracts")).alias("repeats"),
    )
    return repeat_rows(report, "repeats")


def large_active_contracts(
    spark: SparkSession, source: Source, threshold: Decimal = LARGE_CONTRACT_THRESHOLD
) -> DataFrame:
    """Return activated contracts worth more than `threshold`, repeated for each wide-table row they appear in."""
    parts = WideParts.open(spark, source)
    large_contracts = parts.contracts.filter(
        (col("contract_status") == "Activated")
        & (col("total_contract_value") > threshold)
    )
    accounts = parts.counted([], {"leads": parts.leads, "deals": parts.deals})
    report = lookup(large_contracts, accounts, "account_id", "inner").select(
        "contract_name",
        "contract_status",
        "total_contract_value",
        fanout_row_count("leads", "deals").alias("repeats"),
    )
    return repeat_rows(report, "repeats")


def leads_converted_between(
    spark: SparkSession,
    source: Source,
    start_date: date = QUARTER_START,
    end_date: date = REPORT_DAY,
) -> DataFrame:
    """Return leads converted in a date range (the quarter by default), repeated for each of their wide-table rows."""
    parts = WideParts.open(spark, source)
    in_period = col("converted_date").between(start_date, end_date)
    converted = current_rows(
        "leads", parts.lead_copies.filter(col("account_to_lead_conversion") & in_period)
    )
    accounts = parts.counted(
        ["account_name"], {"deals": parts.deals, "contracts": parts.contracts}
    )
    report = lookup(converted, accounts, "account_id", "inner").select(
        "lead_id",
        "account_name",
        "converted_date",
        fanout_row_count("deals", "contracts").alias("repeats"),
    )
    return repeat_rows(report, "repeats")


def won_opportunities(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per won deal for non-deleted accounts, with the account name."""
    parts = WideParts.open(spark, source)
    won_deals = lookup(
        parts.deals.filter("is_won"), parts.accounts, "account_id", "inner"
    )
    return won_deals.select(
        "opportunity_id", "account_id", "account_name", "opportunity_name", "arr"
    )


def wide_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the wide-table row count and the key distinct counts, which are unaffected by join fan-out."""
    parts = WideParts.open(spark, source)
    child_counts = parts.counted(
        [], {"leads": parts.leads, "deals": parts.deals, "contracts": parts.contracts}
    )
    account_metrics = child_counts.agg(
        coalesce_zero(F.sum(fanout_row_count("leads", "deals", "contracts"))).alias(
            "wide_rows"
        ),
        count("*").alias("total_accounts"),
        count_if(col("leads") > 0).alias("accounts_with_lead"),
    )
    lead_metrics = lookup(
        parts.lead_copies, parts.accounts, "account_id", "left_semi"
    ).agg(
        count_distinct_entities("converted_opportunity_id").alias(
            "converted_opportunities"
        ),
        count_distinct_entities("account_id", col("account_to_lead_conversion")).alias(
            "accounts_with_converted_lead"
        ),
    )
    metric_columns = (
        "wide_rows",
        "total_accounts",
        "converted_opportunities",
        "accounts_with_lead",
        "accounts_with_converted_lead",
    )
    return union_by_name([account_metrics, lead_metrics]).agg(
        *[F.max(name).alias(name) for name in metric_columns]
    )


def account_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count non-deleted accounts, those with a lead, and those with a lead that references an opportunity."""
    parts = WideParts.open(spark, source)
    conversions = parts.lead_copies.groupBy("account_id").agg(
        count("converted_opportunity_id").alias("deals")
    )
    return parts.accounts.join(conversions, "account_id", "left").agg(
        count("*").alias("total_accounts"),
        count("deals").alias("accounts_with_leads"),
        count_if(col("deals") > 0).alias("converted_to_opp"),
    )


def fanout_safe_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Sum deal amounts by account type, counting each deal once, and include two naive sums for comparison.

    Summing distinct values undercounts deals with equal amounts; summing all rows counts a deal once per combination
    of lead and contract.
    """
    parts = WideParts.open(spark, source)
    accounts = parts.counted(
        ["account_type"], {"leads": parts.leads, "contracts": parts.contracts}
    )
    deals = lookup(parts.deals, accounts, "account_id", "inner").select(
        "account_type", "arr", fanout_row_count("leads", "contracts").alias("rows")
    )
    # Union with accounts so that account types with no deals still appear in the report.
    counts_by_amount = (
        union_by_name([deals, parts.accounts.select("account_type")])
        .groupBy("account_type", "arr")
        .agg(count("rows").alias("deals"), F.sum("rows").alias("rows"))
    )
    return counts_by_amount.groupBy("account_type").agg(
        F.sum("deals").alias("deal_count"),
        cast_to_total_type(F.sum(col("arr") * col("deals"))).alias("arr_once"),
        cast_to_total_type(F.sum("arr")).alias("arr_distinct_values"),
        cast_to_total_type(F.sum(col("arr") * col("rows"))).alias("arr_all_rows"),
    )


def accounts_by_industry(spark: SparkSession, source: Source) -> DataFrame:
    """Count non-deleted accounts per industry, ranked by descending count."""
    return rank_industries(WideParts.open(spark, source).accounts)


def rank_industries(accounts: DataFrame) -> DataFrame:
    industry_counts = accounts.groupBy("industry").agg(
        count("*").alias("account_count")
    )
    ranked = number_rows(
        industry_counts, [desc("account_count"), asc_nulls_last("industry")]
    )
    return ranked.select("industry", "account_count", col("place").cast("int"))


def monthly_won_arr(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY
) -> DataFrame:
    """Sum won ARR for non-deleted accounts by close month, year to date as of `report_day`, counting each deal once."""
    parts = WideParts.open(spark, source)
    return aggregate_won_arr_by_month(
        lookup(parts.deals, parts.accounts, "account_id", "left_semi"), report_day
    )


def aggregate_won_arr_by_month(deals: DataFrame, report_day: date) -> DataFrame:
    won_deals = deals.filter(
        col("is_won")
        & col("close_date").between(report_day.replace(month=1, day=1), report_day)
    )
    return won_deals.groupBy(month_start("close_date").alias("arr_month")).agg(
        cast_to_total_type(F.sum("arr")).alias("total_arr")
    )


def top_accounts_by_tcv(
    spark: SparkSession, source: Source, limit: int = TOP_ACCOUNTS_LIMIT
) -> DataFrame:
    """Return the non-deleted accounts with the highest total value of activated and signed contracts."""
    parts = WideParts.open(spark, source)
    totals = (
        revenue_contracts(parts.contracts)
        .filter(not_null("total_contract_value"))
        .groupBy("account_id")
        .agg(cast_to_total_type(F.sum("total_contract_value")).alias("total_tcv"))
    )
    accounts_with_tcv = parts.accounts.select("account_id", "account_name").join(
        totals, "account_id"
    )
    return top_rows(accounts_with_tcv, [desc("total_tcv"), "account_id"], limit)


def wide_entity_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count wide-table rows and distinct accounts, leads, deals and contracts per industry, for quick exploration.

    Each child record belongs to one account, so per-account counts are additive. Summing them is exact, and cheaper
    than approximate distinct counting.
    """
    parts = WideParts.open(spark, source)
    children = {
        "lead_count": parts.leads,
        "opportunity_count": parts.deals,
        "contract_count": parts.contracts,
    }
    accounts = parts.counted(["industry"], children)
    return accounts.groupBy("industry").agg(
        F.sum(fanout_row_count(*children)).alias("wide_rows"),
        count("*").alias("account_count"),
        *[F.sum(name).alias(name) for name in children],
    )
