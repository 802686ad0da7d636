"""The nine standard reports, computed only from the stored wide table.

Results match the reports of the same names in `reports`, which read the sources. Use these when the wide table is built
once and multiple consumers need a consistent snapshot. Each report first deduplicates rows to its own entity grain.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, sum_distinct, trunc

from revloom.crm.reports import (
    LARGE_CONTRACT_THRESHOLD,
    TOP_ACCOUNTS_LIMIT,
    rank_industries,
    aggregate_won_arr_by_month,
)
from revloom.crm.wide_table import get_or_build_wide_table
from revloom.defaults import REPORT_DAY
from revloom.functions import not_null
from revloom.functions.arithmetic import coalesce_zero
from revloom.functions.money import cast_to_total_type
from revloom.operators.fanout import count_distinct_entities, sum_deduplicated
from revloom.operators.ranking import top_rows
from revloom.operators.stacking import union_by_name
from revloom.session import run_concurrently
from revloom.sources.raw import Source
from revloom.storage.tables import Store
from revloom.warehouse.revenue import revenue_contracts

# The column summed as a control total to check each report's completeness.
CONTROL_COLUMNS = {
    "large_active_contracts": "total_contract_value",
    "wide_distinct_counts": "converted_opportunities",
    "account_funnel": "converted_to_opp",
    "fanout_safe_amounts": "arr_once",
    "accounts_by_industry": "account_count",
    "monthly_won_arr": "total_arr",
    "top_accounts_by_tcv": "total_tcv",
}


def refresh_wide_table_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Overwrite the nine report tables in `target` and return each written table's row count and control total.

    The wide table in `target` is built if it does not exist, and is otherwise left unchanged.
    """
    store = Store(spark, target)

    def refresh_report(name: str, report: DataFrame) -> DataFrame:
        control_total = (
            F.sum(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else lit(None)
        )
        measures = count("*").alias("row_count"), cast_to_total_type(
            control_total
        ).alias("control_total")
        return (
            store.table(name)
            .replace(report)
            .agg(lit(name).alias("report_name"), *measures)
        )

    reports = build_standard_reports(
        get_or_build_wide_table(spark, source, store), report_day
    )
    return union_by_name(
        run_concurrently(
            spark, [partial(refresh_report, *item) for item in reports.items()]
        )
    )


def build_standard_reports(
    wide_df: DataFrame, report_day: date
) -> dict[str, DataFrame]:
    converted = wide_df.filter("account_to_lead_conversion")
    in_quarter = col("converted_date").between(
        trunc(lit(report_day), "quarter"), report_day
    )
    large_contracts = wide_df.filter(
        (col("contract_status") == "Activated")
        & (col("total_contract_value") > LARGE_CONTRACT_THRESHOLD)
    )
    deals = wide_df.select("opportunity_id", "is_won", "close_date", "arr").distinct()
    return {
        "converted_account_rows": converted.select(
            "account_id", "account_name", "account_to_lead_conversion"
        ),
        "leads_converted_in_quarter": converted.filter(in_quarter).select(
            "lead_id", "account_name", "converted_date"
        ),
        "large_active_contracts": large_contracts.select(
            "contract_name", "contract_status", "total_contract_value"
        ),
        **_build_lead_count_reports(wide_df),
        "fanout_safe_amounts": _aggregate_amounts_by_account_type(wide_df),
        "accounts_by_industry": rank_industries(
            wide_df.select("account_id", "industry").distinct()
        ),
        "monthly_won_arr": aggregate_won_arr_by_month(deals, report_day),
        "top_accounts_by_tcv": _get_top_accounts(wide_df),
    }


def _build_lead_count_reports(wide_df: DataFrame) -> dict[str, DataFrame]:
    is_converted = col("account_to_lead_conversion")
    deal_id_column = "converted_opportunity_id"
    leads = wide_df.groupBy(
        "account_id", not_null("lead_id").alias("is_lead"), is_converted, deal_id_column
    ).count()
    count_accounts = partial(count_distinct_entities, "account_id")
    return {
        "wide_distinct_counts": leads.agg(
            coalesce_zero(F.sum("count")).alias("wide_rows"),
            count_accounts().alias("total_accounts"),
            count_distinct_entities(deal_id_column).alias("converted_opportunities"),
            count_accounts(col("is_lead")).alias("accounts_with_lead"),
            count_accounts(is_converted).alias("accounts_with_converted_lead"),
        ),
        "account_funnel": leads.agg(
            count_accounts().alias("total_accounts"),
            count_accounts(col("is_lead")).alias("accounts_with_leads"),
            count_accounts(not_null(deal_id_column)).alias("converted_to_opp"),
        ),
    }


def _aggregate_amounts_by_account_type(wide_df: DataFrame) -> DataFrame:
    deals = wide_df.groupBy("account_type", "opportunity_id", "arr").agg(
        F.sum("arr").alias("on_all_rows")
    )
    return deals.groupBy("account_type").agg(
        count("opportunity_id").alias("deal_count"),
        cast_to_total_type(F.sum("arr")).alias("arr_once"),
        cast_to_total_type(sum_distinct("arr")).alias("arr_distinct_values"),
        cast_to_total_type(F.sum("on_all_rows")).alias("arr_all_rows"),
    )


def _get_top_accounts(wide_df: DataFrame) -> DataFrame:
    contracts_with_tcv = revenue_contracts(wide_df).filter(
        not_null("total_contract_value")
    )
    totals = sum_deduplicated(
        contracts_with_tcv,
        "contract_id",
        "total_contract_value",
        ["account_id", "account_name"],
    )
    totals = totals.withColumnRenamed("total_contract_value", "total_tcv")
    return top_rows(totals, [desc("total_tcv"), "account_id"], TOP_ACCOUNTS_LIMIT)
