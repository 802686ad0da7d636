"""A unified view of each account across the CRM, the platform and the help desk."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, last_day, lit

from revloom.defaults import REPORT_DAY
from revloom.functions.arithmetic import coalesce_zero
from revloom.functions.money import total
from revloom.metrics.deals import is_open
from revloom.operators.stacking import union_by_name
from revloom.sources.picklists import OPEN_TICKET_STATUSES
from revloom.sources.raw import Source, Sources
from revloom.warehouse.revenue import REVENUE_SCALE, revenue_spans


def account_overview(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY
) -> DataFrame:
    """Summarise each account's revenue and platform usage in the month of `report_day`, open deals and support load.

    The sources are unioned and aggregated rather than joined, to avoid join fan-out.
    """
    sources = Sources.open(spark, source)
    month_start = report_day.replace(day=1)
    accounts = sources.latest("accounts").select("account_id", "account_name")
    workspace_usage = (
        sources.latest("platform_usage")
        .filter(col("snapshot_date").between(month_start, last_day(lit(month_start))))
        .groupBy("account_id", "workspace_id")
        .agg(F.sum("recipe_runs").alias("recipe_runs"))
    )
    is_open_ticket = col("status").isin(*OPEN_TICKET_STATUSES).alias("is_open_ticket")
    activity_dfs = [
        accounts.select("account_id"),
        revenue_spans(sources.latest("contracts"), month_start, report_day).select(
            "account_id", "arr_usd"
        ),
        sources.latest("opportunities")
        .filter(is_open())
        .select("account_id", "amount"),
        workspace_usage,
        sources.latest("support_tickets").select(
            "account_id", is_open_ticket, "csat_score"
        ),
    ]
    account_metrics = (
        union_by_name(activity_dfs)
        .groupBy("account_id")
        .agg(
            total("arr_usd", REVENUE_SCALE).alias("monthly_revenue"),
            total("amount").alias("open_amount"),
            count("workspace_id").alias("workspace_count"),
            coalesce_zero(F.sum("recipe_runs")).alias("recipe_runs"),
            count_if("is_open_ticket").alias("open_tickets"),
            avg("csat_score").alias("mean_csat"),
        )
    )
    return accounts.join(account_metrics, "account_id")
