"""Recurring-revenue metrics, based on the monthly amounts defined in `revloom.warehouse.revenue`.

These metrics avoid shuffling at contract-month grain. Totals pre-aggregate contracts with identical spans before
exploding them into months, and account-level metrics only process months in which an account's revenue changes.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
)

from revloom.defaults import FIRST_REVENUE_MONTH, REPORT_DAY
from revloom.functions import not_null
from revloom.functions.arithmetic import coalesce_zero, ratio
from revloom.functions.dates import month_spine, month_start, shift_date
from revloom.functions.money import cast_to_total_type, total
from revloom.metrics.targets import targets_by_period
from revloom.operators.skew import lookup
from revloom.operators.stacking import union_by_name
from revloom.sources.raw import Source, Sources
from revloom.warehouse.revenue import REVENUE_SCALE, contract_months, revenue_spans

MONTHS_PER_YEAR = 12


def monthly_revenue_by_industry(
    spark: SparkSession,
    source: Source,
    report_day: date = REPORT_DAY,
    first_month: date = FIRST_REVENUE_MONTH,
) -> DataFrame:
    """Return monthly recurring revenue per industry, with subtotals for contracts in their first or last month."""
    spans = _spans_with_account(
        Sources.open(spark, source), "industry", first_month, report_day
    )
    months = _grouped_contract_months(spans, ["industry"])
    return months.groupBy("arr_month", "industry").agg(
        F.sum("contracts").alias("contract_count"),
        _revenue_total("arr_usd").alias("revenue"),
        _revenue_total(when(col("is_new_arr"), col("arr_usd"))).alias("new_revenue"),
        _revenue_total(when(col("is_churning_arr"), col("arr_usd"))).alias(
            "churning_revenue"
        ),
    )


def arr_by_segment(
    spark: SparkSession,
    source: Source,
    report_day: date = REPORT_DAY,
    first_month: date = FIRST_REVENUE_MONTH,
    mid_market_from: int = 500,
    enterprise_from: int = 2000,
) -> DataFrame:
    """Return annualised recurring revenue per month and account segment, based on the latest employee count."""
    employee_count = col("employee_count")
    segment = (
        when(employee_count >= enterprise_from, "Enterprise")
        .when(employee_count >= mid_market_from, "Mid-Market")
        .when(employee_count.isNotNull(), "SMB")
        .otherwise("Unknown")
    )
    spans = _spans_with_account(
        Sources.open(spark, source), "employee_count", first_month, report_day
    )
    months = _grouped_contract_months(spans.withColumn("segment", segment), ["segment"])
    return months.groupBy("arr_month", "segment").agg(
        _annual_arr(), F.sum("contracts").alias("contract_count")
    )


def net_new_arr_vs_plan(
    spark: SparkSession,
    source: Source,
    report_day: date = REPORT_DAY,
    first_month: date = FIRST_REVENUE_MONTH,
) -> DataFrame:
    """Compare each month's change in annualised recurring revenue with the sum of the owners' targets."""
    sources = Sources.open(spark, source)
    revenue = _grouped_contract_months(
        revenue_spans(sources.latest("contracts"), first_month, report_day), []
    )
    targets = targets_by_period(sources, "net_new_arr", "month", "arr_month").select(
        "arr_month", "target_amount"
    )
    by_month = _pad_to_month_spine(
        [revenue.select("arr_month", "arr_usd"), targets], first_month, report_day
    ).groupBy("arr_month")
    net_new = col("annual_arr") - lag("annual_arr").over(Window.orderBy("arr_month"))
    return by_month.agg(
        _annual_arr(), cast_to_total_type(F.sum("target_amount")).alias("planned_arr")
    ).select(
        "arr_month",
        "annual_arr",
        net_new.alias("net_new_arr"),
        "planned_arr",
        (net_new - col("planned_arr")).alias("plan_variance"),
        ratio(net_new, "planned_arr").alias("attainment"),
    )


def arr_movement_bridge(
    spark: SparkSession,
    source: Source,
    report_day: date = REPORT_DAY,
    first_month: date = FIRST_REVENUE_MONTH,
) -> DataFrame:
    """Break down each month's revenue change into new business, expansion, contraction and churn.

    Computed per account rather than per contract, so a renewal is not a movement. Negative amounts are treated as 0.
    """
    deltas = _account_revenue_deltas(
        Sources.open(spark, source), first_month, report_day
    )
    monthly_deltas = deltas.groupBy("account_id", "arr_month").agg(
        F.sum("step").alias("step")
    )
    before, after = _amount_before_and_after("step")
    amounts = monthly_deltas.withColumns(
        {"before": before, "after": after, "change": after - before}
    )

    change = col("change")
    is_retained = (col("before") > 0) & (col("after") > 0)
    movements = {
        "new_revenue": col("before") == 0,
        "expansion": is_retained & (change > 0),
        "contraction": is_retained & (change < 0),
        "churned_revenue": col("after") == 0,
    }
    totals = [
        _revenue_total(when(condition, change)).alias(name)
        for name, condition in movements.items()
    ]
    by_month = _pad_to_month_spine([amounts], first_month, report_day).groupBy(
        "arr_month"
    )
    closing = F.sum("change").over(Window.orderBy("arr_month"))
    return (
        by_month.agg(_revenue_total(change).alias("change"), *totals)
        .select(
            "arr_month",
            (closing - change).alias("opening_revenue"),
            *movements,
            closing.alias("closing_revenue")
        )
        .filter(col("arr_month") > first_month)
    )


def revenue_retention(
    spark: SparkSession,
    source: Source,
    report_day: date = REPORT_DAY,
    first_month: date = FIRST_REVENUE_MONTH,
    months: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Return monthly revenue and account retention for accounts that had revenue `months` months earlier.

    Net retention includes expansion; gross retention caps each account at its earlier amount.
    """
    deltas = _account_revenue_deltas(
        Sources.open(spark, source), first_month, report_day
    )
    # Each delta applies to the account's current amount immediately, and to its baseline after a lag of `months`.
    lagged = deltas.withColumn("delay", explode(lit([0, months])))
    monthly_deltas = lagged.groupBy(
        "account_id", add_months("arr_month", "delay").alias("arr_month")
    ).agg(
        coalesce_zero(F.sum(when(col("delay") == 0, col("step")))).alias(
            "current_step"
        ),
        coalesce_zero(F.sum(when(col("delay") > 0, col("step")))).alias("earlier_step"),
    )
    before, after = map(
        _retention_components,
        _amount_before_and_after("earlier_step"),
        _amount_before_and_after("current_step"),
    )
    component_deltas = monthly_deltas.select(
        "arr_month", *[(after[name] - before[name]).alias(name) for name in after]
    )
    running_totals = (
        _pad_to_month_spine([component_deltas], first_month, report_day)
        .groupBy("arr_month")
        .agg(*[F.sum(name).alias(name) for name in after])
        .select(
            "arr_month",
            *[
                F.sum(name).over(Window.orderBy("arr_month")).alias(name)
                for name in after
            ]
        )
    )
    return running_totals.filter(col("base_accounts") > 0).select(
        "arr_month",
        "base_accounts",
        cast_to_total_type("base_revenue", REVENUE_SCALE).alias("base_revenue"),
        ratio("capped_revenue", "base_revenue").alias("gross_retention"),
        ratio("kept_revenue", "base_revenue").alias("net_retention"),
        ratio("kept_accounts", "base_accounts").alias("account_retention"),
    )


def _retention_components(earlier: Column, current: Column) -> dict[str, Column]:
    """Return an account's contribution to each monthly retention total, given its earlier and current revenue."""
    return {
        "base_accounts": (earlier > 0).cast("long"),
        "base_revenue": earlier,
        "capped_revenue": least(earlier, current),
        "kept_revenue": when(earlier > 0, current).otherwise(0),
        "kept_accounts": ((earlier > 0) & (current > 0)).cast("long"),
    }


def _spans_with_account(
    sources: Sources, attribute: str, first_month: date, report_day: date
) -> DataFrame:
    spans = revenue_spans(sources.latest("contracts"), first_month, report_day)
    return lookup(
        spans, sources.latest("accounts").select("account_id", attribute), "account_id"
    )


def _grouped_contract_months(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate contracts by group and span, then explode into months. `contracts` holds each row's contract count."""
    by_span = spans.groupBy(
        *group_cols, "from_month", "through_month", "starts_in_span", "ends_in_span"
    )
    return contract_months(
        by_span.agg(count("*").alias("contracts"), F.sum("arr_usd").alias("arr_usd"))
    )


def _account_revenue_deltas(
    sources: Sources, first_month: date, report_day: date
) -> DataFrame:
    """Return two `step` deltas per contract with an account id: +revenue in its first month, -revenue after its last."""
    spans = revenue_spans(sources.latest("contracts"), first_month, report_day).filter(
        not_null("account_id", "arr_usd")
    )
    start_delta = struct(
        col("from_month").alias("arr_month"), col("arr_usd").alias("step")
    )
    end_delta = struct(
        shift_date("month", 1, "through_month").alias("arr_month"),
        (-col("arr_usd")).alias("step"),
    )
    return spans.select("account_id", inline(array(start_delta, end_delta)))


def _amount_before_and_after(delta_col: str) -> tuple[Column, Column]:
    """Return account revenue before and after a month's delta, floored at 0. Rows must be unique per account-month."""
    running_total = F.sum(delta_col).over(
        Window.partitionBy("account_id").orderBy("arr_month")
    )
    return greatest(running_total - col(delta_col), lit(0)), greatest(
        running_total, lit(0)
    )


def _pad_to_month_spine(
    dfs: Sequence[DataFrame], first_month: date, report_day: date
) -> DataFrame:
    """Union the inputs with a month spine so that every month is present, and filter to the reporting period."""
    spine = month_spine(dfs[0].sparkSession, first_month, report_day, "arr_month")
    return union_by_name([spine, *dfs]).filter(
        col("arr_month").between(month_start(lit(first_month)), report_day)
    )


def _revenue_total(amount: Column | str) -> Column:
    return total(amount, REVENUE_SCALE)


def _annual_arr() -> Column:
    return (_revenue_total("arr_usd") * MONTHS_PER_YEAR).alias("annual_arr")
