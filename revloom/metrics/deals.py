"""Bookings, funnel and open-deal metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from revloom.defaults import REPORT_DAY
from revloom.functions.arithmetic import coalesce_zero, ratio
from revloom.functions.dates import boundary_diff, period_start
from revloom.functions.money import cast_to_total_type, total
from revloom.metrics.targets import targets_by_period
from revloom.operators.ranking import first_rows
from revloom.operators.skew import lookup
from revloom.operators.stacking import union_by_name
from revloom.sources.raw import Source, Sources, exclude_deleted
from revloom.warehouse.models import opportunity_status, with_account, with_lead


def is_open() -> Column:
    """Return a predicate for deals that are known to be neither won nor closed."""
    return ~col("is_won") & ~col("is_closed")


def close_quarter() -> Column:
    return period_start("close_date", "quarter").alias("close_quarter")


def bookings_waterfall(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the opening total, new and repeat bookings, and closing total of won deals per close quarter.

    An account's first win is new business, as is any win without an account.
    """
    deals = Sources.open(spark, source).live("opportunities")
    bookings = deals.filter(col("is_won") & col("close_date").isNotNull())
    # Treat each deal without an account as a separate customer.
    keyed_bookings = bookings.withColumn(
        "lone_deal", when(col("account_id").isNull(), col("opportunity_id"))
    )
    first_wins = first_rows(
        keyed_bookings, ["account_id", "lone_deal"], ["close_date", "opportunity_id"]
    )
    quarterly_bookings = (
        union_by_name(
            [
                bookings.select("close_date", "amount"),
                first_wins.select("close_date", col("amount").alias("new")),
            ]
        )
        .groupBy(close_quarter())
        .agg(total("amount").alias("booked"), total("new").alias("new_bookings"))
    )
    closing_total = F.sum("booked").over(Window.orderBy("close_quarter"))
    return quarterly_bookings.select(
        "close_quarter",
        (closing_total - col("booked")).alias("opening_total"),
        "new_bookings",
        (col("booked") - col("new_bookings")).alias("repeat_bookings"),
        closing_total.alias("closing_total"),
    )


def lead_to_close_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count non-deleted leads that converted, became a non-deleted deal and were won, with the rate of each step."""
    sources = Sources.open(spark, source)
    opportunity_id = when(col("is_converted"), col("converted_opportunity_id")).alias(
        "opportunity_id"
    )
    by_deal = sources.live("leads").groupBy(opportunity_id)
    lead_counts = by_deal.agg(
        count("*").alias("leads"), count_if("is_converted").alias("converted")
    )
    deals = sources.live("opportunities").select(
        "opportunity_id", "is_won", lit(True).alias("is_known")
    )
    funnel = lead_counts.join(deals, "opportunity_id", "left").agg(
        coalesce_zero(F.sum("leads")).alias("total_leads"),
        coalesce_zero(F.sum("converted")).alias("converted_leads"),
        coalesce_zero(F.sum(when(col("is_known"), col("leads")))).alias(
            "opportunity_leads"
        ),
        coalesce_zero(F.sum(when(col("is_won"), col("leads")))).alias("won_leads"),
    )
    return funnel.withColumns(
        {
            "conversion_rate": ratio("converted_leads", "total_leads"),
            "opportunity_rate": ratio("opportunity_leads", "converted_leads"),
            "win_rate": ratio("won_leads", "opportunity_leads"),
        }
    )


def conversion_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate deals, wins and won amounts by originating lead source and type, both null for deals without a lead."""
    sources = Sources.open(spark, source)
    deals = with_lead(sources.latest("opportunities"), sources.raw("leads"))
    return deals.groupBy("lead_source", "lead_type").agg(
        count("*").alias("deal_count"),
        count_if("is_won").alias("won_count"),
        total(when(col("is_won"), col("amount"))).alias("won_amount"),
    )


def opportunities_by_account_type(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate deal counts and amounts by account type and opportunity status."""
    sources = Sources.open(spark, source)
    deals = with_account(sources.latest("opportunities"), sources.latest("accounts"))
    status = opportunity_status(col("is_won"), col("is_closed")).alias(
        "opportunity_status"
    )
    segments = deals.groupBy("account_type", status)
    return segments.agg(
        count("*").alias("deal_count"), total("amount").alias("total_amount")
    )


def open_deals_by_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and value of open deals per stage, and how many were converted from a lead."""
    sources = Sources.open(spark, source)
    converted_deals = (
        exclude_deleted(sources.raw("leads"))
        .select(col("converted_opportunity_id").alias("opportunity_id"))
        .distinct()
        .withColumn("has_lead", lit(True))
    )
    deals = (
        sources.live("opportunities")
        .filter(is_open())
        .join(converted_deals, "opportunity_id", "left")
    )
    return deals.groupBy("stage_name").agg(
        count("*").alias("deal_count"),
        count("has_lead").alias("converted_deal_count"),
        total("amount").alias("open_amount"),
    )


def quota_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each account owner's open deal amount with their quota, per expected close quarter."""
    sources = Sources.open(spark, source)
    deals = sources.live("opportunities").filter(
        is_open() & col("close_date").isNotNull()
    )
    deals_with_owner = lookup(
        deals, sources.latest("accounts").select("account_id", "owner_id"), "account_id"
    )
    amounts = deals_with_owner.select(
        "owner_id", close_quarter(), "amount", lit(True).alias("is_deal")
    )
    return (
        union_by_name(
            [amounts, targets_by_period(sources, "quota", "quarter", "close_quarter")]
        )
        .groupBy("owner_id", "close_quarter")
        .agg(
            total("amount").alias("open_amount"),
            cast_to_total_type(F.sum("target_amount")).alias("quota"),
            bool_or("is_deal").alias("has_deals"),
        )
        .filter("has_deals")
        .select(
            "owner_id",
            "close_quarter",
            "open_amount",
            "quota",
            ratio("open_amount", "quota").alias("coverage"),
        )
    )


def at_risk_opportunities(
    spark: SparkSession,
    source: Source,
    report_day: date = REPORT_DAY,
    max_idle_days: int = 14,
) -> DataFrame:
    """Return open deals that have not been updated for more than `max_idle_days`."""
    deals = Sources.open(spark, source).live("opportunities").filter(is_open())
    idle_days = boundary_diff("day", "updated_at", lit(report_day)).alias("idle_days")
    return deals.select(
        "opportunity_id",
        "account_id",
        "opportunity_name",
        "stage_name",
        "amount",
        "close_date",
        idle_days,
    ).filter(col("idle_days") > max_idle_days)
