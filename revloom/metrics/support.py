"""Help-desk metrics, computed on the latest version of each ticket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
)

from revloom.functions import not_null
from revloom.functions.arithmetic import ratio
from revloom.functions.dates import month_start
from revloom.operators.percentiles import exact_percentiles
from revloom.sources.raw import Source, Sources
from revloom.warehouse.staging import with_ticket_measures

RESPONSE_PERCENTILES = {"p50_minutes": 0.5, "p95_minutes": 0.95}

# Limits the rank error of an approximate percentile to 1/2,000 of the ticket count.
PERCENTILE_ACCURACY = 2000


def tickets_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count tickets per category."""
    return (
        _tickets(spark, source)
        .groupBy("category")
        .agg(count("*").alias("ticket_count"))
    )


def first_response_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact median and 95th percentile of minutes to first response, per priority and overall."""
    grouping_sets = array(
        struct(lit("priority").alias("report_level"), col("priority")),
        struct(lit("overall").alias("report_level"), lit(None).alias("priority")),
    )
    responses = with_ticket_measures(_tickets(spark, source)).select(
        inline(grouping_sets), "first_response_minutes"
    )
    report = exact_percentiles(
        responses,
        ["report_level", "priority"],
        "first_response_minutes",
        RESPONSE_PERCENTILES,
    )
    return report.withColumnRenamed("count", "answered_count")


def approx_response_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and 95th percentile of minutes to first response per month, using bounded memory."""
    answered = with_ticket_measures(_tickets(spark, source)).filter(
        not_null("first_response_at")
    )
    estimates = percentile_approx(
        "first_response_minutes",
        list(RESPONSE_PERCENTILES.values()),
        PERCENTILE_ACCURACY,
    )
    return answered.groupBy(_created_month()).agg(
        count("*").alias("answered_count"),
        *[
            estimates[index].alias(name)
            for index, name in enumerate(RESPONSE_PERCENTILES)
        ],
    )


def csat_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean customer satisfaction score and response count per ticket creation month."""
    by_month = _tickets(spark, source).groupBy(_created_month())
    return by_month.agg(
        count("*").alias("ticket_count"),
        count("csat_score").alias("response_count"),
        avg("csat_score").alias("mean_csat"),
    )


def escalation_rate(
    spark: SparkSession, source: Source, priorities: Sequence[str] = ("Urgent",)
) -> DataFrame:
    """Return the monthly escalation rate. A ticket counts as escalated if its priority is in `priorities`."""
    by_month = _tickets(spark, source).groupBy(_created_month())
    return by_month.agg(
        count("*").alias("ticket_count"),
        count_if(col("priority").isin(*priorities)).alias("escalated_count"),
    ).withColumn("escalation_rate", ratio("escalated_count", "ticket_count"))


def _tickets(spark: SparkSession, source: Source) -> DataFrame:
    return Sources.open(spark, source).latest("support_tickets")


def _created_month() -> Column:
    return month_start("created_at").alias("created_month")
