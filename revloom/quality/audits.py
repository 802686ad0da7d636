"""Audits that reconcile sources with each other and measure which changes an incremental load would capture."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, explode, lit, when

from revloom.defaults import LOOKBACK_DAYS, PREVIOUS_CLOSE
from revloom.functions.arithmetic import coalesce_zero
from revloom.functions.dates import boundary_diff
from revloom.operators.merging import changed_since
from revloom.operators.ranking import first_rows
from revloom.operators.stacking import union_by_name
from revloom.session import literal_rows
from revloom.sources.raw import Source, Sources
from revloom.sources.schemas import TABLES

FACT_SOURCES = ("opportunities", "contracts", "platform_usage")
EXECUTED_STATUSES = ("Activated", "Signed", "Expired", "Terminated")


def lookback_change_audit(
    spark: SparkSession,
    source: Source,
    last_run: date = PREVIOUS_CLOSE,
    lookbacks: Sequence[int] = (0, LOOKBACK_DAYS),
) -> DataFrame:
    """Count the keys that the load after `last_run` selects and misses, per fact source and lookback window.

    A key is changed if its latest row landed after `last_run`, and missed if it is changed but not selected.
    """
    sources = Sources.open(spark, source)
    # One placeholder row per table keeps empty tables in the report.
    placeholders = literal_rows(
        spark, [(table,) for table in FACT_SOURCES], "table_name string"
    )
    counts = union_by_name(
        [
            placeholders,
            *(_keys_by_update_day(sources, table, last_run) for table in FACT_SOURCES),
        ]
    )
    is_selected = changed_since(col("high_water"), col("lookback_days"))
    conditions = {
        "selected_keys": is_selected,
        "changed_keys": col("is_changed"),
        "missed_keys": col("is_changed") & ~is_selected,
    }
    return (
        counts.withColumn(
            "high_water", F.max("seen").over(Window.partitionBy("table_name"))
        )
        .withColumn("lookback_days", explode(lit(sorted(set(lookbacks)))))
        .groupBy("table_name", "lookback_days", "high_water")
        .agg(
            *[
                coalesce_zero(F.sum(when(cond, col("keys")))).alias(name)
                for name, cond in conditions.items()
            ]
        )
    )


def _keys_by_update_day(sources: Sources, table: str, last_run: date) -> DataFrame:
    """Count keys by latest update day and change status. `seen` is their latest `updated_at` landed by `last_run`."""
    last_seen = F.max(when(col("landed_on") <= last_run, col("updated_at")))
    by_key = sources.raw(table).groupBy(*TABLES[table].key)
    keys = by_key.agg(F.max("updated_at").alias("updated_at"), last_seen.alias("seen"))
    is_changed = ~col("updated_at").eqNullSafe(col("seen"))
    return keys.groupBy(
        lit(table).alias("table_name"), "updated_at", is_changed.alias("is_changed")
    ).agg(count("*").alias("keys"), F.max("seen").alias("seen"))


def landing_delays(
    spark: SparkSession, source: Source, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarize each change log's ingestion delay in days, to help size the lookback window."""
    sources = Sources.open(spark, source)
    delay = boundary_diff("day", "updated_at", "landed_on").alias("days")
    change_logs = [table for table, spec in TABLES.items() if spec.change_log]
    delay_counts = (
        union_by_name(
            sources.raw(table).select(lit(table).alias("table_name"), delay)
            for table in change_logs
        )
        .groupBy("table_name", "days")
        .count()
    )
    table_window = Window.partitionBy("table_name")
    reaches_p99 = (
        F.sum("count").over(table_window.orderBy("days")) * 100
        >= F.sum("count").over(table_window) * 99
    )
    return (
        delay_counts.withColumn("covers_most", reaches_p99)
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("row_count"),
            coalesce_zero(F.sum(when(col("days") > lookback_days, col("count")))).alias(
                "late_rows"
            ),
            F.min(when(col("covers_most"), col("days"))).alias("p99_days"),
            F.max("days").alias("max_days"),
        )
    )


def reconcile_bookings_to_contracts(spark: SparkSession, source: Source) -> DataFrame:
    """Find won deals without a contract, contracts without a won deal, and amount mismatches between the two.

    Only a deal's earliest executed contract is compared, because renewals carry the same opportunity id.
    """
    sources = Sources.open(spark, source)
    won_deals = sources.live("opportunities").filter("is_won")
    executed = sources.live("contracts").filter(
        col("opportunity_id").isNotNull()
        & col("contract_status").isin(*EXECUTED_STATUSES)
    )
    first_contracts = first_rows(
        executed, ["opportunity_id"], [asc_nulls_last("start_date"), "contract_id"]
    ).select(
        "opportunity_id",
        "contract_id",
        col("total_contract_value").alias("contract_value"),
    )
    finding = (
        when(col("contract_id").isNull(), "no_contract")
        .when(col("is_won").isNull(), "no_won_deal")
        .when(~col("deal_amount").eqNullSafe(col("contract_value")), "amount_differs")
    )
    return (
        won_deals.select("opportunity_id", "is_won", col("amount").alias("deal_amount"))
        .join(first_contracts, "opportunity_id", "full")
        .select(
            "opportunity_id",
            finding.alias("finding"),
            "deal_amount",
            "contract_id",
            "contract_value",
        )
        .filter(col("finding").isNotNull())
    )
