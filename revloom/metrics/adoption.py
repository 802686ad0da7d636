"""Product adoption: active users, connections, run volumes and connectors."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from revloom.defaults import QUARTER_START
from revloom.functions import not_null
from revloom.functions.arithmetic import coalesce_zero
from revloom.functions.dates import boundary_diff, period_start
from revloom.operators.ranking import latest_rows, top_rows
from revloom.sources.raw import Source, Sources
from revloom.storage.tables import Store

# Length of each trailing window in days, including the end date.
ACTIVITY_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}
_LONGEST_WINDOW = max(ACTIVITY_WINDOWS.values())

# HyperLogLog with 2^14 registers: about 16 KB a day at most, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Count exact daily, weekly and monthly active users for every day from the first run to the last.

    On any date, a user is counted once, through their most recent active day. Each active day therefore only needs
    the gap to the user's next one, and the windows become sums over (day, gap) counts instead of distinct counts.
    """
    user_days = (
        Sources.open(spark, source)
        .raw("run_events")
        .select("user_id", _day())
        .distinct()
    )
    gap_days = boundary_diff(
        "day", "day", lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    )
    gap_counts = (
        user_days.withColumn("days", least(gap_days, lit(_LONGEST_WINDOW)))
        .groupBy("day", "days")
        .agg(F.count("user_id").alias("users"))
    )
    age = col("age")
    return (
        _expand_to_activity_dates(gap_counts)
        .groupBy("activity_date")
        .agg(
            *[
                coalesce_zero(
                    F.sum(when((age < col("days")) & (age < window), col("users")))
                ).alias(name)
                for name, window in ACTIVITY_WINDOWS.items()
            ]
        )
    )


def approx_active_users(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write one HyperLogLog sketch per day to `daily_user_sketches`, and estimate active users from the sketches."""
    sketches = daily_user_sketches(Sources.open(spark, source).raw("run_events"))
    stored_sketches = (
        Store(spark, target).table("daily_user_sketches").replace(sketches)
    )
    estimates = [
        estimated_users(col("age") < window).alias(name)
        for name, window in ACTIVITY_WINDOWS.items()
    ]
    return (
        _expand_to_activity_dates(stored_sketches)
        .groupBy("activity_date")
        .agg(*estimates)
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable `sketch` of distinct users per `day`. IDs are hashed because sketches ignore empty strings."""
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    return events.groupBy(_day()).agg(
        hll_sketch_agg(user_hash, SKETCH_PRECISION).alias("sketch")
    )


def estimated_users(condition: Column) -> Column:
    """Return an aggregate expression that estimates distinct users across the daily sketches matching `condition`."""
    return hll_sketch_estimate(hll_union_agg(when(condition, col("sketch"))))


def _day() -> Column:
    return period_start("ts", "day").alias("day")


def _expand_to_activity_dates(summaries: DataFrame) -> DataFrame:
    """Explode each day's few summary rows to every `activity_date` they can affect, with their `age` in days.

    Ranges extend to the next summarised day if that is later, to include inactive days, and are capped at the last day.
    """
    later_days = Window.orderBy(unix_date("day").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    next_day = F.min("day").over(later_days)
    last_day = coalesce(F.max("day").over(later_days), "day")
    end_date = least(greatest(date_add("day", _LONGEST_WINDOW - 1), next_day), last_day)
    return summaries.withColumn("until", end_date).select(
        "*", posexplode(sequence("day", "until")).alias("age", "activity_date")
    )


def connections_by_workspace(spark: SparkSession, source: Source) -> DataFrame:
    """Return active and total connections from the latest version of each workspace's most recent snapshot."""
    usage = Sources.open(spark, source).raw("platform_usage")
    return latest_rows(usage, ["workspace_id"], ["snapshot_date", "updated_at"]).select(
        "workspace_id",
        "account_id",
        "snapshot_date",
        "active_connections",
        "total_connections",
    )


def run_volume_trend(
    spark: SparkSession, source: Source, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Sum recipe runs per period of each grain, with the change from the previous period that has a snapshot."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("snapshot_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    previous_runs = lag("total_runs").over(
        Window.partitionBy("grain").orderBy("period_start")
    )
    return (
        _snapshot_runs(Sources.open(spark, source))
        .select("recipe_runs", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(coalesce_zero(F.sum("recipe_runs")).alias("total_runs"))
        .withColumn("run_change", col("total_runs") - previous_runs)
    )


def runs_by_workspace(
    spark: SparkSession, source: Source, since: date = QUARTER_START
) -> DataFrame:
    """Sum recipe runs per workspace over the snapshots dated `since` or later."""
    snapshots = _snapshot_runs(Sources.open(spark, source)).filter(
        col("snapshot_date") >= since
    )
    return snapshots.groupBy("workspace_id").agg(
        F.sum("recipe_runs").alias("total_runs")
    )


def _snapshot_runs(sources: Sources) -> DataFrame:
    """Return each snapshot's latest run count. A single numeric value allows hash aggregation, avoiding a sort."""
    by_snapshot = sources.raw("platform_usage").groupBy("workspace_id", "snapshot_date")
    return by_snapshot.agg(max_by("recipe_runs", "updated_at").alias("recipe_runs"))


def top_connectors(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the top `count` connectors by number of distinct recipe runs."""
    runs = Sources.open(spark, source).raw("run_events").filter(not_null("connector"))
    run_counts = runs.groupBy("connector").agg(
        count_distinct("run_id").alias("run_count")
    )
    return top_rows(run_counts, [desc("run_count"), "connector"], count)
