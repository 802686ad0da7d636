"""Sales stage duration and transition metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from revloom.defaults import REPORT_DAY
from revloom.functions import not_null
from revloom.functions.arithmetic import coalesce_zero
from revloom.functions.dates import boundary_diff
from revloom.operators.markov import reach_probability
from revloom.operators.sequences import with_next
from revloom.sources.picklists import CLOSED_STAGES, WON_STAGE
from revloom.sources.raw import Source, Sources
from revloom.storage.scratch import materialize


def days_in_stage(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY
) -> DataFrame:
    """Return the mean days spent in each open stage, from entry to the deal's next transition or the report day."""
    history = (
        Sources.open(spark, source)
        .raw("stage_history")
        .filter(col("entered_at") <= report_day)
    )
    days = boundary_diff(
        "day", "entered_at", coalesce("next.entered_at", lit(report_day))
    )
    by_stage = _open_stage_intervals(history).groupBy("stage_name")
    return by_stage.agg(count("*").alias("stay_count"), avg(days).alias("mean_days"))


def stage_win_probability(spark: SparkSession, source: Source) -> DataFrame:
    """Return the probability of an eventual win from each open stage, using a Markov chain of observed transitions.

    Backward transitions and repeated stages are included, and the number of transitions is unbounded.
    """
    history = (
        Sources.open(spark, source).raw("stage_history").filter(not_null("stage_name"))
    )
    transitions = materialize(
        _open_stage_intervals(history)
        .filter(col("next").isNotNull())
        .groupBy(
            col("stage_name").alias("origin"), col("next.stage_name").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    stages = transitions.groupBy(col("origin").alias("state")).agg(
        F.sum("weight").alias("move_count")
    )
    return stages.join(
        reach_probability(transitions, WON_STAGE), "state", "left"
    ).select(
        col("state").alias("stage_name"),
        "move_count",
        coalesce_zero("chance").alias("win_probability"),
    )


def _open_stage_intervals(history: DataFrame) -> DataFrame:
    """Return deduplicated open-stage entries, each with the deal's `next` entry into any stage."""
    entries = with_next(history, "opportunity_id", "entered_at", "history_id")
    return entries.filter(~col("stage_name").isin(*CLOSED_STAGES))
