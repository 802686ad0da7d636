"""Daily runs and active users per workspace, from a stream of run events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from revloom.functions.dates import period_start
from revloom.storage.scratch import materialized
from revloom.storage.tables import PeriodPartitioning, Store
from revloom.streaming.runner import LandingZone, start_stream

DAY_KEY = ("workspace_id", "activity_date")


def start_workspace_activity(
    landing: LandingZone, store: Store, grain: str = "day"
) -> StreamingQuery:
    """Start a stream that maintains exact run and distinct user counts per workspace and day in `workspace_activity`.

    Counts must stay correct for arbitrarily late events and duplicates, so streaming state cannot be expired with a
    watermark. Instead, deduplicated runs are stored in `workspace_runs`, partitioned by `grain`. Each micro-batch
    appends its new runs, reads only the affected partitions and recomputes only the affected workspace-days.
    """
    layout = PeriodPartitioning("activity_date", grain, gather=True)
    runs = store.table("workspace_runs", layout)
    activity = store.table("workspace_activity", layout)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        with materialized(events.distinct()) as batch:
            runs.append(runs.not_stored(batch, ["run_id", "activity_date"]))
            grouped = runs.matching(batch.select(*DAY_KEY).distinct()).groupBy(*DAY_KEY)
            counts = grouped.agg(
                count("*").alias("run_count"),
                count_distinct("user_id").alias("active_users"),
            )
            activity.upsert(counts, DAY_KEY)

    activity_date = period_start("ts", "day").alias("activity_date")
    events = landing.read(store.spark, "run_events").select(
        "run_id", "workspace_id", "user_id", activity_date
    )
    return start_stream("workspace_activity", events, process_batch, landing, store)
