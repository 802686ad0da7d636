"""Open deal totals, from a stream of opportunity changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from revloom.functions.money import total
from revloom.metrics.deals import close_quarter, is_open
from revloom.operators.ranking import latest_rows
from revloom.operators.stacking import union_by_name
from revloom.storage.scratch import materialized
from revloom.storage.tables import Store
from revloom.streaming.runner import LandingZone, start_stream

GROUP_KEY = ("stage_name", "close_quarter")
BATCHES_PER_CLEANUP = 100


def start_open_deals(landing: LandingZone, store: Store) -> StreamingQuery:
    """Start a stream that maintains open deal totals per stage and close quarter in `open_deal_totals`.

    Streaming state holds each deal's latest version, so out-of-order updates have no effect. Each micro-batch subtracts
    its deals' previous states from the totals, adds the new states and appends them to `deal_states`, so work scales
    with the number of changed deals. That table is periodically pruned to the latest state of each open deal.
    """
    states = store.table("deal_states")
    totals = store.table("open_deal_totals")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with materialized(
            batch.withColumn("batch_id", lit(batch_id).cast("long"))
        ) as changes:
            # Commit the totals first, along with the batch ID, so a replay never applies a delta twice.
            if totals.notes().get("batch") != str(batch_id):
                dfs = [_contributions(changes, 1)]
                if states.exists():
                    dfs += [
                        totals.read(),
                        _contributions(
                            states.matching(changes.select("opportunity_id")), -1
                        ),
                    ]
                sums = F.sum("deal_count").alias("deal_count"), total(
                    "open_amount"
                ).alias("open_amount")
                updated_totals = (
                    union_by_name(dfs)
                    .groupBy(*GROUP_KEY)
                    .agg(*sums)
                    .filter("deal_count > 0")
                )
                totals.replace(updated_totals, {"batch": str(batch_id)})
            states.put_batch(changes, f"stream-{batch_id}")
        if (batch_id + 1) % BATCHES_PER_CLEANUP == 0:
            states.replace(_latest_open_deals(states.read()))

    deal_state = struct(
        "stage_name",
        close_quarter(),
        "amount",
        (is_open() & ~col("is_deleted")).alias("is_open"),
    )
    deals = landing.read(store.spark, "opportunities").groupBy("opportunity_id")
    latest = deals.agg(max_by(deal_state, "updated_at").alias("latest")).select(
        "opportunity_id", "latest.*"
    )
    return start_stream("open_deals", latest, process_batch, landing, store)


def _latest_open_deals(states: DataFrame) -> DataFrame:
    return latest_rows(states, ["opportunity_id"], ["batch_id"]).filter("is_open")


def _contributions(states: DataFrame, sign: int) -> DataFrame:
    amount = (sign * col("amount")).alias("open_amount")
    return _latest_open_deals(states).select(
        *GROUP_KEY, lit(sign).alias("deal_count"), amount
    )
