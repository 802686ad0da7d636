"""Streaming ingestion of the usage feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from revloom.ingest.usage_feed import apply_usage_batch
from revloom.storage.tables import Store
from revloom.streaming.runner import LandingZone, start_stream


def start_usage_ingest(landing: LandingZone, store: Store) -> StreamingQuery:
    """Start a stream that updates the daily recipe and connection tables.

    Each invalid record is reported once, with its batch ID.
    """

    def process_batch(records: DataFrame, batch_id: int) -> None:
        apply_usage_batch(store, records, f"stream-{batch_id}")

    return start_stream(
        "usage_ingest",
        landing.read(store.spark, "usage_feed"),
        process_batch,
        landing,
        store,
    )


def daily_usage(store: Store) -> DataFrame:
    """Join the stored recipe and connection counts into one row per workspace and day."""
    recipes, connections = (
        store.read(name).drop("loaded_at")
        for name in ("daily_recipes", "daily_connections")
    )
    return recipes.join(connections, ["workspace_id", "usage_date"], "full").fillna(0)
