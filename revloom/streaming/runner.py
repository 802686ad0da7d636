"""Shared streaming utilities: a rate-limited file source and a checkpointed `foreachBatch` runner."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revloom.sources.schemas import TABLES
from revloom.storage.tables import Store

# Keep state on disk in RocksDB, checkpoint only changes, and skip row counting. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


@dataclass(frozen=True)
class LandingZone:
    """A table's landing folder and its ingestion settings.

    Without an `interval`, the stream processes all available files and then stops, which suits a scheduled
    job. With a trigger interval such as "5 minutes", it keeps running.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        # By default Spark ignores files a week older than the newest one it has seen. Raising maxFileAge accepts all
        # late files, but the stream then tracks every file name, so rotate the folder after a few million files.
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": "36500d",
            "recursiveFileLookup": True,
        }
        return (
            spark.readStream.schema(TABLES[table_name].schema)
            .options(**options)
            .parquet(self.folder)
        )


def start_stream(
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    landing: LandingZone,
    store: Store,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to `process_batch`, resuming from the checkpoint in the store.

    On restart Spark may replay the last batch with the same ID, so `process_batch` must be idempotent. Any exception
    it raises stops the stream.
    """
    trigger = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    one_state_store_per_core = {
        "spark.sql.shuffle.partitions": str(store.spark.sparkContext.defaultParallelism)
    }
    with _SETTINGS_LOCK, _fallback_settings(
        store.spark, STATE_SETTINGS | one_state_store_per_core
    ):
        return writer.option(
            "checkpointLocation", store.path(f"checkpoints/{name}")
        ).start()


@contextmanager
def _fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session, so a stream can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
