"""Streaming job that scores and publishes queries from the query log."""

from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from revloom.scoring import publishing
from revloom.scoring.publishing import DEFAULT_PUBLISH_CONFIG, PublishConfig
from revloom.session import run_concurrently
from revloom.storage.scratch import materialized
from revloom.storage.tables import Store
from revloom.streaming.runner import LandingZone, start_stream


def start_query_publishing(
    landing: LandingZone,
    store: Store,
    publication: PublishConfig = DEFAULT_PUBLISH_CONFIG,
) -> StreamingQuery:
    """Start a stream that upserts publishable queries into `verified_queries` and logs the rest in `skipped_queries`.

    Documents are stamped with their batch's processing time. Unchanged duplicates are written to neither table, so a
    batch is normally append-only.
    """
    verified = publishing.verified_table(store)
    skipped = store.table("skipped_queries")

    def process_batch(query_log: DataFrame, batch_id: int) -> None:
        batch_config = replace(publication, scored_at=datetime.now(timezone.utc))
        with materialized(
            publishing.draft_documents(query_log, batch_config)
        ) as drafts:
            publishable = drafts.filter(publishing.is_publishable())
            publish = partial(
                publishing.store_documents, publishable, verified, compared=["checksum"]
            )
            new_skipped = skipped.not_stored(
                publishing.rejected_drafts(drafts), ["query_id", "total_score"]
            )
            log_skipped = partial(
                skipped.append,
                new_skipped.withColumn("batch_id", lit(batch_id).cast("long")),
            )
            run_concurrently(store.spark, [publish, log_skipped])

    return start_stream(
        "query_publishing",
        landing.read(store.spark, "query_log"),
        process_batch,
        landing,
        store,
    )


def verified_sql(store: Store) -> DataFrame:
    """Return the verified queries with the SQL text extracted from each document."""
    sql_text = publishing.document_sql(col("document")).alias("sql_text")
    return store.read("verified_queries").select(
        "query_id", "path", "total_score", sql_text
    )
