"""Publish eligible queries as annotated SQL documents to the verified queries table, keyed by path and query id."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    format_string,
    instr,
    length,
    lit,
    substring,
    when,
    xxhash64,
)

from revloom.defaults import QUARTER_START, SCORING_TIME
from revloom.functions.text import to_single_line, slugify, strip
from revloom.operators.ranking import first_rows
from revloom.operators.stacking import union_by_name
from revloom.scoring.rules import DEFAULT_RULES, FULL_SCORE, SIGNALS, ScoringRules
from revloom.scoring.scorer import open_log, score_queries
from revloom.sources.csv_files import QUERY_LOG_FIELDS
from revloom.sources.raw import Source
from revloom.storage.scratch import materialize
from revloom.storage.tables import PeriodPartitioning, Store, Table

# The layout of a document's comment header.
HEADER_TITLE = "VQR VERIFIED QUERY"
HEADER_RULE = "=" * 60
LABEL_WIDTH = 11
PREVIEW_LENGTH = 300
# Paths can collide (id `q` with slug `a_b`, id `q_a` with slug `b`), so the key includes the id to keep both documents.
DOCUMENT_KEY = ["path", "query_id"]


@dataclass(frozen=True)
class PublishConfig:
    """Publishing settings: the output folder, scoring rules (including the eligibility threshold) and scoring time."""

    folder: str = "verified_queries"
    rules: ScoringRules = DEFAULT_RULES
    scored_at: datetime = SCORING_TIME


DEFAULT_PUBLISH_CONFIG = PublishConfig()


def draft_documents(query_log: DataFrame, config: PublishConfig) -> DataFrame:
    """Return one row per query with its score. Eligible queries also get a `path`, a `document` and its `checksum`.

    The checksum excludes the scoring time, so it changes only if the query or its scoring result does. Deduplication
    runs after scoring, so only the text of eligible queries is shuffled.
    """
    path = format_string(
        "%s/%s_%s.sql", lit(config.folder), "query_id", slugify("prompt")
    )
    document_columns = {
        "path": path,
        "document": verified_document(config.scored_at),
        "checksum": xxhash64(*QUERY_LOG_FIELDS, *SIGNALS, "total_score"),
    }
    drafts = score_queries(query_log, config.rules).select(
        "query_id",
        "total_score",
        "eligible",
        lit(config.scored_at).alias("scored_at"),
        lit(config.scored_at.date()).alias("scored_on"),
        *[
            when(col("eligible"), value).alias(name)
            for name, value in document_columns.items()
        ],
    )
    return first_rows(drafts, ["query_id"], [desc("total_score"), "checksum"])


def verified_document(scored_at: datetime) -> Column:
    """Render a scored query's SQL with a comment header. Values are kept to one line so none can escape the comment."""
    signal_results = [
        when(col(name), f"{name}=PASS").otherwise(f"{name}=FAIL") for name in SIGNALS
    ]
    fields = {
        "query_id": to_single_line("query_id"),
        "score": concat(col("total_score").cast("string"), lit(f"/{FULL_SCORE}")),
        "scored_at": lit(scored_at.isoformat()),
        "prompt": to_single_line("prompt"),
        "status": to_single_line("execution_status"),
        "signals": concat_ws(", ", *signal_results),
    }
    divider = lit(f"-- {HEADER_RULE}")
    metadata = [
        concat(lit(f"-- {label:<{LABEL_WIDTH}}: "), value)
        for label, value in fields.items()
    ]
    lines = [
        divider,
        lit(f"-- {HEADER_TITLE}"),
        divider,
        *metadata,
        divider,
        lit(""),
        strip("query_text"),
        lit(""),
    ]
    return concat_ws("\n", *lines)


def document_sql(document: Column) -> Column:
    """Extract a stored document's SQL: the text between the blank line after the header and the trailing newline."""
    start = instr(document, "\n\n") + 2
    return document.substr(start, length(document) - start)


def is_publishable() -> Column:
    """Return a predicate for drafts that are eligible and have a non-empty id, which the document path requires."""
    return col("eligible") & (col("query_id") != "")


def rejected_drafts(drafts: DataFrame) -> DataFrame:
    """Return the unpublishable drafts, with their score and a status of skipped or error."""
    status = when(col("eligible"), "error").otherwise("skipped").alias("status")
    return drafts.filter(~is_publishable()).select("query_id", "total_score", status)


def verified_table(store: Store) -> Table:
    """Return the verified queries table. Inserts append; an update rewrites only the old document's partition."""
    return store.table("verified_queries", PeriodPartitioning("scored_on", "day"))


def store_documents(
    drafts: DataFrame,
    verified: Table,
    compared: Sequence[str] = ("checksum", "scored_at"),
) -> None:
    """Upsert the documents of publishable drafts, skipping those whose `compared` columns are unchanged."""
    documents = drafts.select(
        *DOCUMENT_KEY, "total_score", "scored_at", "scored_on", "document", "checksum"
    )
    verified.upsert(
        verified.not_stored(documents, [*DOCUMENT_KEY, *compared]), DOCUMENT_KEY
    )


def publish_queries(
    query_log: DataFrame, store: Store, config: PublishConfig = DEFAULT_PUBLISH_CONFIG
) -> DataFrame:
    """Publish eligible queries to `verified_queries`. Never deletes, and writes nothing if no query is eligible.

    Returns each query's `status` (pushed, updated, skipped or error) and its document as read back from the table.
    """
    verified = verified_table(store)
    drafts = materialize(draft_documents(query_log, config))
    publishable = drafts.filter(is_publishable())
    rejected = rejected_drafts(drafts).withColumns(
        {name: lit(None).cast("string") for name in ("path", "document")}
    )
    if publishable.isEmpty():
        return rejected

    keys = publishable.select(*DOCUMENT_KEY)
    results = publishable.select(*DOCUMENT_KEY, "total_score")
    if verified.exists():
        existing = verified.matching(keys).select(
            *DOCUMENT_KEY, lit("updated").alias("status")
        )
        results = results.join(existing, DOCUMENT_KEY, "left")
    store_documents(publishable, verified)
    published = results.join(
        verified.matching(keys).select(*DOCUMENT_KEY, "document"), DOCUMENT_KEY
    )
    return union_by_name([rejected, published]).fillna("pushed", "status")


def publish_verified_queries(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    config: PublishConfig = DEFAULT_PUBLISH_CONFIG,
    backlog_before: date = QUARTER_START,
) -> DataFrame:
    """Publish queries that started before `backlog_before`, then the full log, and return the second run's results."""
    query_log = open_log(spark, source)
    store = Store(spark, target)
    publish_queries(
        query_log.filter(col("start_time") < lit(backlog_before).cast("timestamp_ntz")),
        store,
        config,
    )
    return publish_queries(query_log, store, config)


def preview_verified_queries(
    spark: SparkSession, source: Source, config: PublishConfig = DEFAULT_PUBLISH_CONFIG
) -> DataFrame:
    """Dry run: return the path, document and short preview that each eligible query would get, without writing."""
    return draft_documents(open_log(spark, source), config).select(
        "query_id",
        when(col("eligible"), "dry_run").otherwise("skipped").alias("status"),
        "path",
        "document",
        concat(substring("document", 1, PREVIEW_LENGTH), lit("...")).alias("preview"),
    )
