"""Helpers for balancing tasks when keys or input files are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    desc,
    octet_length,
    struct,
)

from revloom.session import literal_rows

# Caps the broadcast list of hot keys. Any key beyond the cap accounts for under 1/10,000 of the work,
# and is processed without skew handling.
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64


def lookup(
    rows: DataFrame, lookup_table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed on the join key, to `lookup_table`, which has few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle
    and nothing downstream reuses it. A table just aggregated by the same key does not qualify. Adding the
    key's hash to the join keys forces a dedicated shuffle, so a hot or null key is split once its partition
    exceeds the session's skew threshold. Spark still broadcasts `lookup_table` if it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*[col(key).cast("string") for key in join_keys]).alias(
        "_key_hash"
    )
    return (
        rows.select("*", key_hash)
        .join(lookup_table.select("*", key_hash), ["_key_hash", *join_keys], how)
        .drop("_key_hash")
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast `rows` if small enough, to avoid a join shuffle. Scans the input, so it should be cheap to re-read."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is small enough to broadcast. Triggers a scan to estimate its size."""
    return (rows.agg(F.sum(_row_bytes())).first()[0] or 0) <= MAX_BROADCAST_BYTES


def prune_lookup_table(
    lookup_table: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Prepare `lookup_table` for a `lookup` from `batch`, pruning it if needed. Both should be cheap to re-read.

    A small table is broadcast whole. To avoid a shuffle, a large one is filtered to the batch's keys and broadcast
    if the result fits. If the batch has too many distinct keys, the table is returned unchanged.
    """
    table_bytes, avg_row_bytes = lookup_table.agg(
        F.sum(_row_bytes()), avg(_row_bytes())
    ).first()
    if (table_bytes or 0) <= MAX_BROADCAST_BYTES:
        return broadcast(lookup_table)
    if (
        batch.agg(approx_count_distinct(key)).first()[0] * avg_row_bytes
        > MAX_BROADCAST_BYTES
    ):
        return lookup_table
    return broadcast_if_small(
        lookup_table.join(broadcast(batch.select(key).distinct()), key, "left_semi")
    )


def _row_bytes() -> Column:
    return octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES


def hot_keys(key_sizes: DataFrame, size: str, threshold: int) -> DataFrame | None:
    """Return the largest rows of `key_sizes` (one per key) above `threshold` with a broadcast hint, or None if none."""
    largest = (
        key_sizes.filter(col(size) > threshold).orderBy(desc(size)).take(MAX_HOT_KEYS)
    )
    return (
        broadcast(literal_rows(key_sizes.sparkSession, largest, key_sizes.schema))
        if largest
        else None
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` if it has too few file splits to use all cores. Call before costly per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = (
        0 < len(df.inputFiles()) < num_cores and df.rdd.getNumPartitions() < num_cores
    )
    return df.repartition(num_cores, key) if is_underpartitioned else df
