"""Top-N selection, deduplication, row numbering and running totals."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from revloom.functions import ColumnOrName
from revloom.storage.scratch import materialize


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit on both sides of the shuffle, so each task shuffles at most `limit` rows for a hot key.
    """
    # Sorting by the hash of a composite key's first column avoids most comparisons and keeps related rows together.
    partition_cols = [F.hash(keys[0]), *keys] if len(keys) > 1 else keys
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str] = ("updated_at",)
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest version."""
    return first_rows(df, keys, [desc(name) for name in version_cols])


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first `limit` rows in sort order, numbered in `place`. Each task emits at most `limit` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")


def number_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a consecutive, 1-based row number (`place`) in sort order, without moving all rows to one partition.

    Rows are range-partitioned and numbered within each partition; only the partition sizes go to a single task.
    The sorted rows are materialized first, because recomputing the sort could sample different range boundaries.
    """
    id_cols = {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    partitioned = materialize(df.orderBy(*order_by).withColumns(id_cols))
    sizes = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.max("_id").alias("last_id")
    )
    offsets = sizes.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - col("last_id")).alias("_shift"),
    )
    # Safe to broadcast: `offsets` has one row per shuffle partition.
    with_offsets = partitioned.join(broadcast(offsets), "_range")
    return with_offsets.select((col("_id") + col("_shift")).alias("place"), *df.columns)


def with_exclusive_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a running total in sort order for each named expression in `amounts`, excluding the current row.

    As in `number_rows`, only per-partition totals go to a single task. `materialize_fn` pins the range boundaries.
    """
    partitioned = materialize_fn(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offset_window = Window.orderBy("_range")
    offsets = totals.select(
        "_range",
        *[(F.sum(name).over(offset_window) - col(name)).alias(name) for name in amounts]
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(name) + F.sum(amount).over(running_window) - amount
        for name, amount in amounts.items()
    }
    # Safe to broadcast: `offsets` has one row per shuffle partition.
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(running_totals)
        .select(*df.columns, *amounts)
    )
