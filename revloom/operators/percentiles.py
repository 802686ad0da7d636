"""Exact percentiles of integer columns, without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    floor,
    shiftright,
    struct,
    when,
)

from revloom.storage.scratch import materialize

BUCKET_BITS = 12


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's `count` of non-null values and one linearly interpolated percentile per named quantile.

    Rows are first aggregated into a histogram. A cumulative count over buckets of 4,096 consecutive values finds
    the few buckets that contain a target position, and only those are then searched value by value.
    """
    histogram = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, col(value_col).alias("value"))
        .count()
        .select(
            struct(*group_cols).alias("group"),
            shiftright("value", BUCKET_BITS).alias("bucket"),
            "value",
            "count",
        )
    )
    group_window = Window.partitionBy("group")
    positions = {
        name: (col("total") - 1) * quantile for name, quantile in quantiles.items()
    }
    target_positions = array(
        *[
            round_fn(position)
            for position in positions.values()
            for round_fn in (floor, ceil)
        ]
    )
    buckets = (
        histogram.groupBy("group", "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("bucket")) - col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
        .filter(
            exists(
                target_positions, lambda position: _contains_position(position, "size")
            )
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("group", "bucket").orderBy("value")
    )
    return (
        histogram.join(buckets, ["group", "bucket"])
        .withColumn("before", col("before") + cumulative_count - col("count"))
        .groupBy("group", "total")
        .agg(
            *[
                _interpolate(position).alias(name)
                for name, position in positions.items()
            ]
        )
        .select("group.*", col("total").alias("count"), *quantiles)
    )


def _contains_position(position: Column, size_col: str) -> Column:
    return (position >= col("before")) & (position < col("before") + col(size_col))


def _interpolate(position: Column) -> Column:
    low, high = (
        F.max(when(_contains_position(round_fn(position), "count"), col("value")))
        for round_fn in (floor, ceil)
    )
    return low + (high - low) * (position - floor(position))
