"""A skew-tolerant `lead` over each key's history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lag,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
    width_bucket,
)

from revloom.functions import not_null
from revloom.functions.arithmetic import coalesce_zero
from revloom.operators.skew import hot_keys

ROWS_PER_BLOCK = 100_000
MAX_BLOCKS_PER_DAY = 1024


def with_next(
    df: DataFrame,
    key: str,
    date_col: str,
    seq_col: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Deduplicate rows and add a `next` struct: the key's following row by `date_col` and `seq_col`, or null if last.

    Hot keys are split into consecutive blocks, by date and sequence number range, that are sorted in separate
    tasks. Each block gets a copy of the next block's first row, so `lead` is correct across block boundaries.
    """
    row_struct = struct(
        date_col,
        seq_col,
        *[name for name in df.columns if name not in (key, date_col, seq_col)],
    )

    def get_next_row(*partition_cols: str) -> Column:
        return lead(row_struct).over(
            Window.partitionBy(F.hash(*partition_cols), *partition_cols).orderBy(
                date_col, seq_col
            )
        )

    key_stats = [
        count("*").alias("_size"),
        F.min(seq_col).alias("_low"),
        F.max(seq_col).alias("_high"),
    ]
    skewed_keys = hot_keys(df.groupBy(key).agg(*key_stats), "_size", rows_per_block)
    if skewed_keys is None:
        return df.distinct().withColumn("next", get_next_row(key))

    with_stats = df.join(skewed_keys, key, "left")
    is_skewed = col("_size").isNotNull()
    num_buckets = least(ceil(col("_size") / rows_per_block), lit(MAX_BLOCKS_PER_DAY))
    seq_bucket = coalesce_zero(width_bucket(seq_col, "_low", "_high", num_buckets))
    block_id = unix_date(date_col).cast("long") * (MAX_BLOCKS_PER_DAY + 2) + seq_bucket
    block_rows = with_stats.select(
        *df.columns, when(is_skewed, block_id).alias("_block"), lit(True).alias("_own")
    )

    block_heads = (
        with_stats.filter(is_skewed)
        .groupBy(key, block_id.alias("_block"))
        .agg(F.min(row_struct).alias("_head"))
    )
    previous_block = lag("_block").over(Window.partitionBy(key).orderBy("_block"))
    boundary_rows = block_heads.select(
        key, "_head.*", previous_block.alias("_block"), lit(False).alias("_own")
    )

    combined = block_rows.distinct().unionByName(
        boundary_rows.filter(not_null("_block"))
    )
    return (
        combined.withColumn("next", get_next_row(key, "_block"))
        .filter("_own")
        .select(*df.columns, "next")
    )
