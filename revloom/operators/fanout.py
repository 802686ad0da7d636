"""Fan-out joins, row replication and aggregations that avoid double counting."""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from revloom.functions import ColumnOrName, as_column, not_null
from revloom.functions.money import cast_to_total_type
from revloom.operators.skew import hot_keys
from revloom.operators.stacking import union_by_name
from revloom.session import shuffle_partitions

ROWS_PER_CHUNK = 100_000
MAX_SALTS = 10_000


def join_children(
    parents: DataFrame,
    key: str,
    children: Mapping[str, DataFrame],
    rows_per_piece: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Left-join each child table to `parents` on `key`. `children` maps a table's id column to the table.

    Each parent fans out to the product of its child counts, which input sizes do not reveal. Keys with a large
    fan-out are therefore salted: the child table with the most rows for that key is distributed across the salts,
    while the parent and its other children are replicated to every salt.
    """
    num_partitions = shuffle_partitions(parents.sparkSession)
    skewed_keys = hot_keys(_fanout_sizes(key, children), "_size", rows_per_piece)
    if skewed_keys is None:
        joined = parents.repartition(num_partitions, key)
        return reduce(
            lambda acc, child: acc.join(child.hint("merge"), key, "left"),
            children.values(),
            joined,
        )

    num_salts = ceil(
        least(coalesce("_size", lit(1)) / rows_per_piece, lit(MAX_SALTS))
    ).cast("int")
    all_salts = sequence(lit(0), num_salts - 1)
    joined = parents.join(skewed_keys, key, "left").withColumn(
        "_salt", explode(all_salts)
    )
    joined = joined.repartition(num_partitions, key, "_salt")
    for child_id, child in children.items():
        is_distributed = col("_dealt").eqNullSafe(child_id)
        salt = explode(
            when(is_distributed, array(pmod(F.hash(child_id), num_salts))).otherwise(
                all_salts
            )
        )
        salted = child.join(skewed_keys, key, "left").select(
            *child.columns, salt.alias("_salt")
        )
        joined = joined.join(salted.hint("merge"), [key, "_salt"], "left")
        # Drop salts that received no child rows, which would otherwise look like a parent without children.
        joined = joined.filter(~is_distributed | col(child_id).isNotNull())
    return joined.drop("_salt", "_size", "_dealt")


def _fanout_sizes(key: str, children: Mapping[str, DataFrame]) -> DataFrame:
    """Return each key's fan-out (`_size`) and its largest child table (`_dealt`), to distribute across salts."""
    child_keys = union_by_name(
        child.select(key, lit(child_id).alias("kind"))
        for child_id, child in children.items()
    )
    counts = {child_id: count_if(col("kind") == child_id) for child_id in children}
    count_structs = array(
        *[
            struct(count.alias("count"), lit(kind).alias("kind"))
            for kind, count in counts.items()
        ]
    )
    size = prod(greatest(count, lit(1)).cast("double") for count in counts.values())
    largest_child = array_max(count_structs)["kind"]
    return (
        child_keys.filter(not_null(key))
        .groupBy(key)
        .agg(size.alias("_size"), largest_child.alias("_dealt"))
    )


def repeat_rows(
    df: DataFrame, count_col: str, rows_per_piece: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, distributing its copies across tasks in chunks."""
    chunks = (
        df.filter(col(count_col) > 0)
        .withColumn(
            count_col, explode(sequence(col(count_col), lit(1), lit(-rows_per_piece)))
        )
        .repartition(shuffle_partitions(df.sparkSession))
    )
    copies = sequence(lit(1), least(col(count_col), lit(rows_per_piece)).cast("int"))
    return chunks.withColumn(count_col, explode(copies)).drop(count_col)


def count_distinct_entities(
    entity: ColumnOrName, where: Column | None = None
) -> Column:
    """Count the distinct non-null values of `entity`, optionally only on rows that match `where`."""
    return count_distinct(entity if where is None else when(where, as_column(entity)))


def sum_deduplicated(
    df: DataFrame, entity: str, amount_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Sum `amount_col` per group, deduplicating by entity and amount to avoid double counting."""
    return (
        df.select(*group_cols, entity, amount_col)
        .distinct()
        .groupBy(*group_cols)
        .agg(cast_to_total_type(F.sum(amount_col)).alias(amount_col))
    )
