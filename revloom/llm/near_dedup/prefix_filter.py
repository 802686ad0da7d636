"""Exact candidate generation for sets that collide in a MinHash table, without enumerating all pairs in a bucket.

Uses prefix and positional filtering (Xiao et al. 2008, "Efficient similarity joins for near duplicate detection").
With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Sets that overlap
only in frequent boilerplate share no prefix shingle, regardless of how many such sets there are.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from revloom.operators.ranking import first_rows
from revloom.operators.skew import lookup

TILE_SIDE = 256
_CANDIDATE_PAIR_CONDITION = (
    "component != other.component AND size <= other.room AND other.size <= room"
)


def build_prefix_index(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Index the prefix tokens of each (`node`, `size`, `shingles`) row as (`token`, `node`, `size`, `room`).

    A token represents all shingles that occur in exactly the same nodes. `room` is the maximum size of a set that can
    meet the similarity threshold if this is the first token the two sets share.
    """
    postings = shingle_sets.select("node", explode("shingles").alias("shingle"))
    token = bit_xor(xxhash64("node")).alias("token")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), token)
        .filter("holders > 1")
    )
    tokens = (
        lookup(postings, shared_shingles, "shingle", "inner")
        .groupBy("node", "holders", "token")
        .count()
    )
    max_overlap = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("holders"), "token")
    )
    entries = tokens.withColumn("overlap", max_overlap).join(
        shingle_sets.select("node", "size"), "node"
    )
    max_match_size = expr(
        f"overlap * {100 + threshold_pct} div {threshold_pct} - size"
    ).alias("room")
    return entries.filter(100 * col("overlap") >= threshold_pct * col("size")).select(
        "token", "node", "size", max_match_size
    )


def generate_hub_pairs(entries: DataFrame) -> DataFrame:
    """Pair each entry with its token's hub (the entry maximizing `room` - `size`) if their components differ."""
    hubs = first_rows(entries, ["token"], [col("size") - col("room"), "node"])
    return _select_candidate_pairs(
        lookup(
            entries, hubs.select("token", struct("*").alias("other")), "token", "inner"
        )
    )


def generate_remaining_pairs(entries: DataFrame) -> DataFrame:
    """Return all cross-component pairs that could meet the similarity threshold.

    Only entries outside a token's largest component probe for matches, so a large near-duplicate group generates no
    internal pairs. The join is tiled to spread a hot token across many tasks.
    """
    token_bounds = entries.groupBy("token").agg(
        F.min("size").alias("smallest"), F.max("room").alias("roomiest")
    )
    eligible_entries = lookup(entries, token_bounds, "token", "inner").filter(
        "smallest <= room AND size <= roomiest"
    )
    tile_grids = (
        eligible_entries.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil((F.sum("count") - F.max("count")) / TILE_SIDE).alias("rows"),
            ceil(F.sum("count") / TILE_SIDE).alias("columns"),
        )
    )
    unresolved_entries = lookup(
        eligible_entries, tile_grids.filter("rows > 0"), "token", "inner"
    )

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        tile_index = pmod(xxhash64("node"), col(f"{hashed_axis}s")).alias(hashed_axis)
        return df.select(
            "*",
            tile_index,
            explode(sequence(lit(0), col(f"{replicated_axis}s") - 1)).alias(
                replicated_axis
            ),
        )

    probe_side = assign_tiles(
        unresolved_entries.filter("component != largest"), "row", "column"
    )
    join_keys = ["token", "row", "column"]
    index_side = assign_tiles(unresolved_entries, "column", "row").select(
        *join_keys, struct(*entries.columns).alias("other")
    )
    return _select_candidate_pairs(probe_side.join(index_side, join_keys))


def _select_candidate_pairs(matches: DataFrame) -> DataFrame:
    endpoints = "node", "other.node"
    return (
        matches.filter(_CANDIDATE_PAIR_CONDITION)
        .select(greatest(*endpoints).alias("node"), least(*endpoints).alias("other"))
        .distinct()
    )
