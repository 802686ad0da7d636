"""Assign exact block quotas to shards uniformly at random, without a global shuffle.

Each tree node holds a range of shards and its block counts per pile (a contiguous range of block ids). It samples its
left child's blocks from the piles without replacement, a multivariate hypergeometric draw, and assigns the rest to its
right child. Only counts propagate down the tree. All randomness comes from hashing the seed and the position in the
tree, so results are deterministic.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from revloom.operators.columns import with_computed
from revloom.session import shuffle_partitions

# Outcomes more than this radius times (standard deviation + 1) from the mean have negligible probability.
_SAMPLING_RADIUS = 12
# A prime larger than any block count, so modular multiplication by it permutes the blocks of a pile.
_PRIME = 2_862_933_555_777_941_801
_LEVELS_PER_SHUFFLE = 8


def uniform(*key: Column) -> Column:
    """Return a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*key), 12) + 0.5) / 2.0**52


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement from a population containing `successes`.

    Uses the Gumbel-max trick to sample the exact distribution: a single pass computes each outcome's log probability
    by recurrence and selects the largest after adding Gumbel noise.
    """
    success_rate = successes / greatest(population, lit(1))
    radius = _SAMPLING_RADIUS * (sqrt(draws * success_rate * (1 - success_rate)) + 1)
    lower_bound = greatest(
        lit(0), draws + successes - population, floor(draws * success_rate - radius)
    )
    upper_bound = least(successes, draws, ceil(draws * success_rate + radius))

    def update_argmax(acc: Column, count: Column) -> Column:
        numerator = (successes - count).cast("double") * (draws - count)
        denominator = (count + 1).cast("double") * (
            population - successes - draws + count + 1
        )
        candidate = struct(
            (acc.log_odds - log(-log(uniform(key, count)))).alias("bid"),
            count.alias("outcome"),
        )
        log_odds = acc.log_odds + log(numerator / denominator)
        return struct(
            log_odds.alias("log_odds"), greatest(acc.best, candidate).alias("best")
        )

    sentinel = struct(lit(float("-inf")).alias("bid"), lower_bound.alias("outcome"))
    initial_state = struct(lit(0.0).alias("log_odds"), sentinel.alias("best"))
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_argmax
    ).best.outcome


def multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of `draws` items come from each category. The category `counts` must sum to `population`."""

    def make_state(
        remaining_population: Column, remaining_draws: Column, sampled_counts: Column
    ) -> Column:
        return struct(
            remaining_population.alias("population"),
            remaining_draws.alias("draws"),
            sampled_counts.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        sampled_count = hypergeometric(
            acc.population, count, acc.draws, xxhash64(key, size(acc.drawn))
        )
        remaining_population = acc.population - count
        return _evaluate_once(
            sampled_count,
            lambda n: make_state(
                remaining_population, acc.draws - n, array_append(acc.drawn, n)
            ),
        )

    return aggregate(
        counts,
        make_state(population, draws, array().cast("array<long>")),
        sample_category,
    ).drawn


def assign_blocks_to_shards(
    piles: DataFrame, total_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Assign a `shard` to every `block` in `piles`, a small table of block id ranges [`base`, `base` + `size`).

    Shard sizes differ by at most one block.
    """

    def block_offset(shard: Column) -> Column:
        return shard * (total_blocks // num_shards) + least(
            shard, lit(total_blocks % num_shards)
        )

    def make_child(
        start: Column, end: Column, allocate: Callable[[Column, Column], Column]
    ) -> Column:
        child_piles = F.filter(
            zip_with("piles", "drawn", allocate), lambda pile: pile.held > 0
        )
        return struct(
            start.alias("first"), end.alias("end"), child_piles.alias("piles")
        )

    full_pile = struct(
        "base", "size", lit(0).cast("long").alias("slot"), col("size").alias("held")
    )
    root = piles.filter("size > 0").agg(
        sort_array(collect_list(full_pile)).alias("piles")
    )
    nodes = root.select(
        lit(0).cast("long").alias("first"),
        lit(num_shards).cast("long").alias("end"),
        "piles",
    )

    start, end = col("first"), col("end")
    middle = shiftright(start + end, 1)
    population = block_offset(end) - block_offset(start)
    draws = block_offset(middle) - block_offset(start)
    sampled_counts = multivariate_hypergeometric(
        col("piles.held"), population, draws, xxhash64(lit(seed), start, end)
    )
    left = make_child(start, middle, lambda pile, taken: pile.withField("held", taken))
    right = make_child(middle, end, _consume_blocks)
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = (
            with_computed(nodes, {"drawn": sampled_counts})
            .select(inline(array(left, right)))
            .filter(start < end)
        )
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(shuffle_partitions(piles.sparkSession), "first")

    # Leaves hold disjoint slot ranges. A per-pile permutation maps slots to block ids.
    slots = nodes.select(start.alias("shard"), inline("piles")).withColumn(
        "slot", explode(sequence("slot", col("slot") + col("held") - 1))
    )
    slot_hash = col("slot").cast("decimal(17,0)") * _PRIME + xxhash64(lit(seed), "base")
    return slots.select(
        "shard", (col("base") + pmod(slot_hash, "size").cast("long")).alias("block")
    )


def _consume_blocks(pile: Column, taken: Column) -> Column:
    return pile.withField("slot", pile.slot + taken).withField(
        "held", pile.held - taken
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if `func` references it repeatedly."""
    return transform(array(value), func)[0]
