"""Absorption probabilities for a Markov chain of observed transitions."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when, xxhash64

from revloom.operators.skew import lookup
from revloom.storage.scratch import Steps, materialize


def reach_probability(edges: DataFrame, goal_state: str) -> DataFrame:
    """Return the probability (`chance`) of eventually reaching `goal_state` from each `state` that can reach it.

    `edges` must have one row per `origin` and `target` with a positive `weight`, and no edge out of the goal state.
    Transition probabilities are proportional to the weights of a state's outgoing edges.

    Uses state elimination: each pass selects non-adjacent states and reroutes their incoming edges to their
    successors, until all edges end in absorbing states. The result is exact, and the number of passes is independent
    of walk length: logarithmic for a sparse graph, and one per state for fully connected states.
    """
    with Steps(edges.sparkSession) as steps:
        edges = steps.store(_simplify_edges(edges.withColumn("is_open", lit(True))))
        for iteration in count():
            if (remaining := edges.filter("is_open")).isEmpty():
                break
            pivots = steps.store(_select_pivots(remaining, iteration))
            edges = steps.store(_bypass(edges, pivots), replacing=edges)
            steps.release(pivots)
        probability = F.sum(when(col("target") == goal_state, col("weight"))) / F.sum(
            "weight"
        )
        return materialize(
            edges.groupBy(col("origin").alias("state"))
            .agg(probability.alias("chance"))
            .dropna()
        )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Merge parallel edges and drop self-loops, which do not affect absorption probabilities."""
    non_loop_edges = edges.filter(col("origin") != col("target"))
    return non_loop_edges.groupBy("origin", "target", "is_open").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )


def _select_pivots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `origin` ranked before all its neighbours (lowest out-degree first), with its `total` weight."""
    rank = struct(F.count("*"), xxhash64("origin", lit(seed)), "origin").alias("rank")
    states = edges.groupBy("origin").agg(rank, F.sum("weight").alias("total"))
    targets = states.select(
        col("origin").alias("target"), col("rank").alias("target_rank")
    )
    neighbours = lookup(lookup(edges, states, "origin"), targets, "target", "inner")
    outranked = neighbours.select(
        greatest("rank", "target_rank")["origin"].alias("origin")
    ).distinct()
    return states.join(outranked, "origin", "left_anti").drop("rank")


def _bypass(edges: DataFrame, pivots: DataFrame) -> DataFrame:
    edges_with_totals = lookup(edges, pivots, "origin")
    pivot_edges = edges_with_totals.dropna(subset="total").selectExpr(
        "origin AS target", "target AS next", "weight / total AS share"
    )
    rerouted = lookup(edges_with_totals, pivot_edges, "target").selectExpr(
        "origin",
        "nvl(next, target) AS target",
        "weight * nvl(share, 1) AS weight",
        "is_open AND total IS NULL AS is_open",
    )
    return _simplify_edges(rerouted)
