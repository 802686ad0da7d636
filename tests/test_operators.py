"""Test generic operators against plain Python results, with thresholds low enough to exercise hot-key handling."""

from collections import Counter
from datetime import date
from itertools import product
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, md5, spark_partition_id, when

from revloom.operators import markov
from revloom.operators.chains import find_roots
from revloom.operators.columns import with_computed
from revloom.operators.fanout import join_children, repeat_rows
from revloom.operators.markov import reach_probability
from revloom.operators.percentiles import exact_percentiles
from revloom.operators.ranking import (
    latest_rows,
    number_rows,
    with_exclusive_running_totals,
)
from revloom.operators.sequences import with_next
from revloom.operators.skew import lookup
from revloom.session import literal_rows
from tests.comparing import get_physical_plan, collect_sorted_rows, sorted_rows


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_latest_rows_keeps_one_whole_row_per_key_and_limits_before_shuffle(spark):
    rows = [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "only")]
    versions_df = literal_rows(spark, rows, "id int, v int, x string")
    latest_df = latest_rows(versions_df.repartition(2), ["id"], ["v"])
    assert "Partial" in get_physical_plan(latest_df)
    assert collect_sorted_rows(latest_df) == [(1, 2, None), (2, 1, "only")]


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_allows_aqe_skew_join_on_hot_key(spark, configure, hot_key):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    skewed_df = spark.range(30_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = latest_rows(
        spark.range(2000).selectExpr("id % 1000 AS key", "id AS v"), ["key"], ["v"]
    )
    totals_df = (
        lookup(skewed_df, lookup_df, "key").groupBy("key").agg(F.sum("id"), F.max("v"))
    )
    assert sum(row[1] for row in totals_df.collect()) == sum(range(30_000))
    assert "skew=true" in get_physical_plan(totals_df)


def test_number_rows_is_gapless_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500, numPartitions=4).withColumn(
        "score", least(col("id") % 7, lit(3))
    )
    expected = sorted(range(500), key=lambda row_id: (-min(row_id % 7, 3), row_id))
    numbered_df = number_rows(df, [desc("score"), "id"]).select("place", "id")
    assert collect_sorted_rows(numbered_df) == list(enumerate(expected, start=1))


def test_join_children_matches_left_joins_and_distributes_skewed_parent(spark):
    child_counts = {
        "big": (3, 200, 2),
        "cube": (6, 6, 6),
        "wide": (0, 0, 30),
        "small": (1, 0, 2),
        "none": (0, 0, 0),
    }
    orphan_counts = {"unknown": (9, 9, 9), None: (9, 9, 9)}
    key_counts = (child_counts | orphan_counts).items()
    child_dfs = {
        kind: literal_rows(
            spark,
            [(key, n) for key, counts in key_counts for n in range(counts[i])],
            f"key string, {kind} int",
        )
        for i, kind in enumerate("abc")
    }
    parents_df = literal_rows(spark, [(key,) for key in child_counts], "key string")
    joined_df = join_children(parents_df, "key", child_dfs, rows_per_piece=10)
    expected = [
        (key, *ids)
        for key, counts in child_counts.items()
        for ids in product(*[range(n) or [None] for n in counts])
    ]
    assert collect_sorted_rows(joined_df) == sorted_rows(expected)
    assert get_max_partition_fraction(joined_df) < 0.3


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeat_counts = {"many": 1001, "exact": 20, "one": 1, "none": 0}
    repeated_df = repeat_rows(
        literal_rows(spark, repeat_counts.items(), "name string, n long"),
        "n",
        rows_per_piece=10,
    )
    assert Counter(name for (name,) in repeated_df.collect()) == +Counter(repeat_counts)
    assert get_max_partition_fraction(repeated_df) < 0.3


@pytest.mark.parametrize("rows_per_block", [5, 1000])
def test_with_next_links_rows_across_block_boundaries(spark, rows_per_block):
    rng = Random(3)
    serials = [-(2**63), 2**63 - 2, 2**63 - 1, *rng.sample(range(10_000), 200)]
    keys = ["edge" if abs(serial) > 9000 else rng.choice("hhhab") for serial in serials]
    rows = [
        (key, date(2024, 1, rng.randint(1, 3)), serial)
        for key, serial in zip(keys, serials)
    ]
    ordered = sorted([*rows, ("lone", date(2024, 1, 1), -1)])
    history_df = literal_rows(
        spark, rng.sample(ordered, len(ordered)), "key string, day date, serial long"
    )
    result_df = with_next(history_df, "key", "day", "serial", rows_per_block).select(
        "serial", "next.serial"
    )
    next_serials = [
        next_row[2] if next_row[0] == row[0] else None
        for row, next_row in zip(ordered, ordered[1:])
    ]
    assert sorted_rows(result_df.collect()) == sorted_rows(
        zip([row[2] for row in ordered], [*next_serials, None])
    )


def test_exact_percentiles_interpolate_across_buckets(spark):
    rng = Random(5)
    groups = {
        "spread": [rng.randint(-(10**6), 10**6) for _ in range(200)],
        "pair": [-1, 10**9],
        "one": [4],
    }
    groups[None] = [7] * 50 + [8]
    df = literal_rows(
        spark,
        [("void", None), *((g, v) for g in groups for v in groups[g])],
        "g string, v long",
    )
    quantiles = {"low": 0.0, "middle": 0.5, "high": 0.95, "top": 1.0}
    actual = {
        group: stats
        for group, *stats in exact_percentiles(df, ["g"], "v", quantiles).collect()
    }
    assert actual == {
        g: pytest.approx([len(v), *np.quantile(v, [*quantiles.values()])])
        for g, v in groups.items()
    }


def test_find_roots_follows_long_and_branching_chains(spark):
    parents = {
        0: None,
        500: None,
        600: None,
        601: 600,
        **{n: n - 1 for n in range(1, 300)},
    }
    parents |= {n: 17 for n in range(300, 400)}

    def get_root_label_and_depth(node: int) -> tuple[str, int]:
        depth = 0
        while parents[node] is not None:
            node, depth = parents[node], depth + 1
        return f"label {node}", depth

    rows = [(node, parent, f"label {node}") for node, parent in parents.items()]
    nodes_df = literal_rows(spark, rows, "node int, parent int, label string")
    assert collect_sorted_rows(find_roots(nodes_df)) == sorted(
        (node, *get_root_label_and_depth(node)) for node in parents
    )


def test_reach_probability_handles_self_loops_closed_cycles_and_sinks(spark):
    edges = [
        *[("a", "a", 10**6), ("a", "b", 1), ("a", "trap", 1), ("a", "dead end", 2)],
        *[
            ("b", "goal", 999),
            ("b", "a", 1),
            ("trap", "snare", 1),
            ("snare", "trap", 1),
            ("stuck", "stuck", 5),
        ],
    ]
    edges_df = literal_rows(spark, edges, "origin string, target string, weight long")
    prob_from_b = 0.999 / (1 - 0.001 / 4)
    probs = dict(reach_probability(edges_df, "goal").collect())
    assert probs == pytest.approx({"a": prob_from_b / 4, "b": prob_from_b}, abs=1e-11)


def test_reach_probability_solves_long_nearly_closed_cycle_in_few_iterations(
    spark, monkeypatch
):
    cycle_edges = [(str(state), str((state + 1) % 2500), 999) for state in range(2500)]
    exit_edges = [("0", "goal", 1), ("7", "lost", 1)]
    edges_df = literal_rows(
        spark, cycle_edges + exit_edges, "origin string, target string, weight long"
    )
    monkeypatch.setattr(markov, "_bypass", bypass_spy := Mock(wraps=markov._bypass))
    probs = dict(reach_probability(edges_df, "goal").collect())
    prob_from_zero = 0.001 / (1 - 0.999**2)
    assert probs == pytest.approx(
        {
            str(state): prob_from_zero * (0.999 if 0 < state <= 7 else 1)
            for state in range(2500)
        }
    )
    assert bypass_spy.call_count < 30


def test_exclusive_running_totals_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals_df = with_exclusive_running_totals(
        spark.range(100), [desc("id")], {"rows": lit(1), "total": col("id")}
    )
    assert collect_sorted_rows(totals_df) == [
        (n, 99 - n, sum(range(n + 1, 100))) for n in range(100)
    ]


def test_with_computed_prevents_filter_from_reevaluating_expression(spark):
    hashed_df = with_computed(spark.range(9), {"digest": md5(col("id").cast("string"))})
    assert get_physical_plan(hashed_df.filter(col("digest") > "8")).count("md5(") == 1
