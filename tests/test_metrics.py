"""Example-based metric tests, plus metrics with no exact SQL equivalent: approximations and stage win probability."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from revloom import Sources
from revloom.crm.reports import fanout_safe_amounts
from revloom.crosscheck import load_crosscheck_sql
from revloom.metrics import adoption, revenue, stages, support
from tests.building import day
from tests.comparing import collect_sorted_rows, run_sql


def test_renewal_has_no_arr_movement_and_expansion_counts_only_in_net_retention(
    spark, tables
):
    terms = [
        ("renews", "2023-01-01", "2024-01-01", 1200),
        ("renews", "2024-01-01", "2025-01-01", 1200),
        ("grows", "2023-01-01", "2024-01-01", 1200),
        ("grows", "2024-01-01", "2025-01-01", 3600),
        ("leaves", "2023-01-01", "2024-01-01", 2400),
        ("leaves", "2023-06-01", "2023-08-01", None),
    ]
    columns = ("account_id", "start_date", "end_date", "total_contract_value")
    source = tables(
        contracts=[
            {"contract_id": str(n), **dict(zip(columns, term))}
            for n, term in enumerate(terms)
        ]
    )
    is_january = col("arr_month") == day("2024-01-01")
    assert revenue.arr_movement_bridge(spark, source).filter(is_january).first()[
        1:
    ] == (400, 0, 200, 0, -200, 400)
    assert revenue.revenue_retention(spark, source).filter(is_january).first()[1:] == (
        3,
        400,
        0.5,
        1.0,
        2 / 3,
    )


def test_fanout_safe_amount_differs_from_naive_and_distinct_sums(spark, tables):
    source = tables(
        accounts=[{"account_id": "a", "account_type": "Customer"}],
        leads=[{"lead_id": lead_id, "converted_account_id": "a"} for lead_id in "xyz"],
        opportunities=[
            {"opportunity_id": deal_id, "account_id": "a", "amount": 100}
            for deal_id in "pq"
        ],
    )
    assert collect_sorted_rows(fanout_safe_amounts(spark, source)) == [
        ("Customer", 2, 200, 100, 600)
    ]


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_win_probability_matches_fixed_point_iteration(spark, request, dataset):
    source_dir = request.getfixturevalue(dataset)
    sql = """
        SELECT DISTINCT opportunity_id, entered_at, history_id, stage_name
        FROM stage_history WHERE stage_name IS NOT NULL"""
    transitions = defaultdict(Counter)
    for (deal_id, *_, stage), (next_deal_id, *_, next_stage) in pairwise(
        collect_sorted_rows(run_sql(source_dir, sql))
    ):
        if deal_id == next_deal_id and stage not in ("Closed Won", "Closed Lost"):
            transitions[stage][next_stage] += 1
    win_prob = defaultdict(float, {"Closed Won": 1.0})
    for _ in range(2000):
        for stage, targets in transitions.items():
            win_prob[stage] = (
                sum(count * win_prob[target] for target, count in targets.items())
                / targets.total()
            )

    expected = [
        (stage, transitions[stage].total(), pytest.approx(win_prob[stage], abs=1e-12))
        for stage in sorted(transitions)
    ]
    assert (
        collect_sorted_rows(stages.stage_win_probability(spark, source_dir)) == expected
    )


def assert_close_counts(estimates: list[tuple], exact: list[tuple]) -> None:
    assert [row[0] for row in estimates] == [row[0] for row in exact]
    for estimated_row, exact_row in zip(estimates, exact):
        for estimate, count in zip(estimated_row[1:], exact_row[1:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_approx_active_users_are_within_tolerance(spark, request, dataset):
    source_dir = request.getfixturevalue(dataset)
    exact = run_sql(source_dir, load_crosscheck_sql("metrics/active_users"))
    assert_close_counts(
        collect_sorted_rows(adoption.approx_active_users(spark, source_dir)),
        collect_sorted_rows(exact),
    )


def test_user_sketches_stay_small_and_accurate_at_high_cardinality(spark, store):
    events_df = spark.range(400_000).selectExpr(
        "string(id % 150001) AS user_id",
        "CAST(date_add(DATE '2024-01-01', int(id % 9)) AS timestamp_ntz) AS ts",
    )
    sources = Sources.of(run_events=events_df)
    estimates_df = adoption.approx_active_users(spark, sources, store.root)
    assert_close_counts(
        collect_sorted_rows(estimates_df),
        collect_sorted_rows(adoption.active_users(spark, sources)),
    )
    assert (
        store.read("daily_user_sketches").agg(F.max(length("sketch"))).first()[0]
        < 17_000
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_approx_percentiles_are_within_rank_error_bound(spark, request, dataset):
    source_dir = request.getfixturevalue(dataset)
    sql = f"""
        SELECT date_trunc('month', created_at)::DATE, list_sort(list(first_response_minutes))
        FROM ({load_crosscheck_sql("warehouse/staged_tickets")}) WHERE first_response_at NOT NULL GROUP BY ALL"""
    response_times = dict(collect_sorted_rows(run_sql(source_dir, sql)))
    estimates = collect_sorted_rows(
        support.approx_response_percentiles(spark, source_dir)
    )
    assert [row[:2] for row in estimates] == [
        (month, len(values)) for month, values in response_times.items()
    ]
    for month, count, *percentiles in estimates:
        for quantile, estimate in zip((0.5, 0.95), percentiles):
            ranks = [
                rank
                for rank, value in enumerate(response_times[month], start=1)
                if value == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )
