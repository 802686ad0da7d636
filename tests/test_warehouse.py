from decimal import Decimal

import pytest

from revloom import Sources, Store
from revloom.crm.wide_table import build_crm_wide_table
from revloom.crosscheck import load_crosscheck_sql
from revloom.plans import warehouse as runs
from revloom.plans.dashboards import refresh_dashboards
from revloom.warehouse import queries
from revloom.warehouse.loads import Run, load_fact_usage
from revloom.warehouse.staging import VIEWS
from tests.building import day
from tests.comparing import assert_matches_sql, collect_sorted_rows


def contract(
    contract_id: str, start: str | None, end: str | None, total_value=1200, **overrides
) -> dict:
    return {
        "contract_id": contract_id,
        "start_date": start,
        "end_date": end,
        "total_contract_value": total_value,
        **overrides,
    }


def make_change_timestamps(updated_at: str, landed: str | None = None) -> dict:
    return {"updated_at": updated_at, "landed_on": landed or updated_at}


def test_revenue_is_amortized_over_full_term_and_filtered_to_report_period(
    spark, tables
):
    contracts = [
        contract("mid-month", "2024-01-31", "2024-03-01", 100),
        contract("one month", "2024-02-10", "2024-03-10", -7),
        contract("long", "2023-12-01", "2024-07-01", 1),
        contract("same month", "2024-02-01", "2024-02-28"),
        contract("reversed", "2024-03-01", "2024-01-01"),
        contract("open", "2024-01-01", None),
        contract("draft", "2024-01-01", "2025-01-01", contract_status="Draft"),
    ]
    fact_df = queries.build_fact_arr(
        spark, tables(contracts=contracts), None, day("2024-01-01"), day("2024-02-15")
    )
    assert collect_sorted_rows(
        fact_df.select(
            "contract_id", "arr_month", "arr_usd", "is_new_arr", "is_churning_arr"
        )
    ) == [
        ("long", day("2024-01-01"), Decimal("0.142857"), False, False),
        ("long", day("2024-02-01"), Decimal("0.142857"), False, False),
        ("mid-month", day("2024-01-01"), 50, True, False),
        ("mid-month", day("2024-02-01"), 50, False, True),
        ("one month", day("2024-02-01"), -7, True, True),
    ]


def test_fact_opportunities_derives_status_and_first_converted_lead(spark, tables):
    flags = {
        "won early": (True, False),
        "lost": (False, True),
        "unsettled": (None, True),
    }
    deals = [
        {"opportunity_id": deal_id, "is_won": won, "is_closed": closed}
        for deal_id, (won, closed) in flags.items()
    ]
    conversions = {"a": None, "b": "2024-03-01", "c": "2024-02-01", "d": "2024-02-01"}
    leads = [
        {"lead_id": lead_id, "converted_opportunity_id": "lost", "converted_at": ts}
        for lead_id, ts in conversions.items()
    ]
    fact_df = queries.build_fact_opportunities(
        spark, tables(opportunities=deals, leads=leads)
    )
    assert collect_sorted_rows(
        fact_df.select("opportunity_id", "opportunity_status", "lead_id")
    ) == [
        ("lost", "Lost", "c"),
        ("unsettled", "Open", None),
        ("won early", "Won", None),
    ]


def test_lookback_window_excludes_change_on_boundary(spark, tables):
    deals = [
        {"opportunity_id": "stored", **make_change_timestamps("2024-11-30")},
        {
            "opportunity_id": "on the limit",
            **make_change_timestamps("2024-11-27", landed="2024-12-05"),
        },
        {
            "opportunity_id": "inside",
            **make_change_timestamps("2024-11-28", landed="2024-12-05"),
        },
    ]
    fact_df = queries.refresh_fact_opportunities(spark, tables(opportunities=deals))
    assert collect_sorted_rows(fact_df.select("opportunity_id")) == [
        ("inside",),
        ("stored",),
    ]


def test_fact_opportunities_refresh_is_idempotent(spark, awkward, store):
    initial_rows = collect_sorted_rows(
        queries.refresh_fact_opportunities(spark, awkward, store.root)
    )
    assert (
        collect_sorted_rows(
            queries.refresh_fact_opportunities(spark, awkward, store.root)
        )
        == initial_rows
    )
    assert store.table("fact_opportunities").version() == 3


def test_fact_arr_refresh_drops_stale_months_and_adds_new_month(spark, tables):
    contracts = [
        contract("running", "2024-10-01", "2025-10-01"),
        contract(
            "shortened",
            "2024-09-01",
            "2025-09-01",
            **make_change_timestamps("2024-11-30"),
        ),
        contract(
            "shortened",
            "2024-09-01",
            "2024-10-01",
            **make_change_timestamps("2024-12-10"),
        ),
        contract("ended", "2024-09-01", "2025-09-01"),
        contract(
            "ended",
            "2024-09-01",
            "2025-09-01",
            contract_status="Terminated",
            **make_change_timestamps("2024-12-10"),
        ),
    ]
    fact_df = queries.refresh_fact_arr(spark, tables(contracts=contracts))
    assert collect_sorted_rows(fact_df.groupBy("contract_id").count()) == [
        ("running", 3),
        ("shortened", 1),
    ]


def test_usage_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tables, store
):
    usage = [
        {
            "workspace_id": "w",
            "snapshot_date": "2024-09-01",
            "recipe_runs": 1,
            **make_change_timestamps("2024-09-02"),
        },
        {
            "workspace_id": "w",
            "snapshot_date": "2024-11-01",
            "recipe_runs": 2,
            **make_change_timestamps("2024-11-02"),
        },
        {
            "workspace_id": "w",
            "snapshot_date": "2024-11-01",
            "recipe_runs": None,
            **make_change_timestamps("2024-12-02"),
        },
    ]
    sources = Sources.open(spark, tables(platform_usage=usage))
    accounts_df = sources.latest("accounts")
    initial_df = load_fact_usage(
        sources.landed_by(day("2024-11-30")), accounts_df, store, Run()
    )
    for _ in range(2):
        merged_df = load_fact_usage(sources, accounts_df, store, Run())
        assert collect_sorted_rows(merged_df.select("recipe_runs")) == [(None,), (1,)]
    (unchanged_file,) = set(initial_df.inputFiles()) & set(merged_df.inputFiles())
    assert "2024-09-01" in unchanged_file
    assert merged_df.select("loaded_at").distinct().count() == 2


def test_restarted_run_matches_uninterrupted_run_and_full_refresh_applies_late_change(
    spark, tables, store, monkeypatch
):
    # Terminating the latest contract lowers the high-water mark, so a second merge would pick up the late-arriving change.
    contracts = [
        contract(
            "newest", "2024-01-01", "2024-02-01", **make_change_timestamps("2024-11-30")
        ),
        contract(
            "newest",
            "2024-01-01",
            "2024-02-01",
            contract_status="Terminated",
            **make_change_timestamps("2024-12-10"),
        ),
        contract(
            "late",
            "2024-01-01",
            "2024-02-01",
            100,
            **make_change_timestamps("2024-03-01"),
        ),
        contract(
            "late",
            "2024-01-01",
            "2024-02-01",
            999,
            **make_change_timestamps("2024-04-01", landed="2024-12-10"),
        ),
    ]
    source_dir = tables(contracts=contracts)
    runs.run_warehouse(spark, source_dir, store.root, day("2024-11-30"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(runs.FACT_LOADS, "fact_usage", lambda *_: 1 / 0)
        runs.run_warehouse(spark, source_dir, store.root, day("2024-12-15"))
    run_log_df = runs.run_warehouse(spark, source_dir, store.root, day("2024-12-15"))
    assert run_log_df.count() == 8
    assert collect_sorted_rows(
        store.read("fact_arr").select("contract_id", "arr_usd")
    ) == [("late", 100)]

    runs.run_warehouse(
        spark, source_dir, store.root, day("2024-12-15"), full_refresh=True
    )
    assert collect_sorted_rows(
        store.read("fact_arr").select("contract_id", "arr_usd")
    ) == [("late", 999)]


def test_rebuild_overwrites_previous_build_and_failed_model_tests_do_not_roll_back(
    spark, awkward, store
):
    initial_rows = collect_sorted_rows(runs.build_warehouse(spark, awkward, store.root))
    assert (
        collect_sorted_rows(runs.build_warehouse(spark, awkward, store.root))
        == initial_rows
    )
    assert_matches_sql(
        store.read("model_test_results"),
        awkward,
        load_crosscheck_sql("quality/model_test_results"),
    )
    assert not store.read("model_test_results").filter("status = 'fail'").isEmpty()
    assert all(spark.catalog.tableExists(view) for view in VIEWS)
    assert (
        len(
            {store.read(fact_table).first().loaded_at for fact_table in runs.FACT_LOADS}
        )
        == 1
    )


def test_wide_table_has_single_refresh_timestamp(spark, sample, store):
    build_crm_wide_table(spark, sample, store.root)
    assert (
        Store(spark, store.root)
        .read("crm_wide")
        .select("last_refreshed_at")
        .distinct()
        .count()
        == 1
    )


def test_dashboard_tables_match_crosscheck_sql(spark, awkward, store):
    report = refresh_dashboards(spark, awkward, store.root).collect()
    assert len(report) == 16
    for metric, _, row_count in report:
        assert (
            assert_matches_sql(
                store.read(metric), awkward, load_crosscheck_sql(f"metrics/{metric}")
            )
            == row_count
        )
