"""Tests for jobs that run on persisted tables: merges, data quality checks, reconciliation, history and reports."""

from decimal import Decimal
from functools import partial
from pathlib import Path

from pyspark.sql.functions import lit

from revloom import Sources
from revloom.crm.stored_reports import refresh_wide_table_reports
from revloom.crm.wide_table import build_crm_wide_table, wide_table_rollup
from revloom.crosscheck import load_crosscheck_sql
from revloom.plans.warehouse import backfill_and_test, run_warehouse
from revloom.quality.stored import reconcile_facts, run_stored_tests
from revloom.session import run_concurrently
from revloom.warehouse.history import (
    accounts_as_of,
    build_account_history,
    merge_account_history,
)
from revloom.warehouse.loads import PARTITION_BY_UPDATE_MONTH
from tests.building import day
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.test_warehouse import make_change_timestamps, contract


def test_incremental_load_skips_unaffected_partitions_and_logs_each_run_date_once(
    spark, tables, store
):
    versions = [
        ("still", "2024-03-05"),
        ("moved", "2024-11-20"),
        ("moved", "2024-12-10"),
    ]
    source = tables(
        opportunities=[
            {"opportunity_id": key, **make_change_timestamps(updated_at)}
            for key, updated_at in versions
        ],
        contracts=[
            contract(
                key, "2024-01-01", "2024-04-01", **make_change_timestamps(updated_at)
            )
            for key, updated_at in versions
        ],
    )
    run_warehouse(spark, source, store.root, day("2024-11-30"))
    folders_before = {
        fact: set(store.table(fact).folders())
        for fact in ("fact_opportunities", "fact_arr")
    }
    for _ in range(2):
        run_log_df = run_warehouse(spark, source, store.root, day("2024-12-31"))
    for fact, folders in folders_before.items():
        assert [
            Path(folder).name for folder in folders & set(store.table(fact).folders())
        ] == ["part=2024-03-01"]
    assert (
        collect_sorted_rows(run_log_df.groupBy("model_name").count().select("count"))
        == [(2,)] * 4
    )


def test_late_arriving_changes_cause_drift_and_invalid_rows_fail_quality_checks(
    spark, tables, store
):
    late_timestamps = make_change_timestamps("2024-06-01", landed="2024-12-20")
    source = tables(
        accounts=[
            {"account_id": "a", "industry": "Retail"},
            {"account_id": "a", "industry": "retail", **late_timestamps},
        ],
        opportunities=[
            {
                "opportunity_id": "newest",
                "account_id": "unknown",
                **make_change_timestamps("2024-11-30"),
            },
            {"opportunity_id": "repriced", "account_id": "a", "amount": 10},
            {"opportunity_id": "repriced", "account_id": "a", **late_timestamps},
            {"opportunity_id": "unseen", "amount": 7, **late_timestamps},
        ],
        contracts=[
            contract(
                "newest",
                "2024-01-01",
                "2024-02-01",
                **make_change_timestamps("2024-11-30"),
            ),
            contract("ended", "2024-01-01", "2024-02-01", -5),
            contract(
                "ended",
                "2024-01-01",
                "2024-02-01",
                -5,
                contract_status="Terminated",
                **late_timestamps,
            ),
        ],
    )
    results_df = backfill_and_test(spark, source, store.root)
    failed_df = (
        results_df.filter("status = 'fail'")
        .groupBy("model_name", "check_name", "tested_rows", "failures")
        .count()
    )
    assert results_df.count() == 39
    assert collect_sorted_rows(failed_df) == [
        ("fact_arr", "no_negative_arr", 2, 1, 3),
        ("fact_opportunities", "relationships", 2, 1, 3),
    ]
    assert collect_sorted_rows(reconcile_facts(spark, source, store.root)) == [
        ("fact_arr", "ended", day("2024-01-01"), "surplus", None, Decimal(-5), None),
        (
            "fact_opportunities",
            "repriced",
            None,
            "stale",
            "arr_usd,industry,updated_at",
            Decimal(10),
            None,
        ),
        ("fact_opportunities", "unseen", None, "missing", None, None, Decimal(7)),
    ]

    fact = store.table("fact_arr", PARTITION_BY_UPDATE_MONTH)
    invalid_df = fact.read().filter("contract_id = 'ended'")
    fact.append(
        invalid_df.union(invalid_df).union(
            invalid_df.withColumn("arr_month", lit(None))
        )
    )
    rerun_df = (
        run_stored_tests(spark, store.root)
        .filter("model_name = 'fact_arr'")
        .select("check_name", "failures")
    )
    assert dict(rerun_df.collect()) == {
        "not_null": 1,
        "unique": 1,
        "relationships": 0,
        "no_negative_arr": 4,
    }
    assert store.read("stored_test_results").count() == 39


def test_account_history_orders_late_arriving_versions_and_replay_is_noop(
    spark, tables, store
):
    versions = [
        ("first", "2024-01-01", None),
        ("third", "2024-09-01", None),
        ("second", "2024-05-01", "2024-12-20"),
    ]
    source = tables(
        accounts=[
            {"account_id": "a", "account_name": name, **make_change_timestamps(*dates)}
            for name, *dates in versions
        ]
    )
    history_df = build_account_history(spark, source, store.root)
    assert collect_sorted_rows(
        history_df.select("version_no", "account_name", "valid_to", "is_current")
    ) == [
        (1, "first", day("2024-05-01"), False),
        (2, "second", day("2024-09-01"), False),
        (3, "third", None, True),
    ]
    assert collect_sorted_rows(
        accounts_as_of(history_df, day("2024-05-01")).select("account_name")
    ) == [("second",)]
    folders = store.table("account_history").folders()
    merge_account_history(store, Sources.open(spark, source).raw("accounts"))
    assert store.table("account_history").folders() == folders


def test_reports_read_stored_wide_table_without_modifying_it(
    spark, awkward, empty, store
):
    build_crm_wide_table(spark, awkward, store.root)
    report_names = [
        row.report_name
        for row in refresh_wide_table_reports(spark, empty, store.root).collect()
    ]
    reports = {name: store.read(name) for name in report_names}
    reports["wide_table_rollup"] = wide_table_rollup(spark, empty, store.root)
    checks = [
        partial(
            assert_matches_sql,
            reports[name],
            awkward,
            load_crosscheck_sql(f"crm/{name}"),
        )
        for name in reports
    ]
    assert len(report_names) == 9 and all(run_concurrently(spark, checks))
    assert store.table("crm_wide").version() == 1
