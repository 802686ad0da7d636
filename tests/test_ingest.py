import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from revloom import Sources
from revloom.crosscheck import load_crosscheck_sql
from revloom.ingest.tickets import apply_ticket_batch
from revloom.ingest.usage_feed import (
    read_daily_asset_counts,
    load_usage_feed,
    quarantine_usage_records,
)
from revloom.ingest.usage_records import validate_records
from revloom.ingest.watermarks import copy_landed_rows
from tests.building import day
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.outages import expect_commit_failure


def make_payload(**overrides) -> str:
    defaults = {
        "workspace_id": "w",
        "asset_id": "a",
        "kind": "recipe",
        "date": "2024-02-29",
        "is_active": False,
    }
    return json.dumps({**defaults, "updated_at": "2024-03-10T02:30:00", **overrides})


# Synthetic API responses, most deliberately corrupted, mapped to their rejection reason (None if valid).
EXPECTED_REJECTION_REASONS = {
    make_payload(): None,
    make_payload(extra={"kind": "other", "list": [1, {}]}, seal="wax"): None,
    make_payload(note=1).replace('"note": 1', '"note": 1, "note": 2'): None,
    make_payload(note="big").replace('"big"', "9" * 5000): None,
    make_payload(note="deep").replace(
        '"deep"', '[{"]":' * 20_000 + "1" + "}]" * 20_000
    ): None,
    make_payload(**{"n" * 50_001: 1}): None,
    make_payload(note="deep").replace(
        '"deep"', "[" * 1500 + "1,," + "]" * 1500
    ): "malformed",
    make_payload(note="deep").replace('"deep"', "[" * 1500 + "]" * 1499): "malformed",
    make_payload(note={"a": float("inf")}): "malformed",
    make_payload() * 2: "malformed",
    make_payload(workspace_id="twice").replace(
        '"twice"', '{"a": 1, "a": 2}'
    ): "bad_workspace_id",
    make_payload(is_active="twice").replace(
        '"twice"', '{"a": 1, "a": 2}'
    ): "bad_is_active",
    make_payload(asset_id="big").replace('"big"', "9" * 1001): "bad_asset_id",
    make_payload() + " and more": "malformed",
    make_payload() + '],"seal":0}': "malformed",
    make_payload().replace('"w",', '"w\n,'): "malformed",
    make_payload()[:-1]: "malformed",
    make_payload(note=float("nan")): "malformed",
    f"[{make_payload()}]": "malformed",
    make_payload(workspace_id=7, kind="other"): "bad_workspace_id",
    make_payload(asset_id=""): "bad_asset_id",
    make_payload(asset_id="deep").replace(
        '"deep"', '{"a":' * 990 + "1" + "}" * 990
    ): "bad_asset_id",
    make_payload(kind=["recipe"]): "bad_kind",
    make_payload(date="2023-02-29"): "bad_date",
    make_payload(date="2024-2-9"): "bad_date",
    make_payload(is_active="true"): "bad_is_active",
    make_payload(updated_at="2024-03-10T02:30:00.5"): "bad_updated_at",
    make_payload(updated_at="2024-03-10T23:59:60"): "bad_updated_at",
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_every_record_is_loaded_or_quarantined_with_first_failure_reason(
    spark, tables, store, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    source_dir = tables(
        usage_feed=[
            {"record_id": i, "payload": payload}
            for i, payload in enumerate(EXPECTED_REJECTION_REASONS)
        ]
    )
    report = quarantine_usage_records(spark, source_dir, store.root)
    assert dict(report.select("payload", "reason").collect()) == {
        payload: reason
        for payload, reason in EXPECTED_REJECTION_REASONS.items()
        if reason
    }
    assert (
        collect_sorted_rows(
            store.read("usage_records").select("usage_date", "is_active")
        )
        == [(day("2024-02-29"), False)] * 6
    )


def test_payload_is_parsed_once(spark, sample):
    valid_df = validate_records(Sources.open(spark, sample).raw("usage_feed")).filter(
        "reason IS NULL"
    )
    assert get_physical_plan(valid_df).count("from_json(") == 1


@pytest.mark.parametrize(
    "table", ["usage_assets", "daily_connections", "usage_control"]
)
def test_feed_load_recovers_from_commit_failure_without_loss_or_duplicates(
    spark, awkward, store, table
):
    feed = Sources.open(spark, awkward).raw("usage_feed")
    load_usage_feed(feed.filter("fetched_at < '2024-12-23'"), store, day("2024-12-23"))
    with expect_commit_failure(table):
        load_usage_feed(
            feed.filter("fetched_at < '2024-12-28'"), store, day("2024-12-28")
        )
    load_usage_feed(feed, store, day("2025-01-01"))
    assert_matches_sql(
        read_daily_asset_counts(store),
        awkward,
        load_crosscheck_sql("ingest/daily_assets"),
    )
    assert_matches_sql(
        store.read("usage_job_report").drop("batch"),
        awkward,
        load_crosscheck_sql("ingest/usage_job_report"),
    )


def test_failed_load_keeps_watermark_and_next_run_catches_up(spark, tables, store):
    rows = [
        {"account_id": str(day_of_month), "landed_on": f"2024-01-0{day_of_month}"}
        for day_of_month in (1, 2, 2, 3)
    ]
    accounts = Sources.open(spark, tables(accounts=rows)).raw("accounts")
    failing_df = accounts.withColumn(
        "industry", raise_error(lit("outage")).cast("string")
    )
    for day_of_month, flaky_df in enumerate(
        [accounts, failing_df, accounts, accounts], start=1
    ):
        control_df = copy_landed_rows(
            {"flaky": flaky_df, "steady": accounts},
            store,
            day(f"2024-01-0{day_of_month}"),
        )
    assert collect_sorted_rows(
        control_df.withColumns(
            {name: F.day(name) for name in ("run_date", "watermark")}
        )
    ) == [
        ("flaky", 1, "succeeded", 1, 1, 1),
        ("flaky", 2, "failed", 0, 1, 1),
        ("flaky", 3, "succeeded", 3, 3, 4),
        ("flaky", 4, "succeeded", 0, 3, 4),
        ("steady", 1, "succeeded", 1, 1, 1),
        ("steady", 2, "succeeded", 2, 2, 3),
        ("steady", 3, "succeeded", 1, 3, 4),
        ("steady", 4, "succeeded", 0, 3, 4),
    ]
    assert collect_sorted_rows(store.read("flaky")) == collect_sorted_rows(accounts)


def test_invalid_ticket_is_reported_once_and_does_not_overwrite_valid_version(
    spark, tables, store
):
    tickets = [
        {"ticket_id": "t", "account_id": "a", "priority": "Low"},
        {
            "ticket_id": "t",
            "account_id": "a",
            "priority": "low",
            "updated_at": "2024-02-01",
        },
        {"ticket_id": "u", "status": "Waiting"},
    ]
    changes = Sources.open(spark, tables(support_tickets=tickets)).raw(
        "support_tickets"
    )
    for _ in range(2):
        apply_ticket_batch(store, changes, "monday")
        assert collect_sorted_rows(
            store.read("tickets").select("ticket_id", "priority")
        ) == [("t", "Low")]
        assert collect_sorted_rows(
            store.read("ticket_job_report").select("reason")
        ) == [("bad_priority",), ("missing_account",)]
