"""Each stream processes out-of-order rows in several micro-batches and is restarted after a write failure."""

import pyarrow.parquet as pq
import pytest

from revloom.crosscheck import load_crosscheck_sql
from revloom.ingest.usage_feed import read_daily_asset_counts
from revloom.streaming.activity import start_workspace_activity
from revloom.streaming.deals import start_open_deals
from revloom.streaming.runner import STATE_SETTINGS, LandingZone
from revloom.streaming.usage import daily_usage, start_usage_ingest
from revloom.streaming.verified import start_query_publishing, verified_sql
from tests.building import write_table
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.outages import expect_commit_failure


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    (tmp_path / "landing").mkdir()
    return LandingZone(str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def run_with_outage(awkward, landing, store):
    def run(start_stream, source_table: str, failing_table: str) -> None:
        rows = pq.read_table(f"{awkward}/{source_table}.parquet")

        def write_batch(batch_id: int) -> None:
            pq.write_table(
                rows.take(list(range(batch_id, len(rows), 3))),
                f"{landing.folder}/{batch_id}.parquet",
            )

        write_batch(0)
        start_stream(landing, store).awaitTermination()
        write_batch(1)
        write_batch(2)
        with expect_commit_failure(failing_table):
            start_stream(landing, store).awaitTermination()
        restarted_query = start_stream(landing, store)
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run


def test_usage_stream(run_with_outage, awkward, store):
    run_with_outage(start_usage_ingest, "usage_feed", "daily_recipes")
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
    count_exprs = [
        f"sum(if(kind = '{kind}', {count_type}_assets, 0))::BIGINT AS {count_type}_{kind}s"
        for kind in ("recipe", "connection")
        for count_type in ("active", "total")
    ]
    sql = f"SELECT workspace_id, usage_date, {', '.join(count_exprs)} FROM ({load_crosscheck_sql('ingest/daily_assets')})"
    assert_matches_sql(daily_usage(store), awkward, f"{sql} GROUP BY ALL")


def test_verified_query_stream(run_with_outage, awkward, store):
    run_with_outage(start_query_publishing, "query_log", "verified_queries")
    documents_sql = load_crosscheck_sql("scoring/documents")
    publish_filter = "eligible AND query_id <> ''"
    published_sql = f"SELECT query_id, path, total_score, sql_text FROM ({documents_sql}) WHERE {publish_filter}"
    assert_matches_sql(verified_sql(store), awkward, published_sql)
    skipped_sql = f"SELECT query_id, total_score FROM ({documents_sql}) WHERE NOT ({publish_filter})"
    assert_matches_sql(
        store.read("skipped_queries").select("query_id", "total_score"),
        awkward,
        skipped_sql,
    )


def test_workspace_activity_stream(run_with_outage, awkward, store):
    run_with_outage(start_workspace_activity, "run_events", "workspace_activity")
    sql = """
        SELECT workspace_id, ts::DATE AS activity_date, count(DISTINCT run_id) AS run_count,
               count(DISTINCT user_id) AS active_users
        FROM run_events GROUP BY ALL"""
    assert_matches_sql(store.read("workspace_activity"), awkward, sql)


@pytest.mark.parametrize("failing_table", ["open_deal_totals", "deal_states"])
def test_open_deal_stream(
    spark, run_with_outage, awkward, store, monkeypatch, failing_table
):
    monkeypatch.setattr("revloom.streaming.deals.BATCHES_PER_CLEANUP", 2)
    run_with_outage(start_open_deals, "opportunities", failing_table)
    sql = f"""
        SELECT stage_name, date_trunc('quarter', close_date)::DATE AS close_quarter, count(*) AS deal_count,
               coalesce(sum(amount), 0) AS open_amount
        FROM ({load_crosscheck_sql("metrics/open_deals")}) GROUP BY ALL"""
    assert_matches_sql(store.read("open_deal_totals"), awkward, sql)
    assert [key for key in STATE_SETTINGS if spark.conf.get(key, None)] == []


def test_closed_deal_is_removed_from_totals_and_late_stale_update_is_ignored(
    tmp_path, landing, store
):
    totals_per_batch = []
    for updated_at, is_closed in [
        ("2024-01-01", False),
        ("2024-03-01", True),
        ("2024-02-01", False),
    ]:
        record = {
            "opportunity_id": "o",
            "is_won": False,
            "is_closed": is_closed,
            "updated_at": updated_at,
        }
        write_table(
            tmp_path / "landing" / f"{updated_at}.parquet", "opportunities", [record]
        )
        start_open_deals(landing, store).awaitTermination()
        totals_per_batch.append(collect_sorted_rows(store.read("open_deal_totals")))
    assert totals_per_batch == [[(None, None, 1, 0)], [], []]
