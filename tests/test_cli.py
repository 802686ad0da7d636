from pathlib import Path

import pytest

from revloom.cli import parse_arguments
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, store):
    def run_job(job: str, source: str, *options: str):
        args = parse_arguments(
            [job, "--source", source, "--target", store.root, *options]
        )
        return args.job(spark, args)

    return run_job


def test_initial_warehouse_run_reports_four_tables_and_no_drift(run, sample):
    assert (
        run("run-warehouse", sample, "--day", "2024-06-30", "--lookback", "7").count()
        == 4
    )
    assert run("test-warehouse", sample, "--day", "2024-06-30").count() == 13
    assert run("reconcile-facts", sample, "--day", "2024-06-30").count() == 0


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("test-sources", "source_test_results"),
        ("build-wide-table", "crm_wide"),
        ("merge-account-history", "account_history"),
        ("load-usage-feed --day 2024-12-31", "daily_recipes"),
        ("score-queries --threshold 80", "query_scores"),
        ("match-columns --matches 2", "column_matches"),
    ],
)
def test_job_writes_output_table(run, sample, store, command, table):
    job, *options = command.split()
    assert not run(job, sample, *options).isEmpty()
    assert not store.read(table).isEmpty()


def test_dashboards_end_at_report_date(run, sample, store):
    run("refresh-dashboards", sample, "--day", "2020-06-15")
    assert store.read("net_new_arr_vs_plan").count() == 6


def test_refresh_dashboards_requires_day_option(run, sample):
    with pytest.raises(SystemExit):
        run("refresh-dashboards", sample)


def test_publishes_csv_export_after_dry_run(run, tmp_path, store):
    csv_path = tmp_path / "history.csv"
    csv_path.write_text("query_id,query_text\nq,SELECT a FROM d.s.t\n")
    options = ("publish-queries", str(csv_path), "--csv", "--threshold", "70")
    assert collect_sorted_rows(run(*options, "--dry-run").select("status", "path")) == [
        ("dry_run", "verified_queries/q_.sql")
    ]
    assert [table.name for table in Path(store.root).iterdir()] == [
        "publishing_preview"
    ]
    assert collect_sorted_rows(run(*options)) == [("pushed", 1)]
