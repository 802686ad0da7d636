"""Tests for query scoring and publishing. All prompts and SQL are synthetic."""

import json
import re
from datetime import datetime, timezone
from itertools import product
from pathlib import Path

import pytest

from revloom import Sources
from revloom.crosscheck import load_crosscheck_sql
from revloom.scoring.jobs import export_score_breakdown, score_query_log
from revloom.scoring.publishing import PublishConfig, publish_queries
from revloom.scoring.rules import SIGNAL_WEIGHTS, SIGNALS, STOP_WORDS, ScoringRules
from revloom.scoring.scorer import eligible_queries, score_queries
from revloom.session import literal_rows
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows

VALID_SQL = "SELECT invoice_total FROM shop.sales.invoices"
SQL_CASES = [
    ("no_cross_join", "select 1 from a cross\t\njoin b", False),
    ("no_cross_join", "select 1 -- never a CROSS JOIN", False),
    ("no_cross_join", "select 1 from a, b", True),
    ("no_cross_join", "select 1 from red_cross join b", True),
    ("filters_on_large_tables", "select 1 from old_query_history_copy", False),
    (
        "filters_on_large_tables",
        "select on_call, nowhere, éon from access_history",
        False,
    ),
    (
        "filters_on_large_tables",
        "select 1 from access_history h join u on(h.id = u.id)",
        True,
    ),
    ("filters_on_large_tables", "select 'where' from access_history", True),
    ("filters_on_large_tables", "select 1 from small", True),
    ("fully_qualified_names", 'select 1 from "d"."s"."t" join d.s.u$2, bare', True),
    (
        "fully_qualified_names",
        "select 1 from (select 1 from d.s.t) join lateral (select 2)",
        True,
    ),
    ("fully_qualified_names", "select 1 from d.s.t join s.u", False),
    ("fully_qualified_names", "select valid_from as since from d.s.t", False),
    ("fully_qualified_names", "select 1", False),
    ("no_select_star", "select\xa0* from t", False),
    ("no_select_star", "select tä.* from t", False),
    ("no_select_star", "select count(*), t.* from t", True),
    ("no_select_star", "select distinct * from t", True),
]


@pytest.fixture
def log(spark):
    schema = (
        "query_id string, prompt string, query_text string, execution_status string"
    )
    return lambda *rows: literal_rows(spark, rows, schema)


def test_sql_signals_match_expected_values(log):
    queries_df = log(*[("q", "", sql, "") for _, sql, _ in SQL_CASES])
    scores_by_sql = {row.query_text: row for row in score_queries(queries_df).collect()}
    assert [
        (signal, sql, scores_by_sql[sql][signal]) for signal, sql, _ in SQL_CASES
    ] == SQL_CASES


def test_keyword_match_counts_duplicates_and_passes_at_forty_percent(log):
    expected_by_prompt = {
        "invoices totals apples pears plums": True,
        "invoices invoiced apples pears plums grapes": False,
        "voice": False,
        "a to be": False,
        None: False,
    }
    scored_df = score_queries(
        log(*[("q", prompt, VALID_SQL, "") for prompt in expected_by_prompt])
    )
    assert (
        dict(scored_df.select("prompt", "table_names_match_prompt").collect())
        == expected_by_prompt
    )


def test_failed_query_can_still_be_eligible(log):
    score_by_status = {"success": 100, "SUCCESS ": 90, "FAILED": 90, None: 90}
    eligible_df = eligible_queries(
        score_queries(
            log(*[("q", "invoices", VALID_SQL, status) for status in score_by_status])
        )
    )
    assert (
        dict(eligible_df.select("execution_status", "total_score").collect())
        == score_by_status
    )


def test_scoring_rules_are_configurable(log):
    query_df = log(("q", "show each invoice", VALID_SQL, "SUCCESS"))
    weights = SIGNAL_WEIGHTS | {"filters_on_large_tables": 25, "no_select_star": 5}
    custom_rules = ScoringRules(
        weights, threshold=75, large_tables=("invoices",), stop_words=STOP_WORDS
    )
    assert score_queries(query_df, ScoringRules(large_tables=())).select(
        "total_score", "eligible"
    ).first() == (80, False)
    assert score_queries(query_df, custom_rules).select(
        "total_score", "eligible"
    ).first() == (75, True)


@pytest.mark.parametrize(
    "weights", [SIGNAL_WEIGHTS | {"no_select_star": 11}, {"no_select_star": 100}]
)
def test_weights_must_cover_all_signals_and_total_100(weights):
    with pytest.raises(ValueError, match="weights"):
        ScoringRules(weights)


def test_detects_violation_at_end_of_long_query(log):
    sql = f"{VALID_SQL} WHERE id IN ({'1234567, ' * 50_000}0) CROSS JOIN d.s.t"
    assert (
        score_queries(log(("q", "invoices", sql, "SUCCESS"))).first().total_score == 80
    )


def test_counts_every_keyword_in_long_prompt(log):
    words = ["".join(letters) for letters in product("abcdefghijklmn", repeat=4)]
    scored_row = score_queries(
        log(("q", " ".join(words * 2), " ".join(reversed(words[::2])), "SUCCESS"))
    ).first()
    assert (scored_row.keyword_count, scored_row.matched_count) == (
        2 * len(words),
        len(words),
    )


def test_scoring_avoids_shuffle_and_normalizes_once(spark, sample):
    plan = get_physical_plan(
        eligible_queries(
            score_queries(Sources.open(spark, sample).raw("query_log"))
        ).select("query_id")
    )
    assert "Exchange" not in plan
    assert plan.count("regexp_replace(") == 1
    regex_input_columns = re.findall(
        r"regexp_extract_all\((?:coalesce\(|upper\()*(_sql|prompt)#", plan
    )
    assert sorted(regex_input_columns) == ["_sql", "_sql", "prompt"]


def test_csv_exports_can_be_scored(spark, tmp_path, store, caplog):
    csv_path = tmp_path / "history.csv"
    csv_path.write_text(
        f"query_id,prompt,query_text\nq1,invoices,{VALID_SQL}\nq2,,SELECT *\n"
    )
    with caplog.at_level("INFO", "revloom"):
        score_query_log(spark, target=store.root, csv_exports=[str(csv_path)])
    assert collect_sorted_rows(
        store.read("query_scores").select("query_id", "total_score")
    ) == [("q1", 90), ("q2", 40)]
    assert "scored 2 queries, of which 1 are eligible" in caplog.text


def test_json_export_includes_all_fields_and_round_trips(spark, sample, awkward, store):
    for source_dir in (sample, awkward):
        signals_df = export_score_breakdown(spark, source_dir, store.root)
        assert_matches_sql(
            signals_df.drop("detail"),
            source_dir,
            load_crosscheck_sql("scoring/signal_scores"),
        )
        assert signals_df.filter("coalesce(detail, '') = ''").isEmpty()

    (export_dir,) = store.table("score_breakdown").folders()
    records = [
        json.loads(line)
        for file in Path(export_dir).glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    fields = [
        "query_id",
        "prompt",
        "query_text",
        "execution_status",
        "total_score",
        "eligible",
        "recommendation",
    ]
    assert {tuple(record) for record in records} == {(*fields, "signals")}
    assert {
        tuple(signal["name"] for signal in record["signals"]) for record in records
    } == {SIGNALS}


def test_publishing_upserts_without_deleting(log, store):
    config = PublishConfig(
        "approved", scored_at=datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    )
    first_batch_df = log(
        ("kept", "invoices", VALID_SQL, "SUCCESS"),
        ("q", "Invoices\r\nDROP", VALID_SQL, "SUCCESS"),
    )
    assert (
        collect_sorted_rows(
            publish_queries(first_batch_df, store, config).select("status")
        )
        == [("pushed",)] * 2
    )

    second_batch_df = log(
        ("q", "Invoices\r\nDROP", f"\n{VALID_SQL}\xa0", None),
        ("", "invoices", VALID_SQL, ""),
        ("poor", "", "", ""),
    )
    result_df = publish_queries(second_batch_df, store, config)
    assert collect_sorted_rows(result_df.select("query_id", "status", "path")) == [
        ("", "error", None),
        ("poor", "skipped", None),
        ("q", "updated", "approved/q_invoices_drop.sql"),
    ]
    documents = dict(
        store.read("verified_queries").select("query_id", "document").collect()
    )
    assert set(documents) == {"kept", "q"}
    *header, separator, sql, last_line = documents["q"].split("\n")
    assert (len(header), separator, sql, last_line) == (10, "", VALID_SQL, "")
    assert header[4:7] == [
        "-- score      : 90/100",
        "-- scored_at  : 2025-01-02T03:04:05+00:00",
        "-- prompt     : Invoices DROP",
    ]


@pytest.mark.parametrize(
    "batches", [[["q", "q_a"]], [["q"], ["q_a"]], [["q_a"], ["q"]]], ids=str
)
def test_path_collision_keeps_one_document_per_query_id(log, store, batches):
    prompts = {"q": "a invoices", "q_a": "invoices"}
    for ids in batches:
        for row in publish_queries(
            log(*[(query_id, prompts[query_id], VALID_SQL, "") for query_id in ids]),
            store,
        ).collect():
            assert (
                row.status == "pushed"
                and f"-- query_id   : {row.query_id}\n" in row.document
            )
    path = "verified_queries/q_a_invoices.sql"
    assert collect_sorted_rows(
        store.read("verified_queries").select("query_id", "path")
    ) == [("q", path), ("q_a", path)]


def test_republishing_does_not_rewrite_unchanged_documents(log, store):
    queries_df = log(("q", "invoices", VALID_SQL, ""))
    publish_queries(queries_df, store)
    folders = store.table("verified_queries").folders()
    assert collect_sorted_rows(publish_queries(queries_df, store).select("status")) == [
        ("updated",)
    ]
    assert store.table("verified_queries").folders() == folders


def test_publishing_skips_write_when_no_query_is_eligible(log, store):
    assert collect_sorted_rows(publish_queries(log(("q", "", "", "")), store)) == [
        ("q", 50, "skipped", None, None)
    ]
    assert not Path(store.root).exists()
