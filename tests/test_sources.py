import csv
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from revloom import Sources
from revloom.quality.profile import profile_columns
from revloom.sources.csv_files import load_extracts, read_extract, read_query_log
from tests.awkward import NAMES
from tests.building import day
from tests.comparing import get_physical_plan, collect_sorted_rows

SCHEMA = "id int, name string, paid boolean, amount decimal(18,2), at timestamp_ntz"
HEADER = ["id", "name", "paid", "amount", "at"]


def write_csv(path, *rows, line_end="\n") -> str:
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_extract_preserves_values(spark, tmp_path, line_end):
    rows = [
        [row_id, name, "TRUE", "-1.50", " 2024-03-10 02:30:00.000001"]
        for row_id, name in enumerate(NAMES)
    ]
    path = write_csv(
        tmp_path / "t.csv", HEADER, *rows, [99, "", "", "", ""], line_end=line_end
    )
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    expected = [
        (row_id, name or None, True, Decimal("-1.5"), timestamp)
        for row_id, name in enumerate(NAMES)
    ]
    assert collect_sorted_rows(read_extract(spark, path, SCHEMA)) == [
        *expected,
        (99, None, None, None, None),
    ]


def test_random_special_characters_round_trip(spark, tmp_path):
    rng = Random(3)
    names = [
        "".join(rng.choices("\"\x00\\,\r\n a'#", k=rng.randint(1, 8)))
        for _ in range(3000)
    ]
    path = write_csv(
        tmp_path / "t.csv", ["id", "name"], *enumerate(names), line_end="\r\n"
    )
    assert collect_sorted_rows(
        read_extract(spark, path, "id int, name string")
    ) == list(enumerate(names))


# Synthetic, deliberately malformed extracts.
@pytest.mark.parametrize(
    "lines",
    [
        [["name", "id", "paid", "amount", "at"], ["1", "1", "", "", ""]],
        [HEADER, ["one", "", "", "", ""]],
        [HEADER, ["1", "", "maybe", "", ""]],
        [HEADER, ["1", "", "", "1.005", ""]],
        [HEADER, ["1", "", "", "", "2024-02-30 10:00:00"]],
        [HEADER, ["1", "short"]],
    ],
    ids=["header", "number", "flag", "decimals", "time", "width"],
)
def test_read_extract_raises_on_schema_mismatch(spark, tmp_path, lines):
    with pytest.raises(
        Exception, match="header does not conform|MALFORMED|does not fit"
    ):
        read_extract(spark, write_csv(tmp_path / "t.csv", *lines), SCHEMA).collect()


def test_load_extracts_is_idempotent_and_output_is_readable_as_source(
    spark, tmp_path, store
):
    header = ["owner_id", "target_kind", "period_start", "target_amount"]
    row = ["öw", "quota", "2024-01-01", ""]
    write_csv(
        tmp_path / "owner_targets" / "part.csv", header, row, row, line_end="\r\n"
    )
    for _ in range(2):
        loaded = load_extracts(str(tmp_path), store, ["owner_targets"])
        assert collect_sorted_rows(
            profile_columns(spark, loaded).drop("table_name")
        ) == [
            ("owner_id", 2, 0, 1, 4),
            ("period_start", 2, 0, 1, None),
            ("target_amount", 2, 2, 0, None),
            ("target_kind", 2, 0, 1, 10),
        ]
    assert Sources.open(spark, store.root).raw("owner_targets").count() == 2


def test_read_query_log_resolves_columns_from_each_file_header(spark, tmp_path):
    sql = " SELECT \"a\",\r\n  '\\'\rFROM t\n"
    first_path = write_csv(
        tmp_path / "a.csv", ["query_text", "bytes", "query_id"], [sql, "5", "q1"]
    )
    full_header = ["query_id", "prompt", "query_text", "execution_status"]
    second_path = write_csv(tmp_path / "b.csv", full_header, ["q2", "é", "", ""])
    assert collect_sorted_rows(read_query_log(spark, first_path, second_path)) == [
        ("q1", "", sql, "UNKNOWN"),
        ("q2", "é", "", ""),
    ]


def test_read_query_log_requires_query_text_column(spark, tmp_path):
    with pytest.raises(ValueError, match="query_text"):
        read_query_log(
            spark,
            write_csv(tmp_path / "a.csv", ["query_id", "prompt"], ["q1", "hello"]),
        )


def test_soft_delete_filter_uses_latest_landed_version(spark, tables):
    accounts = [
        {"account_id": "deleted later"},
        {
            "account_id": "deleted later",
            "updated_at": "2024-02-01",
            "landed_on": "2024-03-01",
            "is_deleted": True,
        },
        {"account_id": "unknown", "is_deleted": None},
    ]
    sources = Sources.open(spark, tables(accounts=accounts))
    assert (sources.latest("accounts").count(), sources.live("accounts").count()) == (
        2,
        0,
    )
    assert collect_sorted_rows(
        sources.landed_by(day("2024-02-29")).live("accounts").select("account_id")
    ) == [("deleted later",)]


def test_scan_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(
        Sources.open(spark, sample).latest("support_tickets").select("status")
    )
    assert "struct<ticket_id:string,status:string,updated_at:timestamp_ntz>" in plan


def test_catalog_tables_are_projected_to_declared_columns(spark, sample):
    leads_df = Sources.open(spark, sample).raw("leads")
    leads_df.selectExpr(
        "1 AS extra", *reversed(leads_df.columns)
    ).createOrReplaceGlobalTempView("leads")
    assert collect_sorted_rows(
        Sources.from_catalog(spark, "global_temp").raw("leads")
    ) == collect_sorted_rows(leads_df)
