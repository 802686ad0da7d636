import pytest

from revloom.quality.checks import (
    AcceptedValues,
    Forbidden,
    NotNull,
    Relationship,
    UniqueValues,
)
from revloom.quality.report import quality_report
from revloom.session import literal_rows
from tests.comparing import get_physical_plan, collect_sorted_rows

EXPECTED_FAILURES = {
    NotNull("pets", "id"): 2,
    UniqueValues("pets", "id"): 1,
    AcceptedValues("pets", "kind", ("cat", "dog")): 2,
    Relationship("pets", "owner", "people", "id", where="kind <> 'cat '"): 3,
    Forbidden("pets", "owner", "known_range", "owner > 100"): 0,
}


@pytest.fixture
def pets(spark):
    rows = [
        (1, "Cat", 9),
        (1, "Cat", 9),
        (1, "dog", 8),
        (2, "cat ", 7),
        (None, None, None),
        (None, "cat", 1),
    ]
    return {
        "pets": literal_rows(spark, rows, "id int, kind string, owner long"),
        "people": literal_rows(spark, [(1,), (1,), (None,)], "id int"),
    }


def test_report_failure_counts_match_check_violations(spark, pets):
    report_df = quality_report(spark, pets, list(EXPECTED_FAILURES))
    assert {
        row.check_name: (row.failures, row.status) for row in report_df.collect()
    } == {
        check.name: (failures, "fail" if failures else "pass")
        for check, failures in EXPECTED_FAILURES.items()
    }
    assert {
        check: check.violations(pets).count() for check in EXPECTED_FAILURES
    } == EXPECTED_FAILURES


def test_each_table_is_scanned_once(spark, pets):
    check_list_scans = 1
    assert (
        get_physical_plan(quality_report(spark, pets, list(EXPECTED_FAILURES))).count(
            "Range ("
        )
        == len(pets) + check_list_scans
    )


def test_unique_check_distinguishes_exact_duplicates_from_versions(pets):
    assert collect_sorted_rows(UniqueValues("pets", "id").violations(pets)) == [
        (1, 3, 2)
    ]


def test_check_error_does_not_block_other_checks(spark, pets):
    checks = [
        NotNull("pets", "colour"),
        NotNull("plants", "id"),
        NotNull("pets", "kind"),
    ]
    assert collect_sorted_rows(
        quality_report(spark, pets, checks).select("column_name", "failures", "status")
    ) == [
        ("colour", None, "error"),
        ("id", None, "error"),
        ("kind", 1, "fail"),
    ]
