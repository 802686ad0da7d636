"""Helpers for comparing Spark results with DuckDB results on the same Parquet tables."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            if table_path.stem in sql:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def sorted_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows deterministically, comparing floats last so that rounding differences do not change the order."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> int:
    """Assert that column names, types and rows (including duplicates) match the query's. Return the row count."""
    actual = result.toArrow()
    expected = run_sql(folder, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows
    return actual.num_rows


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan. After the DataFrame has been collected, this is the final adaptive (AQE) plan."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_scalable_plan(result: DataFrame) -> None:
    """Assert no Cartesian or nested loop joins, no Python execution, and a pre-shuffle limit on per-key rankings."""
    plan = get_physical_plan(result)
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python", "InPandas", "ExistingRDD")
        if operator in plan
    ]
    ranking_windows = re.findall(
        r"Window \[row_number\(\).*?\], \[\w[^]]*\], \[\w", plan
    )
    assert plan.count("WindowGroupLimit") >= len(ranking_windows)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
