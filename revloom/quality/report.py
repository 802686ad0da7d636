"""Run a suite of data tests in a single job."""

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from revloom.operators.stacking import union_by_name
from revloom.quality.checks import Check, Relationship, Tables
from revloom.session import literal_rows

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "check int, table_name string, column_name string, check_name string, failures long"
)


def quality_report(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per test, with its `failures` count and a `status` of pass or fail.

    Each table is scanned once, and all tests share a single aggregation by test and value. A test that cannot run,
    for example because of a missing column, gets the status error and does not stop the others.
    """
    runnable = {
        check_id: check
        for check_id, check in enumerate(checks)
        if _can_run(check, tables)
    }
    base_rows = [
        (
            check_id,
            check.table,
            check.column,
            check.name,
            0 if check_id in runnable else None,
        )
        for check_id, check in enumerate(checks)
    ]
    parts = [literal_rows(spark, base_rows, _REPORT_SCHEMA)]
    if runnable:
        parts.append(_failures_by_value(tables, runnable))
    name_columns = [
        F.max(name).alias(name) for name in ("table_name", "column_name", "check_name")
    ]
    status = (
        when(col("failures") == 0, "pass")
        .when(col("failures") > 0, "fail")
        .otherwise("error")
    )
    report = (
        union_by_name(parts)
        .groupBy("check")
        .agg(*name_columns, F.sum("failures").alias("failures"))
    )
    return report.drop("check").withColumn("status", status)


def _can_run(check: Check, tables: Tables) -> bool:
    try:
        tables[check.table].filter(check.suspects()).select(check.column)
        if isinstance(check, Relationship):
            tables[check.parent].select(check.parent_column)
    except (AnalysisException, KeyError) as exc:
        log.error("cannot run %s: %s", check, exc)
        return False
    return True


def _failures_by_value(tables: Tables, checks: dict[int, Check]) -> DataFrame:
    occurrences = defaultdict(list)
    for check_id, check in checks.items():
        occurrences[check.table].append(
            when(
                check.suspects(),
                _value_occurrence(check_id, check.column, in_parent=False),
            )
        )
        if isinstance(check, Relationship):
            occurrences[check.parent].append(
                _value_occurrence(check_id, check.parent_column, in_parent=True)
            )
    value_counts = (
        union_by_name(
            tables[table].select(inline(array(*structs)))
            for table, structs in occurrences.items()
        )
        .filter(col("check").isNotNull())
        .groupBy("check", "value")
        .agg(
            count_if(~col("in_parent")).alias("rows"),
            bool_or("in_parent").alias("in_parent"),
        )
    )
    row_count = col("rows")
    in_parent = col("in_parent")
    failures = coalesce(
        *[
            when(col("check") == check_id, check.failures(row_count, in_parent))
            for check_id, check in checks.items()
        ]
    )
    return value_counts.select("check", failures.alias("failures")).filter(
        col("failures") > 0
    )


def _value_occurrence(check_id: int, column: str, in_parent: bool) -> Column:
    return struct(
        lit(check_id).alias("check"),
        col(column).cast("string").alias("value"),
        lit(in_parent).alias("in_parent"),
    )
