"""Data test entry points: two stored reports, and queries that return failing records (empty if the test passes)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit

from revloom.defaults import FIRST_REVENUE_MONTH, REPORT_DAY
from revloom.operators.stacking import union_by_name
from revloom.quality import suites
from revloom.quality.checks import Check, find_duplicate_keys
from revloom.quality.report import quality_report
from revloom.sources.raw import Source, Sources
from revloom.sources.schemas import EXTRACTS, TABLES
from revloom.storage.tables import Store
from revloom.warehouse import staging
from revloom.warehouse.revenue import contract_months, revenue_spans


def run_source_tests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    checks: Sequence[Check] = suites.SOURCE_TESTS,
) -> DataFrame:
    """Run data tests on the raw rows, including duplicates and old versions, and store the report."""
    report = quality_report(spark, Sources.open(spark, source), checks)
    return Store(spark, target).table("source_test_results").replace(report)


def run_model_tests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Run the model tests before a build, on the rows it would produce, and store the report."""
    sources = Sources.open(spark, source)
    # No test reads a fact's account attributes, so the facts are tested without the dimension join.
    models = {
        "stg_accounts": staging.stage_accounts(sources.raw("accounts")),
        "stg_leads": staging.stage_leads(sources.raw("leads")),
        "stg_opportunities": staging.stage_opportunities(sources.raw("opportunities")),
        "fact_arr": _revenue_months(sources, report_day),
        "fact_usage": staging.stage_usage(sources.raw("platform_usage")),
    }
    return store_model_tests(models, Store(spark, target))


def store_model_tests(models: dict[str, DataFrame], store: Store) -> DataFrame:
    """Test the given warehouse models and store the report as `model_test_results`."""
    report = quality_report(store.spark, models, suites.MODEL_TESTS).withColumnRenamed(
        "table_name", "model_name"
    )
    return store.table("model_test_results").replace(report)


def check_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return source records with a null in a required column, and the number of raw rows affected for each."""
    sources = Sources.open(spark, source)
    missing = union_by_name(
        check.violations(sources).select(
            *_check_location_columns(check), _record_id(check.table)
        )
        for check in suites.REQUIRED_VALUE_TESTS
    )
    return missing.groupBy(*missing.columns).agg(count("*").alias("null_rows"))


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate keys in the extracts. A `distinct_rows` of 1 means the key's rows are exact duplicates."""
    sources = Sources.open(spark, source)
    return union_by_name(
        find_duplicate_keys(sources.raw(table), TABLES[table].key).select(
            lit(table).alias("table_name"),
            concat_ws("|", *TABLES[table].key).alias("record_key"),
            "row_count",
            "distinct_rows",
        )
        for table in EXTRACTS
    )


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return type, stage, priority and status values not in their picklists, with the raw row count of each."""
    sources = Sources.open(spark, source)
    return union_by_name(
        check.violations(sources).select(
            *_check_location_columns(check),
            col(check.column).alias("bad_value"),
            "row_count"
        )
        for check in suites.ACCEPTED_VALUE_TESTS
    )


def check_account_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return deals, tickets and converted leads whose account id matches no version of any account."""
    sources = Sources.open(spark, source)
    orphans = union_by_name(
        check.violations(sources).select(
            lit(check.table).alias("table_name"), _record_id(check.table), "account_id"
        )
        for check in suites.ACCOUNT_REFERENCE_TESTS
    )
    return orphans.groupBy(*orphans.columns).agg(count("*").alias("row_count"))


def check_negative_arr(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY
) -> DataFrame:
    """Return contract months with negative recurring revenue."""
    months = _revenue_months(Sources.open(spark, source), report_day)
    return suites.NO_NEGATIVE_ARR.violations({"fact_arr": months}).select(
        "contract_id", "arr_month", "arr_usd"
    )


def check_conversion_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return converted leads whose conversion is dated before their creation."""
    # A lead's rows are exact duplicates, so it is safe to filter to the few violations before deduplicating.
    violations = suites.CONVERSION_ORDER.violations(
        {"stg_leads": Sources.open(spark, source).raw("leads")}
    )
    return violations.select("lead_id", "lead_created_at", "converted_at").distinct()


def check_active_within_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage snapshots whose latest version reports more active recipes than total recipes."""
    usage = staging.stage_usage(Sources.open(spark, source).raw("platform_usage"))
    violations = suites.ACTIVE_WITHIN_TOTAL.violations({"fact_usage": usage})
    return violations.select(
        "workspace_id", "snapshot_date", "active_recipes", "total_recipes"
    )


def _revenue_months(sources: Sources, report_day: date) -> DataFrame:
    return contract_months(
        revenue_spans(sources.latest("contracts"), FIRST_REVENUE_MONTH, report_day)
    )


def _check_location_columns(check: Check) -> list[Column]:
    return [
        lit(check.table).alias("table_name"),
        lit(check.column).alias("column_name"),
    ]


def _record_id(table: str) -> Column:
    return col(TABLES[table].key[0]).alias("record_key")
