"""Checks on the stored warehouse tables that detect drift caused by incremental merges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    first,
    last,
    lit,
    struct,
    when,
)

from revloom.defaults import FIRST_REVENUE_MONTH, REPORT_DAY
from revloom.functions import not_null
from revloom.functions.money import cast_to_total_type
from revloom.operators.stacking import union_by_name
from revloom.quality.checks import NotNull, Relationship, UniqueValues
from revloom.quality.report import quality_report
from revloom.quality.suites import ACTIVE_WITHIN_TOTAL, NO_NEGATIVE_ARR
from revloom.session import shuffle_partitions
from revloom.sources.raw import Source, Sources
from revloom.storage.tables import Store
from revloom.warehouse import models, staging
from revloom.warehouse.models import CONTROL_COLUMNS, MODEL_KEYS
from revloom.warehouse.revenue import REVENUE_SCALE

STORED_TESTS = (
    *(check(model, "key") for model in MODEL_KEYS for check in (NotNull, UniqueValues)),
    *(
        Relationship(fact, "account_id", "dim_accounts", "account_id")
        for fact in CONTROL_COLUMNS
    ),
    NO_NEGATIVE_ARR,
    ACTIVE_WITHIN_TOTAL,
)


def run_stored_tests(
    spark: SparkSession, warehouse: str, run_date: date = REPORT_DAY
) -> DataFrame:
    """Test the keys, account references and business rules of the stored dimension and facts without modifying them.

    Replaces the results for `run_date` in the warehouse's `stored_test_results` and returns the new results.
    """
    store = Store(spark, warehouse)
    stored = {
        model: store.read(model).withColumn(
            "key", when(not_null(*key), concat_ws(" ", *key))
        )
        for model, key in MODEL_KEYS.items()
    }
    row_counts = create_map(
        *[lit(value) for model, df in stored.items() for value in (model, df.count())]
    )
    report = quality_report(spark, stored, STORED_TESTS).select(
        lit(run_date).alias("run_date"),
        col("table_name").alias("model_name"),
        "check_name",
        row_counts[col("table_name")].cast("long").alias("tested_rows"),
        "failures",
        "status",
    )
    results = store.table("stored_test_results")
    results.upsert(report, ["run_date"])
    return results.read().filter(col("run_date") == run_date)


def reconcile_facts(
    spark: SparkSession,
    source: Source,
    warehouse: str,
    report_day: date = REPORT_DAY,
    first_month: date = FIRST_REVENUE_MONTH,
) -> DataFrame:
    """Return the rows that differ between the stored facts and a full refresh of the data landed by `report_day`.

    A row's `finding` is missing (not stored), surplus (only stored) or stale (differs in `changed_columns`).
    Late-arriving updates and account changes cause this drift; many findings mean a full refresh is needed.
    """
    sources = Sources.open(spark, source).landed_by(report_day)
    store = Store(spark, warehouse)
    accounts = models.dim_accounts(staging.stage_accounts(sources.raw("accounts")))
    deals = sources.raw("opportunities")
    contracts = sources.raw("contracts")
    expected_facts = {
        "fact_opportunities": models.fact_opportunities(
            staging.stage_opportunities(deals), accounts, sources.raw("leads")
        ),
        "fact_arr": models.fact_arr(
            staging.stage_contracts(contracts), accounts, first_month, report_day
        ),
        "fact_usage": models.fact_usage(
            staging.stage_usage(sources.raw("platform_usage")), accounts
        ),
    }
    return union_by_name(
        _differences(fact, store.read(fact), expected)
        for fact, expected in expected_facts.items()
    )


def _differences(fact: str, stored: DataFrame, expected: DataFrame) -> DataFrame:
    key = list(MODEL_KEYS[fact])
    compared = sorted(set(expected.columns) - set(key))
    old, new = col("stored"), col("expected")
    joined = _full_join_on_key(stored, expected, key, compared)
    finding = (
        when(old.isNull(), "missing").when(new.isNull(), "surplus").otherwise("stale")
    )
    changed_columns = concat_ws(
        ",", *[when(~old[name].eqNullSafe(new[name]), name) for name in compared]
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        lit(fact).alias("model_name"),
        col(key[0]).alias("record_key"),
        (col(key[1]) if len(key) > 1 else lit(None).cast("date")).alias("record_date"),
        finding.alias("finding"),
        when(finding == "stale", changed_columns).alias("changed_columns"),
        cast_to_total_type(old[CONTROL_COLUMNS[fact]], REVENUE_SCALE).alias(
            "stored_value"
        ),
        cast_to_total_type(new[CONTROL_COLUMNS[fact]], REVENUE_SCALE).alias(
            "expected_value"
        ),
    )


def _full_join_on_key(
    stored: DataFrame, expected: DataFrame, key: list[str], compared: list[str]
) -> DataFrame:
    """Full outer join on `key`, with each side as a struct of `compared`. Only `stored` may have duplicate keys.

    A regular join would spread a contract's months and a workspace's days across partitions. Those rows share most
    of their values, so partitioning by the first key column alone co-locates them and compresses the shuffle far better.
    """
    combined = union_by_name(
        df.select(
            *key, lit(is_stored).alias("is_stored"), struct(*compared).alias("fields")
        )
        for df, is_stored in ((stored, True), (expected, False))
    )
    # Pin the partition count: partitions coalesced by their compressed size would be too large to sort in memory.
    combined = combined.repartition(shuffle_partitions(stored.sparkSession), key[0])
    # Rows with a null in the join key never match. Otherwise the expected row, if any, sorts first.
    is_stored = col("is_stored")
    has_key = not_null(*key)
    key_window = Window.partitionBy(*key).orderBy(is_stored)
    key_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_matched = (
        has_key & ~first(is_stored).over(key_window) & last(is_stored).over(key_window)
    )
    combined = combined.withColumns(
        {"is_paired": is_matched, "partner": first("fields").over(key_window)}
    )
    return combined.filter(is_stored | ~col("is_paired")).select(
        *key,
        when(is_stored, col("fields")).alias("stored"),
        when(~is_stored, col("fields"))
        .when(col("is_paired"), col("partner"))
        .alias("expected"),
    )
