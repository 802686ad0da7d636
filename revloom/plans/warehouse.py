"""Warehouse jobs: the full build, including views and tests, and the recurring incremental run."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from revloom.defaults import BACKFILL_DAYS, LOOKBACK_DAYS, REPORT_DAY
from revloom.functions.money import cast_to_total_type
from revloom.operators.stacking import union_by_name
from revloom.quality.queries import store_model_tests
from revloom.quality.stored import reconcile_facts, run_stored_tests
from revloom.session import literal_rows, run_concurrently
from revloom.sources.raw import Source, Sources
from revloom.storage.tables import Store
from revloom.warehouse import staging
from revloom.warehouse.loads import FACT_LOADS, Run, load_dim_accounts
from revloom.warehouse.models import CONTROL_COLUMNS, lead_conversion
from revloom.warehouse.revenue import REVENUE_SCALE


def build_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Run a full refresh: publish the staging views, write the dimension and fact tables, then run the model tests.

    Test failures are recorded in `model_test_results` and do not roll back the build. Returns each model's row count,
    distinct account count and control total.
    """
    sources = Sources.open(spark, source)
    store = Store(spark, target)
    models = {view: staging.publish_view(sources, view) for view in staging.VIEWS}
    models |= _load_models(sources, store, Run(report_day, full_refresh=True))
    models["account_lead_conversion"] = lead_conversion(
        models["dim_accounts"], models["stg_leads"]
    )
    store_model_tests(models, store)

    by_account = _model_rows(spark, models, "account_id").groupBy(
        "model_name", "account_id"
    )
    return (
        by_account.agg(count("is_row").alias("rows"), F.sum("control").alias("control"))
        .groupBy("model_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count("account_id").alias("account_count"),
            _control_total(),
        )
    )


def run_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = REPORT_DAY,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> DataFrame:
    """Incrementally load the rows landed by `run_date`: rebuild the dimension and merge changes into the fact tables.

    The last step upserts each table's row count, high-water mark and control total into the `warehouse_runs` log by
    run date, and returns that log. Until then the run is incomplete: a retry with the same settings skips the tables
    already written and produces the same result as an uninterrupted run.
    """
    store = Store(spark, target)
    run_log = store.table("warehouse_runs")
    label = (
        f"run {run_log.version() + 1} of {run_date}, {lookback_days=}, {full_refresh=}"
    )
    run = Run(
        run_date, lookback_days=lookback_days, full_refresh=full_refresh, label=label
    )
    models = _load_models(Sources.open(spark, source).landed_by(run_date), store, run)

    by_model = _model_rows(spark, models, "updated_at").groupBy(
        lit(run_date).alias("run_date"), "model_name"
    )
    metrics = (
        count("is_row").alias("row_count"),
        F.max("updated_at").alias("high_water"),
        _control_total(),
    )
    run_log.upsert(by_model.agg(*metrics), ["run_date"])
    return run_log.read()


def backfill_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_dates: Sequence[date] = BACKFILL_DAYS,
) -> DataFrame:
    """Run the incremental load for each of `run_dates` in order, and return the full run log."""
    sources = Sources.open(spark, source)
    store = Store(spark, target)
    for run_date in run_dates:
        run_warehouse(spark, sources, store.root, run_date)
    return store.read("warehouse_runs")


def backfill_and_test(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_dates: Sequence[date] = BACKFILL_DAYS,
) -> DataFrame:
    """Backfill `run_dates`, testing the stored tables after each run, and return all test results."""
    sources = Sources.open(spark, source)
    store = Store(spark, target)
    for run_date in run_dates:
        run_warehouse(spark, sources, store.root, run_date)
        run_stored_tests(spark, store.root, run_date)
    return store.read("stored_test_results")


def backfill_and_reconcile(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_dates: Sequence[date] = BACKFILL_DAYS,
) -> DataFrame:
    """Backfill `run_dates` and return the differences between the resulting fact tables and a full refresh."""
    sources = Sources.open(spark, source)
    store = Store(spark, target)
    backfill_warehouse(spark, sources, store.root, run_dates)
    return reconcile_facts(spark, sources, store.root, run_dates[-1])


def _load_models(sources: Sources, store: Store, run: Run) -> dict[str, DataFrame]:
    """Load the dimension, then the three fact tables concurrently, skipping tables this run has already loaded."""

    def needs_load(model: str) -> bool:
        return not run.label or store.table(model).notes().get("run") != run.label

    if needs_load("dim_accounts"):
        load_dim_accounts(sources, store, run)
    accounts = store.read("dim_accounts")
    tasks = [
        partial(load, sources, accounts, store, run)
        for fact, load in FACT_LOADS.items()
        if needs_load(fact)
    ]
    run_concurrently(store.spark, tasks)
    return {"dim_accounts": accounts} | {fact: store.read(fact) for fact in FACT_LOADS}


def _model_rows(
    spark: SparkSession, models: Mapping[str, DataFrame], column: str
) -> DataFrame:
    """Union `column` and the control value from all models. Placeholder rows keep empty models in the report."""
    placeholders = literal_rows(
        spark, [(name,) for name in models], "model_name string"
    )
    projections = [
        model.select(
            lit(name).alias("model_name"),
            lit(True).alias("is_row"),
            column,
            (
                col(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else lit(None)
            ).alias("control"),
        )
        for name, model in models.items()
    ]
    return union_by_name([*projections, placeholders])


def _control_total() -> Column:
    return cast_to_total_type(F.sum("control"), REVENUE_SCALE).alias("control_total")
