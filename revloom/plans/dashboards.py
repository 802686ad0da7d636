"""Daily refresh of the metric tables behind the four dashboards."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revloom.defaults import REPORT_DAY
from revloom.metrics import adoption, deals, revenue, stages, support
from revloom.session import literal_rows, run_concurrently
from revloom.sources.raw import Source, Sources
from revloom.sources.schemas import EXTRACTS
from revloom.storage.tables import Store

Metric = Callable[[SparkSession, Sources], DataFrame]

SOURCE_TABLES = (*EXTRACTS, "stage_history", "owner_targets", "run_events")

# Change logs whose latest state is reused by four or five metrics each.
SHARED_TABLES = ("opportunities", "support_tickets")


def dashboard_metrics(report_day: date) -> dict[str, dict[str, Metric]]:
    """Return the metric functions, keyed by dashboard and then by table name."""
    return {
        "revenue": {
            "net_new_arr_vs_plan": partial(
                revenue.net_new_arr_vs_plan, report_day=report_day
            ),
            "arr_by_segment": partial(revenue.arr_by_segment, report_day=report_day),
            "bookings_waterfall": deals.bookings_waterfall,
            "lead_to_close_funnel": deals.lead_to_close_funnel,
        },
        "adoption": {
            "active_users": adoption.active_users,
            "connections_by_workspace": adoption.connections_by_workspace,
            "run_volume_trend": adoption.run_volume_trend,
            "top_connectors": adoption.top_connectors,
        },
        "deals": {
            "open_deals_by_stage": deals.open_deals_by_stage,
            "quota_coverage": deals.quota_coverage,
            "days_in_stage": partial(stages.days_in_stage, report_day=report_day),
            "at_risk_opportunities": partial(
                deals.at_risk_opportunities, report_day=report_day
            ),
        },
        "support": {
            "tickets_by_category": support.tickets_by_category,
            "first_response_percentiles": support.first_response_percentiles,
            "csat_trend": support.csat_trend,
            "escalation_rate": support.escalation_rate,
        },
    }


def refresh_dashboards(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Overwrite all sixteen metric tables from a single source snapshot and return each table's row count.

    Tables are replaced independently, so an interrupted refresh leaves each one readable and is safe to rerun.
    """
    store = Store(spark, target)
    sources = Sources.open(spark, source).pinned(SOURCE_TABLES, SHARED_TABLES)
    dashboards = dashboard_metrics(report_day)

    def refresh_table(name: str, metric: Metric) -> int:
        return store.table(name).replace(metric(spark, sources)).count()

    tasks = {
        (name, dashboard): partial(refresh_table, name, metric)
        for dashboard, metrics in dashboards.items()
        for name, metric in metrics.items()
    }
    report = [
        (*table_key, row_count)
        for table_key, row_count in zip(tasks, run_concurrently(spark, tasks.values()))
    ]
    return literal_rows(
        spark, report, "metric string, dashboard string, row_count long"
    )
