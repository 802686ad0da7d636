"""Staging models: the latest version of each source record, including soft deletes, without ingestion metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from revloom.functions.dates import boundary_diff
from revloom.sources.raw import Sources, current_rows


def stage_accounts(raw: DataFrame) -> DataFrame:
    return current_rows("accounts", raw).drop("is_deleted", "landed_on")


def stage_leads(raw: DataFrame) -> DataFrame:
    return current_rows("leads", raw).drop("is_deleted", "converted_account_id")


def stage_opportunities(raw: DataFrame) -> DataFrame:
    return current_rows("opportunities", raw).drop(
        "is_deleted", "landed_on", "opportunity_type"
    )


def stage_contracts(raw: DataFrame) -> DataFrame:
    return current_rows("contracts", raw).drop("is_deleted", "landed_on")


def stage_usage(raw: DataFrame) -> DataFrame:
    return current_rows("platform_usage", raw).drop("landed_on")


def stage_tickets(raw: DataFrame) -> DataFrame:
    return with_ticket_measures(current_rows("support_tickets", raw).drop("landed_on"))


def with_ticket_measures(tickets: DataFrame) -> DataFrame:
    """Add first response minutes, resolution hours and a resolved flag. Durations count unit boundaries crossed."""
    return tickets.withColumns(
        {
            "first_response_minutes": boundary_diff(
                "minute", "created_at", "first_response_at"
            ),
            "resolution_hours": boundary_diff("hour", "created_at", "resolved_at"),
            "is_resolved": col("status").eqNullSafe("Resolved"),
        }
    )


# Maps each view name to its raw table and staging function.
VIEWS = {
    "stg_accounts": ("accounts", stage_accounts),
    "stg_leads": ("leads", stage_leads),
    "stg_opportunities": ("opportunities", stage_opportunities),
    "stg_contracts": ("contracts", stage_contracts),
    "stg_usage": ("platform_usage", stage_usage),
    "stg_tickets": ("support_tickets", stage_tickets),
}


def publish_view(sources: Sources, view_name: str) -> DataFrame:
    """Register a staging model as a temporary view and return its DataFrame."""
    table, stage_fn = VIEWS[view_name]
    staged_df = stage_fn(sources.raw(table))
    staged_df.createOrReplaceTempView(view_name)
    return staged_df
