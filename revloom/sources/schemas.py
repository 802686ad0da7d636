"""Explicit schemas and keys for the raw tables. Readers never use schema inference."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SourceTable:
    """A raw table definition. Change logs hold multiple versions per key, ordered by `updated_at`, with the
    ingestion date in `landed_on`. In all other tables, rows with the same key are exact duplicates.
    """

    key: tuple[str, ...]
    schema: str
    change_log: bool = False


TABLES = {
    "accounts": SourceTable(
        key=("account_id",),
        schema="""account_id string, account_name string, account_type string, industry string,
            employee_count int, billing_country string, billing_state string, annual_revenue_usd decimal(18,2),
            owner_id string, created_at date, updated_at date, is_deleted boolean, landed_on date""",
        change_log=True,
    ),
    "leads": SourceTable(
        key=("lead_id",),
        schema="""lead_id string, account_id string, is_converted boolean, converted_account_id string,
            converted_opportunity_id string, lead_source string, lead_type string, lead_created_at date,
            converted_at date, is_deleted boolean""",
    ),
    "opportunities": SourceTable(
        key=("opportunity_id",),
        schema="""opportunity_id string, account_id string, opportunity_name string, opportunity_type string,
            stage_name string, is_won boolean, is_closed boolean, close_date date, amount decimal(18,2),
            created_at date, updated_at date, is_deleted boolean, landed_on date""",
        change_log=True,
    ),
    "stage_history": SourceTable(
        key=("history_id",),
        schema="history_id bigint, opportunity_id string, stage_name string, entered_at date",
    ),
    "contracts": SourceTable(
        key=("contract_id",),
        schema="""contract_id string, account_id string, opportunity_id string, contract_name string,
            contract_status string, start_date date, end_date date, total_contract_value decimal(18,2),
            created_at date, updated_at date, is_deleted boolean, landed_on date""",
        change_log=True,
    ),
    "owner_targets": SourceTable(
        key=("owner_id", "target_kind", "period_start"),
        schema="owner_id string, target_kind string, period_start date, target_amount decimal(18,2)",
    ),
    "platform_usage": SourceTable(
        key=("workspace_id", "snapshot_date"),
        schema="""workspace_id string, account_id string, snapshot_date date, active_recipes int,
            total_recipes int, active_connections int, total_connections int, recipe_runs bigint,
            updated_at date, landed_on date""",
        change_log=True,
    ),
    "run_events": SourceTable(
        key=("run_id",),
        schema="run_id bigint, workspace_id string, user_id string, connector string, ts timestamp_ntz",
    ),
    "usage_feed": SourceTable(
        key=("record_id",),
        schema="record_id bigint, fetched_at timestamp_ntz, page_no int, http_status int, payload string",
    ),
    "support_tickets": SourceTable(
        key=("ticket_id",),
        schema="""ticket_id string, account_id string, subject string, category string, priority string,
            status string, created_at timestamp_ntz, first_response_at timestamp_ntz, resolved_at timestamp_ntz,
            csat_score int, updated_at timestamp_ntz, landed_on date""",
        change_log=True,
    ),
    "semantic_models": SourceTable(
        key=("model_id",),
        schema="""model_id string,
            model_columns array<struct<column_name:string, description:string, data_type:string,
                verified_sql:string>>""",
    ),
    "query_log": SourceTable(
        key=("query_id",),
        schema="""query_id string, prompt string, query_text string, execution_status string,
            start_time timestamp_ntz, end_time timestamp_ntz, rows_produced bigint, bytes_scanned bigint,
            warehouse_name string, model_id string""",
    ),
}

# The tables that arrive as extracts and feed the warehouse.
EXTRACTS = (
    "accounts",
    "leads",
    "opportunities",
    "contracts",
    "platform_usage",
    "support_tickets",
)
