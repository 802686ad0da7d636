"""Data test suites for the raw tables and the warehouse models."""

from revloom.quality.checks import (
    AcceptedValues,
    Forbidden,
    NotNull,
    Relationship,
    UniqueValues,
)
from revloom.sources import picklists

SOURCE_TESTS = (
    NotNull("accounts", "account_id"),
    UniqueValues("accounts", "account_id"),
    NotNull("accounts", "account_name"),
    AcceptedValues("accounts", "account_type", picklists.ACCOUNT_TYPES),
    NotNull("leads", "lead_id"),
    UniqueValues("leads", "lead_id"),
    NotNull("leads", "is_converted"),
    NotNull("opportunities", "opportunity_id"),
    UniqueValues("opportunities", "opportunity_id"),
    NotNull("opportunities", "account_id"),
    Relationship("opportunities", "account_id", "accounts", "account_id"),
    NotNull("opportunities", "amount"),
    NotNull("contracts", "contract_id"),
    UniqueValues("contracts", "contract_id"),
    AcceptedValues("contracts", "contract_status", picklists.CONTRACT_STATUSES),
    NotNull("platform_usage", "workspace_id"),
    NotNull("platform_usage", "active_recipes"),
    NotNull("support_tickets", "ticket_id"),
    UniqueValues("support_tickets", "ticket_id"),
    NotNull("support_tickets", "account_id"),
    Relationship("support_tickets", "account_id", "accounts", "account_id"),
    AcceptedValues("support_tickets", "priority", picklists.TICKET_PRIORITIES),
    AcceptedValues("support_tickets", "status", picklists.TICKET_STATUSES),
)

NO_NEGATIVE_ARR = Forbidden("fact_arr", "arr_usd", "no_negative_arr", "arr_usd < 0")
CONVERSION_ORDER = Forbidden(
    "stg_leads",
    "converted_at",
    "conversion_order",
    "is_converted AND converted_at < lead_created_at",
)
ACTIVE_WITHIN_TOTAL = Forbidden(
    "fact_usage",
    "active_recipes",
    "active_within_total",
    "active_recipes > total_recipes",
)

MODEL_TESTS = (
    NotNull("stg_accounts", "account_id"),
    UniqueValues("stg_accounts", "account_id"),
    NotNull("stg_accounts", "account_name"),
    AcceptedValues("stg_accounts", "account_type", picklists.STAGED_ACCOUNT_TYPES),
    NotNull("stg_accounts", "updated_at"),
    NotNull("stg_leads", "lead_id"),
    UniqueValues("stg_leads", "lead_id"),
    NotNull("stg_leads", "is_converted"),
    Relationship(
        "stg_leads", "account_id", "stg_accounts", "account_id", where="is_converted"
    ),
    NotNull("stg_opportunities", "opportunity_id"),
    UniqueValues("stg_opportunities", "opportunity_id"),
    NotNull("stg_opportunities", "stage_name"),
    AcceptedValues("stg_opportunities", "stage_name", picklists.STAGES),
    NotNull("stg_opportunities", "amount"),
    NO_NEGATIVE_ARR,
    CONVERSION_ORDER,
    ACTIVE_WITHIN_TOTAL,
)

# Tests whose failing records are listed individually, so that source system owners can fix them.
REQUIRED_VALUE_TESTS = (
    NotNull("accounts", "account_name"),
    NotNull("leads", "is_converted"),
    NotNull("opportunities", "account_id"),
    NotNull("opportunities", "stage_name"),
    NotNull("opportunities", "amount"),
    NotNull("platform_usage", "active_recipes"),
    NotNull("support_tickets", "account_id"),
)
ACCEPTED_VALUE_TESTS = (
    *(check for check in SOURCE_TESTS if isinstance(check, AcceptedValues)),
    AcceptedValues("opportunities", "stage_name", picklists.STAGES),
)
ACCOUNT_REFERENCE_TESTS = (
    *(check for check in SOURCE_TESTS if isinstance(check, Relationship)),
    Relationship("leads", "account_id", "accounts", "account_id", where="is_converted"),
)
