"""The wide CRM table: accounts joined to every combination of their leads, deals and contracts, excluding deleted rows.

An account with L leads, O deals and C contracts has max(1, L) * max(1, O) * max(1, C) rows, and the lead, deal
and contract in a row may be unrelated. Use distinct counts, and deduplicate by entity before summing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, inline, lit, struct, when

from revloom.functions import not_null
from revloom.functions.dates import load_timestamp
from revloom.functions.money import cast_to_total_type
from revloom.operators.fanout import join_children
from revloom.operators.stacking import union_by_name
from revloom.session import run_concurrently
from revloom.sources.raw import Source, Sources, current_rows, exclude_deleted
from revloom.storage.scratch import materialize
from revloom.storage.tables import Store

COLUMNS = """
    account_id account_name account_type industry annual_revenue account_created_date
    lead_id account_to_lead_conversion lead_source opportunity_from_lead_type lead_created_date converted_date
    opportunity_id converted_opportunity_id opportunity_name opportunity_from_account_type
    stage_name is_won close_date arr opp_created_date
    contract_id contract_name contract_status contract_start_date contract_end_date total_contract_value
""".split()


@dataclass(frozen=True)
class WideParts:
    """The wide table's four inputs, excluding deleted rows, mapped to its column names and keyed by `account_id`."""

    sources: Sources

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> "WideParts":
        return cls(Sources.open(spark, source))

    @property
    def accounts(self) -> DataFrame:
        return self.sources.live("accounts").select(
            "account_id",
            "account_name",
            "account_type",
            "industry",
            col("annual_revenue_usd").alias("annual_revenue"),
            col("created_at").alias("account_created_date"),
        )

    @property
    def leads(self) -> DataFrame:
        return current_rows("leads", self.lead_copies)

    @property
    def lead_copies(self) -> DataFrame:
        """Leads before deduplication, which avoids a shuffle for measures that are unaffected by duplicates."""
        return exclude_deleted(
            self.sources.raw("leads").filter(not_null("converted_account_id"))
        ).select(
            col("converted_account_id").alias("account_id"),
            "lead_id",
            col("is_converted").alias("account_to_lead_conversion"),
            "lead_source",
            col("lead_type").alias("opportunity_from_lead_type"),
            col("lead_created_at").alias("lead_created_date"),
            col("converted_at").alias("converted_date"),
            "converted_opportunity_id",
        )

    @property
    def deals(self) -> DataFrame:
        return self.sources.live("opportunities").select(
            "account_id",
            "opportunity_id",
            "opportunity_name",
            col("opportunity_type").alias("opportunity_from_account_type"),
            "stage_name",
            "is_won",
            "close_date",
            col("amount").alias("arr"),
            col("created_at").alias("opp_created_date"),
        )

    @property
    def contracts(self) -> DataFrame:
        return self.sources.live("contracts").select(
            "account_id",
            "contract_id",
            "contract_name",
            "contract_status",
            col("start_date").alias("contract_start_date"),
            col("end_date").alias("contract_end_date"),
            "total_contract_value",
        )

    def joined(self) -> DataFrame:
        """Join the inputs into the wide table.

        Child tables are counted before the join, so they are materialized to avoid deduplicating them twice.
        """
        children = {
            "lead_id": self.leads,
            "opportunity_id": self.deals,
            "contract_id": self.contracts,
        }
        materialized = run_concurrently(
            self.accounts.sparkSession,
            [partial(materialize, df) for df in children.values()],
        )
        return join_children(
            self.accounts, "account_id", dict(zip(children, materialized))
        ).select(*COLUMNS)

    def counted(
        self, attributes: Sequence[str], children: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return one row per account with the given attributes and a row count column for each entry in `children`.

        Reports use these counts to compute wide-table results without running the full join.
        """
        tagged = union_by_name(
            child.select("account_id", lit(True).alias(name))
            for name, child in children.items()
        )
        counts = tagged.groupBy("account_id").agg(
            *[count(name).alias(name) for name in children]
        )
        return (
            self.accounts.select("account_id", *attributes)
            .join(counts, "account_id", "left")
            .fillna(0, [*children])
        )


def fanout_row_count(*count_columns: str) -> Column:
    """Return an account's wide-table row count: the product of its child counts, each treated as at least 1."""
    return prod(greatest(column, lit(1)) for column in count_columns)


def build_crm_wide_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    refreshed_at: datetime | None = None,
) -> DataFrame:
    """Write the wide table to `crm_wide` with a constant `last_refreshed_at`, and return it without that column."""
    wide_df = (
        WideParts.open(spark, source)
        .joined()
        .withColumn("last_refreshed_at", load_timestamp(refreshed_at))
    )
    return (
        Store(spark, target)
        .table("crm_wide")
        .replace(wide_df)
        .drop("last_refreshed_at")
    )


def get_or_build_wide_table(
    spark: SparkSession, source: Source, store: Store
) -> DataFrame:
    """Read `crm_wide` from the store. The sources are read only if the table is missing and must be built."""
    table = store.table("crm_wide")
    return (
        table.read().select(*COLUMNS)
        if table.exists()
        else build_crm_wide_table(spark, source, store.root)
    )


def aggregate_wide_table(wide_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Aggregate entity counts and amounts by any wide-table columns, counting each deal and contract once per group.

    A single scan deduplicates to one row per group and entity, removing most duplicates before the shuffle.
    """
    id_columns = {
        "accounts": "account_id",
        "leads": "lead_id",
        "deals": "opportunity_id",
        "contracts": "contract_id",
    }
    amount_columns = {"deals": "arr", "contracts": "total_contract_value"}

    def build_entity_struct(entity: str) -> Column:
        amount = col(amount_columns[entity]) if entity in amount_columns else lit(None)
        return struct(
            lit(entity).alias("_kind"),
            col(id_columns[entity]).alias("_id"),
            amount.alias("_amount"),
        )

    def get_entity_value(entity: str, column: str) -> Column:
        return when(col("_kind") == entity, col(column))

    deduplicated = wide_df.select(
        *group_by, inline(array(*map(build_entity_struct, id_columns)))
    ).distinct()
    return deduplicated.groupBy(*group_by).agg(
        *[
            count(get_entity_value(entity, "_id")).alias(entity)
            for entity in id_columns
        ],
        *[
            cast_to_total_type(F.sum(get_entity_value(entity, "_amount"))).alias(name)
            for entity, name in amount_columns.items()
        ],
    )


def wide_table_rollup(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    group_by: Sequence[str] = ("lead_source", "contract_status"),
) -> DataFrame:
    """Aggregate the stored wide table by columns from different sources, as a self-service report would."""
    return aggregate_wide_table(
        get_or_build_wide_table(spark, source, Store(spark, target)), group_by
    )
