"""Renewal chains: contracts of one account that follow each other without a gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from revloom.operators.chains import find_roots
from revloom.operators.ranking import first_rows
from revloom.operators.skew import lookup
from revloom.sources.raw import Source, Sources
from revloom.storage.scratch import materialize

RENEWABLE_STATUSES = ("Activated", "Signed", "Expired")


def contract_renewal_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each contract to the start of its renewal chain, to distinguish new business and churn from renewals.

    A contract's predecessor is the same account's contract that ends on its start date, with ties broken by lowest
    id. Only one contract per account and end date can therefore be a predecessor. Traversing only those candidates
    keeps the graph small and avoids skew when many contracts share an account or a date.
    """
    contracts = materialize(
        Sources.open(spark, source)
        .latest("contracts")
        .filter(
            col("contract_status").isin(*RENEWABLE_STATUSES)
            & col("account_id").isNotNull()
        )
        .filter(col("start_date") < col("end_date"))
        .select("contract_id", "account_id", "start_date", "end_date")
    )
    candidates = first_rows(contracts, ["account_id", "end_date"], ["contract_id"])
    parents = candidates.select(
        "account_id",
        col("end_date").alias("start_date"),
        col("contract_id").alias("parent"),
    )
    forest = candidates.join(parents, ["account_id", "start_date"], "left").select(
        col("contract_id").alias("node"),
        "parent",
        struct("contract_id", "start_date").alias("label"),
    )
    predecessors = parents.join(
        find_roots(forest).withColumnRenamed("node", "parent"), "parent"
    )

    start_dates = contracts.select("account_id", "start_date").distinct()
    renewed = parents.join(
        start_dates, ["account_id", "start_date"], "left_semi"
    ).select(col("parent").alias("contract_id"), lit(True).alias("is_renewed"))
    enriched = lookup(
        contracts.join(renewed, "contract_id", "left"),
        predecessors,
        ["account_id", "start_date"],
    )
    return enriched.select(
        "contract_id",
        col("parent").alias("predecessor_id"),
        coalesce("label.contract_id", "contract_id").alias("first_contract_id"),
        coalesce("label.start_date", "start_date").alias("chain_start"),
        coalesce(col("depth") + 1, lit(0)).alias("renewal_no"),
        col("is_renewed").isNotNull().alias("is_renewed"),
    )
