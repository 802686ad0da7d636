"""Quarantine invalid records so that they do not fail the batch."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the failure reason of the first rule that evaluates to false or null, or null for a valid row.

    `rules` maps each failure reason to the condition that valid rows must satisfy.
    """
    return coalesce(
        *[
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in rules.items()
        ]
    )


def quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows (null `reason`) and invalid rows. Every row appears in exactly one output."""
    is_valid = col("reason").isNull()
    return df.filter(is_valid).drop("reason"), df.filter(~is_valid)
