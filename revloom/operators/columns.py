"""Helpers for adding columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The optimizer inlines an ordinary column's expression into downstream filters, and even into lambdas, where it
    is evaluated once per array element. Generators act as an optimization barrier, so the values are passed through
    a single-row generator.
    """
    packed = df.withColumn(
        "_computed", struct(*[expr.alias(name) for name, expr in columns.items()])
    )
    return packed.select("*", inline(array("_computed"))).drop("_computed")
