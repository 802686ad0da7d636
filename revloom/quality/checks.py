"""Declarative data tests. Nulls fail only `NotNull`; string comparisons are exact.

Each test defines `suspects`, a predicate selecting the candidate rows that could fail. `violations` returns the
failing records, and `failures` gives the report the failure count for a value, based on its candidate row count.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, xxhash64

from revloom.operators.skew import lookup
from revloom.storage.scratch import materialize

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    table: str
    column: str

    @abstractmethod
    def suspects(self) -> Column:
        """Return a predicate selecting the candidate rows that could fail the test."""

    def failures(self, row_count: Column, in_parent: Column) -> Column:
        """Return the failure count for a value that occurs in `row_count` candidate rows."""
        return row_count

    def violations(self, tables: Tables) -> DataFrame:
        """Return the failing records. An empty result means the test passed."""
        return tables[self.table].filter(self.suspects())


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row with a null value."""

    name = "not_null"

    def suspects(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Forbidden(Check):
    """Business rule that counts one failure per row matching the SQL `condition`."""

    name: str
    condition: str

    def suspects(self) -> Column:
        return expr(self.condition)


@dataclass(frozen=True)
class UniqueValues(Check):
    """Counts one failure per distinct value that has duplicates."""

    name = "unique"

    def suspects(self) -> Column:
        return col(self.column).isNotNull()

    def failures(self, row_count: Column, in_parent: Column) -> Column:
        return (row_count > 1).cast("long")

    def violations(self, tables: Tables) -> DataFrame:
        return find_duplicate_keys(super().violations(tables), [self.column])


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct value not in `values`."""

    values: tuple[str, ...]
    name = "accepted_values"

    def suspects(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def failures(self, row_count: Column, in_parent: Column) -> Column:
        return lit(1)

    def violations(self, tables: Tables) -> DataFrame:
        return (
            super()
            .violations(tables)
            .groupBy(self.column)
            .agg(count("*").alias("row_count"))
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Counts one failure per row matching `where` whose foreign key is missing from `parent_column` of `parent`."""

    parent: str
    parent_column: str
    where: str = "true"
    name = "relationships"

    def suspects(self) -> Column:
        return col(self.column).isNotNull() & expr(self.where)

    def failures(self, row_count: Column, in_parent: Column) -> Column:
        return when(~in_parent, row_count)

    def violations(self, tables: Tables) -> DataFrame:
        parent_keys = (
            tables[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )
        return lookup(super().violations(tables), parent_keys, self.column, "left_anti")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its `row_count` and its `distinct_rows` count across all columns."""
    # With few duplicate keys, Spark broadcasts them and shuffles only their rows. Hashing lets null keys match too.
    hashed = df.withColumn("_key", xxhash64(*key))
    duplicate_hashes = materialize(
        hashed.groupBy("_key").count().filter(col("count") > 1).select("_key")
    )
    candidates = lookup(hashed, duplicate_hashes, "_key", "left_semi")
    return (
        candidates.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
    )
