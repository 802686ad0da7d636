"""Storage-independent access to the raw tables and the latest version of their records."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import cache, partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from revloom.operators.ranking import latest_rows
from revloom.session import run_concurrently
from revloom.sources.schemas import TABLES
from revloom.storage.scratch import materialize
from revloom.storage.tables import Table


def current_rows(table: str, raw_df: DataFrame) -> DataFrame:
    """Deduplicate a raw table by key, keeping the latest version of each record."""
    spec = TABLES[table]
    return (
        latest_rows(raw_df, spec.key)
        if spec.change_log
        else raw_df.dropDuplicates(list(spec.key))
    )


def exclude_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted records. Records with a null `is_deleted` flag are also dropped."""
    return df.filter(~col("is_deleted"))


def landed_batches(
    changes: DataFrame, cutoffs: Sequence[date]
) -> Iterator[tuple[str, DataFrame]]:
    """Split a change log into named batches by `landed_on`: one per ascending, inclusive cutoff, plus the remainder."""
    for start, end in pairwise([None, *cutoffs, None]):
        batch = changes.filter(col("landed_on") > start) if start else changes
        yield f"after-{start}" if start else "first", (
            batch.filter(col("landed_on") <= end) if end else batch
        )


class Sources(Mapping[str, DataFrame]):
    """Mapping of names to raw tables, backed by a reader function. Each table is opened once, on first access."""

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        current: Mapping[str, DataFrame] | None = None,
    ):
        self._read = cache(read_table)
        self._current = current or {}

    def __getitem__(self, table: str) -> DataFrame:
        return self.raw(table)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Sources:
        """Open a directory containing `<table>.parquet` for each table, or a store of loaded extracts.

        An existing `Sources` instance is returned unchanged, so entry points accept either a path or an instance.
        """
        if isinstance(source, Sources):
            return source

        def read_table(table: str) -> DataFrame:
            reader = spark.read.schema(TABLES[table].schema)
            stored_table = Table(spark, f"{source}/{table}")
            return (
                stored_table.read()
                if stored_table.exists()
                else reader.parquet(f"{source}/{table}.parquet")
            )

        return cls(read_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Sources:
        """Create sources from existing DataFrames."""
        return cls(tables.__getitem__)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Open the tables of a catalog database, conforming each to its declared schema."""
        return cls(
            lambda table: spark.table(f"{database}.{table}").to(
                StructType.fromDDL(TABLES[table].schema)
            )
        )

    def raw(self, table: str) -> DataFrame:
        """Return all rows, including duplicates and superseded versions."""
        return self._read(table)

    def latest(self, table: str) -> DataFrame:
        """Return the latest version of each record, including soft-deleted records."""
        return (
            self._current[table]
            if table in self._current
            else current_rows(table, self.raw(table))
        )

    def live(self, table: str) -> DataFrame:
        """Return the latest version of each record, excluding soft-deleted records."""
        return exclude_deleted(self.latest(table))

    def landed_by(self, as_of: date) -> Sources:
        """Return the tables as of a date. Only change logs have `landed_on`; other tables are not filtered."""

        def read_table(table: str) -> DataFrame:
            df = self.raw(table)
            return (
                df.filter(col("landed_on") <= as_of) if TABLES[table].change_log else df
            )

        return Sources(read_table)

    def pinned(self, tables: Sequence[str], shared: Sequence[str]) -> Sources:
        """Pin a snapshot of `tables` for reuse across queries, materializing the latest rows of the `shared` tables."""
        raw_dfs = {table: self.raw(table) for table in tables}
        actions = [partial(materialize, self.latest(table)) for table in shared]
        return Sources(
            raw_dfs.__getitem__,
            dict(
                zip(shared, run_concurrently(raw_dfs[tables[0]].sparkSession, actions))
            ),
        )


Source = str | Sources
