"""Change detection, upserts and schema evolution for incremental loads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from revloom.functions.dates import shift_date


def changed_since(watermark: Column, lookback_days: int | Column) -> Column:
    """Match rows with `updated_at` strictly after `watermark` minus the lookback. A null watermark matches all rows."""
    return watermark.isNull() | (
        col("updated_at") > shift_date("day", -lookback_days, watermark)
    )


def merge_rows(target: DataFrame, stale_keys: DataFrame, batch: DataFrame) -> DataFrame:
    """Drop target rows matching `stale_keys` and append the batch. With the batch's own keys, this is an upsert."""
    return (
        target.join(stale_keys, stale_keys.columns, "left_anti")
        .select(*batch.columns)
        .unionByName(batch)
    )


@dataclass(frozen=True)
class SchemaChanges:
    """Schema differences between a batch and its target."""

    added: tuple[str, ...]
    removed: tuple[str, ...]
    retyped: tuple[str, ...]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


def schema_changes(target: DataFrame, batch: DataFrame) -> SchemaChanges:
    old_types = dict(target.dtypes)
    new_types = dict(batch.dtypes)
    return SchemaChanges(
        added=tuple(name for name in new_types if name not in old_types),
        removed=tuple(name for name in old_types if name not in new_types),
        retyped=tuple(
            name
            for name in new_types
            if name in old_types and old_types[name] != new_types[name]
        ),
    )


def sync_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Align the target to the batch's schema: add new columns as null, drop removed ones and cast changed types."""
    added = schema_changes(target, batch).added
    return target.select(
        *[
            (lit(None) if field.name in added else col(field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in batch.schema
        ]
    )
