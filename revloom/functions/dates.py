"""Calendar arithmetic on dates and timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    date_add,
    explode,
    hour,
    lit,
    minute,
    month,
    sequence,
    trunc,
    unix_date,
    when,
    year,
)

from revloom.functions import ColumnOrName, as_column

GRAINS = ("day", "week", "month", "quarter", "year")


def period_start(value: ColumnOrName, grain: str) -> Column:
    """Truncate `value` to the start date of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    day = as_column(value).cast("date")
    return day if grain == "day" else trunc(day, grain)


def month_start(value: ColumnOrName) -> Column:
    return period_start(value, "month")


def shift_date(unit: str, offset: int, value: ColumnOrName) -> Column:
    """Add days or months to a date. Adding months clamps to the last day of a shorter month."""
    if unit not in ("day", "month"):
        raise ValueError(f"unit must be day or month, not {unit!r}")
    return date_add(value, offset) if unit == "day" else add_months(value, offset)


def boundary_diff(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute, hour, day or month boundaries crossed from `start` to `end`: 10:59 to 11:00 is one hour."""
    return _period_number(unit, as_column(end)) - _period_number(unit, as_column(start))


def _period_number(unit: str, value: Column) -> Column:
    if unit == "month":
        return year(value) * 12 + month(value)
    if unit == "day":
        return unix_date(value.cast("date"))
    if unit == "hour":
        return _period_number("day", value).cast("long") * 24 + hour(value)
    if unit == "minute":
        return _period_number("hour", value) * 60 + minute(value)
    raise ValueError(f"unit must be minute, hour, day or month, not {unit!r}")


def explode_months(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, output_column: str
) -> DataFrame:
    """Explode each row into one row per month from `start` through `end`; reversed or null bounds produce no rows."""
    month_diff = boundary_diff("month", start, end)
    offsets = when(month_diff >= 0, sequence(lit(0), month_diff))
    return df.withColumn(output_column, explode(offsets)).withColumn(
        output_column, add_months(month_start(start), output_column)
    )


def month_spine(
    spark: SparkSession, start: date, end: date, output_column: str
) -> DataFrame:
    """Return one row per month start, from the month of `start` through the month of `end`."""
    return explode_months(
        spark.range(1, numPartitions=1), lit(start), lit(end), output_column
    ).select(output_column)


def load_timestamp(loaded_at: datetime | None = None) -> Column:
    """Return the load timestamp as a literal, so it is consistent across all tables and task retries in a load."""
    return lit(loaded_at or datetime.now(timezone.utc))
