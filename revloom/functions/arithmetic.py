"""Arithmetic expressions that handle nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from revloom.functions import ColumnOrName, as_column


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def div_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning 0 for a zero divisor and null if either operand is null."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    return when(divisor != 0, dividend / divisor).when(
        (divisor == 0) & dividend.isNotNull(), 0
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` / `denominator` as a double, or null if `denominator` is 0 or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
