"""Exact monetary arithmetic. Amounts use decimal types and round half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revloom.functions import ColumnOrName, as_column
from revloom.functions.arithmetic import coalesce_zero


def dollars_to_cents(dollars: ColumnOrName) -> Column:
    return F.round(as_column(dollars) * 100).cast("long")


def cents_to_dollars(cents: ColumnOrName, scale: int = 2) -> Column:
    return (as_column(cents).cast(DecimalType(20, 0)) / 100).cast(
        DecimalType(18, scale)
    )


def cast_to_total_type(amount: ColumnOrName, scale: int = 2) -> Column:
    """Widen an amount to the decimal type used for report totals."""
    return as_column(amount).cast(DecimalType(38, scale))


def total(amount: ColumnOrName, scale: int = 2) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return cast_to_total_type(coalesce_zero(F.sum(amount)), scale)
