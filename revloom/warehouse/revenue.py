"""Monthly recurring revenue calculations for contracts.

A contract's value is spread evenly over the months from its start month up to, but not including, its end month.
`arr_usd` is that monthly amount; reports multiply it by 12 to annualise it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit
from pyspark.sql.types import DecimalType

from revloom.functions.arithmetic import div_or_zero
from revloom.functions.dates import (
    boundary_diff,
    explode_months,
    month_start,
    shift_date,
)
from revloom.sources.picklists import REVENUE_STATUSES

REVENUE_SCALE = 6


def revenue_contracts(
    contracts: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES
) -> DataFrame:
    return contracts.filter(col("contract_status").isin(*statuses))


def revenue_spans(
    contracts: DataFrame, first_month: date, report_day: date
) -> DataFrame:
    """Return one row per contract with revenue between `first_month` and the month of `report_day`.

    Adds the monthly `arr_usd` and the range `from_month` through `through_month`, clamped to the reporting period.
    `starts_in_span` and `ends_in_span` flag whether those bounds are the contract's actual first and last months.
    The contract value is always divided by the full term.
    """
    term_months = boundary_diff("month", "start_date", "end_date")
    start_month = month_start("start_date")
    final_month = shift_date("month", -1, month_start("end_date"))
    min_month = lit(first_month.replace(day=1))
    max_month = lit(report_day.replace(day=1))
    span_cols = {
        "arr_usd": div_or_zero("total_contract_value", term_months).cast(
            DecimalType(24, REVENUE_SCALE)
        ),
        "from_month": greatest(start_month, min_month),
        "through_month": least(final_month, max_month),
        "starts_in_span": start_month >= min_month,
        "ends_in_span": final_month <= max_month,
    }
    spans = revenue_contracts(contracts).filter(term_months > 0).withColumns(span_cols)
    return spans.filter(col("from_month") <= col("through_month"))


def contract_months(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `arr_month` without a join, flagging the contract's first and last months."""
    return explode_months(
        spans, "from_month", "through_month", "arr_month"
    ).withColumns(
        {
            "is_new_arr": col("starts_in_span")
            & (col("arr_month") == col("from_month")),
            "is_churning_arr": col("ends_in_span")
            & (col("arr_month") == col("through_month")),
        }
    )
