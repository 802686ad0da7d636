"""Sales targets by owner and period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from revloom.functions.dates import period_start
from revloom.sources.raw import Sources


def targets_by_period(
    sources: Sources, kind: str, grain: str, period_col: str
) -> DataFrame:
    """Return owner targets of the given kind, with the start of each target's month or quarter in `period_col`."""
    targets = sources.raw("owner_targets").filter(col("target_kind") == kind)
    return targets.select(
        "owner_id",
        period_start("period_start", grain).alias(period_col),
        "target_amount",
    )
