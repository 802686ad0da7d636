"""Default reporting dates. Jobs take these as parameters and never derive a report date from the system clock."""

from datetime import date, datetime, time, timezone

REPORT_DAY = date(2024, 12, 31)
PREVIOUS_CLOSE = date(2024, 11, 30)
QUARTER_START = date(2024, 10, 1)
FIRST_REVENUE_MONTH = date(2020, 1, 1)
SCORING_TIME = datetime.combine(REPORT_DAY, time(), timezone.utc)

LOOKBACK_DAYS = 3

# Batch cutoff dates for the backfill jobs.
BACKFILL_DAYS = (PREVIOUS_CLOSE, date(2024, 12, 15), REPORT_DAY)
FEED_RUN_DAYS = (date(2024, 12, 23), date(2024, 12, 28))
TICKET_RUN_DAYS = (date(2024, 6, 30), PREVIOUS_CLOSE)

# Models are trained on records created before these dates and evaluated on the rest.
DEAL_TRAINING_END = date(2024, 1, 1)
TICKET_TRAINING_END = date(2024, 7, 1)
