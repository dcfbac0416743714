"""Fixed dates and periods used by the predefined queries."""

from datetime import date

from tallywick.periods import Period

RUN_DATE = date(2026, 3, 7)
LAST_WEEK = Period.days_before(RUN_DATE, 7)
REPORT_SCHEDULE = Period(date(2025, 12, 7), date(2026, 3, 6))

EXPERIMENT_WEEK = Period(date(2026, 1, 2), date(2026, 1, 8))

BASELINE_DAY = date(2026, 1, 10)
CAMPAIGN = Period(date(2026, 1, 15), date(2026, 1, 22))

HOLDOUT_START = date(2026, 2, 8)
FORECAST_START = date(2026, 3, 1)
