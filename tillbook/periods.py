"""Default date parameters for jobs."""

from datetime import date

# The reporting period. Stock levels are as of its end date.
PERIOD_START = date(2021, 1, 1)
PERIOD_END = date(2023, 12, 31)

# Models train on data before this date, and can be evaluated on data from this date onward.
LEARNING_CUTOFF = date(2023, 7, 1)

# The first Monday of the period's last quarter.
FORECAST_START = date(2023, 10, 2)
