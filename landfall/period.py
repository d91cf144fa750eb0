"""Default reporting period for jobs."""

from datetime import date

# The year that the twelve monthly files cover.
FILE_YEAR = 2016

# The last day for which departures are known.
REPORTING_DAY = date(2017, 3, 31)
