"""Default periods and report dates for the plans."""

from datetime import date

from ledgermart.periods import ONE_DAY, Period

QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))
MONTHS = QUARTER.months()
REPORT_DATES = [month.last + ONE_DAY for month in MONTHS]
JANUARY = MONTHS[0]
JANUARY_REPORT_DATE = REPORT_DATES[0]
LOAN_HISTORY = Period(date(2017, 1, 1), QUARTER.last)
