"""Date ranges used to parameterize every mart and report."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def of_day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def reported_on(cls, report_date: date) -> Period:
        """Return the calendar month before the month of ``report_date``."""
        return cls.month_of(cls.month_of(report_date).eve)

    @classmethod
    def covering(cls, days: Iterable[date]) -> Period:
        days = list(days)
        return cls(min(days), max(days))

    @classmethod
    def runs_of(cls, days: Iterable[date]) -> list[Period]:
        """Group ``days`` into periods of consecutive dates, in chronological order."""
        days = set(days)
        starts, ends = (
            sorted(day for day in days if day + step not in days)
            for step in (-ONE_DAY, ONE_DAY)
        )
        return list(map(cls, starts, ends))

    @property
    def eve(self) -> date:
        """The day before the period starts. Its closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        return [self.first + n * ONE_DAY for n in range(self.length)]

    def months(self) -> list[Period]:
        """Return the full calendar months that overlap the period."""
        months = [Period.month_of(self.first)]
        while months[-1].last < self.last:
            months.append(Period.month_of(months[-1].last + ONE_DAY))
        return months


ALL_TIME = Period(date.min, date.max)
