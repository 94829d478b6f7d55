"""Calendar date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column

from blotter.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Period:
    """A range of whole days from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"the period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def of_years(cls, first: int, last: int) -> Period:
        return cls(date(first, 1, 1), date(last, 12, 31))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period in the format ``2019-01-01..2019-03-31``."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @property
    def start(self) -> datetime:
        """The inclusive start timestamp of the period."""
        return datetime.combine(self.first, time.min)

    @property
    def end(self) -> datetime:
        """The exclusive end timestamp of the period."""
        return datetime.combine(self.last + timedelta(days=1), time.min)

    @property
    def years(self) -> range:
        return range(self.first.year, self.last.year + 1)

    @property
    def months(self) -> list[date]:
        """The first day of every month that overlaps the period."""
        starts = (date(year, month, 1) for year in self.years for month in range(1, 13))
        return [
            start for start in starts if self.first.replace(day=1) <= start <= self.last
        ]

    def covers(self, day: ColumnOrName) -> Column:
        return as_column(day).between(self.first, self.last)


# The years extracted from every source, and the date range of the calendar dimension.
WAREHOUSE_PERIOD = Period.of_years(2011, 2019)
CALENDAR_PERIOD = Period(date(2005, 1, 1), date(2025, 1, 1))
