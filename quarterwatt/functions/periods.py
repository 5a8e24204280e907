"""The local delivery dates that a run covers."""

import calendar
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import ColumnOrName, as_column
from quarterwatt.functions.timegrid import local_date


@dataclass(frozen=True)
class Period:
    """A set of inclusive date ranges. A bound of ``None`` is open-ended."""

    spans: tuple[tuple[date | None, date | None], ...] = ((None, None),)

    @classmethod
    def between(cls, start: date | None, end: date | None) -> "Period":
        """Create a period from a single inclusive date range."""
        if start and end and end < start:
            raise ValueError(f"the range ends on {end}, before it begins on {start}")
        return cls(((start, end),))

    @classmethod
    def of_dates(cls, dates: Collection[date] | None) -> "Period":
        """Create a period covering the given dates, or all dates if ``None``."""
        return cls() if dates is None else cls(tuple((day, day) for day in dates))

    @classmethod
    def of_months(cls, dates: Collection[date] | None) -> "Period":
        """Create a period covering the months of the given dates, or all dates if ``None``."""

        def get_month_bounds(day: date) -> tuple[date, date]:
            return day.replace(day=1), day.replace(
                day=calendar.monthrange(day.year, day.month)[1]
            )

        return cls() if dates is None else cls(tuple(map(get_month_bounds, dates)))

    @property
    def is_limited(self) -> bool:
        """Whether the period excludes any dates."""
        return (None, None) not in self.spans

    def covers(self, day: ColumnOrName) -> Column:
        """Return whether a date falls within the period."""
        day, always_true = as_column(day), F.lit(True)
        range_conditions = (
            (day >= start if start else always_true)
            & (day <= end if end else always_true)
            for start, end in self.spans
        )
        return reduce(or_, range_conditions, F.lit(False))

    def covers_partition(self, name: str) -> bool:
        """The same for a folder such as ``delivery_date=2025-03-30``, whatever its year."""
        day = tuple(map(int, name.partition("=")[2].rsplit("-", 2)))
        return any(
            (not start or start.timetuple()[:3] <= day)
            and (not end or day <= end.timetuple()[:3])
            for start, end in self.spans
        )

    def select(self, df: DataFrame, time_col: str = "delivery_start") -> DataFrame:
        """Filter to rows with ``time_col`` in the period. Only an unlimited period keeps nulls."""
        return df.filter(self.covers(local_date(time_col))) if self.is_limited else df


ALL_DATES = Period()
