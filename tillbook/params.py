"""Report parameters (period and time scale), validated before any Spark work starts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import SCALES, date_literal, purchase_date

DateLike = date | str

# Time zone that defines the shop's day boundaries.
SHOP_ZONE = "Europe/Moscow"


def today() -> date:
    return datetime.now(ZoneInfo(SHOP_ZONE)).date()


def parse_date(value: DateLike, name: str = "date") -> date:
    """Convert `value` to a date. Strings must be valid dates in strict YYYY-MM-DD format."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    error_message = f"{name} must be a real date written as YYYY-MM-DD, not {value!r}"
    if not isinstance(value, str) or not re.fullmatch(
        r"\d{4}-\d{2}-\d{2}", value, re.ASCII
    ):
        raise ValueError(error_message)
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(error_message) from error


def parse_scale(value: str) -> str:
    """Validate `value` against `SCALES`, ignoring case, and return it in lowercase."""
    if not isinstance(value, str) or value.lower() not in SCALES:
        raise ValueError(f"scale must be one of {', '.join(SCALES)}, not {value!r}")
    return value.lower()


@dataclass(frozen=True)
class Period:
    """A date range with inclusive start and end dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"start date {self.start} is after end date {self.end}")

    @classmethod
    def of(cls, start: DateLike, end: DateLike) -> Period:
        return cls(parse_date(start, "start date"), parse_date(end, "end date"))

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def until(cls, end: date) -> Period:
        return cls(date.min, end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def with_previous(self) -> Period:
        """Extend the period to include the preceding period of equal length, clamped to `date.min`."""
        return Period(
            date.fromordinal(max(self.start.toordinal() - self.days, 1)), self.end
        )

    def split(self, days: int) -> list[Period]:
        """Split the period into consecutive periods of at most `days` days."""
        if days < 1:
            raise ValueError(f"a period cannot be cut into parts of {days} days")
        return [
            Period(
                self.start + timedelta(offset),
                self.start + timedelta(min(offset + days, self.days) - 1),
            )
            for offset in range(0, self.days, days)
        ]

    def holds(self, date_col: Column) -> Column:
        return date_col.between(date_literal(self.start), date_literal(self.end))

    def filter(self, purchases: DataFrame) -> DataFrame:
        """Filter purchases to those dated within the period.

        Spark pushes the date predicate down to the Parquet scan, but cannot derive the partition
        column from the timestamp, so partition pruning needs a separate filter on that column.
        """
        if "purchase_month" in purchases.columns:
            purchases = purchases.filter(
                Period(self.start.replace(day=1), self.end).holds(
                    F.col("purchase_month")
                )
            )
        return purchases.filter(self.holds(purchase_date()))
