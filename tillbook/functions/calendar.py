"""Calendar arithmetic on dates and local timestamps.

Purchase timestamps have no time zone. `date_trunc` and `months_between` are avoided because they
convert through the session time zone, where some local times don't exist.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALES = ("day", "week", "month", "quarter", "year")


def date_literal(day: date | None) -> Column:
    """Return `day` as a date literal. Plain `lit` uses Java's legacy calendar, which fails for early years."""
    return F.lit(day and day.isoformat()).cast("date")


def purchase_date() -> Column:
    return F.to_date("purchase_datetime")


def purchase_month() -> Column:
    return F.trunc(purchase_date(), "month")


def period_start(day: Column, scale: str | Column) -> Column:
    """Truncate `day` to the start of its calendar period. Weeks start on Monday.

    `scale` is one of `SCALES`, or a column containing one of them per row.
    """
    if isinstance(scale, Column):
        return F.coalesce(
            *(F.when(scale == name, period_start(day, name)) for name in SCALES)
        )
    return day if scale == "day" else F.trunc(day, scale)


def explode_scales(day: Column, scales: tuple[str, ...] = SCALES) -> Column:
    """Explode `day` into one row per scale, with the columns `scale` and `period_start`."""
    periods = [
        F.struct(F.lit(s).alias("scale"), period_start(day, s).alias("period_start"))
        for s in scales
    ]
    return F.inline(F.array(*periods))


def month_number(day: Column | str) -> Column:
    """Return months since January 1970, so months can be counted, compared and enumerated as integers."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_from_number(number: Column) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return F.add_months(F.expr("DATE '1970-01-01'"), number)


def add_seconds(day: Column, seconds: Column) -> Column:
    """Return the local timestamp `seconds` after the start of `day`."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def hour_start(timestamp: Column) -> Column:
    return add_seconds(F.to_date(timestamp), F.hour(timestamp) * 3600)


def minute_number(timestamp: Column) -> Column:
    """Return the whole minutes from 1970-01-01 00:00 to the local `timestamp`."""
    return (
        F.unix_date(F.to_date(timestamp)).cast("long") * 1440
        + F.hour(timestamp) * 60
        + F.minute(timestamp)
    )
