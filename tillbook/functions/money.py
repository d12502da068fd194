"""Exact monetary arithmetic. Amounts stay decimal; only ratios are floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def money_sum(amount: Column | str) -> Column:
    """Sum amounts; null if there are none. The cast keeps repeated aggregation from widening the type."""
    return F.sum(amount).cast(MONEY)


def amount_sum(amount_col: str) -> Column:
    """Like `money_sum`, for unaggregated purchase amounts. Spark sums integer cents faster than wide decimals."""
    return F.expr(f"CAST(sum(BIGINT({amount_col} * 100)) * 0.01 AS {MONEY})")


def money_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def or_zero(count: Column | str) -> Column:
    return F.coalesce(count, F.lit(0))


def to_cents(amount: Column | str) -> Column:
    return (_to_column(amount) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    return (cents * F.expr("0.01")).cast(MONEY)


def average(amount: Column | str, count: Column | str) -> Column:
    """Return `amount / count`, rounded half up to cents; null if `count` is 0."""
    return F.round(F.try_divide(_to_column(amount).cast(MONEY), count), 2).cast(MONEY)


def prorate(amount: Column, part: Column, total: Column) -> Column:
    """Return `amount * part / total` for a positive integer `total`, rounded half away from zero to cents.

    Uses integer division because Spark would reduce the decimal quotient to six places before
    rounding, which can change the result by a cent.
    """
    numerator = to_cents(amount).cast("decimal(19,0)") * part
    adjusted_numerator = numerator * 2 + F.when(numerator < 0, -total).otherwise(total)
    return from_cents(F.call_function("div", adjusted_numerator, total * 2))


def share(part: Column | str, total: Column | str) -> Column:
    """Return `part / total` as a double; null if `total` is 0."""
    return F.try_divide(
        _to_column(part).cast("double"), _to_column(total).cast("double")
    )
