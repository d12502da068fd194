"""Coefficient of variation (CV) and XYZ classification of a revenue series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reciprocal of the maximum CV for each class: X up to 0.1, Y up to 0.25.
XYZ_INVERSE_CV_THRESHOLDS = {"X": 10, "Y": 4}
VOLATILE_CLASS = "Z"

_TOTAL_CENTS = "CAST(total_revenue * 100 AS DECIMAL(20,0))"
_TOTAL_CENTS_SQUARED = f"try_multiply({_TOTAL_CENTS}, {_TOTAL_CENTS})"


def sums_of_squares(revenue_col: str) -> list[Column]:
    """Return the aggregates that `coefficient_of_variation` and `xyz_class` need besides `total_revenue`.

    Squared cents are summed as exact decimals, and also as doubles to provide a fallback when
    the exact arithmetic overflows 38 digits.
    """
    cents_sql = f"CAST({revenue_col} * 100 AS DECIMAL(20,0))"
    return [
        F.expr(
            f"try_sum(coalesce(try_multiply({cents_sql}, {cents_sql}), {'9' * 38}))"
        ).alias("squares"),
        F.expr(f"sum(pow({cents_sql}, 2))").alias("rough_squares"),
    ]


def _variance_numerator_sql(length: str) -> str:
    """Build SQL for n * sum(x^2) - sum(x)^2, which is n * (n - 1) times the sample variance; null on overflow."""
    return f"try_subtract(try_multiply(squares, {length}), {_TOTAL_CENTS_SQUARED})"


def _variation_sql(length: str) -> str:
    numerator = f"coalesce({_variance_numerator_sql(length)}, greatest(rough_squares * {length} - pow({_TOTAL_CENTS}, 2), 0))"
    return f"IF(total_revenue > 0, sqrt({numerator} * {length} / ({length} - 1)) / {_TOTAL_CENTS}, 1)"


def coefficient_of_variation(length: str) -> Column:
    """Return the sample standard deviation divided by the mean, or 1 if the mean isn't positive.

    `length` names the column holding the series length. Zeros don't affect the sums, so a greater
    length is equivalent to zero-padding the series for periods without sales.
    """
    return F.expr(_variation_sql(length))


def xyz_class(length: str) -> Column:
    """Classify a series as X, Y or Z. Comparisons avoid roots and division to keep the inclusive thresholds exact."""
    cases = []
    for label, inverse_cv in XYZ_INVERSE_CV_THRESHOLDS.items():
        scaled_numerator = f"try_multiply({_variance_numerator_sql(length)}, {length} * {inverse_cv**2})"
        exact_condition = (
            f"{scaled_numerator} <= try_multiply({_TOTAL_CENTS_SQUARED}, {length} - 1)"
        )
        approx_condition = f"{_variation_sql(length)} * {inverse_cv} <= 1"
        cases.append(
            f"WHEN total_revenue > 0 AND coalesce({exact_condition}, {approx_condition}) THEN '{label}'"
        )
    return F.expr(f"CASE {' '.join(cases)} ELSE '{VOLATILE_CLASS}' END")
