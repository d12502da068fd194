"""Strict casts from strings. Each returns null if the input is invalid for the target type.

Spark's built-in casts are too permissive for ingestion: they accept non-ASCII digits, control
characters and partial dates. Input is therefore validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A\s*+[+-]?\d++\s*+\z"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_DECIMAL = rf"\A\s*+{_MANTISSA}\s*+\z"
_SCIENTIFIC_DECIMAL = rf"\A\s*+{_MANTISSA}[eE][+-]?\d++\s*+\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def strict_int(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits, with optional sign and surrounding whitespace."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def strict_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal in plain or scientific notation, rounding half away from zero; null on overflow."""
    target_type = f"decimal({precision},{scale})"
    exact = text.try_cast(target_type)
    # Check the magnitude as a double first: rounding 1e-999999999 as a decimal would stall the task.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(
        magnitude < 10.0 ** -(scale + 1), F.lit(0).cast(target_type)
    ).when(magnitude < 10.0**precision, exact)
    return F.when(text.rlike(_PLAIN_DECIMAL), exact).when(
        text.rlike(_SCIENTIFIC_DECIMAL), scientific
    )


def strict_date(text: Column) -> Column:
    """Parse a valid calendar date formatted exactly as YYYY-MM-DD."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def trim_char_padding(text: Column) -> Column:
    """Return the first character if only spaces follow it; otherwise return `text` unchanged."""
    return F.when(F.length(F.rtrim(text)) <= 1, F.substring(text, 1, 1)).otherwise(text)
