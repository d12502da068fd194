"""Row-level data quality checks, defined as a mapping from check name to SQL failure condition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def passes_checks(checks: Mapping[str, str]) -> Column:
    """Return true if the row fails none of the checks; never null."""
    return F.expr(
        " AND ".join(f"({condition}) IS NOT TRUE" for condition in checks.values())
    )


def failed_checks(checks: Mapping[str, str]) -> Column:
    """Return the sorted names of all checks that the row fails."""
    names_sql = ", ".join(
        f"IF({checks[name]}, '{name}', '')" for name in sorted(checks)
    )
    return F.expr(f"array_remove(array({names_sql}), '')")


def evaluate_once(**columns: Column) -> Column:
    """Return a generator expression that adds the named columns, evaluating each exactly once per row.

    Predicate pushdown inlines projected expressions into the filter, so every check on a parsed
    value would parse it again. Filters on a generator's output are not pushed below it.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
