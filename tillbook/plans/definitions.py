"""Reference DuckDB queries that define the jobs' expected results, for documentation and tests.

`sql/<job>.sql` defines a job's result with its default arguments, over views named after the input
tables. The queries favour clarity over performance. A `${name}` placeholder expands to the contents
of `sql/<name>.sql`, or of `sql/shared/<name>.sql` for fragments shared by several jobs.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FOLDER = files("tillbook.plans") / "sql"


def load_sql_definition(name: str) -> str:
    """Load the SQL for a job or shared fragment, expanding placeholders recursively."""
    job_path = _FOLDER / f"{name}.sql"
    template = (
        job_path if job_path.is_file() else _FOLDER / "shared" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql_definition(match[1]), template)


def load_job_definitions() -> dict[str, str]:
    """Load the SQL for every job that has a definition, keyed by job name."""
    names = sorted(
        entry.name.removesuffix(".sql")
        for entry in _FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )
    return {name: load_sql_definition(name) for name in names}
