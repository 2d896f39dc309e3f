"""Reference definitions of each job's output, written in plain DuckDB SQL over the source tables.

A job's definition is `sql/<job>.sql` in the job's package. Definitions favor readability over
performance, and the tests compare job output against them. `$name` is a placeholder for the shared
rule of that name in `warehouse/sql`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources


def sql_definition(job: Callable) -> str | None:
    """Return the job's reference SQL, or None if its result has no exact SQL definition."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return expand_rules(sql_file.read_text()) if sql_file.is_file() else None


def expand_rules(sql: str) -> str:
    """Recursively replace each `$name` placeholder with the shared rule's SQL as a subquery."""
    rules_dir = resources.files("wardstar.warehouse") / "sql"
    return re.sub(
        r"\$(\w+)",
        lambda match: f"(\n{expand_rules((rules_dir / f'{match[1]}.sql').read_text())})",
        sql,
    )
