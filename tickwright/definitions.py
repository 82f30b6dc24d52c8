"""Reference DuckDB SQL that defines the expected output of each job.

The statements are stored next to the jobs, in `plans/sql` and `streaming/sql`. They are written for
clarity rather than speed, and the tests validate the Spark jobs against them. They read the input
tables as views in a UTC session; `$name` is a placeholder for the statement in `name.sql`.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


def get_statement_names() -> set[str]:
    """Return the names of all statements, both job queries and shared subqueries."""
    return set(_load_statements())


def render_sql(name: str) -> str:
    """Return the statement `name` with its placeholders recursively expanded into subqueries."""
    statement = _load_statements()[name]
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{render_sql(match[1])})", statement
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("plans", "streaming")
        for file in (resources.files(__package__) / package / "sql").iterdir()
    }
