"""Discover the built-in queries and load their reference SQL.

Queries that can be expressed in SQL have a ``<function name>.sql`` file next to their module.
It is written for DuckDB, favoring simplicity over scalability, and the tests compare its result
with the query's. In these files ``{{name}}`` expands to the subquery ``fragments/<name>.sql``,
and ``{{name of input}}`` also replaces ``$input`` in that subquery with ``input``.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

AREAS = ("feeds", "streams", "marts", "quality", "state", "logs", "reports", "models")

_FRAGMENTS = Path(__file__).with_name("fragments")
_PLACEHOLDER = re.compile(r"\{\{(\w+)(?: of (\w+))?\}\}")


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by function name."""
    modules = [
        importlib.import_module(f"{__package__}.{area}.queries") for area in AREAS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB equivalent of the query with default arguments, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        expand_placeholders(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def expand_placeholders(sql: str) -> str:
    """Recursively replace the placeholders in ``sql`` with their subqueries."""

    def render_subquery(placeholder: re.Match[str]) -> str:
        name, source = placeholder.groups(default="")
        fragment = (_FRAGMENTS / f"{name}.sql").read_text(encoding="utf-8")
        return f"(\n{expand_placeholders(fragment.replace('$input', source))})"

    return _PLACEHOLDER.sub(render_subquery, sql)
