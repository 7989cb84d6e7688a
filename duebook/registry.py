"""Look up the library's queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

PACKAGE_ROOT = Path(__file__).parent

# The packages that have a ``queries`` module.
AREAS = (
    "operators.reports",
    "operators.rules",
    "operators.audit",
    "operators.behaviour",
    "operators.cashflow",
    "operators.portfolio",
    "operators.validation",
    "operators.forecasts",
    "operators.estimates",
    "models",
    "jobs",
    "streaming",
)


def get_area_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return an area's query functions by name. Each takes a session and a data directory."""
    module = import_module(f"duebook.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no exact SQL equivalent.

    The SQL is written for clarity, not for scale, and expects a view named after each table. In a
    ``.sql`` file, the placeholder ``$other`` expands to the contents of ``other.sql``.
    """
    if name not in _find_sql_files():
        return None
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    substitutions = {
        ref: f"\n{get_reference_sql(ref)}" for ref in template.get_identifiers()
    }
    return template.substitute(substitutions)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in PACKAGE_ROOT.rglob("sql/*.sql")}
