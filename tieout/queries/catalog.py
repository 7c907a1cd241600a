"""Query registry and the reference SQL that defines the expected results of exact queries."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tieout.queries import (
    analysis,
    checks,
    comparison,
    desk,
    estimates,
    feeds,
    links,
    runs,
    streams,
)

_QUERY_MODULES = (
    runs,
    feeds,
    comparison,
    checks,
    desk,
    analysis,
    links,
    estimates,
    streams,
)
_SQL_DIR = files("tieout.queries") / "sql"
_STAGED_QUERY_NAME = "staged_trades"


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(query_name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def _parse_directive(sql: str, directive: str) -> list[str]:
    lines = re.findall(rf"^-- {directive}:(.*)$", sql, re.MULTILINE)
    return [item.strip() for line in lines for item in line.split(",")]


def build_reference_sql(
    query_name: str, staging_query: str = _STAGED_QUERY_NAME
) -> str:
    """Build a DuckDB statement over the input tables that reproduces the query, written for clarity, not scale.

    Each SQL file declares its dependencies in a ``-- uses:`` directive, and these are inlined as CTEs.
    A ``-- staged as:`` directive names a file that replaces the staged trades query in all dependencies.
    """
    sql = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    staging_query = next(iter(_parse_directive(sql, "staged as")), staging_query)
    ctes = [
        f"{dep} AS (\n{build_reference_sql(staging_query) if dep == _STAGED_QUERY_NAME else build_reference_sql(dep, staging_query)})"
        for dep in _parse_directive(sql, "uses")
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})\n" if ctes else sql
