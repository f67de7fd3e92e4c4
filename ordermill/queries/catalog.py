"""Look up built-in queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame

from ordermill.queries import (
    audits,
    insights,
    landing,
    layers,
    reports,
    streams,
    updates,
)

_SQL_FOLDER = files(__package__) / "sql"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (landing, layers, audits, reports, insights, updates, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    """Return whether the query has reference SQL. SQL cannot reproduce estimates, models, file sizes or load times."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load a query's reference implementation: simple, unoptimized DuckDB SQL over views of the input tables.

    Tests compare the Spark queries against it. A `$other` placeholder in a file expands to the contents of `other.sql`.
    """
    sql_dir = _SQL_FOLDER if has_reference_sql(name) else _SQL_FOLDER / "shared"
    template = Template((sql_dir / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {
            fragment: load_reference_sql(fragment)
            for fragment in template.get_identifiers()
        }
    )
