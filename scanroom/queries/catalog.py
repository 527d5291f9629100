"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from scanroom.queries import (
    areas,
    forms,
    health,
    predictions,
    reports,
    retention,
    review,
    routing,
    schedules,
    storage,
    streams,
)

_MODULES = (
    reports,
    health,
    retention,
    routing,
    storage,
    review,
    schedules,
    forms,
    areas,
    predictions,
    streams,
)
_SQL_DIR = resources.files(__package__) / "sql"


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def run_query(
    name: str, spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Run the named query, passing `as_of` if the query accepts it."""
    query = get_all_queries()[name]
    accepts_as_of = "as_of" in inspect.signature(query).parameters
    return (
        query(spark, data_dir, as_of=as_of) if accepts_as_of else query(spark, data_dir)
    )


def has_sql(name: str) -> bool:
    """Return whether the query has an equivalent SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load a query's DuckDB SQL, recursively expanding `${other}` file includes."""
    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{([\w/]+)\}", lambda match: f"\n{load_sql(match[1])}", statement)
