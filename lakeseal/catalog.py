"""Catalog of named queries: the functions in this package that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("plans", "jobs", "reports", "streaming", "learning")


def named_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name."""
    queries = {}
    for name in _PACKAGES:
        package = importlib.import_module(f"lakeseal.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries |= inspect.getmembers(
                importlib.import_module(module.name), _is_query
            )
    return dict(sorted(queries.items()))


def equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL used to cross-check a query's results.

    The SQL is read from the ``.sql`` file next to the query's module and expects views named after
    the tables. Returns None if there is no such file, as for queries that decrypt or estimate.
    """
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    preamble = resources.files("lakeseal.sources") / "rules_keys_and_descriptors.sql"
    return (
        f"{preamble.read_text('utf-8')}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
    )


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
