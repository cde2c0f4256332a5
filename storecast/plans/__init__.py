"""Predefined queries over a data directory: functions of `(spark, data_dir)` returning a DataFrame.

Queries that write output also accept `out_dir`, which defaults to scratch space. If a query can be
expressed in SQL, `sql/<name>.sql` holds its DuckDB equivalent, and the tests compare the results
of the two.
"""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries (the public functions in this package's modules), keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}") for module in iter_modules(__path__)
    ]
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(name: str) -> str:
    """Return a query's equivalent DuckDB statement, over views named after the input tables."""
    return with_shared_ctes(files(__name__).joinpath("sql", f"{name}.sql").read_text())


def with_shared_ctes(statement: str) -> str:
    """Prepend the common table expressions shared by all SQL files to `statement`."""
    shared_ctes = files(__name__).joinpath("sql", "_shared.sql").read_text()
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"
