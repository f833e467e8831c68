"""Query discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sensorloom import queries

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("catalog", "export", "sql_parts")


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(queries.__path__)
        if module_info.name not in _HELPER_MODULES
    )
    return {
        name: member
        for module in (
            import_module(f"{queries.__name__}.{module_name}")
            for module_name in module_names
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL defined in the same module as ``query``, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
