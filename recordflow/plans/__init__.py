"""Predefined jobs over a table directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs write their output to a new directory in the shared workspace. To control the output paths,
call the underlying functions directly.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

_PLAN_MODULES = (
    "producing",
    "landing",
    "following",
    "upkeep",
    "health",
    "people",
    "learning",
)


def catalog() -> dict[str, Callable]:
    """Return all plans, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in _PLAN_MODULES
    ]
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(plan_name: str) -> str | None:
    """Return the DuckDB query that independently computes a plan's expected result, if any."""
    sql_file = resources.files(__name__) / "sql" / f"{plan_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
