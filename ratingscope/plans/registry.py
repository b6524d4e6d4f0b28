"""Look up the built-in queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module, util

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingestion",
    "preparation",
    "analytics",
    "exploration",
    "mining",
    "catalogue",
    "recommendations",
    "evaluation",
    "feedback",
    "streams",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all topic modules, keyed by name."""
    modules = (import_module(f"ratingscope.plans.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has no SQL equivalent."""
    sql_module_name = f"{query.__module__}_sql"
    if util.find_spec(sql_module_name) is None:
        return None
    return getattr(import_module(sql_module_name), query.__name__.upper(), None)
