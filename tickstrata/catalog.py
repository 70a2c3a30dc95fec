"""Registry of named queries, which take a SparkSession and data directory and return a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "jobs",
    "plans",
    "quality",
    "maintenance",
    "analytics",
    "learning",
    "streaming",
    "steps",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    queries = {}
    for package in PACKAGES:
        module = importlib.import_module(f"tickstrata.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries
