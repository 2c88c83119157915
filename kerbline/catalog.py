"""Registry of the library's queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

# Listed in pipeline order, from upstream to downstream.
PACKAGES = (
    "ingest",
    "plans",
    "viewer",
    "quality",
    "merges",
    "streaming",
    "analysis",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every `queries` module by name. Each takes a SparkSession and a data directory."""
    modules = [import_module(f"kerbline.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
