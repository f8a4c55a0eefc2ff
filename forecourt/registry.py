"""Discovery of the built-in station registry queries by name, for the CLI."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "geo",
    "history",
    "layers",
    "market",
    "models",
    "plans",
    "quality",
    "sketches",
    "streaming",
)


def find_queries() -> dict[str, Query]:
    """Return the `query_<name>` functions by name. Each takes a session and an input directory."""
    queries = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"forecourt.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            queries |= {
                name.removeprefix("query_"): members[name]
                for name in members
                if name.startswith("query_")
            }
    return dict(sorted(queries.items()))
