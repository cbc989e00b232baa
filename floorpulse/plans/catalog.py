"""Discovery of named queries."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_DOMAINS = [
    "readings",
    "archive",
    "alarms",
    "rules",
    "energy",
    "machines",
    "points",
    "feeds",
    "models",
]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each domain's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{domain}.queries")
        for domain in QUERY_DOMAINS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
