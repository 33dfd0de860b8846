"""Discover the available queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from basketindex import queries


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every query subpackage, keyed by name."""
    registry = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.ispkg:
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            registry |= {
                name: function
                for name, function in members
                if function.__module__ == module.name and not name.startswith("_")
            }
    return registry
