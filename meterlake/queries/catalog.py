"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meterlake.queries import (
    activity,
    costs,
    deliveries,
    errors,
    exports,
    forecasts,
    loads,
    reports,
    sessions,
    streams,
    tools,
    users,
)

_QUERY_MODULES = (
    deliveries,
    loads,
    exports,
    costs,
    activity,
    tools,
    errors,
    users,
    sessions,
    forecasts,
    reports,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
