"""Lookup of built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from odograph.plans import (
    behaviour,
    journeys,
    learning,
    live,
    maps,
    monitoring,
    publishing,
    reports,
    stages,
    star_schema,
    upkeep,
)

_PLAN_MODULES = (
    star_schema,
    publishing,
    monitoring,
    upkeep,
    live,
    reports,
    behaviour,
    journeys,
    maps,
    learning,
    stages,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: func
        for module in _PLAN_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }
