"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedweir.plans import (
    consumers,
    employees,
    feeds,
    files,
    landing,
    patients,
    producers,
    streams,
    topics,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    producers,
    consumers,
    files,
    feeds,
    landing,
    topics,
    streams,
    patients,
    employees,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
