"""Discover query plans and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from recallgap.plans import (
    cleaning,
    components,
    dashboard,
    dry_runs,
    estimates,
    exports,
    feeds,
    narratives,
    recalls,
    risk,
    signals,
    trends,
)

_MODULES = (
    risk,
    signals,
    components,
    trends,
    recalls,
    dashboard,
    feeds,
    cleaning,
    narratives,
    estimates,
    exports,
    dry_runs,
)


def _has_plan_signature(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function of `(spark, data_dir)` in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _has_plan_signature(function)
    }
