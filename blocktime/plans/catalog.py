"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from blocktime.plans import audits, batch, predictions, reports, stages, streams

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans(module: ModuleType) -> dict[str, Plan]:
    """Return the module's functions that take a ``data_dir`` parameter, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: plan
        for name, plan in functions
        if "data_dir" in inspect.signature(plan).parameters
    }


def all_plans() -> dict[str, Plan]:
    modules = (batch, streams, audits, reports, predictions, stages)
    return {
        name: plan
        for module in modules
        for name, plan in discover_plans(module).items()
    }
