"""Discovery and lookup of the built-in query plans."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagetide import plans

Plan = Callable[[SparkSession, str], DataFrame]


def _is_plan(candidate: object) -> bool:
    if not inspect.isfunction(candidate) or not candidate.__module__.startswith(
        plans.__name__
    ):
        return False
    signature = inspect.signature(candidate)
    has_plan_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_plan_params and signature.return_annotation is DataFrame


def all_plans() -> dict[str, Plan]:
    """Return this package's `(spark, data_dir, ...) -> DataFrame` functions, keyed by name."""
    plans_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        plans_by_name.update(
            inspect.getmembers(importlib.import_module(module.name), _is_plan)
        )
    return plans_by_name


def sql_of(plan: Plan) -> str | None:
    """Return the plan's equivalent SQL query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
