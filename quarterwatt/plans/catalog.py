"""Discover runnable plans and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from quarterwatt import plans

Plan = Callable[..., DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return this package's public functions whose first parameters are ``spark, input_dir``."""
    plans_by_name = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_plan_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "input_dir",
            ]
            if (
                has_plan_signature
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                plans_by_name[name] = function
    return dict(sorted(plans_by_name.items()))
