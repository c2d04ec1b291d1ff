"""Discovery of the built-in plans by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from spanloom import plans


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions under `spanloom.plans` that require only `(spark, data_dir)`."""
    plans_by_name = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required_params = [p.name for p in parameters if p.default is p.empty]
            if required_params == ["spark", "data_dir"] and not name.startswith("_"):
                plans_by_name[name] = function
    return dict(sorted(plans_by_name.items()))
