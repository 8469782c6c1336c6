"""Discovery of the named entry points that can be run on a data folder."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = ("plans", "jobs", "streaming", "models")


def available_results() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, data_dir)` functions by name. New ones are discovered without registration."""
    results = {}
    for package in _PACKAGES:
        for module in pkgutil.walk_packages(
            [str(Path(__file__).with_name(package))], f"{__package__}.{package}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_public = function.__module__ == module.name and not name.startswith(
                    "_"
                )
                if is_public and "data_dir" in inspect.signature(function).parameters:
                    results[name] = function
    return results
