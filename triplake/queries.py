"""Discover snapshot queries across all packages."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "reports", "quality", "network", "streaming", "models")


def discover_snapshot_queries() -> dict[str, Query]:
    """Return all public query functions by name; each takes a session and a snapshot directory."""
    modules = [import_module(f"triplake.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
