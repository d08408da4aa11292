"""Catalog of built-in queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("market", "features", "models", "serving", "monitoring", "streaming")

Query = Callable[[SparkSession, str], DataFrame]


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"barloom.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
