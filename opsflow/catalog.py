"""Catalog of built-in queries. Each query takes a SparkSession and an input table directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "opsflow.plans.clinical",
    "opsflow.plans.contacts",
    "opsflow.plans.costs",
    "opsflow.plans.courses",
    "opsflow.plans.documents",
    "opsflow.plans.inventory",
    "opsflow.plans.projects",
    "opsflow.plans.registry",
    "opsflow.plans.rosters",
    "opsflow.plans.security",
    "opsflow.streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public `(spark, data_dir)` functions in each `queries` module, keyed by name."""
    return {
        name: function
        for package in PACKAGES
        for name, function in vars(import_module(f"{package}.queries")).items()
        if inspect.isfunction(function)
        and function.__module__ == f"{package}.queries"
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
