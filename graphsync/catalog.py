"""Registry of built-in queries. Each takes a SparkSession and a dataset directory and returns a flat DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "functions",
    "operators",
    "plans",
    "remote",
    "profiling",
    "streaming",
    "traversal",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    modules = (import_module(f"graphsync.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
