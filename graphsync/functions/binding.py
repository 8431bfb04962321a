"""Helpers that avoid recomputing expensive expressions.

Catalyst inlines a column's definition into the filters and lambdas that reference it. For JSON
parsing, that means parsing each string several times, or once per array element.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform

Built = TypeVar("Built")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent Catalyst from inlining and recomputing it downstream."""
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per SparkContext, since large expressions take hundreds of JVM calls to build."""
    cached_build = cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
