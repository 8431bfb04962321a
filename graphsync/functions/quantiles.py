"""Approximate quantiles for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

PERCENTS = (50, 95, 99)
# Each estimate is an actual input value, with a relative rank error of at most 1/2,000.
ACCURACY = 2_000


def quantile_aggregates(value: Column, suffix: str = "") -> list[Column]:
    """Return ``p50``, ``p95`` and ``p99`` aggregate expressions that share a single quantile sketch."""
    quantiles = percentile_approx(
        value, [percentile / 100 for percentile in PERCENTS], ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percentile}{suffix}")
        for index, percentile in enumerate(PERCENTS)
    ]
