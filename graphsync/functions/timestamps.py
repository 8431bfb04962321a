"""Helpers for record timestamps (plain integers) and call times (``TIMESTAMP_NTZ`` values in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, when
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600


def coerce_timestamp(value: Column, source_type: DataType) -> Column:
    """Cast a number or integer string to bigint.

    Fractional values are truncated toward zero. Other strings, other types and out-of-range values become null.
    """
    if isinstance(source_type, (FloatType, DoubleType)):
        # 2**63 is out of range, but the cast would clamp it to the maximum bigint.
        return when(value < float(2**63), value.try_cast("bigint"))
    if isinstance(source_type, (NumericType, StringType)):
        return value.try_cast("bigint")
    return lit(None).cast("bigint")


def floor_div(value: Column, divisor: int) -> Column:
    """Compute exact integer floor division; ``/`` would lose precision by converting to double."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def epoch_hour(ts: Column) -> Column:
    """Convert epoch seconds to hours since the epoch, rounding down."""
    return floor_div(ts, SECONDS_PER_HOUR)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds between two ``TIMESTAMP_NTZ`` values, independent of the session time zone."""
    return ((end - start).cast("decimal(20,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` value in UTC to whole epoch seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return floor_div(micros_between(epoch, timestamp), MICROS_PER_SECOND)
