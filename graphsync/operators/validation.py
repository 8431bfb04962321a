"""Parse exported rows into records, validate them, and deduplicate them by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from graphsync.functions.binding import built_once, with_column_once
from graphsync.functions.keys import all_not_null
from graphsync.functions.properties import (
    is_well_formed,
    parse_properties,
    sort_properties,
)
from graphsync.model import Kind
from graphsync.operators.joins import ensure_parallelism

VALID = "VALID"
# Rows with null properties have nothing to load. They are expected and are not treated as errors.
DROPPED = "DROPPED"
NULL_KEY, BAD_PROPERTIES, BAD_TIMESTAMP = REJECTIONS = (
    "NULL_KEY",
    "BAD_PROPERTIES",
    "BAD_TIMESTAMP",
)
OUTCOMES = (DROPPED, *REJECTIONS, VALID)


class RejectedRowsError(ValueError):
    """Raised when the export contains invalid rows and the caller chose to fail rather than quarantine them."""


def drop_null_properties(rows: DataFrame) -> DataFrame:
    """Drop rows whose ``properties`` is null. Rows with an empty property list are kept."""
    return rows.filter(col("properties").isNotNull())


def parse_and_validate_rows(rows: DataFrame, kind: Kind) -> DataFrame:
    """Parse the properties and add an ``outcome`` column with the first of ``OUTCOMES`` that applies.

    ``properties`` becomes the sorted list for valid rows and null otherwise. The raw string is kept
    as ``text``, and any other columns pass through.
    """
    outcome = _validation_outcome(kind, col("text"), col("properties").isNotNull())
    return _with_parsed_properties(rows).withColumns(
        {"outcome": outcome, "properties": when(outcome == VALID, col("properties"))}
    )


def with_validation_outcome(rows: DataFrame, kind: Kind) -> DataFrame:
    """Add only the ``outcome`` column of ``parse_and_validate_rows``, skipping the costly property list parsing."""
    raw_properties = col("properties")
    return with_column_once(
        rows,
        "outcome",
        _validation_outcome(kind, raw_properties, is_well_formed(raw_properties)),
    )


def get_valid_records(rows: DataFrame, kind: Kind) -> DataFrame:
    """Return the valid rows as records, including duplicates. The null checks are pushed down to the scan."""
    non_null_rows = drop_null_properties(rows).filter(all_not_null([*kind.key, "ts"]))
    return (
        _with_parsed_properties(non_null_rows)
        .filter(col("properties").isNotNull())
        .drop("text")
    )


def get_valid_keys(rows: DataFrame, kind: Kind) -> DataFrame:
    """Return the distinct keys that have at least one valid row."""
    is_valid = all_not_null([*kind.key, "ts"]) & is_well_formed(col("properties"))
    return rows.filter(is_valid).select(*kind.key).distinct()


def deduplicate_by_key(
    records: DataFrame, kind: Kind, *aggregations: Column
) -> DataFrame:
    """Return the latest record per key, breaking ties by the greatest sorted property list.

    ``aggregations`` are computed over all versions of a key. The result is independent of row order.
    Partial aggregation before the shuffle prevents skew from keys with many versions.
    """
    extra_columns = [
        column for column in records.columns if column not in kind.record_columns
    ]
    latest = F.max(struct("ts", "properties", *extra_columns)).alias("winner")
    latest_fields = (
        f"winner.{column}" for column in ("properties", "ts", *extra_columns)
    )
    aggregated = records.groupBy(*kind.join_key).agg(latest, *aggregations)
    return aggregated.select(
        *kind.key, *latest_fields, *aggregated.columns[len(kind.key) + 1 :]
    )


def get_latest_valid_records(rows: DataFrame, kind: Kind) -> DataFrame:
    """Return the latest valid record per key, ignoring any newer invalid rows."""
    return deduplicate_by_key(get_valid_records(rows, kind), kind)


def project_keys(
    records: DataFrame, kind: Kind, *, with_timestamp: bool = False
) -> DataFrame:
    """Select the key columns for a lookup, optionally with the timestamp to identify a single write."""
    return records.select(*kind.key, *(["ts"] if with_timestamp else []))


def require_no_rejects(rows: DataFrame, kind: Kind) -> None:
    """Raise ``RejectedRowsError``, with a count per reason, if any row would be quarantined."""
    rejected = with_validation_outcome(rows, kind).filter(
        col("outcome").isin(*REJECTIONS)
    )
    counts_by_reason = dict(sorted(rejected.groupBy("outcome").count().collect()))
    if counts_by_reason:
        raise RejectedRowsError(
            f"the export has invalid {kind.name} rows: {counts_by_reason}"
        )


def _validation_outcome(
    kind: Kind, raw_properties: Column, well_formed: Column
) -> Column:
    return (
        when(raw_properties.isNull(), DROPPED)
        .when(~all_not_null(kind.key), NULL_KEY)
        .when(~well_formed, BAD_PROPERTIES)
        .when(col("ts").isNull(), BAD_TIMESTAMP)
        .otherwise(VALID)
    )


def _with_parsed_properties(rows: DataFrame) -> DataFrame:
    rows_with_text = ensure_parallelism(rows).withColumn("text", col("properties"))
    return with_column_once(
        rows_with_text, "properties", _parse_sorted_properties("text")
    )


@built_once
def _parse_sorted_properties(text_column: str) -> Column:
    return sort_properties(parse_properties(col(text_column)))
