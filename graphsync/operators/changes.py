"""Change detection: classify incoming records as new, changed or unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, explode, size, when

from graphsync.functions.properties import same_content, sort_properties, strip_reserved
from graphsync.model import CREATE, SKIP, UPDATE, Kind
from graphsync.operators.joins import prefilter_by_keys

ACTIONS = (CREATE, UPDATE, SKIP)


def determine_action(incoming: Column, stored: Column) -> Column:
    """Return the action for an incoming property list, given the stored list (null if there is none).

    Only content is compared: a newer timestamp alone is a skip, and an older row with different
    content is an update.
    """
    return (
        when(stored.isNull(), CREATE)
        .when(same_content(incoming, stored), SKIP)
        .otherwise(UPDATE)
    )


def classify_changes(records: DataFrame, stored: DataFrame, kind: Kind) -> DataFrame:
    """Add ``action`` and the matching stored id, ``stored_properties`` and ``stored_ts``. Keys must be unique."""
    existing = stored.selectExpr(
        *kind.key, kind.id, "properties AS stored_properties", "ts AS stored_ts"
    )
    joined = records.join(
        prefilter_by_keys(existing, records, kind.join_key), kind.join_key, "left"
    )
    action = determine_action(col("properties"), col("stored_properties")).alias(
        "action"
    )
    return joined.select(
        *records.columns, action, kind.id, "stored_properties", "stored_ts"
    )


def split_changes(changes: DataFrame) -> dict[str, DataFrame]:
    """Split a change set into disjoint create, update and skip DataFrames, keyed by action."""
    return {action: changes.filter(col("action") == action) for action in ACTIONS}


def pending_updates(records: DataFrame, stored: DataFrame, kind: Kind) -> DataFrame:
    """Return the changes that would overwrite stored content."""
    return classify_changes(records, stored, kind).filter(
        col(kind.id).isNotNull() & (col("action") == UPDATE)
    )


def diff_properties(updates: DataFrame, kind: Kind) -> DataFrame:
    """Return one row per update and non-reserved ``property`` whose ``old_entries`` and ``new_entries`` differ.

    ``change`` is ADDED, REMOVED or CHANGED. Each aggregation group covers one property of one record,
    so its size is bounded by the record size.
    """
    versions = updates.selectExpr(
        *kind.key,
        "stack(2, false, stored_properties, true, properties) AS (is_new, entries)",
    )
    entries = versions.select(
        *kind.key, "is_new", explode(strip_reserved("entries")).alias("entry")
    )
    is_new, entry = col("is_new"), col("entry")
    by_property = entries.groupBy(*kind.join_key, entry["name"].alias("property")).agg(
        sort_properties(collect_list(when(~is_new, entry))).alias("old_entries"),
        sort_properties(collect_list(when(is_new, entry))).alias("new_entries"),
    )
    old = col("old_entries")
    new = col("new_entries")
    change = (
        when(size(old) == 0, "ADDED")
        .when(size(new) == 0, "REMOVED")
        .otherwise("CHANGED")
    )
    return by_property.filter(old != new).select(
        *kind.key, "property", change.alias("change"), old, new
    )
