"""Compute the result of upserting, inserting, updating or deleting records in a stored table.

Incoming records must have unique keys. Edges that may be created must include ``src_id`` and
``dst_id``, null for an endpoint that is not stored. Each operator is a single join on unique keys,
whose result contains both the new rows and the outcome for every record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from graphsync.functions.keys import all_not_null, generate_id
from graphsync.functions.properties import replace_properties
from graphsync.model import (
    ALREADY_EXISTS,
    KEEP,
    MISSING_ENDPOINT,
    NODE,
    NOT_FOUND,
    SKIP,
    SUCCESS,
    UPDATE,
    Kind,
)
from graphsync.operators.changes import determine_action
from graphsync.operators.endpoints import join_endpoints
from graphsync.operators.joins import full_outer_join, prefilter_by_keys

UNTOUCHED = "UNTOUCHED"
KEPT, REMOVED = "kept", "removed"
DELETE, RESTORE = "DELETE", "RESTORE"


def upsert(
    stored: DataFrame,
    records: DataFrame,
    kind: Kind,
    generation: int = 0,
    *,
    whole: bool = False,
) -> DataFrame:
    """Return the post-upsert state of each incoming record, with its ``action``. Extra columns pass through.

    An update preserves the record's ids and saves the previous values in ``replaced``. A skip leaves the
    stored row unchanged, including its timestamp. A record with a non-null ``set_aside`` keeps its incoming
    values, and ``set_aside`` becomes its action.

    With ``whole``, the same join also returns the rest of the table: stored records with no incoming match
    get the action ``KEEP``, and a ``set_aside`` record has its matching stored record, if any, in ``kept``.
    """
    existing = stored.select(*kind.stored_columns)
    extra_columns = [
        f"new_{name} AS {name}"
        for name in records.columns
        if name not in (*kind.stored_columns, "set_aside")
    ]
    action = coalesce(
        "new_set_aside", determine_action(col("new_properties"), col("properties"))
    )
    if whole:
        stored_match = when(
            all_not_null(["new_set_aside", "properties"]),
            struct(*kind.ids, "properties", "ts"),
        )
        joined = (
            _prefix_incoming_columns(records, kind)
            .join(existing, kind.join_key, "full")
            .withColumn("kept", stored_match)
        )
        action = when(isnull("new_properties"), KEEP).otherwise(action)
        extra_columns = [*extra_columns, "kept"]
    else:
        joined = _prefix_incoming_columns(records, kind).join(
            prefilter_by_keys(existing, records, kind.join_key), kind.join_key, "left"
        )
    classified = joined.withColumn("action", action)
    is_update = col("action") == UPDATE
    updated = _apply_updates(
        classified.withColumn("replaced", when(is_update, struct("properties", "ts"))),
        is_update,
    )
    upserted = _apply_inserts(
        updated, ~col("action").isin(UPDATE, SKIP, KEEP), kind, generation
    )
    return upserted.selectExpr(
        *kind.stored_columns, "action", "replaced", *extra_columns
    )


def insert(
    stored: DataFrame, records: DataFrame, kind: Kind, generation: int = 0
) -> DataFrame:
    """Return the post-insert state of each incoming key, with a ``status``. ``SUCCESS`` rows are newly inserted."""
    status = (
        when(col(kind.id).isNotNull(), ALREADY_EXISTS)
        .when(_is_insertable(kind), SUCCESS)
        .otherwise(MISSING_ENDPOINT)
    )
    existing = prefilter_by_keys(
        stored.select(*kind.stored_columns), records, kind.join_key
    )
    classified = (
        _prefix_incoming_columns(records, kind)
        .join(existing, kind.join_key, "left")
        .withColumn("status", status)
    )
    return _apply_inserts(
        classified, col("status") == SUCCESS, kind, generation
    ).select(*kind.stored_columns, "status")


def update(stored: DataFrame, records: DataFrame, kind: Kind) -> DataFrame:
    """Overwrite matching stored records, even with identical content or an older timestamp. Nothing is inserted.

    Rows with ``status`` ``SUCCESS`` or ``UNTOUCHED`` form the new table; ``NOT_FOUND`` rows contain only a key.
    """
    status = when(col(kind.id).isNull(), NOT_FOUND).when(
        col("new_properties").isNull(), UNTOUCHED
    )
    classified = _join_incoming(stored, records, kind).withColumn(
        "status", status.otherwise(SUCCESS)
    )
    return _apply_updates(classified, col("status") == SUCCESS).select(
        *kind.stored_columns, "status"
    )


def mark_deleted_by_key(stored: DataFrame, keys: DataFrame, kind: Kind) -> DataFrame:
    """Add a ``fate`` column: ``REMOVED`` for stored records whose key is in ``keys``, otherwise ``KEPT``."""
    keys_to_delete = (
        keys.select(*kind.join_key).distinct().withColumn("listed", lit(True))
    )
    return stored.join(keys_to_delete, kind.join_key, "left").select(
        *stored.columns, fate(col("listed"))
    )


def mark_incident_edges(edges: DataFrame, removed_nodes: DataFrame) -> DataFrame:
    """Add a ``fate`` column: ``REMOVED`` for edges incident to a removed node, otherwise ``KEPT``."""
    joined = join_endpoints(
        edges, removed_nodes.select(*NODE.key, lit(True).alias("gone"))
    )
    return joined.select(*edges.columns, fate(col("src_gone") | col("dst_gone")))


def fate(is_removed: Column) -> Column:
    return when(is_removed, REMOVED).otherwise(KEPT).alias("fate")


def undo_log(created: DataFrame, replaced: DataFrame) -> DataFrame:
    """Build the log that rolls back a sync: ``DELETE`` the created records and ``RESTORE`` the replaced ones."""
    return created.withColumn("undo", lit(DELETE)).unionByName(
        replaced.withColumn("undo", lit(RESTORE))
    )


def undo(stored: DataFrame, log: DataFrame, kind: Kind) -> DataFrame:
    """Apply an undo log to a stored table. This operation is idempotent."""
    unaffected = stored.join(log, kind.join_key, "left_anti").select(
        *kind.stored_columns
    )
    return unaffected.unionByName(log.filter(col("undo") == RESTORE).drop("undo"))


def _join_incoming(stored: DataFrame, records: DataFrame, kind: Kind) -> DataFrame:
    return full_outer_join(
        stored.select(*kind.stored_columns),
        _prefix_incoming_columns(records, kind),
        kind.join_key,
    )


def _prefix_incoming_columns(records: DataFrame, kind: Kind) -> DataFrame:
    """Prefix non-key columns with ``new_`` to distinguish them from stored columns."""
    renamed = (
        f"{column} AS new_{column}"
        for column in records.columns
        if column not in kind.key
    )
    return records.selectExpr(*kind.key, *renamed)


def _is_insertable(kind: Kind) -> Column:
    return all_not_null(
        f"new_{column}" for column in ("properties", *kind.endpoint_ids)
    )


def _apply_inserts(
    joined: DataFrame, condition: Column, kind: Kind, generation: int
) -> DataFrame:
    values = {
        column: col(f"new_{column}")
        for column in (*kind.endpoint_ids, "properties", "ts")
    }
    return _set_columns_when(
        joined, condition, {kind.id: generate_id(kind, generation), **values}
    )


def _apply_updates(joined: DataFrame, condition: Column) -> DataFrame:
    properties = replace_properties(col("properties"), col("new_properties"))
    return _set_columns_when(
        joined, condition, {"properties": properties, "ts": col("new_ts")}
    )


def _set_columns_when(
    df: DataFrame, condition: Column, values: dict[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )
