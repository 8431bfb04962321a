"""Upsert an export into the stored graph: create new records, update changed ones, and skip the rest.

Every job publishes its tables atomically at the end. A failure before then leaves the old graph
in place, and a retry gives the same result. Loads are idempotent.

The change set ``<kind>_changes`` has the stored columns and these partitions: ``C`` and ``U``, the created
and updated records; ``replaced``, the previous values of updated records; ``S``, the skipped keys; and for
edges, ``filtered`` (an endpoint is not in the export) and ``detached`` (an endpoint is not in the store).

Records too large to broadcast are joined to the stored table in a single shuffle, which also rewrites the full
table. Partition ``S`` then holds complete records, and an extra partition ``K`` holds all other stored records.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from graphsync.functions.keys import all_not_null, union_kinds
from graphsync.model import CREATE, EDGE, KEEP, KINDS, NODE, SKIP, UPDATE, Graph, Kind
from graphsync.operators import mutations
from graphsync.operators.changes import ACTIONS
from graphsync.operators.joins import is_broadcastable
from graphsync.operators.validation import deduplicate_by_key
from graphsync.plans.admission import (
    DETACHED_PART,
    EXPORTED,
    FILTERED_PART,
    QUARANTINE,
    admitted,
    apply_error_policy,
    latest_with_endpoints,
    get_required_endpoints,
)
from graphsync.sources.files import ZSTD_WRITE_OPTIONS
from graphsync.sources.runs import JobResult, SavedTable, count_by_value
from graphsync.sources.shards import Paths, read_export
from graphsync.sources.store import GraphTransaction, GraphStore

REPLACED_PARTITION = "replaced"


def load_graph(
    store: GraphStore,
    node_shards: Paths,
    edge_shards: Paths,
    *,
    on_error: str = QUARANTINE,
    endpoints: str = EXPORTED,
) -> JobResult:
    """Read an export's Parquet shards and load them. See ``load_export``."""
    export = read_export(store.spark, node_shards, edge_shards)
    return load_export(store, export, on_error=on_error, endpoints=endpoints)


def load_export(
    store: GraphStore,
    export: Graph,
    *,
    on_error: str = QUARANTINE,
    endpoints: str = EXPORTED,
) -> JobResult:
    """Upsert all nodes, then all edges. Returns the full new graph with the ``action`` for each record.

    By default an edge is loaded only if both its endpoints occur in the same export. Incremental
    loads pass ``endpoints="stored"`` to accept any stored endpoint. Creating an edge always requires
    both endpoints to exist in the store.
    """
    exported_nodes = get_required_endpoints(export, endpoints)
    for kind in KINDS:
        apply_error_policy(export[kind], kind, on_error)

    edit = store.edit(create=True)
    with ThreadPoolExecutor(len(KINDS)) as pool:
        edge_records_future = pool.submit(admitted, edit.run, export.edges, EDGE)
        node_changes = _write_node_changes(edit, admitted(edit.run, export.nodes, NODE))
        nodes_future = pool.submit(_apply_changes, edit, node_changes, NODE)
        # Updates preserve node ids, so edge processing need not wait for the node table rewrite.
        known_nodes = edit.stored(NODE).unionByName(node_changes.part(CREATE))
        edges = _apply_changes(
            edit,
            _write_edge_changes(
                edit, edge_records_future.result(), known_nodes, exported_nodes
            ),
            EDGE,
        )
    graph = Graph(nodes_future.result(), edges)
    return edit.publish(
        union_kinds(
            lambda kind: graph[kind].select(
                *kind.key, "action", "properties", "ts", kind.id
            )
        )
    )


def sync_records(
    store: GraphStore,
    rows: DataFrame,
    kind: Kind,
    *,
    on_error: str = QUARANTINE,
    keep_undo_log: bool = False,
) -> JobResult:
    """Upsert rows into either the node or the edge table. Edges require both endpoints to exist in the store.

    Returns the new table with the ``action`` for each record.
    """
    apply_error_policy(rows, kind, on_error)
    edit = store.edit()
    records = admitted(edit.run, rows, kind)
    changes = (
        _write_node_changes(edit, records)
        if kind is NODE
        else _write_edge_changes(edit, records, edit.stored(NODE), None)
    )
    table = _apply_changes(edit, changes, kind)
    if keep_undo_log:
        edit.run.write(
            "undo_log",
            mutations.undo_log(changes.part(CREATE), changes.part(REPLACED_PARTITION)),
        )
    return edit.publish(table)


def roll_back(store: GraphStore, undo_log: DataFrame, kind: Kind) -> JobResult:
    """Roll back the most recent sync of a table using its undo log. Returns the restored table.

    The rollback is idempotent. Roll back edges before the nodes they reference.
    """
    edit = store.edit()
    restored = edit.run.write(
        kind.plural, mutations.undo(edit.stored(kind), undo_log, kind)
    )
    edit.replace(kind, [restored.path])
    return edit.publish(restored.table)


def _write_node_changes(edit: GraphTransaction, records: DataFrame) -> SavedTable:
    nodes = deduplicate_by_key(records, NODE).withColumn(
        "set_aside", lit(None).cast("string")
    )
    return _write_changes(edit, nodes, NODE, {}, whole=not is_broadcastable(records))


def _write_edge_changes(
    edit: GraphTransaction,
    records: DataFrame,
    nodes: DataFrame,
    exported_nodes: DataFrame | None,
) -> SavedTable:
    edges = latest_with_endpoints(edit.run, records, nodes, exported_nodes)
    is_detached = ~all_not_null(EDGE.endpoint_ids)
    # An edge between exported nodes may update the matching stored edge even if an endpoint is not stored.
    exclusion_reason = when(col("filtered"), FILTERED_PART).when(
        is_detached & lit(exported_nodes is None), DETACHED_PART
    )
    metrics = count_by_value("action", FILTERED_PART, DETACHED_PART, weight="n_rows")
    return _write_changes(
        edit,
        edges.withColumn("set_aside", exclusion_reason),
        EDGE,
        metrics,
        whole=not is_broadcastable(records),
    )


def _write_changes(
    edit: GraphTransaction,
    records: DataFrame,
    kind: Kind,
    metrics: dict[str, Column],
    whole: bool,
) -> SavedTable:
    upserted = mutations.upsert(
        edit.stored(kind), records, kind, edit.generation, whole=whole
    )
    return edit.run.write(
        f"{kind.name}_changes",
        _build_change_rows(upserted, kind, whole),
        count_by_value("action", *ACTIONS, *([KEEP] if whole else [])) | metrics,
        columns=[*kind.stored_columns, "action"],
        split_by="action",
        options=ZSTD_WRITE_OPTIONS,
    )


def _apply_changes(
    edit: GraphTransaction, changes: SavedTable, kind: Kind
) -> DataFrame:
    """Apply a change set to the stored table. Existing files are replaced only if a record is updated."""
    stored = edit.stored(kind)
    action = col("action")
    whole = KEEP in changes.counts
    n_created, n_updated, n_skipped = (changes.counts[name] for name in ACTIONS)
    if not n_updated:
        edit.extend(kind, changes.folders(CREATE))
        n_kept = changes.counts[KEEP] if whole else stored.count() - n_skipped
    elif whole:
        edit.replace(kind, changes.folders(KEEP, *ACTIONS))
        n_kept = changes.counts[KEEP]
    else:
        unchanged_records = stored.join(
            changes.part(UPDATE), kind.join_key, "left_anti"
        ).select(*kind.stored_columns)
        unchanged = edit.run.write(f"unchanged_{kind.plural}", unchanged_records)
        edit.replace(kind, [unchanged.path, *changes.folders(CREATE, UPDATE)])
        stored = unchanged.table
        n_kept = unchanged.rows - n_skipped
    totals = {CREATE: n_created, UPDATE: n_updated, SKIP: n_skipped, KEEP: n_kept}
    edit.run.totals[kind.plural] = {"rows": sum(totals.values()), **totals}

    if whole:
        return changes.table.filter(action.isin(KEEP, *ACTIONS))
    skipped_keys = changes.part(SKIP).select(*kind.key, lit(SKIP).alias("action"))
    unchanged_with_action = stored.join(skipped_keys, kind.join_key, "left").fillna(
        {"action": KEEP}
    )
    return changes.table.filter(action.isin(CREATE, UPDATE)).unionByName(
        unchanged_with_action
    )


def _build_change_rows(upserted: DataFrame, kind: Kind, whole: bool) -> DataFrame:
    """Expand upsert results into change set rows, emitting a second row with the previous values for each update.

    In a full table rewrite (``whole``), an excluded record also emits a second row with its matching
    stored record. Otherwise, skipped records keep only their key and ids.
    """
    action = col("action")
    resolved_action = (
        when((action == CREATE) & ~all_not_null(kind.ids), DETACHED_PART)
        .otherwise(action)
        .alias("action")
    )
    value_columns = (
        when(lit(whole) | (action != SKIP), col(column)).alias(column)
        for column in ("properties", "ts")
    )
    replaced_row = struct(
        *kind.ids,
        "replaced.properties",
        "replaced.ts",
        lit(REPLACED_PARTITION).alias("action"),
    )
    stored_row = when(action == UPDATE, replaced_row)
    if whole:
        stored_row = stored_row.otherwise(col("kept").withField("action", lit(KEEP)))
    passthrough_columns = upserted.drop(
        *kind.ids, "properties", "ts", "action", "replaced", "kept"
    ).columns
    row_pair = array(struct(*kind.ids, *value_columns, resolved_action), stored_row)
    rows = upserted.select(*passthrough_columns, inline(row_pair)).filter(
        action.isNotNull()
    )
    return rows.withColumn(
        kind.id, when(~action.isin(FILTERED_PART, DETACHED_PART), col(kind.id))
    )
