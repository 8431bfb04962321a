"""Load an export into a remote store, sending only creates and updates, and all nodes before any edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, lit, when

from graphsync.functions.keys import all_not_null, union_kinds
from graphsync.model import (
    CREATE,
    EDGE,
    FAILED,
    KINDS,
    LOOKUP_FAILED,
    MISSING_ENDPOINT,
    NODE,
    SKIP,
    SKIPPED,
    SUCCESS,
    UNKNOWN,
    UPDATE,
    Graph,
    Kind,
)
from graphsync.operators.changes import ACTIONS, determine_action
from graphsync.operators.endpoints import (
    filter_edges_by_endpoint,
    explode_endpoints,
    node_keys,
)
from graphsync.operators.joins import prefilter_by_keys
from graphsync.operators.validation import deduplicate_by_key
from graphsync.plans.admission import (
    EXPORTED,
    FILTERED_PART,
    QUARANTINE,
    split_valid_export,
    apply_error_policy,
    latest_with_endpoints,
    get_required_endpoints,
)
from graphsync.remote import protocol
from graphsync.remote.delivery import Remote
from graphsync.remote.lookups import classify_by_lookup_results, fetch_records
from graphsync.sources.runs import JobResult, Run, count_by_value
from graphsync.sources.shards import Paths, read_export

# Placeholder node ids for endpoint resolution, since the remote store assigns the real ids.
PRESENT, UNSURE = "present", "unsure"


def load_graph_remote(
    remote: Remote,
    node_shards: Paths,
    edge_shards: Paths,
    stored: Graph | None = None,
    *,
    on_error: str = QUARANTINE,
    endpoints: str = EXPORTED,
) -> JobResult:
    """Read an export's shards and upsert their records into the remote store.

    ``stored`` is a copy of the store's tables; if omitted, every key is looked up through the
    client. A new edge is sent only if both its endpoints already exist or were created by this load.
    See ``load_export`` for ``on_error`` and ``endpoints``. To resume an interrupted load, call this
    again with the same journal.

    Returns each record's ``action``, the number of ``attempts`` made, its final ``status`` and, if it
    was written, the ids assigned by the store. The result is also saved as ``statuses``.
    """
    export = read_export(remote.spark, node_shards, edge_shards)
    exported_nodes = get_required_endpoints(export, endpoints)
    for kind in KINDS:
        apply_error_policy(export[kind], kind, on_error)
    run = remote.start_run("a load")
    records = split_valid_export(run, export)

    referenced_nodes = export.nodes.select(*NODE.key)
    if exported_nodes is None:
        referenced_nodes = referenced_nodes.unionByName(
            explode_endpoints(export.edges).select(*NODE.key)
        )
    existing_nodes = _lookup_existing_keys(
        remote, run, stored, node_keys(referenced_nodes), NODE
    )
    node_results = _send_changes(
        remote, run, deduplicate_by_key(records.nodes, NODE), existing_nodes, NODE
    )

    created_nodes = node_results.filter(
        (col("action") == CREATE) & (col("status") == SUCCESS)
    )
    placeholder_id = when(col("unsure"), UNSURE).otherwise(PRESENT).alias("node_id")
    node_ids = existing_nodes.select(*NODE.key, placeholder_id).union(
        created_nodes.select(*NODE.key, lit(PRESENT))
    )
    edge_records = latest_with_endpoints(run, records.edges, node_ids, exported_nodes)
    existing_edges = _lookup_existing_keys(
        remote, run, stored, edge_records.filter("NOT filtered"), EDGE
    )
    results = Graph(
        node_results, _send_changes(remote, run, edge_records, existing_edges, EDGE)
    )

    status_counts = count_by_value(
        "status", SUCCESS, FAILED, SKIPPED, MISSING_ENDPOINT, LOOKUP_FAILED
    )
    return run.finish(
        run.write(
            "statuses", union_kinds(lambda kind: results[kind]), status_counts
        ).table
    )


def preview_remote_load(
    remote: Remote, node_shards: Paths, edge_shards: Paths
) -> JobResult:
    """Perform a dry run of ``load_graph_remote`` using only lookups. Nothing is written to the store.

    Returns each latest record with its ``action`` and the id returned by the store, and saves them as
    ``changes``, partitioned by action. A failed lookup yields ``UNKNOWN`` (action F), never a create.
    """
    export = read_export(remote.spark, node_shards, edge_shards)
    run = remote.start_run("a preview")
    valid_records = split_valid_export(run, export)

    def classify_records(kind: Kind) -> DataFrame:
        keys = valid_records[kind].select(*kind.key)
        lookup_keys = (
            keys if kind is NODE else filter_edges_by_endpoint(keys, export.nodes)
        )
        lookup_results = fetch_records(remote, run, lookup_keys.distinct(), kind).table
        return classify_by_lookup_results(
            deduplicate_by_key(valid_records[kind], kind), lookup_results, kind
        ).drop("request_id")

    changes = run.write(
        "changes",
        union_kinds(classify_records),
        count_by_value("action", *ACTIONS, UNKNOWN),
        split_by="action",
    )
    return run.finish(changes.table.select(*changes.schema.names))


def _lookup_existing_keys(
    remote: Remote, run: Run, stored: Graph | None, keys: DataFrame, kind: Kind
) -> DataFrame:
    """Return existing keys with their ``stored_properties``, plus keys whose lookup failed, flagged as ``unsure``."""
    if stored is not None:
        return stored[kind].selectExpr(
            *kind.key, "properties AS stored_properties", "false AS unsure"
        )
    lookup_results = fetch_records(remote, run, keys, kind).part(SUCCESS, LOOKUP_FAILED)
    return lookup_results.selectExpr(
        *kind.key, "stored_properties", "request_id IS NULL AS unsure"
    )


def _send_changes(
    remote: Remote, run: Run, records: DataFrame, existing: DataFrame, kind: Kind
) -> DataFrame:
    """Classify records against the store, send the creates and updates, and return their statuses.

    The saved change set also contains unsent records, including filtered edges, with the reason in ``withheld``.
    """
    action = when(col("unsure"), UNKNOWN).otherwise(
        determine_action(col("properties"), col("stored_properties"))
    )
    classified = records.join(
        prefilter_by_keys(existing, records, kind.join_key), kind.join_key, "left"
    ).withColumn("action", action)
    planned = classified.withColumn("withheld", _withhold_reason(kind))
    planned = planned.withColumn(
        "action", when(~col("withheld").eqNullSafe(FILTERED_PART), col("action"))
    )
    metrics = {
        **count_by_value("action", *ACTIONS, UNKNOWN),
        **count_by_value("withheld", MISSING_ENDPOINT, LOOKUP_FAILED),
    }
    metrics |= (
        count_by_value("withheld", FILTERED_PART, weight="n_rows")
        if kind is EDGE
        else {}
    )
    changes = run.write(
        f"{kind.name}_changes",
        planned,
        metrics,
        columns=[*kind.record_columns, "action", "withheld"],
    )

    insert_task, update_task = (
        protocol.get_task_name(verb, kind)
        for verb in (protocol.INSERT, protocol.UPDATE)
    )
    task = when(col("action") == CREATE, insert_task).otherwise(update_task)
    outcomes = remote.final(
        remote.write(
            run, changes.table.filter("withheld IS NULL").withColumn("task", task), kind
        )
    )
    action = when(col("task") == insert_task, CREATE).otherwise(UPDATE).alias("action")
    sent = outcomes.select(*kind.key, "ts", action, "attempts", "status", *kind.ids)
    withheld = changes.table.filter(col("withheld") != FILTERED_PART)
    unsent = withheld.selectExpr(
        *kind.key, "ts", "action", "0 AS attempts", "withheld AS status"
    )
    return sent.unionByName(unsent, allowMissingColumns=True)


def _withhold_reason(kind: Kind) -> Column:
    action = col("action")
    reason = when(action == SKIP, SKIPPED).when(action == UNKNOWN, LOOKUP_FAILED)
    if kind is EDGE:
        reason = reason.when(
            (action == CREATE) & ~all_not_null(kind.endpoint_ids), MISSING_ENDPOINT
        )
        reason = reason.when(
            (action == CREATE) & array_contains(array(*kind.endpoint_ids), UNSURE),
            LOOKUP_FAILED,
        )
        reason = when(col("filtered"), FILTERED_PART).otherwise(reason)
    return reason
