"""Replicate graph changes to a remote store, in an order that avoids dangling edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, sequence, when

from graphsync.functions.keys import union_kinds
from graphsync.model import EDGE, FAILED, NODE, SUCCESS, WITHHELD, Graph, Kind
from graphsync.operators.endpoints import (
    flag_known_endpoints,
    explode_endpoints,
    node_keys,
)
from graphsync.operators.joins import prefilter_by_keys
from graphsync.plans.comparison import ADDED, CHANGED, ID_CHANGED, REMOVED, differences
from graphsync.remote.delivery import Remote
from graphsync.remote.protocol import DELETE, INSERT, UPDATE, WRITE_VERBS, get_task_name
from graphsync.sources.runs import JobResult, Run, SavedTable, count_by_value

VERB_BY_CHANGE_TYPE = {ADDED: INSERT, CHANGED: UPDATE, REMOVED: DELETE}


def replicate_changes(remote: Remote, current: Graph, target: Graph) -> JobResult:
    """Send the deletes, inserts and updates that take the remote store from ``current`` to ``target``.

    Edge deletes run first, then all node tasks, then the remaining edge tasks. A node delete is
    withheld while any stored edge still references the node. An edge insert is withheld unless both
    endpoints are in ``target`` and in the store by then. To resume an interrupted run, call this again
    with the same journal.

    Returns each change's ``task``, ``attempts``, ``status`` and the ids returned by the store, saved as
    ``statuses``. ``unsent`` contains the failed and withheld records; to resend them, apply
    ``from_mixed_key`` and call ``Remote.write``. ``summary`` counts successes and failures per task and attempt.
    """
    run = remote.start_run("a replication")
    node_changes, edge_changes = (
        _changes(run, current[kind], target[kind], kind) for kind in (NODE, EDGE)
    )
    is_success = col("status") == SUCCESS

    edge_deletes = _deliver_records(
        remote,
        run,
        edge_changes.part(DELETE).withColumn("withheld", lit(False)),
        EDGE,
        "edge_delete",
    )
    remaining_edges = current.edges.select(*EDGE.key).join(
        edge_deletes.filter(is_success), EDGE.join_key, "left_anti"
    )
    referenced_nodes = node_keys(
        prefilter_by_keys(
            explode_endpoints(remaining_edges), node_changes.part(DELETE), NODE.join_key
        )
    )
    node_tasks = node_changes.part(DELETE).join(
        referenced_nodes.withColumn("withheld", lit(True)), NODE.join_key, "left"
    )
    node_tasks = node_tasks.unionByName(
        node_changes.part(INSERT, UPDATE), allowMissingColumns=True
    )
    node_results = _deliver_records(
        remote, run, run.write("node_tasks", node_tasks).table, NODE, "node"
    )

    failed_inserts = node_results.filter(
        (col("task") == get_task_name(INSERT, NODE)) & ~is_success
    )
    existing_nodes = target.nodes.select(*NODE.key).join(
        failed_inserts, NODE.join_key, "left_anti"
    )
    flagged_edges = flag_known_endpoints(
        edge_changes.part(INSERT), existing_nodes, "attached"
    )
    edge_tasks = flagged_edges.withColumn("withheld", ~col("attached")).drop("attached")
    edge_tasks = edge_tasks.unionByName(
        edge_changes.part(UPDATE), allowMissingColumns=True
    )
    edge_results = _deliver_records(
        remote, run, run.write("edge_tasks", edge_tasks).table, EDGE, "edge"
    )

    results_by_kind = Graph(node_results, edge_deletes.unionByName(edge_results))
    results = union_kinds(lambda kind: results_by_kind[kind])
    run.write("unsent", results.filter(~is_success))
    statuses = run.write(
        "statuses",
        results.drop("properties"),
        count_by_value("status", SUCCESS, FAILED, WITHHELD),
    ).table
    run.write("summary", _summarize_statuses(statuses))
    return run.finish(statuses)


def _changes(run: Run, current: DataFrame, target: DataFrame, kind: Kind) -> SavedTable:
    """Save the record to send for each change, partitioned by ``verb``. Deletes use the stored record."""
    record = coalesce("new", "old")
    change = col("change")
    changes = differences(current, target, kind).filter(change != ID_CHANGED)
    tasks = changes.select(
        *kind.key,
        record["properties"].alias("properties"),
        coalesce(record["ts"], lit(0)).alias("ts"),
        coalesce(
            *(
                when(change == change_type, get_task_name(verb, kind))
                for change_type, verb in VERB_BY_CHANGE_TYPE.items()
            )
        ).alias("task"),
        coalesce(
            *(
                when(change == change_type, verb)
                for change_type, verb in VERB_BY_CHANGE_TYPE.items()
            )
        ).alias("verb"),
    )
    return run.write(
        f"{kind.name}_changes",
        tasks,
        count_by_value("verb", *WRITE_VERBS),
        split_by="verb",
    )


def _deliver_records(
    remote: Remote, run: Run, tasks: DataFrame, kind: Kind, step: str
) -> DataFrame:
    """Send the records that are not ``withheld``, and return the final status of every record, sent or not."""
    outcomes = remote.final(
        remote.write(run, tasks.filter("withheld IS NOT TRUE"), kind, step)
    )
    record_columns = [*kind.key, "properties", "task", "ts"]
    withheld = tasks.filter("withheld").select(
        *record_columns, lit(0).alias("attempts"), lit(WITHHELD).alias("status")
    )
    return outcomes.select(
        *record_columns, "attempts", "status", *kind.ids
    ).unionByName(withheld, allowMissingColumns=True)


def _summarize_statuses(statuses: DataFrame) -> DataFrame:
    """Count successes and failures per task and attempt. Only a successful record's last attempt is a success."""
    attempts = statuses.filter("attempts > 0").withColumn(
        "attempt", explode(sequence(lit(1), "attempts"))
    )
    is_success = (col("status") == SUCCESS) & (col("attempt") == col("attempts"))
    counts = count_if(is_success).alias("success_count"), count_if(~is_success).alias(
        "failure_count"
    )
    return attempts.groupBy("task", "attempt").agg(*counts)
