"""Summary and record-level dry-run reports for a load. None of them modify the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from graphsync.functions.keys import union_kinds, union_kinds_by_label
from graphsync.functions.properties import content
from graphsync.model import CREATE, EDGE, NODE, SKIP, UPDATE, Graph, Kind
from graphsync.operators.changes import (
    classify_changes,
    pending_updates,
    diff_properties,
)
from graphsync.operators.endpoints import (
    flag_known_endpoints,
    flag_known_labels,
    filter_loadable,
)
from graphsync.operators.joins import ensure_parallelism
from graphsync.operators.validation import (
    DROPPED,
    REJECTIONS,
    VALID,
    get_latest_valid_records,
    with_validation_outcome,
)


def load_counts(export: Graph) -> DataFrame:
    """Count the node and edge rows at each stage of a load."""
    nodes = export.nodes.withColumns({"label_kept": lit(True), "kept": lit(True)})
    edges = flag_known_labels(
        ensure_parallelism(export.edges), export.nodes, "label_kept"
    )
    edges = flag_known_endpoints(edges, export.nodes, "kept")
    return _count_rows_by_stage(nodes, NODE).unionByName(
        _count_rows_by_stage(edges, EDGE)
    )


def change_summary(export: Graph, stored: Graph) -> DataFrame:
    """Count the nodes and edges per label that a load would create, update or skip, and how many already exist."""
    loadable = filter_loadable(export)
    changes = union_kinds_by_label(
        lambda kind: classify_changes(
            get_latest_valid_records(loadable[kind], kind), stored[kind], kind
        ),
        "action",
    )
    action = col("action")
    return changes.groupBy("kind", "label").agg(
        count_if(action == CREATE).alias("n_create"),
        count_if(action == UPDATE).alias("n_update"),
        count_if(action == SKIP).alias("n_skip"),
        count_if(action != CREATE).alias("n_found"),
    )


def find_stale_overwrites(export: Graph, stored: Graph) -> DataFrame:
    """Return the pending updates that would overwrite a stored record with an older version."""
    loadable = filter_loadable(export)

    def find_stale_updates(kind: Kind) -> DataFrame:
        updates = pending_updates(
            get_latest_valid_records(loadable[kind], kind), stored[kind], kind
        )
        return updates.filter("stored_ts > ts").select(
            *kind.key,
            kind.id,
            col("ts").alias("incoming_ts"),
            "stored_ts",
            content("properties").alias("incoming_content"),
            content("stored_properties").alias("stored_content"),
        )

    return union_kinds(find_stale_updates)


def property_changes(export: Graph, stored: Graph) -> DataFrame:
    """Return the properties that the export adds, removes or changes on each stored record."""
    return union_kinds(
        lambda kind: diff_properties(
            pending_updates(
                get_latest_valid_records(export[kind], kind), stored[kind], kind
            ),
            kind,
        )
    )


def _count_rows_by_stage(rows: DataFrame, kind: Kind) -> DataFrame:
    outcome = when(col("kept"), col("outcome"))
    n_records = count_distinct(
        *(when(outcome == VALID, col(column)) for column in kind.key)
    )
    return with_validation_outcome(rows, kind).agg(
        lit(kind.name).alias("kind"),
        count("*").alias("n_read"),
        count_if("label_kept").alias("n_label_kept"),
        count_if("kept").alias("n_endpoint_kept"),
        count_if(outcome == DROPPED).alias("n_null_properties"),
        count_if(outcome.isin(*REJECTIONS)).alias("n_rejected"),
        (count_if(outcome == VALID) - n_records).alias("n_superseded"),
        n_records.alias("n_records"),
    )
