"""Diff two versions of a graph to audit a completed load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, isnull, lit, struct, when

from graphsync.functions.keys import union_kinds
from graphsync.functions.properties import content, same_content
from graphsync.model import EDGE, Graph, Kind
from graphsync.sources.runs import JobResult, Run, count_by_value

ADDED, REMOVED, CHANGED, ID_CHANGED = CHANGES = (
    "ADDED",
    "REMOVED",
    "CHANGED",
    "ID_CHANGED",
)
SIDES = ("old", "new")


def differences(old: DataFrame, new: DataFrame, kind: Kind) -> DataFrame:
    """Return the keys whose records differ between two stored tables, with the first ``change`` that applies.

    The structs ``old`` and ``new`` hold each side's ids, properties and timestamp. Records are matched
    by key, never by id. The comparison ignores timestamps, reserved properties and property order.
    """
    old_records, new_records = (
        table.select(*kind.key, struct(*kind.ids, "properties", "ts").alias(side))
        for side, table in zip(SIDES, (old, new))
    )
    old_ids, new_ids = (
        array(*(f"{side}.{name}" for name in kind.ids)) for side in SIDES
    )
    change_type = (
        when(isnull("old"), ADDED)
        .when(isnull("new"), REMOVED)
        .when(~same_content("old.properties", "new.properties"), CHANGED)
        .when(old_ids != new_ids, ID_CHANGED)
    )
    return (
        old_records.join(new_records, kind.join_key, "full")
        .withColumn("change", change_type)
        .filter("change IS NOT NULL")
    )


def diff_graphs(old: Graph, new: Graph, output: str | None = None) -> JobResult:
    """Write a side-by-side diff of two graphs, such as two snapshots from ``GraphStore.read``.

    The ``summary`` table counts the differences by kind, label and change. Neither graph is modified.
    """
    run = Run(old.nodes.sparkSession, output)

    def build_diff(kind: Kind) -> DataFrame:
        def get_side_columns(side: str) -> dict[str, Column]:
            record = col(side)
            endpoint_ids = {
                name: record[name] if kind is EDGE else lit(None)
                for name in EDGE.endpoint_ids
            }
            return {
                "id": record[kind.id],
                **endpoint_ids,
                "content": content(record["properties"]),
                "ts": record["ts"],
            }

        columns = (
            get_side_columns(side)[name].alias(f"{side}_{name}")
            for name in get_side_columns("old")
            for side in SIDES
        )
        return differences(old[kind], new[kind], kind).select(
            *kind.key, "change", *columns
        )

    diff = run.write(
        "differences", union_kinds(build_diff), count_by_value("change", *CHANGES)
    ).table
    run.write(
        "summary",
        diff.groupBy(
            "kind", coalesce("edge_label", "label").alias("label"), "change"
        ).count(),
    )
    return run.finish(diff)
