"""Dry-run jobs that preview a load without modifying the stored graph.

Each job writes to a new directory under ``output``, which defaults to the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from graphsync.model import Kind
from graphsync.operators.changes import ACTIONS, classify_changes
from graphsync.operators.validation import DROPPED, get_latest_valid_records
from graphsync.plans.admission import QUARANTINE, split_valid_rows, apply_error_policy
from graphsync.sources.runs import JobResult, Run, count_by_value


def validate_rows(
    rows: DataFrame,
    kind: Kind,
    output: str | None = None,
    *,
    on_error: str = QUARANTINE,
) -> JobResult:
    """Write valid rows as typed records and rejected rows with their reason. Returns every row's ``outcome``."""
    apply_error_policy(rows, kind, on_error)
    run = Run(rows.sparkSession, output)
    written = split_valid_rows(run, rows, kind).table.drop("part")
    dropped = rows.filter(col("properties").isNull()).select(
        *kind.key, "ts", lit(DROPPED).alias("outcome")
    )
    return run.finish(written.unionByName(dropped, allowMissingColumns=True))


def write_change_set(
    rows: DataFrame, stored: DataFrame, kind: Kind, output: str | None = None
) -> JobResult:
    """Write the incoming records partitioned by ``action``, with the stored id for existing records."""
    run = Run(rows.sparkSession, output)
    changes = classify_changes(
        get_latest_valid_records(rows, kind), stored, kind
    ).select(*kind.record_columns, kind.id, "action")
    return run.finish(
        run.write(
            "changes", changes, count_by_value("action", *ACTIONS), split_by="action"
        ).table
    )
