"""Standalone insert-only and update-only jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from graphsync.model import (
    ALREADY_EXISTS,
    MISSING_ENDPOINT,
    NODE,
    NOT_FOUND,
    SUCCESS,
    Kind,
)
from graphsync.operators import mutations
from graphsync.operators.mutations import UNTOUCHED
from graphsync.operators.validation import deduplicate_by_key
from graphsync.plans.admission import (
    QUARANTINE,
    admitted,
    apply_error_policy,
    latest_with_endpoints,
)
from graphsync.sources.runs import JobResult, count_by_value
from graphsync.sources.store import GraphStore


def insert_records(
    store: GraphStore, rows: DataFrame, kind: Kind, *, on_error: str = QUARANTINE
) -> JobResult:
    """Insert records with new keys, leaving existing records unchanged. Return a ``status`` per key.

    New records are appended to the table as one new folder, so existing files are not rewritten.
    """
    apply_error_policy(rows, kind, on_error)
    txn = store.edit()
    valid_rows = admitted(txn.run, rows, kind)
    records = (
        deduplicate_by_key(valid_rows, NODE)
        if kind is NODE
        else latest_with_endpoints(txn.run, valid_rows, txn.stored(NODE))
    )
    outcomes = txn.run.write(
        kind.plural,
        mutations.insert(txn.stored(kind), records, kind, txn.generation),
        count_by_value("status", SUCCESS, ALREADY_EXISTS, MISSING_ENDPOINT),
        split_by="status",
    )
    txn.extend(kind, outcomes.folders(SUCCESS))
    return txn.publish(outcomes.table)


def update_records(
    store: GraphStore, rows: DataFrame, kind: Kind, *, on_error: str = QUARANTINE
) -> JobResult:
    """Update the properties and timestamp of existing records without inserting any. Return a ``status`` per key."""
    apply_error_policy(rows, kind, on_error)
    txn = store.edit()
    records = deduplicate_by_key(admitted(txn.run, rows, kind), kind)
    outcomes = txn.run.write(
        kind.plural,
        mutations.update(txn.stored(kind), records, kind),
        count_by_value("status", SUCCESS, NOT_FOUND, UNTOUCHED),
        split_by="status",
    )
    txn.replace(kind, outcomes.folders(SUCCESS, UNTOUCHED))
    return txn.publish(outcomes.table.filter(col("status") != UNTOUCHED))
