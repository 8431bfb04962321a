"""Derive the store's state from lookup replies. A failed lookup is never treated as a missing record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from graphsync.functions.keys import all_not_null, from_mixed_key
from graphsync.functions.properties import coalesce_properties
from graphsync.model import LOOKUP_FAILED, NOT_FOUND, SUCCESS, UNKNOWN, Kind
from graphsync.operators.changes import determine_action
from graphsync.remote.calls import (
    explode_reply_records,
    filter_by_task,
    explode_sent_keys,
    with_reply,
)
from graphsync.remote.delivery import Remote
from graphsync.remote.protocol import GET
from graphsync.sources.runs import JobResult, Run, SavedTable, count_by_value


def look_up_remote(remote: Remote, keys: DataFrame, kind: Kind) -> JobResult:
    """Look up each distinct key with no null fields in the store. See ``fetch_records``."""
    run = remote.start_run(f"a lookup of {kind.plural}")
    distinct_keys = keys.filter(all_not_null(kind.key)).select(*kind.key).distinct()
    return run.finish(fetch_records(remote, run, distinct_keys, kind).table)


def fetch_records(remote: Remote, run: Run, keys: DataFrame, kind: Kind) -> SavedTable:
    """Look up distinct keys and save the results, partitioned by ``status``: found, not found or failed.

    See ``resolve_lookup_results`` for the other columns.
    """
    status = when(isnull("request_id"), LOOKUP_FAILED).when(
        isnull("stored_properties"), NOT_FOUND
    )
    results = resolve_lookup_results(remote.look_up(run, keys, kind), kind).withColumn(
        "status", status.otherwise(SUCCESS)
    )
    metrics = count_by_value("status", SUCCESS, NOT_FOUND, LOOKUP_FAILED)
    return run.write(f"{kind.name}_lookups", results, metrics, split_by="status")


def resolve_lookup_results(calls: DataFrame, kind: Kind) -> DataFrame:
    """Return one row per requested key, using its latest request that received a usable reply.

    ``request_id`` is null if there was no such request. The ids, ``stored_properties`` and ``stored_ts``
    come from the first matching record in that reply, and are null if there is no match.
    """
    lookups = filter_by_task(calls, GET, kind=kind)
    answered_request = when(
        col("reply").isNotNull(), struct("sent_at", "request_id")
    ).alias("answered")
    requested_keys = from_mixed_key(
        explode_sent_keys(with_reply(lookups), answered_request), kind
    )
    latest_requests = requested_keys.groupBy(*kind.join_key).agg(
        F.max("answered")["request_id"].alias("request_id")
    )

    record_struct = struct(
        "pos",
        *kind.ids,
        coalesce_properties("properties").alias("stored_properties"),
        expr("ts AS stored_ts"),
    )
    reply_records = from_mixed_key(explode_reply_records(lookups, "request_id"), kind)
    first_matches = reply_records.groupBy(*kind.join_key, "request_id").agg(
        F.min(record_struct).alias("first")
    )
    joined = latest_requests.join(first_matches, [*kind.join_key, "request_id"], "left")
    return joined.select(*kind.key, "request_id", "first.*").drop("pos")


def classify_by_lookup_results(
    records: DataFrame, lookup_results: DataFrame, kind: Kind
) -> DataFrame:
    """Determine the ``action`` for each record that was looked up, or ``UNKNOWN`` if all its lookups failed."""
    resolved_action = determine_action(col("properties"), col("stored_properties"))
    action = (
        when(col("request_id").isNull(), UNKNOWN)
        .otherwise(resolved_action)
        .alias("action")
    )
    return records.join(lookup_results, kind.join_key).select(
        *records.columns, action, "request_id", kind.id
    )
