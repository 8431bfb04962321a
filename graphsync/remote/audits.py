"""Audit reports on logged API calls: write outcomes, reply anomalies, lost writes and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    struct,
    when,
)

from graphsync.functions.keys import from_mixed_key
from graphsync.functions.properties import coalesce_properties, same_content
from graphsync.functions.quantiles import quantile_aggregates
from graphsync.functions.timestamps import micros_between
from graphsync.model import Kind
from graphsync.remote.calls import (
    record_identities,
    contains_each,
    filter_by_task,
    explode_sent_records,
    parse_usable_replies,
    with_reply,
    with_sent_records,
)
from graphsync.remote.protocol import DELETE, WRITE_VERBS, get_task_name


def write_summary(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Count requests, sent records, successes and failures per write task, attempt and status.

    Counts from a usable reply are used without verification. Any other call is ``CALL_FAILED``, with all
    its records counted as failures. A journal's calls can be passed as both ``requests`` and ``replies``.
    """
    status = (
        when(col("successes").isNotNull(), col("status"))
        .otherwise("CALL_FAILED")
        .alias("status")
    )
    calls = _summarize_calls(filter_by_task(requests, *WRITE_VERBS), replies, "left")
    return calls.groupBy("task", "attempt", status).agg(
        count("*").alias("n_requests"),
        F.sum("n_sent").alias("n_sent"),
        F.sum(coalesce("successes", lit(0))).alias("success_count"),
        F.sum(coalesce("failures", "n_sent")).alias("failure_count"),
    )


def find_reply_anomalies(calls: DataFrame) -> DataFrame:
    """Return one row per call and ``finding`` for replies that are missing, invalid or inconsistent with the request.

    Join separate request and reply logs with ``how="full"`` to also detect replies without a request.
    """
    call_error = (
        when(col("task").isNull(), "NO_REQUEST")
        .when(col("received_at").isNull(), "NO_REPLY")
        .when(~col("http_status").eqNullSafe(200), "HTTP_ERROR")
        .when(col("reply").isNull(), "BAD_BODY")
    )
    sent_keys, reply_keys = (
        record_identities(col(column), with_timestamp=False)
        for column in ("sent", "reply.listed")
    )
    findings = array(
        call_error,
        when(
            col("reply.successes") + col("reply.failures") != size("sent"),
            "COUNT_MISMATCH",
        ),
        when(col("reply.successes") != size("reply.listed"), "LIST_MISMATCH"),
        when(
            array_contains(contains_each(reply_keys, sent_keys), False), "STRAY_RECORD"
        ),
    )
    report = with_reply(with_sent_records(calls)).select(
        "request_id", explode(findings).alias("finding"), "task"
    )
    return report.filter(col("finding").isNotNull())


def find_lost_writes(calls: DataFrame, stored: DataFrame, kind: Kind) -> DataFrame:
    """Return the keys whose latest acknowledged write is not reflected in the stored table."""
    writes = explode_sent_records(
        filter_by_task(calls, *WRITE_VERBS, kind=kind),
        "sent_at",
        "request_id",
        "task",
        properties=True,
    )
    sortable_write = struct("sent_at", "request_id", "pos", "task", "ts", "properties")
    latest_writes = (
        from_mixed_key(writes.filter("acknowledged"), kind)
        .groupBy(*kind.join_key)
        .agg(F.max(sortable_write).alias("last"))
    )
    is_stored = col("properties").isNotNull()
    finding = (
        when(
            col("last.task") == get_task_name(DELETE, kind),
            when(is_stored, "STILL_STORED"),
        )
        .when(~is_stored, "MISSING")
        .when(
            ~same_content(coalesce_properties("last.properties"), "properties"),
            "CONTENT_DIFFERS",
        )
    )
    joined = latest_writes.join(
        stored.select(*kind.key, "properties"), kind.join_key, "left"
    )
    report = joined.select(
        *kind.key, finding.alias("finding"), "last.request_id", "last.task", "last.ts"
    )
    return report.filter(col("finding").isNotNull())


def estimate_call_latency(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Estimate latency quantiles in microseconds per task and request size, for calls with a usable reply."""
    n_sent = col("n_sent")
    size_class = (
        when(n_sent < 10, "SMALL")
        .when(n_sent < 100, "MEDIUM")
        .otherwise("LARGE")
        .alias("size_class")
    )
    completed_calls = _summarize_calls(requests, replies, "inner")
    return completed_calls.groupBy("task", size_class).agg(
        count("*").alias("n_calls"),
        F.sum(n_sent).alias("n_sent"),
        *quantile_aggregates(
            micros_between(col("sent_at"), col("received_at")), suffix="_us"
        ),
    )


def _summarize_calls(requests: DataFrame, replies: DataFrame, how: str) -> DataFrame:
    """Join requests to their usable replies, reducing both to counts first to avoid shuffling payloads and bodies."""
    request_stats = with_sent_records(requests).select(
        "request_id", "task", "attempt", "sent_at", size("sent").alias("n_sent")
    )
    usable_replies = parse_usable_replies(replies).filter(col("reply").isNotNull())
    reply_stats = usable_replies.select(
        "request_id",
        "task",
        "received_at",
        "reply.status",
        "reply.successes",
        "reply.failures",
    )
    return request_stats.join(
        reply_stats.dropDuplicates(["request_id", "task"]), ["request_id", "task"], how
    )
