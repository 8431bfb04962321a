"""Find records that still need to be written, based on call logs from ``join_call_logs`` or a journal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    size,
    struct,
    when,
)

from graphsync.functions.keys import union_kinds, from_mixed_key
from graphsync.functions.properties import to_sorted_json
from graphsync.model import MIXED_KEY, Graph, Kind
from graphsync.operators.endpoints import filter_loadable
from graphsync.operators.validation import get_latest_valid_records
from graphsync.remote.calls import (
    explode_reply_records,
    filter_by_task,
    join_call_logs,
    explode_sent_records,
    with_reply,
)
from graphsync.remote.protocol import INSERT, UPDATE, WRITE_VERBS
from graphsync.sources.files import WIDE_ROW_WRITE_OPTIONS
from graphsync.sources.runs import JobResult, Run, count_by_value
from graphsync.sources.shards import export_columns

USABLE_PART, UNUSABLE_PART = "usable", "unusable"


def unacknowledged_records(calls: DataFrame) -> DataFrame:
    """Return the records to retry: those in a write request that the request's own reply does not acknowledge."""
    records = explode_sent_records(
        filter_by_task(calls, *WRITE_VERBS),
        "request_id",
        "task",
        "attempt",
        properties=True,
    )
    pending = records.filter("NOT acknowledged")
    return pending.select(
        "request_id", "pos", "task", "attempt", *MIXED_KEY, "properties", "ts"
    )


def find_failed_records(calls: DataFrame) -> DataFrame:
    """Return the records that failed in every attempt of their batch, with the ``cause`` of the last failure."""
    cause = when(col("received_at").isNull(), "NO_REPLY").when(
        col("reply").isNull(), "CALL_FAILED"
    )
    call_columns = (
        "batch_id",
        "task",
        "attempt",
        cause.otherwise("REFUSED").alias("cause"),
    )
    records = explode_sent_records(
        filter_by_task(calls, *WRITE_VERBS), *call_columns, properties=True
    )
    attempt_struct = struct("attempt", -col("pos"), "properties", "cause")
    attempt_summary = records.groupBy("batch_id", "task", *MIXED_KEY, "ts").agg(
        bool_or("acknowledged").alias("written"),
        size(collect_set("attempt")).alias("attempts"),
        F.max(when(~col("acknowledged"), attempt_struct)).alias("last"),
    )
    failed = attempt_summary.filter("NOT written")
    return failed.select(
        "batch_id",
        "task",
        *MIXED_KEY,
        "ts",
        "attempts",
        "last.properties",
        "last.cause",
    )


def write_failed_records(calls: DataFrame, output: str | None = None) -> JobResult:
    """Save the result of ``find_failed_records``. To resend it, apply ``from_mixed_key`` and call ``Remote.write``."""
    run = Run(calls.sparkSession, output)
    failures = run.write(
        "failures",
        find_failed_records(calls),
        count_by_value("cause", "NO_REPLY", "CALL_FAILED", "REFUSED"),
    )
    return run.finish(failures.table)


def decode_replies(
    requests: DataFrame, replies: DataFrame, output: str | None = None
) -> JobResult:
    """Write decoded replies and quarantine unusable ones with their raw body. Return the usable replies' records."""
    run = Run(replies.sparkSession, output)
    decoded = with_reply(
        join_call_logs(requests.select("request_id", "task"), replies, "right"),
        details=True,
    )
    is_unusable = col("reply").isNull()
    classified = decoded.withColumns(
        {
            "body": when(is_unusable, col("body")),
            "part": when(is_unusable, UNUSABLE_PART).otherwise(USABLE_PART),
        }
    )
    saved = run.write(
        "replies",
        classified,
        count_by_value("part", USABLE_PART, UNUSABLE_PART),
        split_by="part",
        options=WIDE_ROW_WRITE_OPTIONS,
    )
    return run.finish(
        explode_reply_records(saved.part(USABLE_PART), "request_id", "task")
    )


def resume_load(
    export: Graph, calls: DataFrame, output: str | None = None
) -> JobResult:
    """Write shards of the export records that have no acknowledged insert or update in the call log.

    Returns those records with ``times_sent``. The shards exclude nodes that are already loaded, so
    load them with ``endpoints="stored"``.
    """
    run = Run(calls.sparkSession, output)
    loadable = filter_loadable(export)

    def write_pending_shards(kind: Kind) -> DataFrame:
        join_keys = [*kind.join_key, "ts"]
        sent = from_mixed_key(
            explode_sent_records(
                filter_by_task(calls, INSERT, UPDATE, kind=kind), "request_id"
            ),
            kind,
        )
        progress = sent.groupBy(*join_keys).agg(
            bool_or("acknowledged").alias("done"),
            count_distinct("request_id").alias("times_sent"),
        )
        records = get_latest_valid_records(loadable[kind], kind).join(
            progress, join_keys, "left"
        )
        records = records.fillna({"done": False, "times_sent": 0})
        is_pending = ~col("done")
        shards = run.write(
            kind.plural,
            records.withColumn(
                "properties", when(is_pending, to_sorted_json("properties"))
            ),
            {"done": count_if("done"), "remaining": count_if(is_pending)},
            only=is_pending,
            columns=[*export_columns(kind), "times_sent"],
        )
        return shards.table.toDF(*kind.record_columns, "times_sent")

    return run.finish(union_kinds(write_pending_shards))
