"""Monitor a remote load through its request and reply streams. A reply may be read before its request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    collect_set,
    concat,
    explode,
    first,
    flatten,
    isnull,
    lit,
    sequence,
    transform,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from graphsync.functions.timestamps import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    epoch_seconds,
    floor_div,
    micros_between,
)
from graphsync.remote.calls import (
    record_identities,
    filter_by_task,
    find_positions,
    parse_usable_replies,
    with_sent_records,
)
from graphsync.remote.protocol import WRITE_VERBS, get_task_names
from graphsync.sources.files import WIDE_ROW_WRITE_OPTIONS
from graphsync.sources.runs import Run
from graphsync.sources.snapshots import Snapshot
from graphsync.streaming.micro_batches import FoldersByTable, StreamJob
from graphsync.streaming.upserts import UpsertTable

CALL_TIMES = UpsertTable(
    "calls",
    "request_id bigint, task string, sent_at timestamp_ntz, received_at timestamp_ntz",
    ["request_id"],
)

PERIOD_SECONDS = SECONDS_PER_HOUR
PERIOD_STEP_SECONDS = SECONDS_PER_HOUR // 4
# Unmatched requests keep record identities in ``sent``, unmatched replies in ``listed``. Matched calls keep neither.
CALL_STATES = UpsertTable(
    "calls",
    "request_id bigint, task string, sent_at timestamp_ntz, sent array<string>, listed array<string>",
    ["request_id"],
)
METRIC_COLUMNS = ("n_requests", "n_sent", "n_acknowledged")
METRIC_SCHEMA = f"period_start bigint, task string, {', '.join(f'{name} bigint' for name in METRIC_COLUMNS)}"


class ReplyMonitor(StreamJob):
    """Maintains a table of request and reply timestamps for each call."""

    def start(
        self,
        requests: DataFrame,
        replies: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        sent = requests.select("request_id", "task", "sent_at")
        received = replies.select("request_id", "received_at")
        return self._start(
            sent.unionByName(received, allowMissingColumns=True), trigger_interval
        )

    def statuses(self, timeout_seconds: int = 60) -> DataFrame:
        """Return each request's ``wait_us`` and ``status`` (ON_TIME, LATE or NO_REPLY). Unusable replies also count."""
        latency_us = micros_between(col("sent_at"), col("received_at"))
        status = when(latency_us.isNull(), "NO_REPLY").when(
            latency_us <= timeout_seconds * MICROS_PER_SECOND, "ON_TIME"
        )
        requests = CALL_TIMES.read(self.snapshot()).filter(col("task").isNotNull())
        return requests.select(
            "request_id",
            "task",
            latency_us.alias("wait_us"),
            status.otherwise("LATE").alias("status"),
        )

    def apply(
        self, batch_df: DataFrame, prev_snapshot: Snapshot, run: Run
    ) -> FoldersByTable:
        events = batch_df.unionByName(
            _read_prior_call_state(CALL_TIMES, prev_snapshot, batch_df)
        )
        return CALL_TIMES.upsert(prev_snapshot, run, _merge_call_events(events))


class WriteHealthMonitor(StreamJob):
    """Counts sent and acknowledged records over one-hour windows that slide every 15 minutes.

    Replies count however late they arrive, so a stream-stream join could never evict state. This job
    instead decodes each message once, on arrival, and retains record identities only until the request
    and reply are matched. Each micro-batch reads and writes state only for its own calls.
    """

    def start(
        self,
        requests: DataFrame,
        replies: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        sent = requests.select("request_id", "task", "sent_at", "payload")
        received = replies.select("request_id", "received_at", "http_status", "body")
        return self._start(
            sent.unionByName(received, allowMissingColumns=True), trigger_interval
        )

    def figures(self) -> DataFrame:
        """Return counts and ``failure_rate`` (the fraction not yet acknowledged) per window and write task."""
        failure_rate = try_divide(col("n_sent") - col("n_acknowledged"), col("n_sent"))
        return (
            self.snapshot()
            .read("figures", METRIC_SCHEMA)
            .withColumn("failure_rate", failure_rate)
        )

    def apply(
        self, batch_df: DataFrame, prev_snapshot: Snapshot, run: Run
    ) -> FoldersByTable:
        new_events = run.write(
            "arrived", _decode_call_events(batch_df), options=WIDE_ROW_WRITE_OPTIONS
        ).table
        prior_state = _read_prior_call_state(CALL_STATES, prev_snapshot, new_events)
        calls = _merge_call_events(
            new_events.unionByName(prior_state, allowMissingColumns=True)
        )

        # Count a request on arrival, and its acknowledgements once it is matched with a reply.
        acknowledged = array_compact(find_positions(col("sent"), col("listed")))
        call_metrics = calls.withColumn("acknowledged", acknowledged).select(
            "request_id",
            "task",
            "sent_at",
            when(isnull("listed"), col("sent")).alias("sent"),
            when(isnull("task"), col("listed")).alias("listed"),
            when(col("is_new"), 1).otherwise(0).alias("n_requests"),
            when(col("is_new"), array_size("sent")).otherwise(0).alias("n_sent"),
            zeroifnull(array_size("acknowledged")).alias("n_acknowledged"),
        )
        saved = run.write("measured", call_metrics, options=WIDE_ROW_WRITE_OPTIONS)

        last_start = (
            floor_div(epoch_seconds(col("sent_at")), PERIOD_STEP_SECONDS)
            * PERIOD_STEP_SECONDS
        )
        window_starts = sequence(
            last_start - PERIOD_SECONDS + PERIOD_STEP_SECONDS,
            last_start,
            lit(PERIOD_STEP_SECONDS),
        )
        increments = filter_by_task(saved.table, *WRITE_VERBS).select(
            explode(window_starts), "task", *METRIC_COLUMNS
        )
        grouped = (
            prev_snapshot.read("figures", METRIC_SCHEMA)
            .union(increments)
            .groupBy("period_start", "task")
        )
        window_metrics = run.write(
            "figures",
            grouped.agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS)),
        )
        return CALL_STATES.upsert(
            prev_snapshot, run, saved.table.drop(*METRIC_COLUMNS)
        ) | {"figures": [window_metrics.path]}


def _decode_call_events(batch_df: DataFrame) -> DataFrame:
    """Decode requests and replies into record identities, prefixed by task so that different tasks never match."""

    def task_prefixed_identities(records_col: str) -> Column:
        return transform(
            record_identities(col(records_col)),
            lambda identity: concat("task", identity),
        )

    sent = when(
        col("task").isin(get_task_names(*WRITE_VERBS)), task_prefixed_identities("sent")
    ).alias("sent")
    requests = with_sent_records(batch_df.filter("task IS NOT NULL")).select(
        "request_id", "task", "sent_at", sent
    )
    parsed_replies = parse_usable_replies(batch_df.filter("task IS NULL")).select(
        "request_id", task_prefixed_identities("reply.listed").alias("listed")
    )
    replies = parsed_replies.groupBy("request_id").agg(
        flatten(collect_set("listed")).alias("listed")
    )
    return requests.withColumn("is_new", lit(True)).unionByName(
        replies, allowMissingColumns=True
    )


def _read_prior_call_state(
    table: UpsertTable, snapshot: Snapshot, batch_df: DataFrame
) -> DataFrame:
    """Read the stored state of a batch's calls. IDs mostly increase, so a range filter skips most older files."""
    if not snapshot.version:
        return table.read(snapshot)
    request_ids = batch_df.select("request_id").distinct()
    in_range = col("request_id").between(
        *request_ids.agg(F.min("request_id"), F.max("request_id")).first()
    )
    return (
        table.read(snapshot, request_ids)
        .filter(in_range)
        .join(request_ids, "request_id", "left_semi")
    )


def _merge_call_events(events: DataFrame) -> DataFrame:
    """Merge request, reply and duplicate reply rows into one row per call."""
    first_non_null = (
        first(column, ignorenulls=True).alias(column)
        for column in events.columns
        if column != "request_id"
    )
    return events.groupBy("request_id").agg(*first_non_null)
