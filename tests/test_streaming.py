"""Tests that streaming jobs produce the same tables across micro-batches, restarts and batch replays."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from graphsync import EDGE, NODE, sync_records
from graphsync.expected import load_expected_sql
from graphsync.functions.properties import (
    to_sorted_json,
    serialize_properties,
    strip_reserved,
)
from graphsync.remote.protocol import REPLY_LOG_SCHEMA, REQUEST_LOG_SCHEMA
from graphsync.sources.dataset import Dataset
from graphsync.sources.snapshots import ConcurrentModificationError, Snapshot
from graphsync.streaming import upserts
from graphsync.streaming.intake import PendingEdgeBuffer, StreamingValidator
from graphsync.streaming.micro_batches import read_stream, read_export_stream
from graphsync.streaming.monitoring import CALL_STATES, ReplyMonitor, WriteHealthMonitor
from graphsync.streaming.sync import StreamSync
from tests.helpers import (
    fetch_sql_rows,
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    write_file,
)

EXPECTED_SQL = load_expected_sql()
NUM_BATCHES = 3


@pytest.fixture
def feed(awkward, tmp_path, monkeypatch):
    """Feed tables to a job in micro-batches, injecting a failure just before one publish and just after another."""
    original_publish = Snapshot.publish

    def fail_before_publish(snapshot, tables, **metadata):
        raise RuntimeError("stopped")

    def fail_after_publish(snapshot, tables, **metadata):
        original_publish(snapshot, tables, **metadata)
        raise RuntimeError("stopped")

    def run(start_query: Callable, *table_names: str) -> None:
        for batch_id, failing_publish in enumerate(
            [None, fail_before_publish, fail_after_publish]
        ):
            for name in table_names:
                table = pq.read_table(f"{awkward}/{name}.parquet")
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    table.take(list(range(batch_id, len(table), NUM_BATCHES))),
                    tmp_path / name / f"{batch_id}.parquet",
                )
            folders = [str(tmp_path / name) for name in table_names]
            if failing_publish:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(Snapshot, "publish", failing_publish)
                    start_query(*folders).awaitTermination()
            start_query(*folders).awaitTermination()

    return run


def content():
    return to_sorted_json(strip_reserved("properties")).alias("content")


def n_rejected(folder: str, kind) -> int:
    rejected_sql = f"SELECT 1 FROM exported WHERE kind = '{kind.name}' AND outcome NOT IN ('VALID', 'DROPPED')"
    return len(fetch_sql_rows(folder, rejected_sql))


def test_node_sync(spark, awkward, feed, tmp_path):
    store = Dataset(spark, awkward).trial_store()
    job = StreamSync(store, NODE, str(tmp_path / "job"))
    feed(
        lambda nodes_path: job.start(read_export_stream(spark, nodes_path, NODE)),
        "raw_nodes",
    )
    assert_matches_sql(
        job.table().select(*NODE.key, content(), "ts", "node_id"),
        awkward,
        EXPECTED_SQL["stream_sync_nodes"],
    )
    assert job.quarantine().count() == n_rejected(awkward, NODE)
    job.publish()
    assert collect_sorted_rows(store.read().nodes) == collect_sorted_rows(job.table())


def test_edge_sync_preserves_tombstones_across_compaction(
    spark, awkward, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_PATCHES", 1)
    job = StreamSync(Dataset(spark, awkward).trial_store(), EDGE, str(tmp_path / "job"))
    feed(
        lambda edges_path, deletes_path: job.start(
            read_export_stream(spark, edges_path, EDGE),
            read_stream(spark, deletes_path, EDGE.deletion_schema),
        ),
        "raw_edges",
        "edge_deletes",
    )
    assert_matches_sql(
        job.table().select(*EDGE.key, content(), "ts"),
        awkward,
        EXPECTED_SQL["stream_edge_changes"],
    )
    assert (
        job.table().dropna(subset=EDGE.ids).select("edge_id").distinct().count()
        == job.table().count()
    )
    assert job.quarantine().count() == n_rejected(awkward, EDGE)


def test_validation(spark, awkward, feed, tmp_path):
    job = StreamingValidator(spark, EDGE, str(tmp_path / "job"))
    feed(
        lambda edges_path: job.start(read_export_stream(spark, edges_path, EDGE)),
        "raw_edges",
    )
    assert_matches_sql(
        job.hourly_counts(), awkward, EXPECTED_SQL["stream_validate_edges"]
    )
    assert_matches_sql(
        serialize_properties(job.clean()),
        awkward,
        f"SELECT DISTINCT * FROM ({EXPECTED_SQL['normalize_edges']})",
    )
    assert job.quarantine().count() == n_rejected(awkward, EDGE)


def test_pending_edge_buffer(spark, awkward, feed, tmp_path):
    job = PendingEdgeBuffer(
        Dataset(spark, awkward).trial_store(), str(tmp_path / "job")
    )
    feed(
        lambda nodes_path, edges_path: job.start(
            read_export_stream(spark, nodes_path, NODE),
            read_export_stream(spark, edges_path, EDGE),
        ),
        "raw_nodes",
        "raw_edges",
    )
    assert_matches_sql(job.statuses(), awkward, EXPECTED_SQL["stream_hold_edges"])
    assert job.released().count() == job.released().distinct().count()


def test_edge_is_released_only_after_both_endpoints_arrive(spark, empty, tmp_path):
    job = PendingEdgeBuffer(Dataset(spark, empty).trial_store(), str(tmp_path / "job"))
    edges_path = write_file(
        tmp_path / "edges.parquet",
        EDGE.export_schema,
        [("n", "a", "n", "b", "TO", "[]", 1)],
    )
    for name, waiting_for, n_released in (("a", "target", 0), ("b", None, 1)):
        nodes_path = Path(
            write_file(
                tmp_path / "nodes" / f"{name}.parquet",
                NODE.export_schema,
                [("n", name, "[]", 9)],
            )
        ).parent
        job.start(
            read_export_stream(spark, str(nodes_path), NODE),
            read_export_stream(spark, edges_path, EDGE),
        ).awaitTermination()
        assert (
            collect_sorted_rows(job.statuses(), "waiting_for"),
            job.released().count(),
        ) == ([(waiting_for,)], n_released)


def load_node(spark, store, name: str) -> None:
    sync_records(
        store,
        make_df(
            spark,
            f"{NODE.key_schema}, properties string, ts bigint",
            [("n", name, "[]", 1)],
        ),
        NODE,
    )


def test_node_loaded_by_another_job_releases_pending_edges(spark, empty, tmp_path):
    store = Dataset(spark, empty).trial_store()
    job = PendingEdgeBuffer(store, str(tmp_path / "job"))
    nodes_path = write_file(tmp_path / "nodes.parquet", NODE.export_schema, [])
    for name, expected_released in (("a", []), ("b", [("a",)])):
        write_file(
            tmp_path / "edges" / f"{name}.parquet",
            EDGE.export_schema,
            [("n", name, "n", name, "TO", "[]", 1)],
        )
        job.start(
            read_export_stream(spark, nodes_path, NODE),
            read_export_stream(spark, str(tmp_path / "edges"), EDGE),
        ).awaitTermination()
        assert collect_sorted_rows(job.released(), "src_name") == expected_released
        load_node(spark, store, name)


def test_publish_does_not_overwrite_concurrent_changes(spark, empty, tmp_path):
    store = Dataset(spark, empty).trial_store()
    job = StreamSync(store, NODE, str(tmp_path / "job"))
    nodes_path = write_file(
        tmp_path / "nodes.parquet", NODE.export_schema, [("n", "streamed", "[]", 1)]
    )
    job.start(read_export_stream(spark, nodes_path, NODE)).awaitTermination()
    job.publish()
    job.publish()
    load_node(spark, store, "loaded")
    with pytest.raises(ConcurrentModificationError):
        job.publish()
    assert collect_sorted_rows(store.read().nodes, "node_name") == [
        ("loaded",),
        ("streamed",),
    ]


def test_write_health_upserts_only_calls_in_batch_and_clears_completed_state(
    spark, tmp_path
):
    # These calls are synthetic test data.
    record = {"nodeLabel": "n", "nodeName": "a", "timestamp": 1}
    event_time = datetime(2024, 4, 1)
    tasks = ["InsertNodes", "InsertNodes", "GetNodes"]
    requests = [
        (n, n, 1, task, event_time, json.dumps({"var": [record]}))
        for n, task in enumerate(tasks)
    ]
    reply = (
        0,
        event_time,
        200,
        json.dumps({"data": {"createNodeBulk": {"nodes": [record]}}}),
    )
    requests_path = write_file(tmp_path / "sent.parquet", REQUEST_LOG_SCHEMA, requests)
    job = WriteHealthMonitor(spark, str(tmp_path))
    for i in range(2):
        write_file(tmp_path / "got" / f"{i}.parquet", REPLY_LOG_SCHEMA, [reply])
        replies = read_stream(spark, str(tmp_path / "got"), REPLY_LOG_SCHEMA)
        job.start(
            read_stream(spark, requests_path, REQUEST_LOG_SCHEMA), replies
        ).awaitTermination()

    assert collect_sorted_rows(
        spark.read.parquet(job.snapshot().folders("calls_patches")[-1]), "request_id"
    ) == [(0,)]
    pending_calls = CALL_STATES.read(job.snapshot()).filter(
        "sent IS NOT NULL OR listed IS NOT NULL"
    )
    assert collect_sorted_rows(pending_calls, "request_id") == [(1,)]
    assert (
        collect_sorted_rows(job.figures(), "n_requests", "n_sent", "n_acknowledged")
        == [(2, 2, 1)] * 4
    )


def feed_request_logs(spark, feed, job) -> None:
    feed(
        lambda requests_path, replies_path: job.start(
            read_stream(spark, requests_path, REQUEST_LOG_SCHEMA),
            read_stream(spark, replies_path, REPLY_LOG_SCHEMA),
        ),
        "bulk_requests",
        "bulk_replies",
    )


def test_reply_timeouts(spark, awkward, feed, tmp_path):
    job = ReplyMonitor(spark, str(tmp_path / "job"))
    feed_request_logs(spark, feed, job)
    assert_matches_sql(job.statuses(), awkward, EXPECTED_SQL["stream_reply_timeouts"])


def test_write_health(spark, awkward, feed, tmp_path):
    job = WriteHealthMonitor(spark, str(tmp_path / "job"))
    feed_request_logs(spark, feed, job)
    assert_matches_sql(job.figures(), awkward, EXPECTED_SQL["stream_write_health"])


@pytest.mark.parametrize("rewrite_share", [0, 1e9], ids=["rewritten", "patches merged"])
def test_upsert_table_compacts_patches_and_keeps_latest_value(
    spark, tmp_path, monkeypatch, rewrite_share
):
    monkeypatch.setattr(upserts, "MAX_PATCHES", 2)
    monkeypatch.setattr(upserts, "REWRITE_SHARE", rewrite_share)
    table = upserts.UpsertTable("t", "k int, v int", ["k"])
    expected = {0: -1, 9: -1}
    base_path = write_file(tmp_path / "start.parquet", table.schema, expected.items())
    snapshot = Snapshot.open(spark, str(tmp_path / "table")).publish({"t": [base_path]})
    for step in range(4):
        updates = {0: step, step + 1: step}
        snapshot = snapshot.publish(
            table.upsert(
                snapshot,
                snapshot.start_run(),
                make_df(spark, table.schema, updates.items()),
            )
        )
        expected.update(updates)
        assert (
            dict(collect_sorted_rows(table.read(snapshot))) == expected
            and len(snapshot.folders("t_patches")) <= 2
        )
    assert (snapshot.folders("t") == [base_path]) == bool(rewrite_share)
