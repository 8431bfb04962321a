"""Tests for writes to a remote store, using a mock client function that returns synthetic responses."""

from __future__ import annotations

import io
import json
import math
import time
import urllib.error
import urllib.request
import uuid
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from graphsync import (
    EDGE,
    NODE,
    Remote,
    diff_graphs,
    graphql_client,
    load_graph_remote,
    look_up_remote,
    preview_remote_load,
    read_shards,
    refresh_mirror,
    replicate_changes,
    write_with_retry,
)
from graphsync.functions.keys import from_mixed_key
from graphsync.model import KINDS
from graphsync.operators.validation import get_valid_records
from graphsync.remote import audits, encoding, queries, recovery, waves
from graphsync.remote.calls import explode_reply_records, explode_sent_keys
from graphsync.remote.delivery import JournalMismatchError
from graphsync.remote.protocol import TASKS, get_task_name
from graphsync.sources.dataset import Dataset
from tests.helpers import (
    fetch_sql_rows,
    entries,
    make_df,
    collect_sorted_rows,
    text,
    write_dataset,
)

parametrize_by_kind = pytest.mark.parametrize("kind", KINDS, ids=lambda kind: kind.name)


def make_recording_client(folder: Path, respond=lambda task, record, attempt: record):
    """Return a mock client that logs each call to a file in ``folder``.

    The response contains ``respond(...)`` for each record sent, omitting falsy results.
    """
    folder.mkdir(exist_ok=True)
    response_fields = {
        name: (task.field, task.kind.plural) for name, task in TASKS.items()
    }

    def client(task, payload, attempt):
        sent = json.loads(payload)["var"]
        (folder / f"{time.time_ns()}-{uuid.uuid4().hex}").write_text(
            json.dumps([task, attempt, sent])
        )
        returned = [
            result for record in sent if (result := respond(task, record, attempt))
        ]
        field, plural = response_fields[task]
        counts = {
            "successCount": len(returned),
            "failureCount": len(sent) - len(returned),
        }
        return 200, json.dumps(
            {"data": {field: {**counts, "status": "SUCCESS", plural: returned}}}
        )

    return client


def read_recorded_calls(folder: Path) -> list[list]:
    return [json.loads(path.read_text()) for path in sorted(folder.iterdir())]


def read_recorded_timestamps(folder: Path) -> list[tuple[int, list[int]]]:
    return [
        (attempt, [record["timestamp"] for record in sent])
        for _, attempt, sent in read_recorded_calls(folder)
    ]


def make_numbered_records(spark, kind, count):
    rows = [
        (
            *("label", f'n"{n}', "label", "\u00e9", "LINK")[: len(kind.key)],
            entries("a,b=\n"),
            n,
        )
        for n in range(count)
    ]
    return make_df(spark, kind.record_schema, rows).coalesce(1)


@pytest.mark.parametrize(
    ("count", "sizes"), [(0, []), (1, [1]), (1_000, [1_000]), (1_001, [1_000, 1])]
)
def test_requests_are_full_except_the_last_and_never_empty(
    spark, tmp_path, count, sizes
):
    remote = Remote(
        spark, make_recording_client(tmp_path / "seen"), str(tmp_path / "journal")
    )
    outcomes = write_with_retry(
        remote, make_numbered_records(spark, NODE, count), "InsertNodes"
    )
    assert [len(sent) for _, _, sent in read_recorded_calls(tmp_path / "seen")] == sizes
    assert outcomes.counts["node_attempt_1"]["SUCCESS"] == count


@parametrize_by_kind
def test_retries_only_unacknowledged_records_once(spark, tmp_path, kind):
    def respond(task, record, attempt):
        ts = record["timestamp"]
        if ts == 2 or (ts == 1 and attempt == 1):
            return None
        return {**record, "timestamp": 99 if ts == 3 and attempt == 1 else str(ts)}

    remote = Remote(
        spark,
        make_recording_client(tmp_path / "seen", respond),
        str(tmp_path / "journal"),
    )
    records = make_numbered_records(spark, kind, 4)
    result = write_with_retry(remote, records, get_task_name("Update", kind))

    (_, _, first_batch), (_, _, retry_batch) = read_recorded_calls(tmp_path / "seen")
    assert retry_batch == first_batch[1:]
    assert collect_sorted_rows(result.table.filter("attempt = 2"), "ts", "status") == [
        (1, "SUCCESS"),
        (2, "FAILED"),
        (3, "SUCCESS"),
    ]
    failures = read_shards(spark, result.outputs[f"{kind.name}_failures"].path, kind)
    assert collect_sorted_rows(
        get_valid_records(failures, kind)
    ) == collect_sorted_rows(records.filter("ts = 2"))
    assert collect_sorted_rows(
        recovery.find_failed_records(remote.calls()), "ts", "attempts", "cause"
    ) == [(2, 2, "REFUSED")]
    assert audits.find_reply_anomalies(remote.calls()).isEmpty()


def test_client_error_fails_request_without_failing_job(spark, tmp_path):
    client = make_recording_client(
        tmp_path / "seen",
        lambda task, record, attempt: 1 / record["timestamp"] and record,
    )
    remote = Remote(spark, client, str(tmp_path / "journal"), batch_size=2)
    outcomes = write_with_retry(
        remote, make_numbered_records(spark, NODE, 3), "DeleteNodes"
    ).table
    assert collect_sorted_rows(outcomes, "ts", "status") == [
        *[(0, "FAILED")] * 2,
        *[(1, "FAILED")] * 2,
        (2, "SUCCESS"),
    ]


@pytest.mark.parametrize("task", ["InsertThings", "GetNodes"])
def test_rejects_unsupported_tasks_before_sending(spark, tmp_path, task):
    remote = Remote(
        spark, make_recording_client(tmp_path / "seen"), str(tmp_path / "journal")
    )
    with pytest.raises(ValueError, match=task):
        write_with_retry(remote, make_numbered_records(spark, NODE, 1), task)
    assert read_recorded_calls(tmp_path / "seen") == []


def test_restart_does_not_resend_journaled_requests(spark, tmp_path):
    journal = tmp_path / "journal"

    def crash_after_first_commit(task, record, attempt):
        if record["timestamp"] == 3:
            deadline = time.time() + 60
            while (
                not list(journal.glob("calls/*/*/*/part-*")) and time.time() < deadline
            ):
                time.sleep(0.05)
            raise SystemExit("stopped")
        return None if record["timestamp"] == 1 else record

    records = spark.range(0, 4, 1, 2).selectExpr(
        "'n' AS node_label", "string(id) AS node_name", "id AS ts"
    )
    records = records.withColumn(
        "properties", expr("array(named_struct('name', 'a', 'value', 'b'))")
    )
    crashing_remote = Remote(
        spark,
        make_recording_client(tmp_path / "before", crash_after_first_commit),
        str(journal),
    )
    with pytest.raises(Exception, match="stopped"):
        write_with_retry(crashing_remote, records, "InsertNodes")

    for folder, expected in (("after", [(1, [2, 3]), (2, [1])]), ("again", [])):
        result = write_with_retry(
            Remote(spark, make_recording_client(tmp_path / folder), str(journal)),
            records,
            "InsertNodes",
        )
        assert read_recorded_timestamps(tmp_path / folder) == expected
        assert collect_sorted_rows(result.table.filter("status = 'SUCCESS'"), "ts") == [
            (0,),
            (1,),
            (2,),
            (3,),
        ]


def test_journal_rejects_mismatched_task_or_records(spark, tmp_path):
    remote = Remote(
        spark, make_recording_client(tmp_path / "seen"), str(tmp_path / "journal")
    )
    records = make_numbered_records(spark, NODE, 3)
    write_with_retry(remote, records, "InsertNodes")
    for input_df, task in (
        (records, "DeleteNodes"),
        (records.union(records), "InsertNodes"),
    ):
        with pytest.raises(JournalMismatchError):
            write_with_retry(remote, input_df, task)
    assert read_recorded_timestamps(tmp_path / "seen") == [(1, [0, 1, 2])]


def test_throttled_write_resumes_after_crash_and_preserves_duplicates(spark, tmp_path):
    first_run_dir = tmp_path / "before"

    def crash_on_third_call(task, record, attempt):
        if len(list(first_run_dir.iterdir())) == 3:
            raise SystemExit("stopped")
        return record

    records = make_numbered_records(spark, NODE, 2).union(
        make_numbered_records(spark, NODE, 2)
    )
    options = {
        "journal": str(tmp_path / "journal"),
        "batch_size": 1,
        "max_in_flight": 1,
        "calls_per_task": 1,
    }
    with pytest.raises(Exception, match="stopped"):
        crashing_remote = Remote(
            spark, make_recording_client(first_run_dir, crash_on_third_call), **options
        )
        write_with_retry(crashing_remote, records, "InsertNodes")
    result = write_with_retry(
        Remote(spark, make_recording_client(tmp_path / "after"), **options),
        records,
        "InsertNodes",
    )
    assert len(read_recorded_calls(tmp_path / "after")) == 2
    assert (
        collect_sorted_rows(result.table, "ts", "status")
        == [(0, "SUCCESS")] * 2 + [(1, "SUCCESS")] * 2
    )


@pytest.fixture
def shop(spark, tmp_path) -> Dataset:
    nodes = ["same", "changed", "new", "refused", "unsure"]
    folder = write_dataset(
        tmp_path / "shop",
        raw_nodes=[
            *(("n", name, text("a=1"), 5) for name in nodes),
            ("n", "only stored", None, 5),
            ("n", "bad", "[", 5),
        ],
        raw_edges=[
            ("n", "same", "n", name, "TO", "[]", 5)
            for name in [*nodes, "only stored", "not exported"]
        ],
    )
    return Dataset(spark, folder)


def make_shop_client(folder: Path):
    stored = {"same": "1", "changed": "2", "only stored": "3", "not exported": "4"}

    def respond(task, record, attempt):
        name = record.get("nodeName")
        if task == "GetNodes":
            if name == "unsure":
                raise TimeoutError
            return name in stored and {
                **record,
                "nodeId": name,
                "properties": [{"name": "a", "value": stored[name]}],
            }
        if task == "GetEdges":
            return record["nodeNameTo"] == "same" and {
                **record,
                "edgeId": "loop",
                "properties": [],
            }
        return name != "refused" and record

    return make_recording_client(folder, respond)


def test_remote_load_sends_only_changes_and_nodes_before_edges(spark, shop, tmp_path):
    remote = Remote(
        spark,
        make_shop_client(tmp_path / "seen"),
        str(tmp_path / "journal"),
        batch_size=1,
        max_in_flight=2,
    )
    result = load_graph_remote(remote, shop.export_path(NODE), shop.export_path(EDGE))

    assert collect_sorted_rows(
        result.table.selectExpr(
            "kind", "coalesce(dst_name, name)", "action", "attempts", "status"
        )
    ) == [
        ("edge", "changed", "C", 1, "SUCCESS"),
        ("edge", "new", "C", 1, "SUCCESS"),
        ("edge", "only stored", "C", 1, "SUCCESS"),
        ("edge", "refused", "C", 0, "MISSING_ENDPOINT"),
        ("edge", "same", "S", 0, "SKIPPED"),
        ("edge", "unsure", "C", 0, "LOOKUP_FAILED"),
        ("node", "changed", "U", 1, "SUCCESS"),
        ("node", "new", "C", 1, "SUCCESS"),
        ("node", "refused", "C", 2, "FAILED"),
        ("node", "same", "S", 0, "SKIPPED"),
        ("node", "unsure", "F", 0, "LOOKUP_FAILED"),
    ]
    calls = read_recorded_calls(tmp_path / "seen")
    is_edge_call = [task.endswith("Edges") for task, _, _ in calls]
    assert is_edge_call == sorted(is_edge_call)
    assert collect_sorted_rows(result.outputs["node_failures"].table, "nodename") == [
        ("refused",)
    ]
    assert collect_sorted_rows(
        result.outputs["node_rows"].part("rejected"), "node_name"
    ) == [("bad",)]

    rerun = load_graph_remote(remote, shop.export_path(NODE), shop.export_path(EDGE))
    assert (
        collect_sorted_rows(rerun.table),
        read_recorded_calls(tmp_path / "seen"),
    ) == (collect_sorted_rows(result.table), calls)


def test_incremental_remote_load_looks_up_endpoints_missing_from_export(
    spark, shop, tmp_path
):
    remote = Remote(
        spark,
        make_shop_client(tmp_path / "seen"),
        str(tmp_path / "journal"),
        batch_size=1,
    )
    result = load_graph_remote(remote, [], shop.export_path(EDGE), endpoints="stored")
    sent = collect_sorted_rows(result.table.filter("status = 'SUCCESS'"), "dst_name")
    assert sent == [("changed",), ("not exported",), ("only stored",)]


def test_preview_is_read_only_and_distinguishes_lookup_failure_from_not_found(
    spark, shop, tmp_path
):
    remote = Remote(
        spark,
        make_shop_client(tmp_path / "seen"),
        str(tmp_path / "journal"),
        batch_size=1,
    )
    result = preview_remote_load(remote, shop.export_path(NODE), shop.export_path(EDGE))
    assert collect_sorted_rows(
        from_mixed_key(result.table, NODE), "node_name", "action", "node_id"
    ) == [
        ("changed", "U", "changed"),
        ("new", "C", None),
        ("refused", "C", None),
        ("same", "S", "same"),
        ("unsure", "F", None),
    ]
    assert result.counts["edge_lookups"] == {
        "rows": 6,
        "SUCCESS": 1,
        "NOT_FOUND": 5,
        "LOOKUP_FAILED": 0,
    }
    assert {task for task, _, _ in read_recorded_calls(tmp_path / "seen")} == {
        "GetNodes",
        "GetEdges",
    }


def test_lookup_deduplicates_keys_and_batches_by_label(spark, tmp_path):
    keys = make_df(
        spark,
        NODE.key_schema,
        [("a", "same"), ("b", "same"), ("a", "new"), ("a", "new"), ("a", None)],
    )
    result = look_up_remote(
        Remote(spark, make_shop_client(tmp_path / "seen"), str(tmp_path / "journal")),
        keys,
        NODE,
    )
    assert collect_sorted_rows(
        result.table, *NODE.key, "status", "stored_properties"
    ) == [
        ("a", "new", "NOT_FOUND", None),
        ("a", "same", "SUCCESS", "a=1"),
        ("b", "same", "SUCCESS", "a=1"),
    ]
    labels = [
        [key["nodeLabel"] for key in sent]
        for _, _, sent in read_recorded_calls(tmp_path / "seen")
    ]
    assert sorted(labels) == [["a", "a"], ["b"]]


def make_fixed_id_client(folder: Path, refused: dict[str, str] | None = None):
    """Return a mock client that acknowledges records with the ID "given", unless they match a ``refused`` field value."""
    ids = dict.fromkeys((*NODE.wire_ids, *EDGE.wire_ids), "given")

    def respond(task, record, attempt):
        return all(
            record.get(field) != value for field, value in (refused or {}).items()
        ) and {**record, **ids}

    return make_recording_client(folder, respond)


def test_load_with_mirror_returns_ids_and_is_noop_after_refresh(
    spark, awkward, tmp_path
):
    data = Dataset(spark, awkward)
    mirror = data.trial_store()
    shards = [data.export_path(kind) for kind in KINDS]
    first_remote, second_remote = (
        Remote(
            spark, make_fixed_id_client(tmp_path / name), str(tmp_path / f"{name} log")
        )
        for name in "ab"
    )
    written = (
        load_graph_remote(first_remote, *shards, mirror.read())
        .outputs["statuses"]
        .table.filter("status = 'SUCCESS'")
    )
    expected_sql = "SELECT kind, name, dst_name, action, ts, 'given' FROM synced WHERE mode = 'exported' AND action != 'S'"
    actual = collect_sorted_rows(
        written, "kind", "name", "dst_name", "action", "ts", "record_id"
    )
    assert Counter(actual) == Counter(fetch_sql_rows(awkward, expected_sql))

    first_refresh = collect_sorted_rows(
        refresh_mirror(mirror, first_remote.calls()).table
    )
    assert (
        collect_sorted_rows(refresh_mirror(mirror, first_remote.calls()).table)
        == first_refresh
    )
    load_graph_remote(second_remote, *shards, mirror.read())
    assert read_recorded_calls(tmp_path / "b") == []


def test_replication_writes_in_dependency_order_and_prevents_dangling_edges(
    spark, tmp_path
):
    def make_nodes(*specs):
        return [
            (name, "n", name, entries(properties), None) for name, properties in specs
        ]

    def make_edges(*targets):
        return [
            (target, "", "", "n", "hub", "n", target, "TO", [], 1) for target in targets
        ]

    folder = write_dataset(
        tmp_path / "graphs",
        stored_nodes=make_nodes(("hub", "a=1"), ("gone", ""), ("stuck", "")),
        stored_edges=make_edges("gone", "stuck"),
        later_nodes=make_nodes(("hub", "a=2"), ("new", ""), ("refused", "")),
        later_edges=make_edges("new", "refused", "nowhere"),
    )
    current_store, desired_store = (
        Dataset(spark, folder).trial_store(prefix) for prefix in ("stored", "later")
    )
    client = make_fixed_id_client(
        tmp_path / "seen", refused={"nodeName": "refused", "nodeNameTo": "stuck"}
    )
    remote = Remote(spark, client, str(tmp_path / "journal"))
    result = replicate_changes(remote, current_store.read(), desired_store.read())

    assert collect_sorted_rows(
        result.table.selectExpr(
            "task", "coalesce(dst_name, name)", "attempts", "status", "record_id"
        )
    ) == [
        ("DeleteEdges", "gone", 1, "SUCCESS", "given"),
        ("DeleteEdges", "stuck", 2, "FAILED", None),
        ("DeleteNodes", "gone", 1, "SUCCESS", "given"),
        ("DeleteNodes", "stuck", 0, "WITHHELD", None),
        ("InsertEdges", "new", 1, "SUCCESS", "given"),
        ("InsertEdges", "nowhere", 0, "WITHHELD", None),
        ("InsertEdges", "refused", 0, "WITHHELD", None),
        ("InsertNodes", "new", 1, "SUCCESS", "given"),
        ("InsertNodes", "refused", 2, "FAILED", None),
        ("UpdateNodes", "hub", 1, "SUCCESS", "given"),
    ]
    phases = [
        {"DeleteEdges": 0, "InsertEdges": 2}.get(task, 1)
        for task, _, _ in read_recorded_calls(tmp_path / "seen")
    ]
    assert phases == sorted(phases)
    assert ("InsertNodes", 2, 0, 1) in collect_sorted_rows(
        result.outputs["summary"].table
    )

    refresh_mirror(current_store, remote.calls())
    remaining_diff = diff_graphs(
        current_store.read(), desired_store.read()
    ).table.filter("change != 'ID_CHANGED'")
    assert collect_sorted_rows(
        remaining_diff, "name", "dst_name"
    ) == collect_sorted_rows(result.outputs["unsent"].table, "name", "dst_name")


def test_graphql_client_posts_operation_and_returns_error_status(monkeypatch):
    requests = []

    def raise_rate_limit_error(request, timeout):
        requests.append(request)
        raise urllib.error.HTTPError(
            request.full_url, 429, "", None, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_rate_limit_error)
    client = graphql_client("https://graph.invalid/api", headers={"X-Team": "data"})
    assert client("UpdateEdges", '{"var":[{"timestamp":1}]}', 1) == (429, "slow down")
    body = json.loads(requests[0].data)
    assert body["variables"] == {"var": [{"timestamp": 1}]}
    assert body["query"].startswith(
        "mutation UpdateEdges($var: [EdgeInput!]!) { updateEdgeBulk(input: $var) {"
    )
    assert requests[0].get_header("X-team") == "data"
    assert "($var: [GetNodeInput!]!)" in TASKS["GetNodes"].document
    assert "properties { name value }" in TASKS["GetNodes"].document


@pytest.mark.parametrize("batch_size", [1, 7, 1_000])
def test_batches_are_bounded_in_size_and_count_and_contain_all_records(
    spark, awkward, batch_size
):
    result = encoding.write_request_batches(
        Dataset(spark, awkward).export(), batch_size=batch_size
    )
    assert collect_sorted_rows(result.table, "wire_record") == collect_sorted_rows(
        queries.wire_payloads(spark, awkward), "wire_record"
    )
    batch_ids = []
    for kind in KINDS:
        records_by_batch = defaultdict(list)
        for batch_id, record in collect_sorted_rows(
            from_mixed_key(result.table, kind), "batch_id", "wire_record"
        ):
            records_by_batch[batch_id].append(json.loads(record))
        payloads = collect_sorted_rows(
            result.outputs[f"{kind.name}_payloads"].table, "batch_id", "payload"
        )
        assert {
            batch_id: json.loads(payload)["var"] for batch_id, payload in payloads
        } == records_by_batch
        sizes = [len(records) for records in records_by_batch.values()]
        assert max(sizes) <= batch_size and len(sizes) <= 2 * math.ceil(
            sum(sizes) / batch_size
        )
        batch_ids += records_by_batch
    assert len(batch_ids) == len(set(batch_ids))


def test_payloads_contain_all_records(spark, marketplace):
    batches = queries.batch_records(spark, marketplace).collect()
    assert all(
        len(json.loads(batch.payload)["var"]) == batch.n_records <= 1_000
        for batch in batches
    )
    assert [(sum(batch.n_records for batch in batches),)] == fetch_sql_rows(
        marketplace, "SELECT count(*) FROM latest"
    )


def test_unusable_replies_are_quarantined_with_their_body(spark, awkward):
    data = Dataset(spark, awkward)
    quarantine = (
        recovery.decode_replies(data.requests(), data.replies())
        .outputs["replies"]
        .part("unusable")
    )
    expected_sql = """SELECT DISTINCT request_id, body
                  FROM bulk_replies ANTI JOIN (FROM calls WHERE result NOT NULL) USING (request_id)"""
    assert collect_sorted_rows(quarantine, "request_id", "body") == sorted(
        fetch_sql_rows(awkward, expected_sql)
    )


def test_resume_load_writes_remaining_records_as_shards(spark, marketplace):
    data = Dataset(spark, marketplace)
    result = recovery.resume_load(data.export(), queries.logged_calls(data))
    for kind in KINDS:
        counts = result.counts[kind.plural]
        shards = read_shards(spark, result.outputs[kind.plural].path, kind)
        assert get_valid_records(shards, kind).count() == counts["remaining"]
        assert 0 < counts["done"] == counts["rows"] - counts["remaining"]


def assert_valid_schedule(schedule, keys, writers):
    assert sorted(row[:5] for row in schedule) == sorted(keys)
    writers_by_wave_node = defaultdict(set)
    loads = defaultdict(Counter)
    degrees = Counter()
    for row in schedule:
        assert 0 <= row.wave < 4 * writers and 0 <= row.writer < writers
        loads[row.wave][row.writer] += 1
        for node in {row[:2], row[2:4]}:
            writers_by_wave_node[row.wave, node].add(row.writer)
            degrees[node] += 1
    assert all(len(writer_ids) == 1 for writer_ids in writers_by_wave_node.values())
    assert (
        sum(max(load.values()) for load in loads.values())
        <= 2 * (len(keys) / writers + max(degrees.values())) + 100
    )


@pytest.mark.parametrize("dataset", ["awkward", "marketplace"])
def test_write_schedule_is_conflict_free_and_balanced(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    keys = fetch_sql_rows(
        folder,
        "SELECT label, name, dst_label, dst_name, edge_label FROM latest WHERE kind = 'edge'",
    )
    assert_valid_schedule(
        queries.schedule_edge_writes(spark, folder).collect(), keys, writers=8
    )


@pytest.mark.parametrize(
    ("writers", "hubs"), [(1, 2), (3, 1), (8, 8), (8, 16), (8, 40)]
)
def test_write_schedule_balances_equal_degree_hubs(spark, writers, hubs):
    keys = [("leaf", str(n), "hub", str(n % hubs), "AT") for n in range(8_000)]
    edges_df = make_df(
        spark,
        f"{EDGE.key_schema}, properties string, ts bigint",
        [(*key, "[]", 1) for key in keys],
    )
    assert_valid_schedule(
        waves.assign_waves(edges_df, writers).collect(), keys, writers
    )


GRAPH_SHAPES = {
    "matching": lambda size: [(2 * n, 2 * n + 1, 0) for n in range(size)],
    "chain": lambda size: [(n, n + 1, 0) for n in range(size)],
    "grid": lambda size: [
        (n, n + step, 0) for n in range(size // 2) for step in (1, 32)
    ],
    "parallel": lambda size: [(n // 100, -1 - n // 100, n % 100) for n in range(size)],
}


@pytest.mark.parametrize("size", [100, 512, 10_000])
@pytest.mark.parametrize("shape", GRAPH_SHAPES)
def test_write_schedule_balances_structured_graphs(spark, shape, size):
    keys = [
        ("n", f"a{src:05d}", "n", f"a{dst:05d}", f"TO {label}")
        for src, dst, label in GRAPH_SHAPES[shape](size)
    ]
    edges_df = make_df(
        spark,
        f"{EDGE.key_schema}, properties string, ts bigint",
        [(*key, "[]", 1) for key in keys],
    )
    assert_valid_schedule(waves.assign_waves(edges_df).collect(), keys, writers=8)


def test_parsing_payloads_and_replies_preserves_numeric_literals(spark):
    numbers = [
        "19.90",
        "0.0001",
        "-1E+2",
        "1e400",
        "0.12345678901234567891",
        "7",
        '{"unit":"kg","value":1.50}',
    ]
    embedded_json = '{"value":1.50}'
    expected = {
        **{number: number for number in numbers},
        json.dumps(embedded_json): embedded_json,
        "null": None,
    }
    rows = []
    for value in [*expected, "01.5", "1.", "1.5e"]:
        records = (
            '[{"nodeLabel": "n", "timestamp": 1, "properties": [{"name": "p", "value" : '
            + value
            + "}]}]"
        )
        body = (
            '{"data": {"' + TASKS["GetNodes"].field + '": {"nodes": ' + records + "}}}"
        )
        rows.append((value, "GetNodes", '{"var": ' + records + "}", 200, body))
    calls = make_df(
        spark,
        "spelled string, task string, payload string, http_status int, body string",
        rows,
    )

    for decoded in explode_sent_keys(
        calls, "spelled", properties=True
    ), explode_reply_records(calls, "spelled"):
        assert (
            dict(decoded.selectExpr("spelled", "properties[0].value").collect())
            == expected
        )
