"""Tests for batch job outputs and the resulting stored graph. Malformed rows are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from graphsync import (
    EDGE,
    NODE,
    Graph,
    GraphStore,
    load_export,
    load_graph,
    read_export,
    sync_records,
)
from graphsync.model import KINDS
from graphsync.operators.validation import RejectedRowsError, get_latest_valid_records
from graphsync.plans import (
    comparison,
    deletes,
    dry_runs,
    extracts,
    load,
    merging,
    writes,
)
from graphsync.profiling.integrity import audit_stored_edges
from graphsync.sources.dataset import Dataset
from graphsync.sources.store import GraphNotFoundError
from tests.helpers import (
    fetch_sql_rows,
    entries,
    make_df,
    collect_sorted_rows,
    text,
    write_dataset,
)

LIKES = ("user", "a", "item", "x", "LIKES")


@pytest.fixture
def shop(spark, tmp_path) -> Dataset:
    dataset_dir = write_dataset(
        tmp_path / "shop",
        stored_nodes=[
            ("n1", "user", "a", entries("a=1,b=2,source=bulk"), 1),
            ("n2", "item", "x", [], 1),
        ],
        stored_edges=[("e1", "n1", "n2", *LIKES, entries("stars=1"), 1)],
        raw_nodes=[
            ("user", "a", text("a=9"), 5),
            ("item", "x", "[]", 5),
            ("user", "b", "[]", 5),
            ("item", "empty", None, 5),
            ("item", "broken", "[{", 5),
        ],
        raw_edges=[
            (*LIKES, text("stars=5"), 5),
            ("user", "b", "item", "x", "LIKES", "[]", 5),
            ("user", "b", "item", "empty", "LIKES", "[]", 5),
            ("user", "b", "item", "unknown", "LIKES", "[]", 5),
            ("user", "b", "item", "x", "OWNS", "[]", None),
        ],
    )
    return Dataset(spark, dataset_dir)


def collect_graph_rows(graph: Graph) -> list[list[tuple]]:
    return [collect_sorted_rows(graph[kind], *kind.stored_columns) for kind in KINDS]


def test_load_writes_graph_side_outputs_and_report(shop):
    store = shop.trial_store()
    result = load_graph(store, shop.export_path(NODE), shop.export_path(EDGE))

    graph = store.read()
    assert collect_sorted_rows(graph.nodes, "node_name", "properties", "ts") == [
        ("a", "a=9,source=bulk", 5),
        ("b", "", 5),
        ("x", "", 1),
    ]
    assert collect_sorted_rows(graph.edges, "src_name", "dst_name", "properties") == [
        ("a", "x", "stars=5"),
        ("b", "x", ""),
    ]
    assert audit_stored_edges(graph).isEmpty()

    node_output = result.outputs["node_rows"]
    edge_output = result.outputs["edge_rows"]
    assert collect_sorted_rows(
        node_output.part("rejected"), "node_name", "outcome", "text"
    ) == [("broken", "BAD_PROPERTIES", "[{")]
    assert collect_sorted_rows(
        edge_output.part("rejected"), "edge_label", "outcome"
    ) == [("OWNS", "BAD_TIMESTAMP")]
    changes = result.outputs["edge_changes"]
    assert collect_sorted_rows(
        changes.part("filtered"), "edge_id", "dst_name", "properties", "ts"
    ) == [(None, "unknown", "", 5)]
    assert collect_sorted_rows(
        changes.part("detached"), "edge_id", "dst_name", "properties", "ts"
    ) == [(None, "empty", "", 5)]
    assert result.counts["nodes"] == {"rows": 3, "C": 1, "U": 1, "S": 1, "K": 0}
    assert (
        node_output.rows,
        node_output.counts["DROPPED"],
        edge_output.rows,
        changes.counts["filtered"],
    ) == (5, 1, 5, 1)


def test_load_is_idempotent(spark, awkward, tmp_path):
    store = GraphStore(spark, str(tmp_path / "new graph"))
    export = Dataset(spark, awkward).export()
    load_export(store, export)
    rerun_result = load_export(
        store, Graph(export.nodes.repartition(3), export.edges.repartition(5))
    )
    assert collect_graph_rows(store.read(version=1)) == collect_graph_rows(
        store.read(version=2)
    )
    assert [
        rerun_result.counts[kind.plural][action] for kind in KINDS for action in "CUK"
    ] == [0] * 6
    assert store.snapshot(version=1).tables == store.snapshot(version=2).tables
    assert audit_stored_edges(store.read()).isEmpty()


def test_strict_load_fails_before_writing(spark, shop, tmp_path):
    with pytest.raises(RejectedRowsError, match="'BAD_PROPERTIES': 1"):
        load_export(
            GraphStore(spark, str(tmp_path / "graph")), shop.export(), on_error="fail"
        )
    with pytest.raises(RejectedRowsError, match="'BAD_TIMESTAMP': 1"):
        dry_runs.validate_rows(
            shop.rows(EDGE), EDGE, str(tmp_path / "checked"), on_error="fail"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["shop"]


@pytest.mark.parametrize("setting", ["on_error", "endpoints"])
def test_load_rejects_invalid_setting_value(shop, setting):
    with pytest.raises(ValueError, match=setting):
        load_export(shop.trial_store(), shop.export(), **{setting: "other"})


def test_interrupted_load_commits_nothing_and_retry_produces_same_graph(
    shop, monkeypatch
):
    baseline_store = shop.trial_store()
    interrupted_store = shop.trial_store()
    load_export(baseline_store, shop.export())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(load, "latest_with_endpoints", lambda *_: 1 / 0)
        load_export(interrupted_store, shop.export())
    assert collect_graph_rows(interrupted_store.read()) == collect_graph_rows(
        shop.graph()
    )
    load_export(interrupted_store, shop.export())
    assert collect_graph_rows(interrupted_store.read()) == collect_graph_rows(
        baseline_store.read()
    )


def test_sync_writes_change_set_and_publishes_only_stored_columns(spark, shop):
    store = shop.trial_store()
    changes_df = (
        sync_records(store, shop.rows(NODE), NODE).outputs["node_changes"].table
    )
    assert collect_sorted_rows(changes_df, "node_name", "action", "properties") == [
        ("a", "U", "a=9,source=bulk"),
        ("a", "replaced", "a=1,b=2,source=bulk"),
        ("b", "C", ""),
        ("x", "S", None),
    ]
    published_columns = {
        tuple(spark.read.parquet(path).columns)
        for path in store.snapshot().folders("nodes")
    }
    assert published_columns == {NODE.stored_columns}


@pytest.mark.usefixtures("no_broadcast")
def test_sync_without_broadcast_preserves_stored_skipped_untouched_and_detached_edges(
    spark, tmp_path
):
    def edge_key(dst_name):
        return "user", "a", "user", dst_name, "KNOWS"

    dataset_dir = write_dataset(
        tmp_path,
        stored_nodes=[(name, "user", name, [], 1) for name in "acksu"],
        stored_edges=[
            (f"e{name}", "a", name, *edge_key(name), entries("v=1"), 1)
            for name in "dksu"
        ],
        raw_edges=[
            (*edge_key(name), text("v=1" if name == "s" else "v=2"), 5)
            for name in "cdsu"
        ],
    )
    dataset = Dataset(spark, dataset_dir)
    store = dataset.trial_store()
    result = sync_records(store, dataset.rows(EDGE), EDGE)
    assert collect_sorted_rows(store.read().edges, "dst_id", "properties", "ts") == [
        ("c", "v=2", 5),
        ("d", "v=1", 1),
        ("k", "v=1", 1),
        ("s", "v=1", 1),
        ("u", "v=2", 5),
    ]
    changes = result.outputs["edge_changes"]
    assert collect_sorted_rows(
        changes.part("detached"), "edge_id", "dst_id", "properties"
    ) == [(None, None, "v=2")]
    assert collect_sorted_rows(
        changes.part("replaced"), "edge_id", "dst_id", "properties"
    ) == [("eu", "u", "v=1")]
    assert result.counts["edges"] == {"rows": 5, "C": 1, "U": 1, "S": 1, "K": 2}
    tables = store.snapshot().tables
    sync_records(store, dataset.rows(EDGE), EDGE)
    assert store.snapshot().tables == tables


def node_rows(spark, *rows):
    return make_df(spark, f"{NODE.key_schema}, properties string, ts bigint", rows)


def test_insert_only_sync_appends(spark, shop):
    store = shop.trial_store()
    sync_records(
        store, node_rows(spark, ("user", "new", "[]", 5), ("item", "x", "[]", 5)), NODE
    )
    assert store.snapshot().folders("nodes")[:-1] == store.snapshot(version=1).folders(
        "nodes"
    )
    assert collect_sorted_rows(store.read().nodes, "node_name") == [
        ("a",),
        ("new",),
        ("x",),
    ]


def test_sync_skips_numeric_literal_matching_stored_string(spark, tmp_path):
    numbers = ["19.90", "0.0001", "12345678.5", "0.12345678901234567891", "1e400"]
    stored_nodes = [
        (number, "item", number, entries(f"price={number}"), 1) for number in numbers
    ]
    store = Dataset(
        spark, write_dataset(tmp_path, stored_nodes=stored_nodes)
    ).trial_store()
    incoming_df = node_rows(
        spark,
        *(
            ("item", number, f'[{{"name":"price","value":{number}}}]', 5)
            for number in numbers
        ),
    )
    assert sync_records(store, incoming_df, NODE).counts["nodes"]["S"] == len(numbers)


def test_read_delete_and_sync_require_existing_graph(spark, shop, tmp_path):
    store = GraphStore(spark, str(tmp_path / "mistyped"))
    for job in (
        store.read,
        lambda: deletes.delete_graph(store),
        lambda: sync_records(store, shop.rows(NODE), NODE),
    ):
        with pytest.raises(GraphNotFoundError, match="mistyped"):
            job()


def test_diff_graphs_compares_store_versions(shop):
    store = shop.trial_store()
    load_export(store, shop.export())
    old, new = store.read(version=1), store.read()
    for graphs, change_type in (((old, new), "ADDED"), ((new, old), "REMOVED")):
        labels = (("edge", "LIKES"), ("node", "user"))
        expected = sorted(
            (*label, change, 1)
            for label in labels
            for change in (change_type, "CHANGED")
        )
        assert (
            collect_sorted_rows(
                comparison.diff_graphs(*graphs).outputs["summary"].table
            )
            == expected
        )
    assert comparison.diff_graphs(new, store.read()).table.isEmpty()


@pytest.mark.parametrize("kind", KINDS, ids=lambda kind: kind.name)
def test_rollback_restores_table_and_is_idempotent(spark, awkward, kind):
    dataset = Dataset(spark, awkward)
    store = dataset.trial_store()
    undo_log = (
        sync_records(store, dataset.rows(kind), kind, keep_undo_log=True)
        .outputs["undo_log"]
        .table
    )
    assert collect_graph_rows(store.read()) != collect_graph_rows(dataset.graph())
    for _ in range(2):
        load.roll_back(store, undo_log, kind)
        assert collect_graph_rows(store.read()) == collect_graph_rows(dataset.graph())


def test_insert_adds_records_without_overwriting(shop):
    store = shop.trial_store()
    node_counts = writes.insert_records(store, shop.rows(NODE), NODE).counts["nodes"]
    edge_counts = writes.insert_records(store, shop.rows(EDGE), EDGE).counts["edges"]
    assert node_counts == {
        "rows": 3,
        "SUCCESS": 1,
        "ALREADY_EXISTS": 2,
        "MISSING_ENDPOINT": 0,
    }
    assert edge_counts == {
        "rows": 4,
        "SUCCESS": 1,
        "ALREADY_EXISTS": 1,
        "MISSING_ENDPOINT": 2,
    }
    assert collect_sorted_rows(store.read().nodes, "node_name", "ts") == [
        ("a", 1),
        ("b", 5),
        ("x", 1),
    ]
    assert collect_sorted_rows(store.read().edges, "src_name", "ts") == [
        ("a", 1),
        ("b", 5),
    ]
    assert audit_stored_edges(store.read()).isEmpty()


def test_update_overwrites_records_without_inserting(shop):
    store = shop.trial_store()
    for kind in KINDS:
        writes.update_records(
            store, shop.rows(kind).filter(col(kind.key[1]) != "x"), kind
        )
    assert collect_graph_rows(store.read()) == [
        [("n1", "user", "a", "a=9,source=bulk", 5), ("n2", "item", "x", "", 1)],
        [("e1", "n1", "n2", *LIKES, "stars=5", 5)],
    ]


def sizes(store: GraphStore) -> list[int]:
    return [store.read()[kind].count() for kind in KINDS]


def test_delete_nodes_cascades_to_edges_and_is_idempotent(spark, shop):
    store = shop.trial_store()
    keys_df = make_df(
        spark, NODE.key_schema, [("item", "x"), ("item", "x"), ("user", "z")]
    )
    assert deletes.delete_nodes(store, keys_df).counts["outcomes"] == {
        "rows": 2,
        "SUCCESS": 1,
        "NOT_FOUND": 1,
    }
    assert deletes.delete_nodes(store, keys_df).counts["outcomes"] == {
        "rows": 2,
        "SUCCESS": 0,
        "NOT_FOUND": 2,
    }
    assert sizes(store) == [1, 0]


def test_delete_edges_preserves_endpoint_nodes(spark, shop):
    store = shop.trial_store()
    deletes.delete_edges(store, make_df(spark, EDGE.key_schema, [LIKES]))
    assert sizes(store) == [2, 0]


def test_delete_graph_preserves_schemas_and_allows_reload(spark, shop):
    store = shop.trial_store()
    result = deletes.delete_graph(store)
    for kind in KINDS:
        assert (
            spark.read.parquet(result.outputs[kind.plural].path).schema
            == shop.stored(kind).schema
        )
    assert (sizes(store), shop.stored(NODE).count()) == ([0, 0], 2)
    load_export(store, shop.export())
    assert sizes(store) == [3, 2]


def test_prune_removes_reported_records_and_is_idempotent(spark, awkward):
    dataset = Dataset(spark, awkward)
    store = dataset.trial_store()
    initial_count = sum(sizes(store))
    removed_count = deletes.prune_unexported(store, dataset.export()).table.count()
    assert sum(sizes(store)) == initial_count - removed_count
    assert deletes.prune_unexported(store, dataset.export()).table.isEmpty()


def test_delete_subtrees_cascades_to_incident_edges(spark, awkward):
    dataset = Dataset(spark, awkward)
    store = dataset.trial_store()
    deleted_keys = set(
        collect_sorted_rows(
            deletes.delete_subtrees(store, dataset.deletions(NODE), ["CHILD_OF"]).table,
            *NODE.key,
        )
    )
    assert (
        set(collect_sorted_rows(store.read().nodes, *NODE.key))
        == set(collect_sorted_rows(dataset.stored(NODE), *NODE.key)) - deleted_keys
    )
    expected_edges = [
        key
        for key in collect_sorted_rows(dataset.stored(EDGE), *EDGE.key)
        if not {key[:2], key[2:4]} & deleted_keys
    ]
    assert collect_sorted_rows(store.read().edges, *EDGE.key) == expected_edges


def test_merge_duplicates_preserves_integrity_and_writes_survivor_mapping(
    spark, awkward
):
    dataset = Dataset(spark, awkward)
    store = dataset.trial_store()
    survivors = dict(
        collect_sorted_rows(
            merging.merge_duplicates(store).outputs["survivors"].table,
            "node_id",
            "survivor.node_id",
        )
    )
    ids_before, ids_after = (
        {node_id for (node_id,) in collect_sorted_rows(graph.nodes, "node_id")}
        for graph in (dataset.graph(), store.read())
    )
    assert (
        survivors
        and ids_after == ids_before - set(survivors)
        and set(survivors.values()) <= ids_after
    )
    assert audit_stored_edges(store.read()).isEmpty()


def test_change_set_is_partitioned_by_action(spark, shop, tmp_path):
    changes = dry_runs.write_change_set(
        shop.rows(NODE), shop.stored(NODE), NODE, str(tmp_path)
    ).outputs["changes"]
    rows_by_action = {
        action: collect_sorted_rows(
            spark.read.parquet(f"{changes.path}/action={action}"), "node_name", "ts"
        )
        for action in "CUS"
    }
    assert rows_by_action == {"C": [("b", 5)], "U": [("a", 5)], "S": [("x", 5)]}


def test_exported_graph_round_trips(spark, awkward, tmp_path):
    dataset = Dataset(spark, awkward)
    result = extracts.export_graph(dataset.graph(), str(tmp_path))
    export_paths = [result.outputs[kind.plural].path for kind in KINDS]
    [(n_attached,)] = fetch_sql_rows(awkward, "SELECT count(*) FROM attached")
    assert (
        result.counts["edges"]["unattached"]
        == dataset.stored(EDGE).count() - n_attached
    )

    reload_counts = load_graph(dataset.trial_store(), *export_paths).counts
    assert [
        reload_counts[kind.plural][action] for kind in KINDS for action in "CU"
    ] == [0] * 4
    assert (
        load_graph(GraphStore(spark, str(tmp_path / "copy")), *export_paths).counts[
            "edges"
        ]["C"]
        == n_attached
    )


def test_compact_export_preserves_latest_records(spark, awkward, tmp_path):
    export = Dataset(spark, awkward).export()
    output_dir = Path(extracts.compact_export(export, str(tmp_path)).folder)
    compacted = read_export(spark, str(output_dir / "nodes"), str(output_dir / "edges"))
    for kind in KINDS:
        assert collect_sorted_rows(
            get_latest_valid_records(compacted[kind], kind)
        ) == collect_sorted_rows(get_latest_valid_records(export[kind], kind))


@pytest.mark.parametrize(
    ("steps", "expected_sizes"), [(0, [1, 0]), (1, [2, 1]), (5, [2, 1])]
)
def test_extracted_subgraph_can_initialize_store(
    spark, shop, tmp_path, steps, expected_sizes
):
    outputs = extracts.extract_subgraph(
        shop.graph(), make_df(spark, NODE.key_schema, [("user", "a")]), steps
    ).outputs
    subgraph_store = GraphStore(spark, str(tmp_path / "part")).adopt(
        outputs["nodes"].path, outputs["edges"].path
    )
    assert sizes(subgraph_store) == expected_sizes
    assert [outputs[kind.plural].table.schema for kind in KINDS] == [
        shop.stored(kind).schema for kind in KINDS
    ]
