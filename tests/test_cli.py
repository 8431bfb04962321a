from __future__ import annotations

import json

import pytest

from graphsync import EDGE, NODE, cli
from tests.helpers import text, write_file


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: object, exit_code: int = 0) -> dict:
        assert cli.main([str(arg) for arg in args]) == exit_code
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_loads_reads_modifies_and_exports_graph(run, tmp_path):
    graph_args = ("--graph", tmp_path / "graph")
    nodes_path = write_file(
        tmp_path / "n.parquet",
        NODE.export_schema,
        [("user", "a", text("age=3"), 1), ("item", "x", "[]", 1)],
    )
    edges_path = write_file(
        tmp_path / "e.parquet",
        EDGE.export_schema,
        [("user", "a", "item", "x", "LIKES", "[]", 1)],
    )
    keys_path = write_file(tmp_path / "k.parquet", NODE.key_schema, [("item", "x")])

    assert (
        run("load", *graph_args, "--nodes", nodes_path, "--edges", edges_path)[
            "counts"
        ]["edges"]["C"]
        == 1
    )
    assert run("get", "user", "a", *graph_args)["properties"] == [
        {"name": "age", "value": "3"}
    ]
    assert (
        run("lookup", "nodes", keys_path, *graph_args, "--output", tmp_path)["counts"][
            "answers"
        ]["SUCCESS"]
        == 1
    )
    assert (
        run("delete", "nodes", keys_path, *graph_args)["counts"]["edges"]["removed"]
        == 1
    )
    assert (
        run("get", "user", "a", "item", "x", "LIKES", *graph_args)["status"]
        == "NOT_FOUND"
    )
    assert (
        run("insert", "nodes", nodes_path, *graph_args)["counts"]["nodes"]["SUCCESS"]
        == 1
    )
    assert run("export", *graph_args, "--output", tmp_path)["counts"]["nodes"] == {
        "rows": 2
    }


def test_replays_failed_records_from_remote_load(run, tmp_path, monkeypatch):
    # Stub responses: the store is unavailable during the load and accepts every record afterwards.
    clients = {
        "down": lambda task, payload, attempt: (503, ""),
        "up": lambda task, payload, attempt: (
            200,
            '{"data":{"createNodeBulk":{"nodes":' + payload[7:] + "}}",
        ),
    }
    monkeypatch.setattr(cli, "graphql_client", clients.get)
    nodes_path = write_file(
        tmp_path / "n.parquet", NODE.export_schema, [("user", "a", text("age=3"), 1)]
    )
    edges_path = write_file(tmp_path / "e.parquet", EDGE.export_schema, [])

    load_args = ("--url", "down", "--nodes", nodes_path, "--edges", edges_path)
    no_mirror_result = run(
        "load-remote", *load_args, "--journal", tmp_path / "blind", exit_code=3
    )
    assert (
        no_mirror_result["counts"]["node_changes"]["LOOKUP_FAILED"],
        no_mirror_result["counts"]["node_attempt_1"]["rows"],
    ) == (1, 0)

    mirror_path = tmp_path / "mirror"
    empty_nodes_path = write_file(tmp_path / "none.parquet", NODE.export_schema, [])
    assert (
        cli.main(
            [
                "load-remote",
                *load_args,
                "--journal",
                str(tmp_path / "load"),
                "--mirror",
                str(mirror_path),
            ]
        )
        == 1
    )
    run(
        "load",
        "--graph",
        mirror_path,
        "--nodes",
        empty_nodes_path,
        "--edges",
        edges_path,
    )
    load_result = run(
        "load-remote",
        *load_args,
        "--journal",
        tmp_path / "load",
        "--mirror",
        mirror_path,
        exit_code=3,
    )
    assert load_result["counts"]["node_failures"] == {"rows": 1}
    failures_path = f"{load_result['folder']}/node_failures"
    replay_result = run(
        "send",
        "InsertNodes",
        failures_path,
        "--url",
        "up",
        "--journal",
        tmp_path / "replay",
    )
    assert replay_result["counts"]["node_attempt_1"] == {
        "rows": 1,
        "SUCCESS": 1,
        "FAILED": 0,
    }

    assert (
        run("refresh-mirror", "--graph", mirror_path, "--journal", tmp_path / "replay")[
            "counts"
        ]["nodes"]["added"]
        == 1
    )
    assert (
        run("diff", mirror_path, mirror_path, "--old-version", 1, "--output", tmp_path)[
            "counts"
        ]["differences"]["ADDED"]
        == 1
    )


def test_writes_predefined_query_output(run, awkward, tmp_path):
    assert run("query", "load_counts", awkward, "--output", tmp_path)["counts"] == {
        "load_counts": {"rows": 2}
    }


def test_invalid_export_prints_error_and_exits_nonzero(spark, capsys, tmp_path):
    nodes_path = write_file(
        tmp_path / "n.parquet", NODE.export_schema, [("user", None, "[]", 1)]
    )
    assert (
        cli.main(
            [
                "sync",
                "nodes",
                nodes_path,
                "--graph",
                str(tmp_path / "graph"),
                "--on-error",
                "fail",
            ]
        )
        == 1
    )
    assert "NULL_KEY" in capsys.readouterr().err
