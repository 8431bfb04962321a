"""Test graph algorithms against reference implementations on graphs that need many iterations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from graphsync.catalog import discover_queries
from graphsync.expected import load_expected_sql
from graphsync.sources.dataset import Dataset
from graphsync.sources.runs import Run
from graphsync.traversal import cycles, importance, paths, queries
from tests.helpers import (
    fetch_sql_rows,
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    capture_writes,
    write_dataset,
)

QUERIES = discover_queries()
EXPECTED_SQL = load_expected_sql()


def chain(prefix: str, length: int) -> list[tuple[str, str]]:
    return [(f"{prefix}{n + 1}", f"{prefix}{n}") for n in range(length)]


def write_graph_dataset(dataset_dir, edges, deleted=()) -> str:
    node_names = sorted({name for edge in edges for name in edge} | {"alone"})
    edge_keys = [
        ("c", child, "c", parent, "CHILD_OF") for child, parent in sorted(set(edges))
    ]
    return write_dataset(
        dataset_dir,
        stored_nodes=[(f"id-{name}", "c", name, [], 1) for name in node_names],
        stored_edges=[
            (f"e{n}", "", "", *key, [], 1) for n, key in enumerate(edge_keys)
        ],
        raw_edges=[(*key, "[]", 1) for key in edge_keys],
        node_deletes=[("c", name, 1) for name in deleted],
    )


@pytest.fixture(scope="module")
def deep(tmp_path_factory) -> str:
    """Write a dataset with a long chain with a shortcut, a long cycle, a path between two cycles, and a random DAG."""
    rng = random.Random(3)
    random_dag_edges = [
        (f"t{n}", f"t{rng.randrange(max(0, n - 4), n)}")
        for n in range(1, 60)
        for _ in range(2)
    ]
    linked_cycle_edges = [
        *chain("ring", 40),
        ("ring0", "ring40"),
        *chain("way", 9),
        ("way0", "ring7"),
        ("loop", "way9"),
        ("loop", "loop"),
    ]
    edges = [
        *chain("a", 150),
        ("a140", "a3"),
        *chain("b", 64),
        *linked_cycle_edges,
        ("ring5", "b64"),
        *random_dag_edges,
    ]
    return write_graph_dataset(
        tmp_path_factory.mktemp("deep"),
        edges,
        deleted=["a2", "a100", "ring9", "t0", "b64"],
    )


@pytest.mark.parametrize(
    "name",
    [
        "connected_components",
        "hierarchy_ancestors",
        "validate_hierarchy",
        "delete_subtrees",
    ],
)
def test_traversal_has_no_depth_limit(spark, deep, name):
    assert_matches_sql(QUERIES[name](spark, deep), deep, EXPECTED_SQL[name])


def make_two_parent_dag_edges(num_levels: int, width: int) -> list[tuple[str, str]]:
    rng = random.Random(5)
    child_positions = [
        (level, idx) for level in range(1, num_levels) for idx in range(width)
    ]
    return [
        (f"{level} {idx}", f"{level - 1} {parent_idx}")
        for level, idx in child_positions
        for parent_idx in rng.sample(range(width), 2)
    ]


@pytest.mark.parametrize(
    ("name", "links"),
    [
        ("validate_hierarchy", [*chain("r", 599), ("r0", "r599"), ("r300", "r7")]),
        ("validate_hierarchy", make_two_parent_dag_edges(12, 100)),
        ("delete_subtrees", make_two_parent_dag_edges(12, 100)),
    ],
    ids=["long cycle with a chord", "levels", "deleted levels"],
)
def test_hierarchy_job_writes_are_linear_in_graph_size(
    spark, tmp_path, monkeypatch, name, links
):
    dataset_dir = write_graph_dataset(
        tmp_path, links, deleted=[f"0 {idx}" for idx in range(100)]
    )
    writes = capture_writes(monkeypatch)
    assert_matches_sql(
        QUERIES[name](spark, dataset_dir), dataset_dir, EXPECTED_SQL[name]
    )
    graph_size = len(links) + len({name for edge in links for name in edge})
    assert (
        max(saved.rows for *_, saved in writes) <= 2 * graph_size and len(writes) < 60
    )


def test_cycle_detection_excludes_vertices_between_cycles(spark):
    rng = random.Random(9)
    edges = {
        (n, min(max(n + rng.randint(-3, 5), 0), 79))
        for n in rng.choices(range(80), k=150)
    }
    transitive_closure = set(edges)
    for via in range(80):
        transitive_closure |= {
            (a, d)
            for a, b in transitive_closure
            if b == via
            for c, d in transitive_closure
            if c == via
        }
    cycle_vertices_df = cycles.find_vertices_on_cycles(
        Run(spark), make_df(spark, "src int, dst int", edges)
    )
    assert (
        collect_sorted_rows(cycle_vertices_df)
        == [(vertex,) for vertex in range(80) if (vertex, vertex) in transitive_closure]
        != []
    )


def test_bfs_continues_after_levels_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(paths, "MAX_OPEN_LEVELS", 2)
    graph = Dataset(
        spark,
        write_graph_dataset(
            tmp_path, [*chain("a", 5), ("a0", "a5"), ("a3", "b"), ("b", "a1")]
        ),
    ).graph()
    assert collect_sorted_rows(
        paths.compute_hops_to_root(graph, "c", "a0"), "node_name", "hops", "next_id"
    ) == [
        ("a0", 0, None),
        *((f"a{n}", n, f"id-a{n - 1}") for n in range(1, 6)),
        ("alone", None, None),
        ("b", 2, "id-a1"),
    ]


def compute_reference_page_rank(
    dataset_dir: str, iterations: int
) -> dict[tuple, float]:
    nodes = fetch_sql_rows(dataset_dir, "SELECT node_label, node_name FROM nodes")
    adjacency = defaultdict(set)
    for row in fetch_sql_rows(
        dataset_dir, "SELECT label, name, dst_label, dst_name FROM attached"
    ):
        adjacency[row[:2]].add(row[2:])
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(score for node, score in scores.items() if node not in adjacency)
            / len(nodes),
        )
        for node, neighbors in adjacency.items():
            for neighbor in neighbors:
                contributions[neighbor] += scores[node] / len(neighbors)
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


def assert_scores_match(result_df, expected):
    scores = {(label, name): score for label, name, score in result_df.collect()}
    assert scores == pytest.approx(expected, rel=1e-10) and sum(
        scores.values()
    ) == pytest.approx(1)


def test_page_rank(spark, awkward):
    assert_scores_match(
        queries.node_importance(spark, awkward),
        compute_reference_page_rank(awkward, 20),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_page_rank_with_shuffled_joins(spark, marketplace):
    assert_scores_match(
        importance.page_rank(Dataset(spark, marketplace).graph(), 7),
        compute_reference_page_rank(marketplace, 7),
    )


@pytest.mark.parametrize("links", [[], chain("a", 2)], ids=["no edges", "short chain"])
def test_page_rank_with_dangling_nodes(spark, tmp_path, links):
    dataset_dir = write_graph_dataset(tmp_path, links)
    assert_scores_match(
        importance.page_rank(Dataset(spark, dataset_dir).graph(), 5),
        compute_reference_page_rank(dataset_dir, 5),
    )
