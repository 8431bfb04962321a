"""Query plan tests for cluster scale: hot keys are spread across tasks, and scans read only the required data."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from graphsync import NODE
from graphsync.catalog import discover_queries
from graphsync.expected import load_expected_sql
from graphsync.operators import joins, mutations, versions
from graphsync.operators.endpoints import filter_edges_by_endpoint, resolve_endpoint_ids
from graphsync.operators.lookups import get_records
from graphsync.operators.validation import get_latest_valid_records
from graphsync.sources.dataset import Dataset
from graphsync.traversal.links import joinable
from tests.helpers import (
    assert_matches_sql,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    get_shuffled_columns,
    text,
    capture_writes,
    write_dataset,
)

QUERIES = discover_queries()
NUM_ROWS = 60_000


@pytest.fixture
def cluster_like(spark, no_broadcast):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        yield


def max_task_row_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition.

    Every column is hashed so that Spark cannot optimize away the join being measured.
    """
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [n for _, n, _ in partition_stats.collect()]
    return max(sizes) / sum(sizes)


def nodes(spark) -> DataFrame:
    columns = (
        "concat('id', id) AS node_id",
        "'n' AS node_label",
        "string(id) AS node_name",
        "array() AS properties",
        "id AS ts",
    )
    return spark.range(NUM_ROWS).selectExpr(*columns)


def make_skewed_edges(spark, hot_source: str, hot_target: str) -> DataFrame:
    """Return edges where a third of the rows use the given SQL expressions as endpoints."""
    return spark.range(0, NUM_ROWS, 1, 32).selectExpr(
        "'n' AS src_label",
        f"string(if(id % 3 = 0, {hot_source}, id)) AS src_name",
        "'n' AS dst_label",
        f"string(if(id % 3 = 0, {hot_target}, id)) AS dst_name",
        "'TO' AS edge_label",
    )


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("source", "target"),
    [("0", "id"), ("0", "1"), ("NULL", "NULL")],
    ids=["hub", "copies", "nulls"],
)
def test_endpoint_joins_spread_hot_keys(spark, source, target):
    edges = make_skewed_edges(spark, source, target)
    resolved = resolve_endpoint_ids(edges, nodes(spark))
    assert (
        max_task_row_fraction(
            edges.join(nodes(spark), edges.src_name == col("node_name"), "left")
        )
        > 1 / 3
    )
    assert max_task_row_fraction(resolved) < 0.1
    assert (
        resolved.filter(
            "src_id <=> concat('id', src_name) AND dst_id <=> concat('id', dst_name)"
        ).count()
        == NUM_ROWS
    )
    assert (
        filter_edges_by_endpoint(edges, nodes(spark)).count() == edges.dropna().count()
    )


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(0, 9_000, 1, 4).selectExpr(
        "if(id % 3 < 2, id % 3, id) AS k", "id % 5 AS v"
    )
    lookup_df = spark.range(1, 5_000).selectExpr("id AS k", "explode(array(1, 2)) AS w")
    assert len(joins.find_hot_keys(skewed_df, ["k"])) == 2
    assert collect_sorted_rows(
        joins.lookup(skewed_df, lookup_df, ["k"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "k", how))


@pytest.mark.usefixtures("cluster_like")
def test_links_are_shuffled_once_for_many_joins(spark):
    links = spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "id AS dst"
    )
    with joinable(links, "src") as join:
        joined = join(spark.range(NUM_ROWS).toDF("src"), "inner")
        assert max_task_row_fraction(joined) < 0.1 and joined.count() == NUM_ROWS
        assert get_physical_plan(joined).count("ENSURE_REQUIREMENTS") == 1


def test_salting_preserves_columns_that_collide_with_internal_names(spark):
    df = spark.range(20).selectExpr(
        "id % 2 AS key", "'a' AS _salt", "'b' AS _hot", "'c' AS `with.dot`"
    )
    hot_keys = {df.select(xxhash64("key")).first()[0]: 4}
    joined = joins.lookup(
        df, spark.range(3).selectExpr("id AS key"), ["key"], hot=hot_keys
    )
    assert sorted(joined.collect()) == sorted(df.collect())


def test_salt_counts_are_proportional_to_hot_key_frequency(spark):
    skewed_df = spark.range(0, 6_000_000, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id % 1499) AS k"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        largest, *others = sorted(
            joins.find_hot_keys(skewed_df, ["k"]).values(), reverse=True
        )
    assert len(others) == 1499 and 1.8 < sum(others) / largest < 2.2


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("name", "table"), [("load_graph", "edge_changes"), ("insert_edges", "edges")]
)
def test_incoming_edge_properties_are_shuffled_once(
    spark, marketplace, monkeypatch, name, table
):
    writes = capture_writes(monkeypatch)
    QUERIES[name](spark, marketplace)
    [shuffles] = [
        get_shuffled_columns(plan)
        for table_name, plan, _ in writes
        if table_name == table
    ]
    incoming_shuffles = [columns for columns in shuffles if "edge_id" not in columns]
    assert not any("properties" in columns for columns in incoming_shuffles)
    assert sum("max" in columns for columns in incoming_shuffles) == 1


def test_load_writes_zstd_tables_and_sorts_edges_within_files(
    spark, awkward, monkeypatch
):
    writes = capture_writes(monkeypatch)
    QUERIES["load_graph"](spark, awkward)
    tables = {name: output for name, _, output in writes}
    names = (
        "node_rows",
        "edge_rows",
        "exported_node_ids",
        "node_changes",
        "edge_changes",
    )
    footers = [
        pq.read_metadata(file)
        for name in names
        for file in tables[name].table.inputFiles()
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    for file in tables["edge_rows"].part("valid").inputFiles():
        sort_keys = pq.read_table(
            file, columns=["edge_label", "dst_label", "src_label", "dst_name"]
        )
        assert sort_keys == sort_keys.sort_by(
            [(column, "ascending") for column in sort_keys.column_names]
        )


@pytest.mark.usefixtures("cluster_like")
def test_edge_keys_are_shuffled_once_per_endpoint_and_once_to_rejoin(
    spark, awkward, monkeypatch
):
    writes = capture_writes(monkeypatch)
    result = QUERIES["sync_edges"](spark, awkward)
    shuffles = [
        set(columns) for _, plan, _ in writes for columns in get_shuffled_columns(plan)
    ]
    assert (
        sum(
            "edge_label" in columns and not columns & {"properties", "max"}
            for columns in shuffles
        )
        == 3
    )
    assert [name for name, _, _ in writes] == ["edge_rows", "edge_changes"]
    assert_matches_sql(result, awkward, load_expected_sql()["sync_edges"])


@pytest.mark.usefixtures("cluster_like")
def test_cutoff_filter_is_pushed_down_to_edge_scan(spark, marketplace, monkeypatch):
    writes = capture_writes(monkeypatch)
    QUERIES["graph_as_of"](spark, marketplace)
    scans = [
        line
        for line in get_physical_plan(writes[-1][1]).splitlines()
        if "raw_edges" in line
    ]
    assert scans and all(
        "LessThanOrEqual(timestamp" in line and "IsNotNull(properties)" in line
        for line in scans
    )


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("name", ["write_summary", "approx_call_latency"])
def test_call_reports_do_not_shuffle_payload_or_body(spark, marketplace, name):
    shuffled = {
        column
        for columns in get_shuffled_columns(QUERIES[name](spark, marketplace))
        for column in columns
    }
    assert shuffled and not shuffled & {"payload", "body", "sent", "reply", "document"}


def test_small_lookup_uses_broadcast_join(spark, large_marketplace):
    stored = Dataset(spark, large_marketplace).stored(NODE)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        result = get_records(
            make_df(spark, NODE.key_schema, [("market", "mkt-central")]), stored, NODE
        )
        assert "BroadcastHashJoin" in get_physical_plan(result) and collect_sorted_rows(
            result, "status"
        ) == [("SUCCESS",)]


def test_small_update_avoids_full_outer_join(spark, marketplace, large_marketplace):
    stored = Dataset(spark, large_marketplace).stored(NODE)
    records = get_latest_valid_records(Dataset(spark, marketplace).rows(NODE), NODE)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "400k"}):
        merged = mutations.update(stored, records, NODE)
        assert "FullOuter" not in get_physical_plan(merged)
        rows = collect_sorted_rows(merged)
    assert rows == collect_sorted_rows(mutations.update(stored, records, NODE))


def test_hot_key_history_is_merged_across_time_slices(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "SLICE_WIDTH", 4)
    rng = random.Random(7)
    rows = [
        (
            "n",
            rng.choice(["hot", "warm", str(n)]),
            text(rng.choice([*["a=1"] * 6, "a=2", "a=1,source=x"])),
            rng.randrange(-900, 900),
        )
        for n in range(6_000)
    ]
    folder = write_dataset(tmp_path, raw_nodes=rows)
    assert len(joins.find_hot_keys(Dataset(spark, folder).rows(NODE), NODE.key)) == 2
    assert_matches_sql(
        QUERIES["node_history"](spark, folder),
        folder,
        load_expected_sql()["node_history"],
    )


def test_point_lookup_is_pushed_down_to_scan(spark, marketplace):
    assert "EqualTo(node_name,mkt-central)" in get_physical_plan(
        QUERIES["get_node"](spark, marketplace)
    )


@pytest.mark.parametrize(
    "name",
    [
        "resolve_endpoint_ids",
        "audit_stored_edges",
        "node_degrees",
        "approx_hot_endpoints",
    ],
)
def test_key_only_queries_prune_properties_column(spark, marketplace, name):
    assert "properties" not in get_physical_plan(QUERIES[name](spark, marketplace))


@pytest.mark.parametrize(
    ("name", "parser", "texts"),
    [("change_summary", "from_json(", 2), ("unacknowledged_records", "parseJson(", 2)],
)
def test_each_json_column_is_parsed_once(spark, marketplace, name, parser, texts):
    assert get_physical_plan(QUERIES[name](spark, marketplace)).count(parser) == texts
