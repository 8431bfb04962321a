"""Tests that compare approximate query results with exact values."""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

import pytest

from graphsync import EDGE
from graphsync.profiling import queries, sketches
from graphsync.profiling.key_screen import KeyBloomFilter
from graphsync.remote.queries import approx_call_latency
from graphsync.sources.dataset import Dataset
from tests.helpers import fetch_sql_rows, collect_sorted_rows


@pytest.fixture(params=["empty", "awkward", "large_marketplace"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, values):
    assert list(estimates) == sorted(estimates) and set(estimates) <= set(values)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
        assert (
            sum(value < estimate for value in values)
            <= (quantile + 0.005) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.005) * len(values) - 1
        )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = fetch_sql_rows(
        folder,
        """SELECT edge_label, count(*), count(DISTINCT key), count(DISTINCT src), count(DISTINCT dst)
           FROM exported WHERE kind = 'edge' AND key IS NOT NULL GROUP BY ROLLUP (edge_label) ORDER BY 1 NULLS FIRST""",
    )
    estimated = collect_sorted_rows(queries.approx_export_cardinality(spark, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.05) for row in exact
    ]


def test_distinct_counts_ignore_duplicates_and_row_order(spark, large_marketplace):
    edges_df = Dataset(spark, large_marketplace).rows(EDGE)
    baseline_df, with_duplicates_df = (
        sketches.estimate_export_cardinality(df).drop("n_rows")
        for df in (edges_df, edges_df.union(edges_df).repartition(7))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(with_duplicates_df)


def test_record_size_estimates_are_within_tolerance(spark, folder):
    sizes = defaultdict(list)
    for kind, label, size in fetch_sql_rows(
        folder,
        "SELECT kind, own_label, strlen(text) FROM exported WHERE text IS NOT NULL",
    ):
        sizes[kind, label].append(size)
    report = queries.approx_record_sizes(spark, folder).collect()
    assert {row[:2]: row[2:5] for row in report} == {
        key: (len(group), sum(group), max(group)) for key, group in sizes.items()
    }
    for row in report:
        assert_quantiles(row[5:], sizes[row[:2]])


def test_call_latency_estimates_are_within_tolerance(spark, folder):
    calls = defaultdict(list)
    valid_calls_sql = "SELECT task, len(sent_list), epoch_us(received_at) - epoch_us(sent_at) FROM calls WHERE result NOT NULL"
    for task, n_sent, latency_us in fetch_sql_rows(folder, valid_calls_sql):
        calls[
            task, "SMALL" if n_sent < 10 else "MEDIUM" if n_sent < 100 else "LARGE"
        ].append((n_sent, latency_us))
    report = approx_call_latency(spark, folder).collect()
    assert {row[:2]: row[2:4] for row in report} == {
        key: (len(group), sum(n for n, _ in group)) for key, group in calls.items()
    }
    for row in report:
        assert_quantiles(row[4:], [latency_us for _, latency_us in calls[row[:2]]])


def test_hot_endpoint_estimates_are_within_tolerance(spark, folder):
    endpoints_sql = "SELECT unnest([label, dst_label]) AS l, unnest([name, dst_name]) AS n FROM exported WHERE kind = 'edge'"
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(
            folder,
            f"SELECT l, n, count(*) FROM ({endpoints_sql}) WHERE l || n NOT NULL GROUP BY ALL",
        )
    }
    tolerance = 0.0005 * sum(exact.values())
    estimated = {
        row[:2]: row[2] for row in queries.approx_hot_endpoints(spark, folder).collect()
    }
    assert {key for key, n in exact.items() if n >= 2 * tolerance} <= set(estimated)
    assert all(
        exact[key] >= tolerance and abs(estimate - exact[key]) <= tolerance
        for key, estimate in estimated.items()
    )


def test_saved_bloom_filter_is_compact_and_has_no_false_negatives(
    spark, folder, tmp_path
):
    dataset = Dataset(spark, folder)
    filter_dir = KeyBloomFilter.build(dataset.stored(EDGE), EDGE, str(tmp_path)).folder
    assert (
        sum(path.stat().st_size for path in Path(filter_dir).rglob("*.parquet"))
        <= 4 * dataset.stored(EDGE).count() + 20_000
    )

    actual = collect_sorted_rows(
        KeyBloomFilter.load(spark, filter_dir).screen(dataset.rows(EDGE))
    )
    assert actual == collect_sorted_rows(queries.approx_lookup_screen(spark, folder))
    exact = fetch_sql_rows(
        folder,
        """SELECT DISTINCT label, name, dst_label, dst_name, edge_label, key IN (SELECT key FROM stored)
           FROM exported WHERE kind = 'edge' AND key IS NOT NULL ORDER BY ALL""",
    )
    assert [row[:5] for row in actual] == [row[:5] for row in exact]
    outcomes = [(row[5], exact_row[5]) for row, exact_row in zip(actual, exact)]
    assert (False, True) not in outcomes
    assert outcomes.count((True, False)) <= 0.02 * sum(
        not is_stored for _, is_stored in outcomes
    )


def test_action_count_estimates_are_within_tolerance(spark, folder):
    exact = dict(
        fetch_sql_rows(
            folder,
            "SELECT action, count(*) FROM changes WHERE kind = 'edge' GROUP BY action",
        )
    )
    estimated = collect_sorted_rows(queries.estimate_change_mix(spark, folder))
    assert [action for action, _, _ in estimated] == ["C", "S", "U"]
    for action, n_sampled, estimate in estimated:
        assert estimate == 10 * n_sampled
        assert abs(estimate - exact.get(action, 0)) <= 30 + 15 * math.sqrt(
            exact.get(action, 0)
        )

    dataset = Dataset(spark, folder)
    full_sample_df = sketches.estimate_action_counts(
        dataset.rows(EDGE), dataset.stored(EDGE), EDGE, one_in=1
    )
    assert (
        dict(
            collect_sorted_rows(
                full_sample_df.filter("est_keys > 0"), "action", "est_keys"
            )
        )
        == exact
    )
