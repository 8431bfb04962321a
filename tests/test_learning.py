"""Tests for the machine learning models, evaluated on held-out examples."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from graphsync import NODE, read_shards
from graphsync.learning import anomalies, duplicates, imputation, queries, refusals
from graphsync.model import PROPERTY_LIST_SCHEMA
from graphsync.operators.changes import pending_updates, diff_properties
from graphsync.operators.validation import get_latest_valid_records
from graphsync.remote.calls import explode_sent_records
from graphsync.remote.queries import logged_calls
from graphsync.sources.dataset import Dataset
from tests.helpers import (
    fetch_sql_rows,
    entries,
    make_df,
    collect_sorted_rows,
    settings,
    text,
    capture_writes,
    write_dataset,
)

HELD_OUT_EXAMPLES_SQL = """SELECT request_id, pos, NOT acknowledged FROM sent
    WHERE attempt = 1 AND usable AND request_id % 4 = 0 AND task SIMILAR TO '(Insert|Update).*' ORDER BY ALL"""
ACCOUNTS_SQL = """SELECT name, list_min([e.value FOR e IN entries IF e.name = 'segment']) AS actual,
    right(record_id, 1) IN ('0', '1', '2') AS held_out FROM stored WHERE kind = 'node' AND label = 'account'"""


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_write_refusals,
        queries.infer_missing_property,
        queries.suggest_duplicate_nodes,
        queries.flag_unusual_updates,
    ],
)
def test_models_handle_empty_input_and_are_deterministic(spark, empty, awkward, query):
    assert query(spark, empty).isEmpty()
    first_run = collect_sorted_rows(query(spark, awkward))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert first_run and collect_sorted_rows(query(spark, awkward)) == first_run


def test_refusal_model_meets_minimum_auc(spark, large_marketplace):
    scored = collect_sorted_rows(
        queries.predict_write_refusals(spark, large_marketplace)
    )
    assert [row[:3] for row in scored] == fetch_sql_rows(
        large_marketplace, HELD_OUT_EXAMPLES_SQL
    )
    refused_risks, accepted_risks = (
        np.array([risk for _, _, outcome, risk in scored if outcome is label])
        for label in (True, False)
    )
    assert all(0 <= risk <= 1 for *_, risk in scored)
    assert (np.sign(refused_risks[:, None] - accepted_risks).mean() + 1) / 2 >= 0.65


def test_saved_refusal_model_reproduces_risk_scores(spark, awkward, tmp_path):
    calls_df = logged_calls(Dataset(spark, awkward))
    result = refusals.predict_refusals(
        calls_df, col("request_id") % 4 == 0, str(tmp_path)
    )
    records_df = explode_sent_records(calls_df, "request_id", "task", properties=True)
    rescored = collect_sorted_rows(
        refusals.RefusalModel.load(result.folder).score(records_df),
        "request_id",
        "pos",
        "risk",
    )
    assert collect_sorted_rows(
        result.table, "request_id", "pos", "refused"
    ) == fetch_sql_rows(awkward, HELD_OUT_EXAMPLES_SQL)
    assert set(collect_sorted_rows(result.table, "request_id", "pos", "risk")) <= set(
        rescored
    )


@pytest.mark.parametrize("refused", [False, True])
def test_refusal_model_trained_on_single_class_predicts_that_class(
    spark, tmp_path, refused
):
    # The responses are synthetic.
    record = {"nodeLabel": "n", "nodeName": "a", "timestamp": 1}
    call_time = datetime(2024, 4, 1)
    body = json.dumps(
        {"data": {"createNodeBulk": {"nodes": [] if refused else [record]}}}
    )
    dataset_dir = write_dataset(
        tmp_path,
        bulk_requests=[
            (n, n, 1, "InsertNodes", call_time, json.dumps({"var": [record]}))
            for n in (3, 4)
        ],
        bulk_replies=[(n, call_time, 200, body) for n in (3, 4)],
    )
    assert collect_sorted_rows(queries.predict_write_refusals(spark, dataset_dir)) == [
        (4, 1, refused, float(refused))
    ]


def test_imputation_outperforms_majority_class_baseline(spark, large_marketplace):
    predictions = collect_sorted_rows(
        queries.infer_missing_property(spark, large_marketplace)
    )
    expected_sql = f"SELECT name, actual FROM ({ACCOUNTS_SQL}) WHERE held_out OR actual IS NULL ORDER BY name"
    assert [row[:2] for row in predictions] == fetch_sql_rows(
        large_marketplace, expected_sql
    )
    labeled = [
        (actual, predicted)
        for _, actual, predicted in predictions
        if actual is not None
    ]
    majority_count = max(Counter(actual for actual, _ in labeled).values())
    assert sum(
        actual == predicted for actual, predicted in labeled
    ) >= majority_count + 0.2 * len(labeled)


def test_imputation_does_not_leak_held_out_values_and_only_proposes_additions(
    spark, tmp_path
):
    accounts = [
        (f"k{n}", f"known {n}", f"tier={n % 2},segment={'ab'[n % 2]}")
        for n in range(40)
    ]
    accounts += [(f"h{n}", f"hidden {n}", "tier=1,segment=secret") for n in range(60)]
    accounts += [("m", "missing", "tier=0,segment,source=bulk")]
    stored_nodes = [
        (node_id, "account", name, entries(props), None)
        for node_id, name, props in accounts
    ]
    stored_edges = [
        (
            f"e{n}",
            "",
            "",
            "account",
            "missing",
            "account",
            f"hidden {n}",
            "FOLLOWS",
            [],
            1,
        )
        for n in range(60)
    ]
    graph = Dataset(
        spark,
        write_dataset(tmp_path, stored_nodes=stored_nodes, stored_edges=stored_edges),
    ).graph()

    result = imputation.impute_property(
        graph, "account", "segment", col("node_id").startswith("h")
    )
    assert Counter(collect_sorted_rows(result.table, "actual", "predicted")) == {
        ("secret", "b"): 60,
        (None, "a"): 1,
    }
    proposals_df = get_latest_valid_records(
        read_shards(spark, result.outputs["proposals"].path, NODE), NODE
    )
    diff_df = diff_properties(pending_updates(proposals_df, graph.nodes, NODE), NODE)
    assert collect_sorted_rows(diff_df, "node_name", "new_entries") == [
        ("missing", "segment=a")
    ]


def test_imputation_trained_on_single_class_predicts_that_class(spark, tmp_path):
    stored_nodes = [
        ("n5", "account", "known", entries("segment=a"), 1),
        ("n6", "account", "missing", [], 1),
    ]
    predictions_df = queries.infer_missing_property(
        spark, write_dataset(tmp_path, stored_nodes=stored_nodes)
    )
    assert collect_sorted_rows(predictions_df) == [("missing", None, "a")]


def test_imputation_supports_high_cardinality_target(spark, tmp_path):
    rng = random.Random(2)
    property_lists = [
        f"segment=s{n % 600},code=c{n % 600},noise={rng.randrange(50)},odd={n % 7}"
        for n in range(6_000)
    ]
    stored_nodes = [
        (f"n{n}-{rng.randrange(10)}", "account", str(n), entries(props), 1)
        for n, props in enumerate(property_lists)
    ]
    predictions = collect_sorted_rows(
        queries.infer_missing_property(
            spark, write_dataset(tmp_path, stored_nodes=stored_nodes)
        )
    )
    assert (
        sum(actual == predicted for _, actual, predicted in predictions)
        >= 0.99 * len(predictions)
        > 1_000
    )


def test_imputation_predicts_class_favored_only_by_combined_features(spark, tmp_path):
    pairs = [(x, y) for x in range(8) for y in range(7)]
    props_by_name = {
        f"k{x}{y}{n}": f"x={x},y={y},segment=s{x}{y}"
        for x, y in pairs
        for n in range(60)
    }
    props_by_name |= {
        f"k{x}{y}{n}": f"x={x},y={y},segment=hot"
        for x, y in pairs
        for n in range(60, 90)
    }
    props_by_name |= {f"h{x}{y}": f"x={x},y={y},segment=s{x}{y}" for x, y in pairs}
    stored_nodes = [
        (name, "account", name, entries(props), 1)
        for name, props in props_by_name.items()
    ]
    graph = Dataset(spark, write_dataset(tmp_path, stored_nodes=stored_nodes)).graph()
    result = imputation.impute_property(
        graph, "account", "segment", col("node_id").startswith("h")
    )
    assert collect_sorted_rows(result.table, "node_name", "predicted") == [
        (f"h{x}{y}", f"s{x}{y}") for x, y in pairs
    ]


def test_imputation_predicts_majority_class_unseen_with_uninformative_feature(
    spark, tmp_path
):
    property_lists = [
        *(f"x={n},segment={segment}" for n in range(20) for segment in ("hot", n)),
        "x=odd,segment=rare",
        "x=odd",
    ]
    stored_nodes = [
        (f"n{n}-9", "account", str(n), entries(props), 1)
        for n, props in enumerate(property_lists)
    ]
    predictions_df = queries.infer_missing_property(
        spark, write_dataset(tmp_path, stored_nodes=stored_nodes)
    )
    assert collect_sorted_rows(predictions_df) == [("41", None, "hot")]


def group_matches_by_name(suggestions_df) -> dict[str, list[str]]:
    ranked = defaultdict(list)
    for name, rank, match, score in collect_sorted_rows(suggestions_df):
        ranked[name].append((-score, match))
        assert rank == len(ranked[name]) <= 3 and match != name and 0 <= score <= 1
    assert all(
        matches == sorted(matches)
        and len({match for _, match in matches}) == len(matches)
        for matches in ranked.values()
    )
    return defaultdict(
        list,
        {name: [match for _, match in matches] for name, matches in ranked.items()},
    )


def test_duplicate_detection_meets_minimum_recall(spark, large_marketplace):
    matches = group_matches_by_name(
        queries.suggest_duplicate_nodes(spark, large_marketplace)
    )
    held_out_pairs = fetch_sql_rows(
        large_marketplace,
        """SELECT name, dst_name FROM attached
           WHERE edge_label = 'SAME_AS' AND right(record_id, 1) <= '2' AND src != dst""",
    )
    assert len(held_out_pairs) >= 100
    assert sum(
        b in matches[a] or a in matches[b] for a, b in held_out_pairs
    ) >= 0.7 * len(held_out_pairs)


def test_top_matches_equal_brute_force_result(spark):
    rng = random.Random(11)
    values = [None, "", "a", "b", "a b", "B  A", "a c", "c d", "a b c", "d c b a"]
    nodes = {f"n{n}": {field: rng.choice(values) for field in "xy"} for n in range(80)}
    weights = {("x", 1): 1.0, ("x", 2): 2.5, ("y", 1): 1.5, ("y", 2): 2.0}
    weight_rows = [(*agreement, weight) for agreement, weight in weights.items()]
    model = duplicates.MatchModel(
        prior=-3,
        weights=make_df(spark, "field string, level int, weight double", weight_rows),
    )

    def get_match_weight(field, left_node, right_node):
        left, right = (
            sorted((node[field] or "").lower().split())
            for node in (left_node, right_node)
        )
        if left and left == right:
            return weights[field, 2]
        halves = [
            {tuple(w[: len(w) // 2]), tuple(w[len(w) // 2 :])}
            for w in (left, right)
            if len(w) > 1
        ]
        return weights[field, 1] if len(halves) == 2 and halves[0] & halves[1] else 0

    expected = {}
    for name, node in nodes.items():
        ranked = sorted(
            (-sum(get_match_weight(field, node, nodes[other]) for field in "xy"), other)
            for other in nodes
        )
        if top_matches := [other for total, other in ranked if total and other != name][
            :3
        ]:
            expected[name] = top_matches
    rows = [
        (name, [{"name": field, "value": node[field]} for field in node])
        for name, node in nodes.items()
    ]
    nodes_df = make_df(spark, f"node_name string, entries {PROPERTY_LIST_SCHEMA}", rows)
    assert (
        group_matches_by_name(duplicates.find_top_matches(nodes_df, model)) == expected
    )


@pytest.mark.parametrize("group_size", [50, 2])
def test_top_matches_are_exact_with_oversized_blocks(spark, group_size):
    rng = random.Random(3)
    choices = {"w": ["a x", "a y", "b x"], "x": "ab", "y": "abc", "z": "abcdefg"}
    nodes = {
        f"n{n}": {
            field: set(rng.choices(values, k=rng.choice([0, 1, 1, 1, 2])))
            for field, values in choices.items()
        }
        for n in range(600)
    }
    weights = {
        ("w", 1): 1.0,
        ("w", 2): 2.5,
        ("x", 2): 2.0,
        ("y", 2): 1.5,
        ("z", 2): 0.5,
    }
    weight_rows = [(*agreement, weight) for agreement, weight in weights.items()]
    model = duplicates.MatchModel(
        prior=-3,
        weights=make_df(spark, "field string, level int, weight double", weight_rows),
    )

    def get_match_weight(field, left_node, right_node):
        if left_node[field] & right_node[field]:
            return weights[field, 2]
        return (
            weights[field, 1]
            if set(" ".join(left_node[field]).split())
            & set(" ".join(right_node[field]).split())
            else 0
        )

    expected = {}
    for name, node in nodes.items():
        ranked = sorted(
            (-sum(get_match_weight(field, node, nodes[other]) for field in node), other)
            for other in nodes
        )
        if top_matches := [other for total, other in ranked if total and other != name][
            :3
        ]:
            expected[name] = top_matches
    rows = [
        (name, [{"name": f, "value": value} for f in node for value in node[f]])
        for name, node in nodes.items()
    ]
    nodes_df = make_df(spark, f"node_name string, entries {PROPERTY_LIST_SCHEMA}", rows)
    assert (
        group_matches_by_name(
            duplicates.find_top_matches(nodes_df, model, group_size=group_size)
        )
        == expected
    )


def test_block_comparison_does_not_materialize_candidate_pairs(spark, monkeypatch):
    rows = [(f"n{n:03}", entries(f"street={n // 40}")) for n in range(200)]
    model = duplicates.MatchModel(
        -3,
        make_df(spark, "field string, level int, weight double", [("street", 2, 1.0)]),
    )
    captured_writes = capture_writes(monkeypatch)
    matches_df = duplicates.find_top_matches(
        make_df(spark, f"node_name string, entries {PROPERTY_LIST_SCHEMA}", rows), model
    )
    candidates = {
        name: [
            other
            for other, other_props in rows
            if other_props == props and other != name
        ]
        for name, props in rows
    }
    assert group_matches_by_name(matches_df) == {
        name: others[:3] for name, others in candidates.items()
    }
    assert max(output.rows for *_, output in captured_writes) <= len(rows)


def test_every_account_in_large_duplicate_group_gets_matches(spark, tmp_path):
    stored_nodes = [
        (f"n{n}", "account", f"{n % 3} {n}", entries(f"name=holder {n % 3 and n}"), 1)
        for n in range(3_000)
    ]
    matches = group_matches_by_name(
        queries.suggest_duplicate_nodes(
            spark, write_dataset(tmp_path, stored_nodes=stored_nodes)
        )
    )
    duplicate_names = [
        name for _, _, name, _, _ in stored_nodes if name.startswith("0 ")
    ]
    assert all(
        sum(match.startswith("0 ") for match in matches[name]) == 3
        for name in duplicate_names
    )


def test_duplicates_match_on_any_shared_property_value(spark, tmp_path):
    fields = "abcdef"
    props_by_name = {
        f"{field} {side}": f"{field}=shared" for field in fields for side in "lr"
    }
    props_by_name |= {"mail l": "mail=a,mail=z", "mail r": "mail=b,mail=z"}
    stored_nodes = [
        (name, "account", name, entries(props), 1)
        for name, props in props_by_name.items()
    ]
    matches = group_matches_by_name(
        queries.suggest_duplicate_nodes(
            spark, write_dataset(tmp_path, stored_nodes=stored_nodes)
        )
    )
    assert all(matches[f"{field} l"] == [f"{field} r"] for field in (*fields, "mail"))


def test_anomaly_detection_covers_labels_with_few_records(spark, tmp_path):
    stored_nodes = [
        (f"p{n}", "product", str(n), entries(f"price={n}.50"), 1_700_000_000)
        for n in range(2_000)
    ]
    stored_nodes += [
        (f"d{n}", "depot", str(n), entries(f"docks={n}"), 1_700_000_000)
        for n in range(10)
    ]
    # The corrupted value is synthetic.
    updates = {"0": "docks=\ufffd", "1": "docks=12", "2": "price=9.50"}
    raw_nodes = [
        ("depot", name, text(props), 1_710_000_000) for name, props in updates.items()
    ]
    predictions_df = queries.flag_unusual_updates(
        spark, write_dataset(tmp_path, stored_nodes=stored_nodes, raw_nodes=raw_nodes)
    )
    assert collect_sorted_rows(predictions_df, "name", "held") == [
        ("0", True),
        ("1", False),
        ("2", False),
    ]


def test_quarantines_corrupted_updates_and_releases_normal_updates(spark, tmp_path):
    rng = random.Random(5)

    def make_product_properties():
        return f"price={rng.randrange(1, 999)}.50,stock={rng.randrange(500)},title=lamp"

    # These corruptions are synthetic. Together they outnumber the normal updates.
    corruptions = {
        "emptied": ("", 1_710_000_000),
        "shifted columns": ("price=lamp,stock=1.50,title=7", 1_710_000_000),
        "bad encoding": ("price=1.50,stock=1,title=l\ufffdmp", 1_710_000_000),
        "renamed": ("PRICE=1.50,stock=1,title=lamp", 1_710_000_000),
        "milliseconds": ("price=0.50,stock=1,title=lamp", 1_710_000_000_000),
    }
    updates = {
        f"ordinary {n}": (make_product_properties(), 1_710_000_000) for n in range(100)
    }
    updates |= {
        f"{case} {n}": update for case, update in corruptions.items() for n in range(30)
    }
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path,
            stored_nodes=[
                (
                    name,
                    "product",
                    name,
                    entries(make_product_properties()),
                    1_700_000_000,
                )
                for name in updates
            ],
            raw_nodes=[
                ("product", name, text(props), ts)
                for name, (props, ts) in updates.items()
            ],
        ),
    )
    result = anomalies.flag_unusual_updates(dataset.export(), dataset.graph())
    assert dict(collect_sorted_rows(result.table, "name", "held")) == {
        name: not name.startswith("ordinary") for name in updates
    }
    assert (
        dict(collect_sorted_rows(result.table, "name", "reason"))["milliseconds 0"]
        == "timestamp has 13 digits"
    )
    assert (
        read_shards(spark, result.outputs["released_nodes"].path, NODE).count() == 100
    )


def test_quarantine_rate_is_low_for_marketplace_updates(spark, marketplace):
    predictions = queries.flag_unusual_updates(spark, marketplace).collect()
    updated_ids = fetch_sql_rows(
        marketplace, "SELECT stored_id FROM changes WHERE action = 'U' ORDER BY 1"
    )
    assert sorted((row.record_id,) for row in predictions) == updated_ids
    assert 0 < sum(row.held for row in predictions) < 0.05 * len(predictions)


def test_screening_generalizes_from_review_labels_to_unseen_updates(
    spark, large_marketplace, empty
):
    screened_df = queries.screen_reviewed_updates(spark, large_marketplace)
    assert screened_df.filter("known AND held != corrupt").isEmpty()
    confusion_matrix = Counter(
        collect_sorted_rows(screened_df.filter("NOT known"), "corrupt", "held")
    )
    assert (
        confusion_matrix[True, True] > 2 * confusion_matrix[True, False]
        and confusion_matrix[True, True] > 4 * confusion_matrix[False, True]
    )
    assert queries.screen_reviewed_updates(spark, empty).isEmpty()
