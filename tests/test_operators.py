from __future__ import annotations

from decimal import Decimal

import pytest

from graphsync import EDGE, NODE
from graphsync.model import KINDS
from graphsync.operators import flatten
from graphsync.operators.changes import classify_changes, split_changes
from graphsync.operators.endpoints import (
    filter_edges_by_endpoint,
    filter_edges_by_label,
    flag_labels,
)
from graphsync.operators.lookups import get_edge, get_node
from graphsync.operators.validation import (
    parse_and_validate_rows,
    get_latest_valid_records,
)
from tests.helpers import entries, make_df, collect_sorted_rows, text

NODE_ROW_SCHEMA = f"{NODE.key_schema}, properties string, ts bigint"

# Case name -> (incoming properties, stored properties or None, expected action).
CLASSIFICATION_CASES = {
    "new key": ("a=1", None, "C"),
    "identical": ("a=1", "a=1", "S"),
    "reordered": ("a=1,b=2", "b=2,a=1", "S"),
    "value changed": ("a=2", "a=1", "U"),
    "property added": ("a=1,b=2", "a=1", "U"),
    "property removed": ("a=1", "a=1,b=2", "U"),
    "adjacent reserved names": ("a=1", "source=bulk,nodeId=7,a=1", "S"),
    "incoming reserved name": ("a=1,source=feed", "a=1,source=bulk", "S"),
    "reserved name in other case": ("a=1", "a=1,Source=x", "U"),
    "empty list": ("", "source=bulk", "S"),
    "null on both sides": ("a", "a", "S"),
    "null against a value": ("a", "a=1", "U"),
    "null against empty text": ("a", "a=", "U"),
    "repeated name": ("a=1,a=2", "a=2,a=1", "S"),
    "repeated entry": ("a=1,a=1", "a=1", "U"),
}


@pytest.mark.parametrize("kind", KINDS, ids=lambda kind: kind.name)
def test_change_classification_depends_only_on_content(spark, kind):
    def make_key(case):
        return ("label", case, "label", "target", "LINK")[: len(kind.key)]

    incoming_rows = [
        (*make_key(case), entries(new), 1)
        for case, (new, _, _) in CLASSIFICATION_CASES.items()
    ]
    stored_rows = [
        (*kind.ids, *make_key(case), entries(old), 2)
        for case, (_, old, _) in CLASSIFICATION_CASES.items()
        if old is not None
    ]
    changes_df = classify_changes(
        make_df(spark, kind.record_schema, incoming_rows),
        make_df(spark, kind.stored_schema, stored_rows),
        kind,
    )
    actual = {
        case: action
        for action, df in split_changes(changes_df).items()
        for (case,) in collect_sorted_rows(df, kind.key[1])
    }
    assert actual == {
        case: action for case, (_, _, action) in CLASSIFICATION_CASES.items()
    }


def test_filters_edges_by_label_and_by_endpoint(spark):
    nodes = [("user", "a", "[]", 1)] * 2 + [
        ("user", "b", "[]", 1),
        ("item", "x", "[]", 1),
        ("item", "n", None, 1),
        ("user", None, "[]", 1),
    ]
    # Case name -> (*source key, *target key, passes label filter, passes endpoint filter).
    cases = {
        "valid": ("user", "b", "item", "x", True, True),
        "repeated node": ("user", "a", "item", "x", True, True),
        "self-loop": ("user", "b", "user", "b", True, True),
        "node without properties": ("user", "b", "item", "n", True, True),
        "unknown source label": ("shop", "a", "item", "x", False, False),
        "unknown target label": ("user", "b", "shop", "x", False, False),
        "unknown name": ("user", "z", "item", "x", True, False),
        "name under another label": ("user", "b", "item", "a", True, False),
        "null name": ("user", None, "item", "x", True, False),
    }
    edges_df = make_df(
        spark, EDGE.key_schema, [(*row[:4], case) for case, row in cases.items()]
    )
    for filter_fn, expected_index in (
        (filter_edges_by_label, 4),
        (filter_edges_by_endpoint, 5),
    ):
        actual = collect_sorted_rows(
            filter_fn(edges_df, make_df(spark, NODE_ROW_SCHEMA, nodes)), "edge_label"
        )
        assert actual == sorted(
            (case,) for case, row in cases.items() if row[expected_index]
        )


@pytest.mark.parametrize("inline_limit", [1, 10])
def test_flag_labels_gives_same_result_for_joined_and_inlined_labels(
    spark, inline_limit
):
    df = make_df(
        spark, "a string, b string", [("x", "y"), ("x", "y"), ("x", "z"), (None, "x")]
    )
    flagged_df = flag_labels(
        df,
        ["a", "b"],
        make_df(spark, "label string", [("x",), ("y",)]),
        "known",
        inline_limit,
    )
    assert collect_sorted_rows(flagged_df) == [
        (None, "x", False),
        ("x", "y", True),
        ("x", "y", True),
        ("x", "z", False),
    ]


def test_validation_assigns_first_matching_outcome(spark):
    rows = [
        (None, "1", None, None),
        (None, "2", "[", None),
        ("n", "3", "[", None),
        ("n", "4", "[]", None),
        ("", "5", "[]", 0),
    ]
    outcomes = collect_sorted_rows(
        parse_and_validate_rows(make_df(spark, NODE_ROW_SCHEMA, rows), NODE),
        "node_name",
        "outcome",
    )
    assert [outcome for _, outcome in outcomes] == [
        "DROPPED",
        "NULL_KEY",
        "BAD_PROPERTIES",
        "BAD_TIMESTAMP",
        "VALID",
    ]


def test_deduplication_keeps_latest_valid_record(spark):
    rows = [
        *[("n", "newer", text("a=1"), 20), ("n", "newer", text("a=2"), 10)],
        *[
            ("n", "tie", text("a=1"), 10),
            ("n", "tie", text("a=2"), 10),
            ("n", "tie", text("a"), 10),
        ],
        *[("n", "prefix", text("a=1"), 10), ("n", "prefix", text("source=x,a=1"), 10)],
        *[
            ("n", "invalid", text("a=1"), 10),
            ("n", "invalid", None, 20),
            ("n", "invalid", "[", 30),
        ],
    ]
    latest = dict(
        collect_sorted_rows(
            get_latest_valid_records(make_df(spark, NODE_ROW_SCHEMA, rows), NODE),
            "node_name",
            "properties",
        )
    )
    assert latest == {
        "newer": "a=1",
        "tie": "a=2",
        "prefix": "a=1,source=x",
        "invalid": "a=1",
    }


def test_point_lookups_handle_existing_and_missing_keys(spark):
    nodes_df = make_df(
        spark, NODE.stored_schema, [("n1", "user", "a", entries("a=1"), None)]
    )
    edges_df = make_df(
        spark,
        EDGE.stored_schema,
        [("e1", "n1", "n2", "user", "a", "item", "x", "LIKES", [], 3)],
    )
    assert collect_sorted_rows(get_node(nodes_df, "user", "a")) == [
        ("user", "a", "SUCCESS", "n1", "a=1", None)
    ]
    assert collect_sorted_rows(get_node(nodes_df, "user", "A")) == [
        ("user", "A", "NOT_FOUND", None, None, None)
    ]
    assert collect_sorted_rows(
        get_edge(edges_df, "user", "a", "item", "x", "LIKES"), "status", "edge_id"
    ) == [("SUCCESS", "e1")]
    assert collect_sorted_rows(
        get_edge(edges_df, "item", "x", "user", "a", "LIKES"), "status", "edge_id"
    ) == [("NOT_FOUND", None)]


def test_flatten_casts_only_values_matching_type_format(spark):
    prices = {
        "12.5": Decimal("12.50"),
        "9" * 10: Decimal("9" * 10),
        "9" * 11: None,
        "1.234": None,
        "1.": None,
        "7\n": None,
        "-1": None,
        "\u0663": None,
    }
    stored_nodes = [
        (
            "id",
            "product",
            price,
            entries(f"price={price},tag=b,tag=a,tag=b,tag,x=1,source=s"),
            0,
        )
        for price in prices
    ]
    columns = {
        "price": flatten.decimal_field("price"),
        "tags": flatten.joined_field("tag"),
    }
    flat_df = flatten.flatten(
        make_df(
            spark, NODE.stored_schema, [*stored_nodes, ("id", "other", "1", [], 0)]
        ),
        "product",
        columns,
    )
    assert collect_sorted_rows(flat_df) == sorted(
        (price, value, "a,b", 1) for price, value in prices.items()
    )
