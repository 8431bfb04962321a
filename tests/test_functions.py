"""Tests for column functions. The malformed inputs in this file are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from graphsync.functions.keys import generate_id
from graphsync.functions.properties import (
    parse_properties,
    replace_properties,
    to_sorted_json,
)
from graphsync.functions.text import normalize_text
from graphsync.functions.timestamps import coerce_timestamp, epoch_hour
from graphsync.model import NODE, PROPERTY_LIST_SCHEMA
from tests.helpers import entries, make_df, collect_sorted_rows

WELL_FORMED_PROPERTIES = {
    "[]": "",
    " [ ]\r\n": "",
    '[{"name":"a","value":"1"}]': "a=1",
    '[{"name":"a","value":1}]': "a=1",
    '[{"name":"a","value":4.0}]': "a=4.0",
    '[{"name":"a","value":true}]': "a=true",
    '[{"name":"a","value":{"b": [1]}}]': 'a={"b":[1]}',
    '[{"name":"a"}]': "a",
    '[{"name":"","value":""}]': "=",
    '[{"value":"1","other":[{"name":2}],"n\\u0061me":"a"}]': "a=1",
    '[{"name":"a","value":"] x"}]': "a=] x",
}
MALFORMED_PROPERTIES = [
    *(
        "",
        " ",
        "null",
        "7",
        '"[]"',
        "[",
        "[{",
        "]",
        "[null]",
        "[1]",
        "[[]]",
        '[""]',
        "[{}]",
        "[,]",
        "\ufeff[]",
    ),
    *("[] x", "[] ]", "[][]", "[],[]", "[],1]", '[],"a":1', "[]\x0b", "[] // note"),
    '{"name":"a","value":"1"}',
    "[{'name':'a','value':'1'}]",
    '[{"value":"1"}]',
    '[{"name":null}]',
    '[{"name":1}]',
    '[{"name":["a"]}]',
    '[{"Name":"a"}]',
    '[{"name":"a"},]',
    '[{"name":"a",}]',
    '[{"name":"a"},7]',
    '[{"name":"a","value":NaN}]',
    '[{"name":"a","value":01}]',
    '[{"name":"a","value":[tru]}]',
    '[{"name":"a","value":"raw\ttab"}]',
    '[{"name":"a","value":"\\x"}]',
    '[{"name":"a","value":"open\t}]',
]


def make_parsed_df(spark, json_strings):
    df = make_df(spark, "text string", [(text,) for text in json_strings])
    return df.withColumn("list", parse_properties(col("text")))


def test_parses_well_formed_properties(spark):
    assert (
        dict(collect_sorted_rows(make_parsed_df(spark, WELL_FORMED_PROPERTIES)))
        == WELL_FORMED_PROPERTIES
    )


NUMBERS = [
    "19.90",
    "0.0001",
    "12345678.5",
    "0.12345678901234567891",
    "0.12345678901234567892",
    "1e400",
    "-0",
    "-1E+2",
]


def test_parsing_preserves_numeric_literals(spark):
    values = [
        template % number
        for number in NUMBERS
        for template in ("%s", '{"n":[%s,"1.50\\"2"]}')
    ]
    cases = {
        f'[{{"name":"2.50","value": {value} }}]': f"2.50={value}" for value in values
    }
    assert dict(collect_sorted_rows(make_parsed_df(spark, cases))) == cases


def test_malformed_properties_parse_to_null(spark):
    assert (
        collect_sorted_rows(
            make_parsed_df(spark, [*MALFORMED_PROPERTIES, None]).filter(
                "list IS NOT NULL"
            )
        )
        == []
    )


def test_parses_long_json_in_full(spark):
    long_list = [{"name": f"p{n}", "value": "x\n" * 50} for n in range(5_000)] + [
        {"name": "z", "value": '"' * 200_000}
    ]
    full_json = json.dumps(long_list)
    truncated_json = json.dumps(long_list)[:-1]
    parsed = dict(make_parsed_df(spark, [full_json, truncated_json]).collect())
    assert [entry.asDict() for entry in parsed[full_json]] == long_list
    assert parsed[truncated_json] is None


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.text(max_size=4), st.none() | st.text(max_size=6)), max_size=4
        ),
        min_size=10,
    )
)
def test_property_lists_round_trip_to_canonical_json(spark, property_lists):
    def serialize(pairs, **json_options):
        return json.dumps(
            [{"name": name, "value": value} for name, value in pairs], **json_options
        )

    expected = {
        serialize(pairs, **json_options): sorted(
            pairs, key=lambda pair: (pair[0], pair[1] is not None, pair[1] or "")
        )
        for pairs in property_lists
        for json_options in ({"ensure_ascii": False}, {"indent": 2})
    }
    for text, canonical in (
        make_parsed_df(spark, expected).select("text", to_sorted_json("list")).collect()
    ):
        assert [
            (entry["name"], entry["value"]) for entry in json.loads(canonical)
        ] == expected[text]


def test_sorted_json_uses_only_required_escapes(spark):
    df = make_df(
        spark,
        f"list {PROPERTY_LIST_SCHEMA}",
        [(entries('b=\x1f\n"\u00e9/\U0001f642,a=,a'),)],
    )
    assert df.select(to_sorted_json("list")).first()[0] == (
        '[{"name":"a","value":null},{"name":"a","value":""},{"name":"b","value":"\\u001F\\n\\"\u00e9/\U0001f642"}]'
    )


def test_replace_properties_retains_only_reserved_entries_absent_from_update(spark):
    rows = [(entries("a=1,b=2,source=bulk,nodeId=7,Source=x"), entries("a=9,nodeId=8"))]
    df = make_df(spark, f"old {PROPERTY_LIST_SCHEMA}, new {PROPERTY_LIST_SCHEMA}", rows)
    assert collect_sorted_rows(df.select(replace_properties(df.old, df.new))) == [
        ("a=9,nodeId=8,source=bulk",)
    ]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "string",
            [
                ("12", 12),
                (" 12 ", 12),
                ("-3", -3),
                ("12.7", None),
                ("1e3", None),
                ("x", None),
                ("", None),
            ],
        ),
        ("string", [(str(2**63 - 1), 2**63 - 1), (str(2**63), None), (None, None)]),
        (
            "double",
            [
                (12.7, 12),
                (-12.7, -12),
                (float("nan"), None),
                (float("inf"), None),
                (2.0**63, None),
                (-1e19, None),
            ],
        ),
        ("decimal(30,2)", [(Decimal("-12.99"), -12), (Decimal(10**25), None)]),
        ("int", [(5, 5)]),
        ("boolean", [(True, None)]),
        ("date", [(date(2024, 3, 1), None)]),
    ],
)
def test_coerce_timestamp_returns_integer_or_null(spark, data_type, cases):
    df = spark.createDataFrame([(value,) for value, _ in cases], f"value {data_type}")
    coerced_df = df.select(coerce_timestamp(df.value, df.schema["value"].dataType))
    assert [ts for (ts,) in coerced_df.collect()] == [ts for _, ts in cases]


def test_epoch_hour_is_exact_across_bigint_range(spark):
    timestamps = [0, -1, -3_600, -3_601, 3_599, 2**63 - 1, -(2**63)]
    df = make_df(spark, "ts bigint", [(ts,) for ts in timestamps])
    assert dict(df.select("ts", epoch_hour(df.ts)).collect()) == {
        ts: ts // 3_600 for ts in timestamps
    }


def test_normalize_text_follows_full_unicode_rules(spark):
    cases = {
        " \tAb\r\n": "ab",
        "E\u0301 ": "\u00e9",
        "\u0130": "i\u0307",
        "\u039f\u0394\u039f\u03a3": "\u03bf\u03b4\u03bf\u03c2",
        "\u00a0A\x0b": "\u00a0a\x0b",
        "": "",
        None: None,
    }
    df = make_df(spark, "text string", [(text,) for text in cases])
    assert dict(df.select("text", normalize_text(df.text)).collect()) == cases


def test_generated_ids_are_unique_per_key_and_generation(spark):
    keys_df = make_df(
        spark,
        NODE.key_schema,
        [("ab", "c"), ("a", "bc"), ('a","b', "c"), ("a", 'b","c'), ("", "abc")],
    )
    ids = keys_df.select(generate_id(NODE, 1), generate_id(NODE, 2)).collect()
    assert len({value for row in ids for value in row}) == 10
