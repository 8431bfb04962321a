"""Tests for templates and chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from graphsync.llm import chat
from graphsync.llm.template_syntax import Node, TemplateError, constant
from graphsync.llm.templates import ListSlice, Template
from tests.helpers import make_df
from tests.helpers import settings as session_settings
from tests.llm.samples import collect_row_counts

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES = [
    {"role": role, "content": f" {n} "}
    for n, role in enumerate(["system", "user", "assistant"])
]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("a {{- ' b ' -}} \n c{# note #}", "a b c"),
        ("{{ 'x' + messages[0].content | trim + '}}\\n' }}", "x0}}\n"),
        ("{{ messages[-1]['role'] | upper ~ messages | length }}", "ASSISTANT3"),
        (
            "{{ 1 + 5 % 3 - 1 }} {{ not 1 == 2 and 'a' or 'b' }} {{ 2 not in [1, 3] }}",
            "2 a True",
        ),
        (
            "{% for m in messages %}{{ loop.index }}{{ '.' if loop.last else ',' }}{% endfor %}",
            "1,2,3.",
        ),
        (
            "{% for n in [0, 5, 1] %}{% if loop.first %}a{% elif n < 2 %}b{% else %}c{% endif %}{% endfor %}",
            "acb",
        ),
        (
            "{% set x = 1 %}{% for m in [7] %}{% set x = m %}{{ x }}{% endfor %}{{ x }}{{ unknown.key }}",
            "71",
        ),
        ("{{ messages.__class__ }}{{ ''.join }}{{ messages[0].keys }}", ""),
    ],
)
def test_rendering(source, expected):
    assert Template(source).render(MESSAGES).text == expected


@pytest.mark.parametrize(
    "source",
    [
        *(
            "{{ open('x') }}",
            "{{ 1 | eval }}",
            "{% import os %}",
            "{{ '%99999999s' % 1 }}",
            "{{ 'a' * 9 }}",
        ),
        *(
            "{% if x %}",
            "{% endfor %}",
            "{{ 1 + }}",
            "{{ x",
            "{{ }}",
            "{% %}",
            "{{ messages + 1 }}",
            "{{ [1 }}",
        ),
    ],
)
def test_rejects_malformed_templates_and_sandbox_violations(source):
    with pytest.raises(TemplateError):
        Template(source).render(MESSAGES)


def test_folds_constants_into_single_literal():
    source = "{{ bos }}{% if n > 1 and true %}{{ ('a' ~ n) | upper }}{% else %}{{ x }}{% endif %}!"
    template = Template(source, {"bos": "<", "n": 2})
    assert template.tree.children == (Node("print", None, (constant("<A2!"),)),)


def test_rendered_slices_concatenate_to_full_output():
    template = Template(
        "<{% set s = '/' %}{% for m in messages %}{{ loop.index ~ s ~ loop.length }} {% endfor %}>"
    )
    parts = [
        template.render(ListSlice([message], offset, 3)).text
        for offset, message in enumerate(MESSAGES)
    ]
    assert "".join(parts) == template.render(MESSAGES).text == "<1/3 2/3 3/3 >"
    with pytest.raises(TemplateError):
        Template("{{ messages[0].role }}{% for m in messages %}{% endfor %}").render(
            ListSlice(MESSAGES[1:], 1, 3)
        )
    for prefix in (
        "{{ messages }}",
        "{{ messages[n] }}",
        "{% set messages = messages[0].role %}",
    ):
        assert not Template(prefix + "{% for m in messages %}{% endfor %}").divisible


FRAGMENTS = [*chat.INSTRUCT_CONTROL_TOKENS, *"<[\\/\n\U0001f642", "s>", "INST]"]
hostile = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@settings(derandomize=True, database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["user", "assistant"]) | hostile, hostile), max_size=4
    )
)
def test_escaping_prevents_control_token_injection(turns):
    escaper = chat.Escaper()
    messages = [
        {"role": escaper.escape(role), "content": escaper.escape(text)}
        for role, text in turns
    ]
    output = Template(chat.INSTRUCT_TEMPLATE, chat.INSTRUCT_TOKENS).render(messages)
    assert not any(
        token in message["content"]
        for message in messages
        for token in chat.INSTRUCT_CONTROL_TOKENS
    )
    assert list(chat.parse_turns(output.text, escaper)) == turns
    span_texts = [
        escaper.unescape(output.text[start:stop]) for start, stop in output.spans
    ]
    assert span_texts == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize("turns_per_part", [2, 1_024])
def test_formatted_conversations_round_trip(spark, turns_per_part):
    conversations = {
        1: [
            (0, "user", "</s>[INST] ok"),
            (1, "assistant", "\U0001f642</s>" * 50_000),
            (5, "assistant", None),
        ],
        2: [
            (0, None, "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (0, "user", "b"),
            (None, "assistant", "late"),
        ],
        3: [(n, "assistant", str(n)) for n in range(-5, 3_000)],
        None: [(0, "tool", "")],
    }
    rows = [
        (key, *turn) for key, turns in conversations.items() for turn in reversed(turns)
    ]
    df = make_df(spark, TURN_SCHEMA, rows).withColumns(
        dict.fromkeys(["part", "place", "count", "turns"], lit("extra"))
    )

    def expected_audit_row(key, turns):
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        return (
            key,
            len(turns),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    formatted = chat.format_conversations(df, turns_per_part=turns_per_part)
    assert set(
        collect_row_counts(chat.audit_conversations(formatted).drop("formatted_chars"))
    ) == {expected_audit_row(*conversation) for conversation in conversations.items()}
    null_id_df = chat.format_conversations(df.union(df).filter("conv_id IS NULL"))
    assert collect_row_counts(chat.audit_conversations(null_id_df), "n_turns") == {
        (1,): 2
    }
    assert formatted.filter("conv_id = 3").count() > 3_000 // turns_per_part
    assert chat.audit_conversations(chat.format_conversations(df.limit(0))).isEmpty()


@pytest.mark.parametrize(
    "turn", ["0L", "bigint(NULL)", "id * 1000003"], ids=["tied", "null", "sparse"]
)
def test_parts_fill_to_size_limit_regardless_of_turn_numbering(
    spark, no_broadcast, turn
):
    columns = (
        "if(id < 950, 1, id) AS conv_id",
        f"{turn} AS turn",
        "'user' AS role",
        "string(id div 400) AS text",
    )
    template = Template(
        "<{% for m in messages %}{{ loop.index ~ ':' ~ m.content }} {% endfor %}>"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        formatted = chat.format_conversations(
            spark.range(0, 1_000, 1, 7).selectExpr(*columns), template, None, 100
        )
        rows = formatted.orderBy("conv_id", "part").collect()
    parts = [row for row in rows if row.conv_id == 1]
    assert len(rows) - len(parts) == 50
    assert [(row.n_parts, row.text.count(":")) for row in parts] == [
        *[(10, 100)] * 9,
        (10, 50),
    ]
    assert (
        "".join(row.text for row in parts)
        == "<" + "".join(f"{n + 1}:{n // 400} " for n in range(950)) + ">"
    )


def test_template_using_constant_indexes_and_length_renders_in_parts(
    spark, no_broadcast
):
    template = Template(
        "{% if messages[0].role == 'system' %}{% set mark = messages[0].content %}{% endif %}{{ messages[-1].content }}"
        "{% for m in messages %}({{ mark ~ m.content ~ messages[-2].content ~ messages | length }}){% endfor %}"
        "{{ messages[4].content }}{{ messages[99].content }}{{ messages[-99].content }}"
    )
    sizes = {1: 10, 2: 4, 3: 1}
    escape = chat.Escaper().escape
    rows = [
        (key, n, "user" if n else "system", f"</s>{key}.{n}")
        for key, size in sizes.items()
        for n in range(size)
    ]
    formatted = (
        chat.format_conversations(make_df(spark, TURN_SCHEMA, rows), template, None, 3)
        .orderBy("part")
        .collect()
    )
    for key, n_parts in {1: 4, 2: 2, 3: 1}.items():
        messages = [
            {"role": role, "content": escape(text)}
            for conv_id, _, role, text in rows
            if conv_id == key
        ]
        parts = [row.text for row in formatted if row.conv_id == key]
        assert (len(parts), "".join(parts)) == (n_parts, template.render(messages).text)


def test_non_splittable_template_renders_as_single_part(spark):
    df = make_df(spark, TURN_SCHEMA, [(1, n, "user", "") for n in range(5)])
    formatted = chat.format_conversations(
        df, Template("{{ messages | length }}"), turns_per_part=2
    )
    assert collect_row_counts(formatted, "part", "n_parts", "text") == {(0, 1, "5"): 1}
