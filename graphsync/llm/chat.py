"""Format conversations for training, with turn delimiters, a loss mask and escaping against control-token injection."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphsync.llm.columns import coalesce_text
from graphsync.llm.templates import ListSlice, Template
from graphsync.operators.joins import lookup
from graphsync.sources.runs import Run

# Default chat template: user turns are wrapped in [INST] tags, assistant turns are unwrapped, and other roles are named.
INSTRUCT_TEMPLATE = """
{{- bos }}
{%- for message in messages %}
    {%- if message.role == 'user' %}
        {{- '[INST]' ~ message.content ~ '[/INST]' }}
    {%- elif message.role == 'assistant' %}
        {%- generation %}{{ message.content }}{% endgeneration %}{{ eos }}
    {%- else %}
        {{- '[ROLE]' ~ message.role ~ '[TEXT]' ~ message.content ~ '[/ROLE]' }}
    {%- endif %}
{%- endfor -%}
"""
INSTRUCT_TOKENS = {"bos": "<s>", "eos": "</s>"}
INSTRUCT_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "<unk>",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
)
INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST](.*?)\[/INST]|\[ROLE](.*?)\[TEXT](.*?)\[/ROLE]|(.*?)</s>", re.DOTALL
)
FORMATTED_SCHEMA = "part int, n_parts int, text string, loss_spans array<struct<start: bigint, stop: bigint>>"
ROWS_PER_BATCH = 256


class Escaper:
    """Escapes control tokens by inserting a backslash after their first character.

    If backslashes are already present there, one more is added, so escaping is always reversible.
    All other text is unchanged.
    """

    def __init__(self, control_tokens: Sequence[str] = INSTRUCT_CONTROL_TOKENS):
        if not control_tokens or any(
            len(token) < 2 or "\\" in token for token in control_tokens
        ):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        lookarounds = "|".join(
            rf"(?<={re.escape(token[0])})(?=\\*{re.escape(token[1:])})"
            for token in control_tokens
        )
        first_chars = re.escape("".join(sorted({token[0] for token in control_tokens})))
        self._open = re.compile(f"([{first_chars}])(?:{lookarounds})")
        self._broken = re.compile(rf"([{first_chars}])(?:{lookarounds})\\")

    def escape(self, text: str) -> str:
        return self._open.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._broken.sub(r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: Template | None = None,
    escaper: Escaper | None = None,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as ``conv_id``, ``part``, ``n_parts``, ``text``, ``loss_spans``.

    Each conversation produces one row unless it has more than ``turns_per_part`` turns, regardless of their
    numbering. It is then split into parts that are rendered by separate tasks and concatenate to the full text.
    Non-divisible templates always receive whole conversations. Spans are code point offsets within their part.

    A null role or text is treated as empty. Null turn numbers sort last, ties are ordered by role and text, and
    duplicate rows are preserved. A row with a null ``conv_id`` is treated as its own conversation.
    Other columns are ignored, and empty input gives an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    template, escaper = (
        template or Template(INSTRUCT_TEMPLATE, INSTRUCT_TOKENS),
        escaper or Escaper(),
    )

    def to_message(turn: dict) -> dict[str, str]:
        return {
            "role": escaper.escape(turn["role"]),
            "content": escaper.escape(turn["text"]),
        }

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            messages = [to_message(turn) for turn in row["turns"]]
            pinned = {
                entry["place"]: to_message(entry["turn"])
                for entry in row.get("pinned") or ()
            }
            output = template.render(
                ListSlice(messages, row["part"] * turns_per_part, row["total"], pinned)
            )
            yield row["conv_id"], row["part"], math.ceil(
                row["total"] / turns_per_part
            ), output.text, output.spans

    turn = struct(
        isnull("turn").alias("last"),
        "turn",
        *(coalesce_text(name).alias(name) for name in ("role", "text")),
    )
    rows = turns.select("conv_id", turn.alias("turn"))
    null_id_rows = rows.where("conv_id IS NULL").select("conv_id", array("turn"))
    unsplit_rows = rows.where("conv_id IS NOT NULL")
    parts = None
    if template.divisible:
        unsplit_rows, parts = _split_long_conversations(
            unsplit_rows, turns_per_part, template.pinned
        )
    conversations = (
        unsplit_rows.groupBy("conv_id")
        .agg(_collect_sorted_turns())
        .union(null_id_rows)
        .selectExpr("*", "0 AS part", "size(turns) AS total")
    )
    # A literal n_parts lets Spark prune this branch when a downstream filter selects only multi-part conversations.
    formatted = _map_partitions(
        conversations, render_partition, FORMATTED_SCHEMA
    ).withColumn("n_parts", lit(1))
    return (
        formatted
        if parts is None
        else formatted.union(_map_partitions(parts, render_partition, FORMATTED_SCHEMA))
    )


def parse_turns(text: str, escaper: Escaper) -> Iterator[tuple[str, str]]:
    """Parse a conversation, or one part of it, from the default format into (role, text) turns."""
    for match in INSTRUCT_TURN_PATTERN.finditer(
        text.removeprefix(INSTRUCT_TOKENS["bos"])
    ):
        role = {1: "user", 3: match[2], 4: "assistant"}[match.lastindex]
        yield escaper.unescape(role), escaper.unescape(match[match.lastindex])


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse conversations in the default format to verify that formatting neither lost nor injected content.

    Returns ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for each turn), ``loss_chars``
    and ``loss_sha256`` (of the unescaped text under the loss mask), and ``formatted_chars``. Single-part
    conversations need no shuffle. Hashing requires parts in order, so each multi-part conversation is streamed
    through a single task, which holds one batch in memory at a time.
    """
    escaper = Escaper()

    def audit_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for first_part in rows:
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in chain([first_part], islice(rows, first_part["n_parts"] - 1)):
                formatted_chars += len(part["text"])
                for role, text in parse_turns(part["text"], escaper):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in part["loss_spans"]:
                    text = escaper.unescape(part["text"][span["start"] : span["stop"]])
                    loss_hash.update(text.encode())
                    loss_chars += len(text)
            yield first_part[
                "conv_id"
            ], n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    fields_ddl = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    multi_part = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return _map_partitions(
        formatted.where("n_parts = 1").union(multi_part), audit_partition, fields_ddl
    )


def _split_long_conversations(
    rows: DataFrame, turns_per_part: int, pinned: Sequence[int]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of conversations with at most ``turns_per_part`` turns, and the parts of longer ones or None.

    Long conversations are range-partitioned and sorted across tasks. A turn's index is its position within its
    partition plus the turn count of earlier partitions, so the window sees only one count per partition. Every
    part also receives the turns at the ``pinned`` indexes, where negative indexes count from the end.
    """
    run = Run(rows.sparkSession)
    long_conversations = run.write(
        "long",
        rows.groupBy("conv_id")
        .agg(count("*").alias("total"))
        .where(col("total") > turns_per_part),
    )
    if not long_conversations.rows:
        return rows, None
    # Use the source partition id as a tiebreaker so that duplicate rows also spread across range partitions.
    long_rows = lookup(
        rows.withColumn("origin", spark_partition_id()),
        long_conversations.table,
        ["conv_id"],
        "inner",
    )
    sorted_rows = long_rows.orderBy("conv_id", "turn", "origin")
    position_cols = {
        "range": spark_partition_id(),
        "number": monotonically_increasing_id(),
    }
    numbered = run.write("numbered", sorted_rows.withColumns(position_cols)).table

    partition_stats = numbered.groupBy("conv_id", "range").agg(
        F.min("number").alias("first"), count("*").alias("n")
    )
    partition_offset = F.sum("n").over(
        Window.partitionBy("conv_id").orderBy("range")
    ) - col("n")
    indexed = numbered.join(
        partition_stats.withColumn("earlier", partition_offset), ["conv_id", "range"]
    )
    indexed = indexed.withColumn("place", expr("number - first + earlier"))
    parts = indexed.groupBy(
        "conv_id", "total", expr(f"int(place div {turns_per_part}) AS part")
    ).agg(_collect_sorted_turns())
    if pinned:
        pinned_rows = indexed.where(
            col("place").isin(*pinned) | expr("place - total").isin(*pinned)
        )
        pinned_turns = pinned_rows.groupBy("conv_id", "total").agg(
            expr("collect_list((place, turn)) AS pinned")
        )
        # Include the part in the join key; joining on conv_id alone would shuffle all its parts to one task.
        explode_parts = (
            f"explode(sequence(0, int((total - 1) div {turns_per_part}))) AS part"
        )
        parts = parts.join(
            pinned_turns.selectExpr("*", explode_parts),
            ["conv_id", "total", "part"],
            "left",
        )
    return lookup(rows, long_conversations.table, ["conv_id"], "left_anti"), parts


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list("turn")).alias("turns")


def _map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[tuple]],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's rows. It must yield tuples of ``conv_id`` and the ``fields_ddl`` columns."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(fields_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), ROWS_PER_BATCH)
        )
        results = transform(row for rows in slices for row in rows.to_pylist())
        while rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(process_batches, schema)
