"""Serialize records to the store's wire format and batch them into requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from graphsync.functions.json_text import to_compact_json
from graphsync.functions.keys import union_kinds
from graphsync.model import KINDS, Graph, Kind
from graphsync.operators.validation import get_latest_valid_records
from graphsync.remote.protocol import BATCH_SIZE
from graphsync.sources.files import WIDE_ROW_WRITE_OPTIONS
from graphsync.sources.runs import JobResult, Run

BATCHES_PER_BUCKET = 4


def wire_key(kind: Kind) -> Column:
    """Serialize a key as the JSON object sent in a lookup request."""
    return to_compact_json(struct(*_wire_key_columns(kind))).alias("wire_key")


def wire_record(kind: Kind) -> Column:
    """Serialize a record as the JSON object sent in a write request."""
    return to_compact_json(
        struct(*_wire_key_columns(kind), "properties", col("ts").alias("timestamp"))
    ).alias("wire_record")


def assign_batches(
    records: DataFrame, kind: Kind, n_records: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add a hash bucket (``lane``) and a deterministic ``batch_id``, with at most ``batch_size`` records per batch.

    Keys must be unique. They are hashed into buckets of a few batches each, and rows are numbered
    within each bucket to avoid a global sort. Only the last batch in a bucket can be partial. Node
    batches get even ids and edge batches get odd ids.
    """
    require_positive(batch_size=batch_size)
    n_buckets = max(1, n_records // (batch_size * BATCHES_PER_BUCKET))
    row_index = (
        row_number().over(Window.partitionBy("lane").orderBy(*kind.join_key)) - 1
    )
    batch_index = floor(row_index / batch_size) * n_buckets + col("lane")
    bucketed = records.withColumn("lane", pmod(xxhash64(*kind.key), n_buckets))
    return bucketed.withColumn("batch_id", batch_index * len(KINDS) + KINDS.index(kind))


def build_batch_payloads(batched: DataFrame) -> DataFrame:
    """Aggregate each batch's ``wire_record`` strings into a JSON ``payload``, grouping by all other columns."""
    records = array_join(sort_array(collect_list("wire_record")), ",")
    payload = concat(lit('{"var":['), records, lit("]}"))
    group_columns = [column for column in batched.columns if column != "wire_record"]
    return batched.groupBy(*group_columns).agg(
        count("*").alias("n_records"), payload.alias("payload")
    )


def write_request_batches(
    export: Graph, output: str | None = None, *, batch_size: int = BATCH_SIZE
) -> JobResult:
    """Write the export's latest records as request payloads to ``node_payloads`` and ``edge_payloads``.

    Returns each record's ``wire_record`` and ``batch_id``.
    """
    require_positive(batch_size=batch_size)
    run = Run(export.nodes.sparkSession, output)

    def write_batches(kind: Kind) -> DataFrame:
        records = run.write(kind.plural, get_latest_valid_records(export[kind], kind))
        batched = assign_batches(records.table, kind, records.rows, batch_size)
        encoded = batched.select(*kind.key, wire_record(kind), "batch_id", "lane")
        # Including the bucket column (lane) in the grouping key reuses the row_number window's shuffle.
        payloads = build_batch_payloads(encoded.drop(*kind.key)).drop("lane")
        run.write(f"{kind.name}_payloads", payloads, options=WIDE_ROW_WRITE_OPTIONS)
        return encoded.drop("lane")

    return run.finish(union_kinds(write_batches))


def require_positive(**settings: int) -> None:
    for name, value in settings.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def _wire_key_columns(kind: Kind) -> list[Column]:
    return [
        expr(f"{name} AS {wire_name}")
        for name, wire_name in zip(kind.key, kind.wire_key)
    ]
