"""Parse the requests and replies exchanged with the remote store.

A **call** is one row containing a request and its reply, if any. A reply is **usable** if its status
is 200 and its body is a single JSON object with no ``errors`` and an object under its task's field.
A sent record is **acknowledged** if the usable reply to its request contains its key and timestamp.

Each request contains one batch of records and is compared with its reply within the row, so
matching acknowledgements never shuffles records, regardless of the size of the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    call_function,
    coalesce,
    col,
    create_map,
    exists,
    explode_outer,
    expr,
    get,
    isnull,
    lit,
    log2,
    map_keys,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType

from graphsync.functions.binding import built_once, let, with_column_once
from graphsync.functions.json_text import parse_strict_json
from graphsync.functions.properties import unescape_decimals, escape_decimals
from graphsync.functions.timestamps import coerce_timestamp
from graphsync.model import EDGE, MIXED_KEY, NODE, PROPERTY_LIST_SCHEMA, Kind
from graphsync.remote.protocol import GET, TASKS, get_task_names


def join_call_logs(
    requests: DataFrame, replies: DataFrame, how: str = "left"
) -> DataFrame:
    """Join requests to their deduplicated replies. ``how="full"`` keeps replies without a request."""
    return requests.join(replies.dropDuplicates(["request_id"]), "request_id", how)


def filter_by_task(
    calls: DataFrame, *verbs: str, kind: Kind | None = None
) -> DataFrame:
    return calls.filter(col("task").isin(get_task_names(*verbs, kind=kind)))


def with_sent_records(calls: DataFrame, *, properties: bool = False) -> DataFrame:
    """Add ``sent``, the array of records in the payload. It is empty if the payload does not match the schema."""
    return with_column_once(calls, "sent", _parse_payload(properties))


def with_reply(calls: DataFrame, *, details: bool = False) -> DataFrame:
    """Add a ``reply`` struct with ``status``, ``successes``, ``failures`` and the ``listed`` records.

    It is null unless the reply is usable. Record ids and properties are parsed only if ``details`` is set.
    """
    return with_column_once(calls, "reply", _parse_reply(details))


def parse_usable_replies(replies: DataFrame) -> DataFrame:
    """Parse replies without their requests, returning one row per ``task`` in the body with its ``reply``.

    A reply that matches no task produces one row with nulls. The body is dropped, so a later join on
    request and task does not shuffle it.
    """
    parsed = with_column_once(
        replies.drop("task"), "document", parse_strict_json(col("body"))
    )
    tasks, reply = _extract_tasks_and_reply("document")
    return with_column_once(
        parsed.withColumn("task", explode_outer(tasks)), "reply", reply
    ).drop("document", "body")


def with_acknowledgements(
    calls: DataFrame, *, properties: bool = False, ids: bool = False
) -> DataFrame:
    """Add ``sent``, ``reply`` and ``listings``, the index of each sent record's first acknowledgement in the reply."""
    decoded = with_reply(with_sent_records(calls, properties=properties), details=ids)
    return with_column_once(decoded, "listings", _acknowledgement_positions())


def record_identities(records: Column, *, with_timestamp: bool = True) -> Column:
    """Serialize each wire record's key and timestamp to a JSON string, or null if any of those fields is null."""

    def build_identity(record: Column) -> Column:
        timestamp_fields = (
            [_parse_timestamp(record).cast("string")] if with_timestamp else []
        )
        fields = _switch_on_kind(
            lambda kind: array(
                *timestamp_fields, *(record[name] for name in kind.wire_key)
            )
        )
        return let(fields, lambda parts: when(~exists(parts, isnull), to_json(parts)))

    return transform(records, build_identity)


def find_positions(targets: Column, candidates: Column) -> Column:
    """Return the first 0-based index in ``candidates`` of each string in ``targets``, or null. Uses binary search."""

    def search_all(entries: Column) -> Column:
        def binary_search(target: Column) -> Column:
            def step(index: Column, bit: Column) -> Column:
                next_index = index + call_function("shiftleft", lit(1), bit)
                return when(
                    get(entries, next_index - 1)["text"] < target, next_index
                ).otherwise(index)

            def finish(index: Column) -> Column:
                return when(
                    get(entries, index)["text"] == target, get(entries, index)["place"]
                )

            return aggregate(
                sequence(log2(size(entries) + 1).cast("int"), lit(0)),
                lit(0),
                step,
                finish,
            )

        return transform(targets, binary_search)

    indexed = transform(
        candidates,
        lambda value, index: struct(value.alias("text"), index.alias("place")),
    )
    non_null = F.filter(indexed, lambda entry: entry["text"].isNotNull())
    return let(sort_array(non_null), search_all)


def contains_each(targets: Column, candidates: Column) -> Column:
    """Return a boolean for each string in ``targets`` indicating whether ``candidates`` contains it."""
    return transform(
        find_positions(targets, candidates), lambda index: index.isNotNull()
    )


def explode_sent_records(
    calls: DataFrame,
    *extra_columns: Column | str,
    properties: bool = False,
    ids: bool = False,
) -> DataFrame:
    """Return one row per sent record: ``extra_columns``, 1-based ``pos``, the mixed key, ``ts`` and ``acknowledged``.

    If ``ids`` is set, include the ids from the record's first acknowledgement. If ``calls`` has a
    ``wire_record`` array, ``extra_columns`` can reference each record's element as ``pair.wire_record``.
    """
    decoded = with_acknowledgements(calls, properties=properties, ids=ids)
    if ids:
        decoded = decoded.withColumn(
            "listings", transform("listings", lambda index: get("reply.listed", index))
        )
    zipped = arrays_zip("sent", "listings", *({"wire_record"} & set(calls.columns)))
    return decoded.select("*", posexplode(zipped).alias("pos", "pair")).select(
        *extra_columns,
        *_record_columns("pair.sent", properties),
        col("pair.listings").isNotNull().alias("acknowledged"),
        *(_id_columns(col("pair.listings")) if ids else ()),
    )


def explode_sent_keys(
    calls: DataFrame, *extra_columns: Column | str, properties: bool = False
) -> DataFrame:
    """Return one row per sent record, like ``explode_sent_records``, but without parsing replies."""
    records = with_sent_records(calls, properties=properties).select(
        "*", posexplode("sent").alias("pos", "record")
    )
    return records.select(*extra_columns, *_record_columns("record", properties))


def explode_reply_records(calls: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return one row per record in a usable reply.

    Each row has ``extra_columns``, 1-based ``pos``, the mixed key, ``ts``, ids and properties. ``calls`` may
    already have a ``reply`` parsed with details. ``extra_columns`` can reference the wire ``record``.
    """
    decoded = calls if "reply" in calls.columns else with_reply(calls, details=True)
    return decoded.select(
        "*", posexplode("reply.listed").alias("pos", "record")
    ).select(
        *extra_columns,
        *_record_columns("record"),
        *_id_columns(col("record")),
        when(col("task").isin(get_task_names(GET)), col("record.properties")).alias(
            "properties"
        ),
    )


def _id_columns(reply_record: Column) -> list[Column]:
    endpoint_ids = zip(EDGE.wire_ids[1:], EDGE.endpoint_ids)
    return [
        _switch_on_kind(lambda kind: reply_record[kind.wire_ids[0]]).alias("record_id"),
        *(
            when(_is_task_for_kind(EDGE), reply_record[wire_name]).alias(name)
            for wire_name, name in endpoint_ids
        ),
    ]


@built_once
def _parse_payload(properties: bool) -> Column:
    payload = col("payload")
    document = parse_strict_json(escape_decimals(payload) if properties else payload)
    records = coalesce(
        try_variant_get(document, "$.var", _record_array_schema(properties=properties)),
        array(),
    )
    return unescape_decimals(records, payload) if properties else records


@built_once
def _parse_reply(details: bool) -> Column:
    body = col("body")
    if not details:
        return _extract_reply(parse_strict_json(body), details)
    escaped_reply = _extract_reply(parse_strict_json(escape_decimals(body)), details)
    return let(
        escaped_reply,
        lambda reply: reply.withField(
            "listed", unescape_decimals(reply["listed"], body)
        ),
    )


@built_once
def _extract_tasks_and_reply(document: str) -> tuple[Column, Column]:
    """Return the tasks whose fields appear in a parsed body, and the reply for the row's ``task``."""
    fields = map_keys(try_variant_get(document, "$.data", "map<string,variant>"))
    task_by_field = create_map(
        *(lit(value) for name, task in TASKS.items() for value in (task.field, name))
    )
    return array_compact(
        transform(fields, lambda field: task_by_field[field])
    ), _extract_reply(col(document), False)


def _extract_reply(document: Column, details: bool) -> Column:
    records_schema = _record_array_schema(properties=details, ids=details)
    result_schema = f"struct<status:string,successCount:bigint,failureCount:bigint,nodes:{records_schema},edges:{records_schema}>"
    result_path = expr(
        "CASE task "
        + " ".join(
            f"WHEN '{name}' THEN '$.data.{task.field}'" for name, task in TASKS.items()
        )
        + " END"
    )

    def extract_result(body: Column) -> Column:
        errors = try_variant_get(body, "$.errors", "variant")
        return when(errors.isNull(), try_variant_get(body, result_path, result_schema))

    def normalize_result(result: Column) -> Column:
        reply = struct(
            result["status"].alias("status"),
            coalesce(result["successCount"], lit(0)).alias("successes"),
            coalesce(result["failureCount"], lit(0)).alias("failures"),
            coalesce(_switch_on_kind(lambda kind: result[kind.plural]), array()).alias(
                "listed"
            ),
        )
        return when(result.isNotNull(), reply)

    reply = let(let(document, extract_result), normalize_result)
    return when(col("http_status") == 200, reply)


@built_once
def _acknowledgement_positions() -> Column:
    return find_positions(
        record_identities(col("sent")), record_identities(col("reply.listed"))
    )


def _record_array_schema(*, properties: bool, ids: bool = False) -> str:
    string_fields = [
        *NODE.wire_key,
        *EDGE.wire_key,
        "timestamp",
        *((*NODE.wire_ids, *EDGE.wire_ids) if ids else ()),
    ]
    fields = [f"{name}:string" for name in string_fields] + (
        [f"properties:{PROPERTY_LIST_SCHEMA}"] if properties else []
    )
    return f"array<struct<{','.join(fields)}>>"


@built_once
def _record_columns(column: str, properties: bool = False) -> list[Column]:
    record = col(column)

    def get_key_field(index: int) -> Column:
        return _switch_on_kind(
            lambda kind: (
                record[kind.wire_key[index]] if index < len(kind.key) else lit(None)
            )
        )

    return [
        (col("pos") + 1).alias("pos"),
        _switch_on_kind(lambda kind: lit(kind.name)).alias("kind"),
        *(get_key_field(index).alias(name) for index, name in enumerate(MIXED_KEY[1:])),
        _parse_timestamp(record).alias("ts"),
        *([record["properties"].alias("properties")] if properties else []),
    ]


def _parse_timestamp(record: Column) -> Column:
    return coerce_timestamp(record["timestamp"], StringType())


def _switch_on_kind(build_column: Callable[[Kind], Column]) -> Column:
    return when(_is_task_for_kind(NODE), build_column(NODE)).otherwise(
        build_column(EDGE)
    )


def _is_task_for_kind(kind: Kind) -> Column:
    return expr(f"endswith(task, '{kind.plural.title()}')")
