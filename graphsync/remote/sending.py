"""Steps that run Python on executors: batching records into requests and calling the remote store.

The executor-side functions are closures, so they are pickled by value and the package does not need
to be installed on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat, length, lit, split, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphsync.remote.protocol import CALL_SCHEMA, Client

# A batch id bit-packs a series number, partition id and sequence number. A request id appends the attempt.
PARTITION_BITS = 24
SEQUENCE_BITS = 24
ATTEMPT_BITS = 4
REQUEST_SCHEMA = "batch_id bigint, task string, payload string"
# Records never contain a newline, so a payload with newline separators can be split without parsing the JSON.
OPENING = '{"var":['
BETWEEN = ",\n"
CLOSING = "]}"

RecordBatchIterator = Iterator[pa.RecordBatch]


def pack_requests(records: DataFrame, batch_size: int, series: int) -> DataFrame:
    """Batch ``wire_record`` strings into requests without a shuffle. Each request has one ``task`` and ``group``.

    Each partition buffers records per task and group, and flushes any partial batches at the end.
    Batch ids are unique as long as ``series`` numbers are not reused.
    """
    schema = StructType.fromDDL(REQUEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: RecordBatchIterator) -> RecordBatchIterator:
        batch_ids = count(
            (series << PARTITION_BITS | TaskContext.get().partitionId())
            << SEQUENCE_BITS
        )
        buffers: dict[tuple[str, str], pa.Array] = {}

        def build_request(task: str, wire_records: pa.Array) -> pa.RecordBatch:
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(wire_records)], wire_records), BETWEEN
            )[0].as_py()
            return pa.record_batch(
                [[next(batch_ids)], [task], [OPENING + joined + CLOSING]],
                schema=arrow_schema,
            )

        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["task", "group"], use_threads=False)
                .aggregate([("wire_record", "list")])
            )
            for task, group, new_records in zip(
                groups["task"].to_pylist(), groups["group"].to_pylist(), groups[-1]
            ):
                pending = pa.concat_arrays(
                    [
                        buffers.get((task, group), new_records.values[:0]),
                        new_records.values,
                    ]
                )
                flush_count = len(pending) - len(pending) % batch_size
                yield from (
                    build_request(task, pending[start : start + batch_size])
                    for start in range(0, flush_count, batch_size)
                )
                buffers[task, group] = pending[flush_count:]
        yield from (
            build_request(task, pending)
            for (task, _), pending in buffers.items()
            if len(pending)
        )

    return records.select("task", "group", "wire_record").mapInArrow(
        pack_partition, schema
    )


def build_payload(wire_records: Column) -> Column:
    """Build a payload from an array of records, in the same format as ``pack_requests``."""
    return concat(lit(OPENING), array_join(wire_records, BETWEEN), lit(CLOSING))


def split_payload(payload: Column) -> Column:
    """Split a payload into an array of records. This is the inverse of ``build_payload``."""
    return split(
        substring(payload, len(OPENING) + 1, length(payload) - len(OPENING + CLOSING)),
        BETWEEN,
    )


def send_requests(requests: DataFrame, client: Client, attempt: int) -> DataFrame:
    """Send each request and return the call log. A client exception fails only that call, not the job."""
    schema = StructType.fromDDL(CALL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def send_partition(batches: RecordBatchIterator) -> RecordBatchIterator:
        for row in (row for batch in batches for row in zip(*batch.columns)):
            batch_id, task, payload = (value.as_py() for value in row)
            sent_at = datetime.now(timezone.utc)
            try:
                http_status, body = client(task, payload, attempt)
            except Exception as error:
                http_status, body = None, repr(error)
            request = (
                batch_id << ATTEMPT_BITS | attempt,
                batch_id,
                attempt,
                task,
                sent_at,
                payload,
            )
            reply = (datetime.now(timezone.utc), http_status, body)
            yield pa.record_batch(
                [[value] for value in (*request, *reply)], schema=arrow_schema
            )

    return requests.select("batch_id", "task", "payload").mapInArrow(
        send_partition, schema
    )
