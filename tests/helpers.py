"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from graphsync.expected import with_shared_ctes
from graphsync.model import EDGE, NODE, PROPERTY_LIST_SCHEMA
from graphsync.remote.protocol import REPLY_LOG_SCHEMA, REQUEST_LOG_SCHEMA
from graphsync.sources.runs import Run, SavedTable

SCHEMAS = {
    "raw_nodes": f"{NODE.export_schema}, shard int",
    "raw_edges": f"{EDGE.export_schema}, shard int",
    "extra_nodes": f"{NODE.export_schema}, shard int",
    "extra_edges": f"{EDGE.export_schema}, shard int",
    "update_reviews": "review_id bigint, record_id string, ts bigint, corrupt boolean",
    "stored_nodes": NODE.stored_schema,
    "stored_edges": EDGE.stored_schema,
    "later_nodes": NODE.stored_schema,
    "later_edges": EDGE.stored_schema,
    "node_keys": NODE.key_schema,
    "edge_keys": EDGE.key_schema,
    "node_deletes": NODE.deletion_schema,
    "edge_deletes": EDGE.deletion_schema,
    "bulk_requests": REQUEST_LOG_SCHEMA,
    "bulk_replies": REPLY_LOG_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    PROPERTY_LIST_SCHEMA: pa.list_(
        pa.struct([("name", pa.string()), ("value", pa.string())])
    ),
}


def entries(spec: str) -> list[dict]:
    """Parse shorthand such as ``"a=1,b"`` into a property list with the entries (a, 1) and (b, null)."""
    parts = (part.partition("=") for part in spec.split(",") if part)
    return [
        {"name": name, "value": value if separator else None}
        for name, separator, value in parts
    ]


def text(spec: str) -> str:
    return json.dumps(entries(spec), separators=(",", ":"), ensure_ascii=False)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema. Rows may omit a trailing ``shard`` column, which defaults to 0."""
    fields = [
        (name, ARROW_TYPES[dtype])
        for name, dtype in (column.split() for column in schema.split(", "))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [{"shard": 0, **dict(zip(names, row))} for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_file(path: Path, schema: str, rows: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_dataset(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a dataset folder and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_file(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in sorted order, with property lists formatted in the shorthand that ``entries`` parses."""

    def normalize(value):
        if isinstance(value, list) and all(hasattr(entry, "name") for entry in value):
            return ",".join(
                sorted(
                    entry.name if entry.value is None else f"{entry.name}={entry.value}"
                    for entry in value
                )
            )
        return value

    rows = (
        tuple(map(normalize, row)) for row in df.select(*(columns or "*")).collect()
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def fetch_sql_rows(folder: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement, which may reference the shared CTEs, and return its rows."""
    return _to_tuples(run_sql(folder, with_shared_ctes(statement)))


def assert_matches_sql(result: DataFrame, folder: str, statement: str) -> None:
    actual = result.toArrow()
    expected = run_sql(folder, statement)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], []), "(unexpected rows, missing rows)"


def run_checks_in_parallel(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` on the ``name`` parameter of each selected test that uses the requesting fixture.

    Checks run concurrently because a single small job leaves cores idle.
    """
    test_params = [
        test.callspec.params
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [
        params["name"]
        for params in test_params
        if params[request.fixturename] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncation."""
    explain_conf = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def get_shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the column names of each shuffle in the plan. Adaptive query execution must be disabled."""
    shuffled_columns = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            shuffled_columns.append(list(node.schema().fieldNames()))
    return shuffled_columns


def capture_writes(
    monkeypatch: pytest.MonkeyPatch,
) -> list[tuple[str, DataFrame, SavedTable]]:
    """Patch ``Run.write`` and return a list that records the name, DataFrame and result of each subsequent write."""
    writes, original_write = [], Run.write

    def spy_write(run: Run, name: str, df: DataFrame, *args, **kwargs) -> SavedTable:
        writes.append(
            (name, df, saved := original_write(run, name, df, *args, **kwargs))
        )
        return saved

    monkeypatch.setattr(Run, "write", spy_write)
    return writes


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
