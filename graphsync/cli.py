"""Command-line interface. Each job prints its output directory and row counts as JSON.

The exit code is 1 if a job was rejected (e.g. for a missing path or column), and 3 if it finished
but the remote store did not accept every record.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from graphsync.catalog import discover_queries
from graphsync.functions.json_text import to_compact_json
from graphsync.model import (
    EDGE,
    KINDS,
    LOOKUP_FAILED,
    NODE,
    NOT_FOUND,
    SUCCESS,
    WITHHELD,
    Graph,
    Kind,
)
from graphsync.operators import lookups
from graphsync.operators.validation import (
    RejectedRowsError,
    require_no_rejects,
    get_valid_records,
)
from graphsync.plans import comparison, deletes, extracts, load, writes
from graphsync.plans.admission import EXPORTED, FAIL, QUARANTINE, STORED
from graphsync.profiling.load_reports import change_summary
from graphsync.remote.delivery import (
    JournalMismatchError,
    Remote,
    read_journal_calls,
    write_with_retry,
)
from graphsync.remote.http_client import graphql_client
from graphsync.remote.load import load_graph_remote, preview_remote_load
from graphsync.remote.lookups import look_up_remote
from graphsync.remote.mirror import refresh_mirror
from graphsync.remote.protocol import BATCH_SIZE, WRITE_VERBS, get_task, get_task_names
from graphsync.remote.replication import replicate_changes
from graphsync.session import build_session
from graphsync.sources.runs import JobResult, Run, count_by_value
from graphsync.sources.shards import MissingColumnError, read_export, read_shards
from graphsync.sources.snapshots import ConcurrentModificationError
from graphsync.sources.store import GraphStore

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], JobResult | None]

EXIT_REFUSED, EXIT_INCOMPLETE = 1, 3
HANDLED_ERRORS = (
    AnalysisException,
    ConcurrentModificationError,
    FileNotFoundError,
    JournalMismatchError,
    MissingColumnError,
    RejectedRowsError,
)

OPTIONS = {
    "--graph": {"required": True, "help": "location of the stored graph"},
    "old": {"help": "location of the earlier graph"},
    "new": {"help": "location of the later graph"},
    "--old-version": {
        "type": int,
        "help": "version of the earlier graph; by default the newest",
    },
    "--nodes": {
        "required": True,
        "nargs": "+",
        "metavar": "PATH",
        "help": "node shards: files, folders or patterns",
    },
    "--edges": {
        "required": True,
        "nargs": "+",
        "metavar": "PATH",
        "help": "edge shards: files, folders or patterns",
    },
    "kind": {"choices": [kind.plural for kind in KINDS]},
    "shards": {"nargs": "+", "metavar": "PATH", "help": "files, folders or patterns"},
    "keys": {"help": "Parquet table with the key columns"},
    "key": {
        "nargs": "+",
        "metavar": "FIELD",
        "help": f"{' '.join(NODE.key)}, or {' '.join(EDGE.key)}",
    },
    "--output": {"required": True, "help": "a new folder is made under this one"},
    "--on-error": {
        "choices": [QUARANTINE, FAIL],
        "default": QUARANTINE,
        "help": "what an invalid row leads to",
    },
    "--endpoints": {
        "choices": [EXPORTED, STORED],
        "default": EXPORTED,
        "help": "where an edge's nodes must be",
    },
    "--url": {"required": True, "help": "the store's GraphQL endpoint"},
    "--journal": {
        "required": True,
        "help": "folder for this job's calls; name it again to go on after a stop",
    },
    "--batch-size": {"type": int, "default": BATCH_SIZE, "help": "records per request"},
    "--max-in-flight": {"type": int, "help": "most calls at one time"},
    "--mirror": {
        "help": "location of a copy of the remote graph; without it, every key is looked up"
    },
    "task": {"choices": get_task_names(*WRITE_VERBS)},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "dataset": {"help": "dataset folder"},
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(build_session(), args)
    except HANDLED_ERRORS as error:
        print(f"graphsync: {error}", file=sys.stderr)
        return EXIT_REFUSED
    if result is None:
        return 0
    print(json.dumps({"folder": result.folder, "counts": result.counts}, indent=2))
    return EXIT_INCOMPLETE if _has_incomplete_records(result) else 0


def _has_incomplete_records(result: JobResult) -> bool:
    return any(
        (
            counts["rows"]
            if name.endswith("_failures")
            else counts.get(LOOKUP_FAILED) or counts.get(WITHHELD)
        )
        for name, counts in result.counts.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="graphsync", description="Load, reconcile and check property graphs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *options: str) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])

    export_options = ("--nodes", "--edges")
    remote_options = ("--url", "--journal", "--batch-size", "--max-in-flight")
    add_command("load", _load, "--graph", *export_options, "--on-error", "--endpoints")
    add_command(
        "load-remote",
        _load_remote,
        *remote_options,
        *export_options,
        "--mirror",
        "--on-error",
        "--endpoints",
    )
    add_command("send", _send, "task", "shards", *remote_options)
    add_command("replicate", _replicate, "old", "new", "--old-version", *remote_options)
    add_command("refresh-mirror", _refresh_mirror, "--graph", "--journal")
    add_command("preview", _preview, "--graph", *export_options)
    add_command("preview-remote", _preview_remote, *remote_options, *export_options)
    add_command("diff", _diff, "old", "new", "--old-version", "--output")
    add_command("sync", _sync, "kind", "shards", "--graph", "--on-error")
    add_command("insert", _insert, "kind", "shards", "--graph", "--on-error")
    add_command("update", _update, "kind", "shards", "--graph", "--on-error")
    add_command("delete", _delete, "kind", "keys", "--graph")
    add_command("prune", _prune, "--graph", *export_options)
    add_command("clear", _clear, "--graph")
    add_command("get", _get, "key", "--graph")
    add_command("lookup", _lookup, "kind", "keys", "--graph", "--output")
    add_command("lookup-remote", _lookup_remote, "kind", "keys", *remote_options)
    add_command("export", _export, "--graph", "--output")
    add_command("query", _query, "name", "dataset", "--output")
    return parser


def _load(spark: SparkSession, given: Arguments) -> JobResult:
    """Load an export into the stored graph."""
    store = GraphStore(spark, given.graph)
    return load.load_graph(
        store,
        given.nodes,
        given.edges,
        on_error=given.on_error,
        endpoints=given.endpoints,
    )


def _load_remote(spark: SparkSession, given: Arguments) -> JobResult:
    """Load an export into a remote store."""
    mirror_graph = GraphStore(spark, given.mirror).read() if given.mirror else None
    return load_graph_remote(
        _create_remote(spark, given),
        given.nodes,
        given.edges,
        mirror_graph,
        on_error=given.on_error,
        endpoints=given.endpoints,
    )


def _send(spark: SparkSession, given: Arguments) -> JobResult:
    """Send all rows to one write operation of a remote store, for example to replay failures. All must be valid."""
    kind = get_task(given.task).kind
    raw_df = read_shards(spark, given.shards, kind)
    require_no_rejects(raw_df, kind)
    return write_with_retry(
        _create_remote(spark, given), get_valid_records(raw_df, kind), given.task
    )


def _replicate(spark: SparkSession, given: Arguments) -> JobResult:
    """Replicate the changes between two graphs to a remote store that holds the earlier one."""
    return replicate_changes(
        _create_remote(spark, given), *_read_graph_pair(spark, given)
    )


def _refresh_mirror(spark: SparkSession, given: Arguments) -> JobResult:
    """Apply the acknowledged writes of a journal to a copy of the remote graph."""
    return refresh_mirror(
        GraphStore(spark, given.graph), read_journal_calls(spark, given.journal)
    )


def _preview_remote(spark: SparkSession, given: Arguments) -> JobResult:
    """Use lookups to preview what a remote load would create, update and skip."""
    return preview_remote_load(_create_remote(spark, given), given.nodes, given.edges)


def _diff(spark: SparkSession, given: Arguments) -> JobResult:
    """List the records added, changed and removed between two graphs."""
    return comparison.diff_graphs(*_read_graph_pair(spark, given), given.output)


def _preview(spark: SparkSession, given: Arguments) -> None:
    """Show what a load would create, update and skip, per label."""
    _print_rows(
        change_summary(
            read_export(spark, given.nodes, given.edges),
            GraphStore(spark, given.graph).read(),
        )
    )


def _sync(spark: SparkSession, given: Arguments) -> JobResult:
    """Upsert only nodes or only edges."""
    return _run_write_job(load.sync_records, spark, given)


def _insert(spark: SparkSession, given: Arguments) -> JobResult:
    """Insert new records without overwriting existing ones."""
    return _run_write_job(writes.insert_records, spark, given)


def _update(spark: SparkSession, given: Arguments) -> JobResult:
    """Update existing records without inserting new ones."""
    return _run_write_job(writes.update_records, spark, given)


def _delete(spark: SparkSession, given: Arguments) -> JobResult:
    """Delete the listed edges, or the listed nodes with their edges."""
    job = deletes.delete_nodes if _parse_kind(given) is NODE else deletes.delete_edges
    return job(GraphStore(spark, given.graph), spark.read.parquet(given.keys))


def _prune(spark: SparkSession, given: Arguments) -> JobResult:
    """Delete stored records that are missing from a full export."""
    return deletes.prune_unexported(
        GraphStore(spark, given.graph), read_export(spark, given.nodes, given.edges)
    )


def _clear(spark: SparkSession, given: Arguments) -> JobResult:
    """Empty the stored graph. Earlier versions stay readable."""
    return deletes.delete_graph(GraphStore(spark, given.graph))


def _get(spark: SparkSession, given: Arguments) -> None:
    """Look up one node or one edge."""
    if len(given.key) not in (len(NODE.key), len(EDGE.key)):
        raise SystemExit(f"graphsync: a key is {OPTIONS['key']['help']}")
    graph = GraphStore(spark, given.graph).read()
    is_node = len(given.key) == len(NODE.key)
    _print_rows(
        lookups.get_node(graph.nodes, *given.key)
        if is_node
        else lookups.get_edge(graph.edges, *given.key)
    )


def _lookup(spark: SparkSession, given: Arguments) -> JobResult:
    """Look up a table of keys."""
    kind = _parse_kind(given)
    run = Run(spark, given.output)
    results_df = lookups.get_records(
        spark.read.parquet(given.keys),
        GraphStore(spark, given.graph).read()[kind],
        kind,
    )
    return run.finish(
        run.write(
            "answers", results_df, count_by_value("status", SUCCESS, NOT_FOUND)
        ).table
    )


def _lookup_remote(spark: SparkSession, given: Arguments) -> JobResult:
    """Look up a table of keys in a remote store."""
    return look_up_remote(
        _create_remote(spark, given), spark.read.parquet(given.keys), _parse_kind(given)
    )


def _export(spark: SparkSession, given: Arguments) -> JobResult:
    """Write the stored graph as shards that a load can read."""
    return extracts.export_graph(GraphStore(spark, given.graph).read(), given.output)


def _query(spark: SparkSession, given: Arguments) -> JobResult:
    """Run a built-in query on a dataset directory and write its result."""
    run = Run(spark, given.output)
    return run.finish(
        run.write(
            given.name, discover_queries()[given.name](spark, given.dataset)
        ).table
    )


def _run_write_job(
    job: Callable[..., JobResult], spark: SparkSession, given: Arguments
) -> JobResult:
    kind = _parse_kind(given)
    return job(
        GraphStore(spark, given.graph),
        read_shards(spark, given.shards, kind),
        kind,
        on_error=given.on_error,
    )


def _create_remote(spark: SparkSession, given: Arguments) -> Remote:
    return Remote(
        spark,
        graphql_client(given.url),
        given.journal,
        given.batch_size,
        max_in_flight=given.max_in_flight,
    )


def _read_graph_pair(spark: SparkSession, given: Arguments) -> tuple[Graph, Graph]:
    return (
        GraphStore(spark, given.old).read(given.old_version),
        GraphStore(spark, given.new).read(),
    )


def _parse_kind(given: Arguments) -> Kind:
    return NODE if given.kind == NODE.plural else EDGE


def _print_rows(df: DataFrame) -> None:
    """Print a small DataFrame as JSON Lines."""
    for (line,) in (
        df.selectExpr("struct(*) AS row")
        .select(to_compact_json("row"))
        .toLocalIterator()
    ):
        print(line)
