"""Send records to the remote store in batches, with retries.

A **journal** is the checkpoint for a single job. It stores the job's planned requests and a Parquet
table of completed calls, which the functions in ``audits`` and ``recovery`` can read. Each Spark
task's calls are committed as soon as the task finishes, so a restarted job sends only the planned
requests that have no saved call. Reusing a journal for another job or other records raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    lit,
    sort_array,
    when,
)

from graphsync.functions.keys import from_mixed_key
from graphsync.model import FAILED, PROPERTY_LIST_SCHEMA, SUCCESS, Kind
from graphsync.remote.calls import explode_sent_records, with_reply
from graphsync.remote.encoding import require_positive, wire_key, wire_record
from graphsync.remote.protocol import (
    BATCH_SIZE,
    CALL_SCHEMA,
    GET,
    MAX_ATTEMPTS,
    WRITE_VERBS,
    Client,
    get_task_name,
    get_task,
)
from graphsync.remote.sending import (
    ATTEMPT_BITS,
    REQUEST_SCHEMA,
    pack_requests,
    build_payload,
    send_requests,
    split_payload,
)
from graphsync.session import get_shuffle_partitions
from graphsync.sources import files
from graphsync.sources.runs import JobResult, Run, count_by_value
from graphsync.sources.shards import write_shards
from graphsync.sources.snapshots import Snapshot

# This commit algorithm makes output files visible on task commit rather than on job commit.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class JournalMismatchError(ValueError):
    """The journal was created by another job or with different records. None of the new records were sent."""


@dataclass(frozen=True)
class Remote:
    """A remote store client paired with one job's journal. Each new job needs a new journal.

    ``max_in_flight`` limits the number of concurrent calls; by default every Spark task makes its own.
    When set, that many tasks run at a time with about ``calls_per_task`` calls each, which bounds the
    progress lost if the job is interrupted.
    """

    spark: SparkSession
    client: Client
    journal: str
    batch_size: int = BATCH_SIZE
    max_attempts: int = MAX_ATTEMPTS
    max_in_flight: int | None = None
    calls_per_task: int = 100

    def __post_init__(self) -> None:
        require_positive(
            batch_size=self.batch_size,
            max_attempts=self.max_attempts,
            calls_per_task=self.calls_per_task,
        )
        if self.max_attempts >= 1 << ATTEMPT_BITS:
            raise ValueError(f"max_attempts must be below {1 << ATTEMPT_BITS}")

    def start_run(self, job: str) -> Run:
        """Start or resume the named job."""
        journal = Snapshot.open(self.spark, self.journal)
        if journal.version == 0:
            journal = journal.publish({}, job=job)
        if journal.notes.get("job") != job:
            raise JournalMismatchError(
                f"{self.journal} is the journal of {journal.notes.get('job')}, not of {job}"
            )
        return journal.start_run()

    def calls(self, prefix: str = "") -> DataFrame:
        """Read the saved calls, optionally only from journal sections whose name starts with ``prefix``."""
        return read_journal_calls(self.spark, self.journal, prefix)

    def write(
        self, run: Run, records: DataFrame, kind: Kind, step: str | None = None
    ) -> DataFrame:
        """Send each record to the write operation in its ``task`` column, retrying unacknowledged records.

        Each attempt's outcomes are saved and counted. Records that fail the last attempt are written as
        shards that can be reloaded. Returns each record's ``status`` per ``attempt``, with the ids assigned
        by the store. A job that writes the same kind twice must give each write a distinct ``step`` name.
        """
        step = step or kind.name
        encoded = records.select("task", lit("").alias("group"), wire_record(kind))
        requests = self._plan(run, f"{step}_writes", encoded)
        outcomes = []
        for attempt in range(1, self.max_attempts + 1):
            calls = self._send(f"{step}_writes", requests, attempt)
            saved = run.write(
                f"{step}_attempt_{attempt}",
                _build_record_outcomes(calls, kind),
                count_by_value("status", SUCCESS, FAILED),
            )
            outcomes.append(saved.table)
            failed = saved.table.filter(col("status") == FAILED)
            if not saved.counts[FAILED]:
                break
            payload = build_payload(sort_array(collect_list("wire_record"))).alias(
                "payload"
            )
            # Even small calls have latency, so repartition explicitly to keep Spark from coalescing them into one task.
            repartitioned = failed.repartition(
                get_shuffle_partitions(self.spark), "batch_id"
            )
            requests = repartitioned.groupBy("batch_id", "task").agg(payload)
        write_shards(
            run,
            failed.withColumn("properties", _parse_sent_properties()),
            kind,
            f"{step}_failures",
        )
        all_outcomes = reduce(DataFrame.unionByName, outcomes)
        return all_outcomes.select(
            *kind.key,
            _parse_sent_properties(),
            "ts",
            "task",
            "attempt",
            "status",
            *kind.ids,
        )

    def final(self, outcomes: DataFrame) -> DataFrame:
        """Return each record's final outcome, with the number of ``attempts`` made."""
        is_last = (col("status") == SUCCESS) | (col("attempt") == self.max_attempts)
        return outcomes.filter(is_last).withColumnRenamed("attempt", "attempts")

    def look_up(self, run: Run, keys: DataFrame, kind: Kind) -> DataFrame:
        """Look up each key in the store, one label per request, retrying requests without a usable reply.

        Returns the calls from all attempts.
        """
        section = f"{kind.name}_lookups"
        encoded_keys = keys.select(
            lit(get_task_name(GET, kind)), kind.label, wire_key(kind)
        )
        requests = self._plan(
            run, section, encoded_keys.toDF("task", "group", "wire_record")
        )
        for attempt in range(1, self.max_attempts + 1):
            requests = with_reply(self._send(section, requests, attempt)).filter(
                "reply IS NULL"
            )
        return self.calls(section)

    def _plan(self, run: Run, section: str, records: DataFrame) -> DataFrame:
        """Return a section's initial requests. They are batched once; later runs only verify the records' digest."""
        journal = Snapshot.open(self.spark, self.journal)
        table_name = f"requests/{section}"
        digest = expr(
            "concat_ws(':', count(*), sum(CAST(xxhash64(task, wire_record) AS DECIMAL(38)))) AS digest"
        )
        if table_name not in journal.tables:
            observation = Observation()
            requests = pack_requests(
                records.observe(observation, digest),
                self.batch_size,
                series=journal.version,
            )
            saved = run.write(
                f"{section}_requests", requests, options=files.WIDE_ROW_WRITE_OPTIONS
            )
            journal = journal.publish(
                {table_name: [saved.path]},
                **{table_name: observation.get["digest"] if saved.rows else "0"},
            )
        elif records.agg(digest).first()["digest"] != journal.notes[table_name]:
            raise JournalMismatchError(
                f"{self.journal} was begun with other records for {section}"
            )
        return journal.read(table_name, REQUEST_SCHEMA)

    def _send(self, section: str, requests: DataFrame, attempt: int) -> DataFrame:
        """Send the requests that have no saved call for this attempt, and return all of the attempt's calls.

        The output folder is registered in the journal before the first call, so a restart finds every saved call.
        """
        journal = Snapshot.open(self.spark, self.journal)
        section = f"{section}/attempt-{attempt:02d}"
        if existing_folders := journal.folders(f"calls/{section}"):
            requests = requests.join(self.calls(section), "batch_id", "left_anti")
        folder = f"{journal.location}/calls/{section}/{journal.version:04d}"
        journal.publish({f"calls/{section}": [*existing_folders, folder]})
        for chunk in self._portions(requests):
            calls = send_requests(chunk, self.client, attempt)
            calls.write.options(
                **TASK_COMMIT_OPTIONS, **files.WIDE_ROW_WRITE_OPTIONS
            ).parquet(folder, mode="append")
        return self.calls(section)

    def _portions(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Yield chunks of requests to send sequentially, each with at most ``max_in_flight`` partitions if set."""
        if not self.max_in_flight:
            yield requests
            return
        write_options = {
            **files.WIDE_ROW_WRITE_OPTIONS,
            "maxRecordsPerFile": str(self.calls_per_task),
        }
        queue = Run(self.spark).write(
            "queue",
            requests.select("batch_id", "task", "payload"),
            options=write_options,
        )
        paths = sorted(
            files.escape_glob(unquote(uri)) for uri in queue.table.inputFiles()
        )
        for start in range(0, len(paths), self.max_in_flight):
            chunk = files.read_tables(
                self.spark, paths[start : start + self.max_in_flight], REQUEST_SCHEMA
            )
            yield chunk.repartition(self.max_in_flight)


def read_journal_calls(
    spark: SparkSession, journal: str, prefix: str = ""
) -> DataFrame:
    """Read the calls saved in a journal, optionally only from sections whose name starts with ``prefix``."""
    snapshot = Snapshot.open(spark, journal)
    if "job" not in snapshot.notes:
        raise FileNotFoundError(f"there is no journal at {journal}")
    section_folders = (
        folders
        for name, folders in snapshot.tables.items()
        if name.startswith(f"calls/{prefix}")
    )
    existing_folders = [
        folder
        for folders in section_folders
        for folder in folders
        if files.exists(spark, folder)
    ]
    return files.read_tables(spark, existing_folders, CALL_SCHEMA)


def write_with_retry(remote: Remote, records: DataFrame, task: str) -> JobResult:
    """Send all records to the named write operation. See ``Remote.write``."""
    operation = get_task(task)
    if operation.verb not in WRITE_VERBS:
        raise ValueError(f"{task} is not a write operation")
    run = remote.start_run(task)
    return run.finish(
        remote.write(run, records.withColumn("task", lit(task)), operation.kind).drop(
            "task"
        )
    )


def _build_record_outcomes(calls: DataFrame, kind: Kind) -> DataFrame:
    """Return each sent record's status, keeping ``wire_record`` so retries need not parse or re-encode properties."""
    with_wire_records = calls.withColumn("wire_record", split_payload(col("payload")))
    sent = from_mixed_key(
        explode_sent_records(
            with_wire_records,
            "batch_id",
            "task",
            "attempt",
            "pair.wire_record",
            ids=True,
        ),
        kind,
    )
    status = when(col("acknowledged"), SUCCESS).otherwise(FAILED).alias("status")
    return sent.select(
        *kind.key, "ts", "wire_record", "batch_id", "task", "attempt", status, *kind.ids
    )


def _parse_sent_properties() -> Column:
    return from_json("wire_record", f"properties {PROPERTY_LIST_SCHEMA}")[
        "properties"
    ].alias("properties")
