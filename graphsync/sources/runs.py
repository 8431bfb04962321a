"""Job run output: a new folder of Parquet tables and a report of their metrics.

Nothing is ever overwritten, so an interrupted job corrupts no data and is safe to rerun. Reading
a written table back also truncates lineage, so losing an executor only reruns that executor's tasks.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from graphsync.session import get_scratch_folder
from graphsync.sources import files

log = logging.getLogger(__name__)


def count_by_value(column: str, *values: str, weight: str = "1") -> dict[str, Column]:
    """Build metrics for ``Run.write`` that count rows, or sum their ``weight``, for each given value of a column."""
    return {
        value: expr(f"coalesce(sum(if({column} = '{value}', {weight}, 0)), 0)")
        for value in values
    }


@dataclass(frozen=True)
class SavedTable:
    """A table written by a run, with the metrics observed during the write."""

    spark: SparkSession
    path: str
    schema: StructType
    counts: dict[str, Any]
    split_by: str | None = None

    @property
    def rows(self) -> int:
        return self.counts["rows"]

    @cached_property
    def table(self) -> DataFrame:
        return files.read_tables(self.spark, [self.path], self.schema)

    def folders(self, *values: str) -> list[str]:
        """Return the existing partition folders for the given partition values."""
        candidates = (f"{self.path}/{self.split_by}={value}" for value in values)
        return [folder for folder in candidates if files.exists(self.spark, folder)]

    def part(self, *values: str) -> DataFrame:
        """Read the given partitions without the partition column. Unlike a filter, this gives Spark an accurate size."""
        schema = StructType(
            [field for field in self.schema if field.name != self.split_by]
        )
        return files.read_tables(self.spark, self.folders(*values), schema)


@dataclass(frozen=True)
class JobResult:
    """The result of a job: its main table, all outputs written to ``folder``, and its reported metrics."""

    table: DataFrame
    folder: str
    outputs: dict[str, SavedTable]
    counts: dict[str, dict[str, Any]]


class Run:
    """A job run that writes to a uniquely named folder under ``parent_folder`` (default: the shared scratch folder)."""

    def __init__(self, spark: SparkSession, parent_folder: str | None = None):
        started_at = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        self.spark = spark
        self.folder = f"{(parent_folder or get_scratch_folder(spark)).rstrip('/')}/{started_at}-{uuid.uuid4().hex[:16]}"
        self.outputs: dict[str, SavedTable] = {}
        self.totals: dict[str, dict[str, Any]] = {}
        self._steps: Counter[str] = Counter()

    def write(
        self,
        name: str,
        table: DataFrame,
        metrics: dict[str, Column] | None = None,
        *,
        only: Column | None = None,
        columns: list[Column | str] | None = None,
        split_by: str | None = None,
        options: dict[str, str] | None = None,
    ) -> SavedTable:
        """Write a table, computing its ``rows`` count and the aggregate ``metrics`` in the same pass.

        The ``only`` filter and ``columns`` projection are applied after the metrics are observed. ``split_by``
        partitions the output by a column, so a single pass can produce several tables.
        """
        observation = Observation()
        metrics = {"rows": count("*"), **(metrics or {})}
        table = table.observe(
            observation, *(metric.alias(label) for label, metric in metrics.items())
        )
        if only is not None:
            table = table.filter(only)
        if columns is not None:
            table = table.select(*columns)
        path = f"{self.folder}/{name}"
        table.write.options(**(options or {})).parquet(
            path, mode="errorifexists", partitionBy=split_by
        )
        self.outputs[name] = SavedTable(
            self.spark, path, table.schema, observation.get, split_by
        )
        return self.outputs[name]

    def advance(
        self,
        name: str,
        table: DataFrame,
        metrics: dict[str, Column] | None = None,
        *,
        split_by: str | None = None,
    ) -> SavedTable:
        """Checkpoint the next iteration of a table, and delete the previous iteration written by this run."""
        self._steps[name] += 1
        saved = self.write(
            f"{name}_{self._steps[name]}", table, metrics, split_by=split_by
        )
        if previous := self.outputs.pop(f"{name}_{self._steps[name] - 1}", None):
            files.delete_path(self.spark, previous.path)
        return saved

    def report(self) -> dict[str, dict[str, Any]]:
        """Log the metrics of all tables and the job-level ``totals``, and save them as ``report.json``."""
        counts = {
            name: saved.counts for name, saved in self.outputs.items()
        } | self.totals
        files.create_text_file(
            self.spark, f"{self.folder}/report.json", json.dumps(counts, indent=2)
        )
        log.info("wrote %s: %s", self.folder, counts)
        return counts

    def finish(self, table: DataFrame) -> JobResult:
        """Write the report and return a ``JobResult`` with ``table`` as its main table."""
        return JobResult(table, self.folder, dict(self.outputs), self.report())
