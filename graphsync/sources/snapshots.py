"""Atomic commits across multiple Parquet tables.

Plain Parquet has no transactions. Jobs therefore write new folders and then create a small,
versioned JSON manifest that lists the folders of every table. Readers use the latest manifest, so
they never see a partial change.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from graphsync.sources import files
from graphsync.sources.runs import Run


class ConcurrentModificationError(RuntimeError):
    """Raised when another job committed first. Nothing was changed, so it is safe to retry."""


@dataclass(frozen=True)
class Snapshot:
    """One version of the tables stored at ``location``. Version 0 is the empty state before the first commit."""

    spark: SparkSession
    location: str
    version: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Snapshot:
        """Load the given version, or the latest by default."""
        location = files.qualify_path(spark, location)
        if version is None:
            version = _find_latest_version(spark, location)
        if version == 0:
            return cls(spark, location)
        return cls(
            spark,
            location,
            version,
            **json.loads(files.read_text(spark, _manifest_path(location, version))),
        )

    def folders(self, name: str) -> list[str]:
        return self.tables.get(name, [])

    def read(self, name: str, schema: str) -> DataFrame:
        return files.read_tables(self.spark, self.folders(name), schema)

    def start_run(self) -> Run:
        """Start a run for writing the tables of the next version."""
        return Run(self.spark, f"{self.location}/runs")

    def publish(self, tables: dict[str, list[str]], **notes: Any) -> Snapshot:
        """Commit the next version, pointing each table in ``tables`` to the given folders."""
        manifest = {
            "tables": {**self.tables, **tables},
            "notes": {**self.notes, **notes},
        }
        try:
            files.create_text_file(
                self.spark,
                _manifest_path(self.location, self.version + 1),
                json.dumps(manifest, indent=2),
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.location} has changed since version {self.version} was read"
            ) from error
        return Snapshot(self.spark, self.location, self.version + 1, **manifest)


def _manifest_path(location: str, version: int) -> str:
    return f"{location}/versions/{version:010d}.json"


def _find_latest_version(spark: SparkSession, location: str) -> int:
    """Find the latest version by exponential search, which avoids listing the history. Versions are contiguous."""
    latest, step = 0, 1
    while step:
        if files.exists(spark, _manifest_path(location, latest + step)):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest
