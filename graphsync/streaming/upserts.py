"""A keyed merge-on-read table that supports frequent small upserts without a full rewrite.

Each micro-batch writes only its changed rows as a patch, and readers merge the patches with the base
table. Patches are compacted periodically, and merged into the base table once they reach
``REWRITE_SHARE`` of its size.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from graphsync.operators.joins import estimate_size_bytes, prefilter_by_keys
from graphsync.sources.runs import Run
from graphsync.sources.snapshots import Snapshot
from graphsync.streaming.micro_batches import FoldersByTable, append_folders

MAX_PATCHES = 16
REWRITE_SHARE = 0.1


@dataclass(frozen=True)
class UpsertTable:
    name: str
    schema: str
    key: list[str]

    def read(self, snapshot: Snapshot, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``keys_df`` is given, rows whose key is not in it may be omitted."""
        base_df = snapshot.read(self.name, self.schema)
        patches = self._patches(snapshot)
        if keys_df is not None:
            base_df = prefilter_by_keys(base_df, keys_df, self.key)
            patches = prefilter_by_keys(patches, keys_df, self.key)
        if not snapshot.folders(self._patch_name):
            return base_df
        latest_df = self._newest(patches).drop("patch")
        return (
            base_df.join(latest_df, self.key, "left_anti")
            .unionByName(latest_df)
            .select(*base_df.columns)
        )

    def upsert(
        self, prev_snapshot: Snapshot, run: Run, rows: DataFrame
    ) -> FoldersByTable:
        """Upsert ``rows``, which must have unique keys, and compact the patches if needed."""
        patch = run.write(
            self._patch_name,
            rows.withColumn("patch", lit(prev_snapshot.version).cast("bigint")),
        )
        folders = append_folders(prev_snapshot, **{self._patch_name: [patch.path]})
        if len(folders[self._patch_name]) <= MAX_PATCHES:
            return folders
        next_snapshot = replace(
            prev_snapshot, tables={**prev_snapshot.tables, **folders}
        )
        patches = self._patches(next_snapshot)
        if estimate_size_bytes(patches) < REWRITE_SHARE * estimate_size_bytes(
            next_snapshot.read(self.name, self.schema)
        ):
            return {
                self._patch_name: [
                    run.write(f"merged_{self._patch_name}", self._newest(patches)).path
                ]
            }
        return {
            self.name: [run.write(self.name, self.read(next_snapshot)).path],
            self._patch_name: [],
        }

    @property
    def _patch_name(self) -> str:
        return f"{self.name}_patches"

    def _patches(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self._patch_name, f"{self.schema}, patch bigint")

    def _newest(self, patches: DataFrame) -> DataFrame:
        values = struct(
            *(column for column in patches.columns if column not in self.key)
        )
        return (
            patches.groupBy(*self.key)
            .agg(max_by(values, "patch").alias("row"))
            .select(*self.key, "row.*")
        )
