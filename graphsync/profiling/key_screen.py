"""A Bloom filter over the stored keys that identifies most new keys without a lookup in the stored table.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table: each key sets a
few bits in one 64-bit word. It is built with an aggregation and probed with a join, so no machine has
to hold the whole filter. It uses about 3 bytes per key and has a false positive rate of about 1%.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64

from graphsync.functions.keys import all_not_null
from graphsync.model import KINDS, Kind
from graphsync.sources import files
from graphsync.sources.runs import Run

KEYS_PER_WORD = 5
BITS_PER_KEY = 6
MIN_WORDS = 1_024


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter of record keys, persisted in ``folder``."""

    spark: SparkSession
    folder: str
    kind: Kind
    n_words: int

    @classmethod
    def build(
        cls, stored: DataFrame, kind: Kind, output: str | None = None
    ) -> KeyBloomFilter:
        """Build a filter from a stored table's keys and write it to a new folder under ``output``."""
        run = Run(stored.sparkSession, output)
        bloom_filter = cls(
            run.spark, run.folder, kind, MIN_WORDS + stored.count() // KEYS_PER_WORD
        )
        run.write(
            "words",
            stored.groupBy(bloom_filter._word()).agg(
                bit_or(bloom_filter._mask()).alias("bits")
            ),
        )
        metadata_json = json.dumps({"kind": kind.name, "n_words": bloom_filter.n_words})
        files.create_text_file(run.spark, f"{run.folder}/screen.json", metadata_json)
        return bloom_filter

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KeyBloomFilter:
        metadata = json.loads(files.read_text(spark, f"{folder}/screen.json"))
        return cls(
            spark,
            folder,
            next(kind for kind in KINDS if kind.name == metadata["kind"]),
            metadata["n_words"],
        )

    def screen(self, rows: DataFrame) -> DataFrame:
        """Return each distinct key without nulls, with a ``maybe_stored`` flag that has no false negatives."""
        words = files.read_tables(
            self.spark, [f"{self.folder}/words"], "word bigint, bits bigint"
        )
        keys = (
            rows.filter(all_not_null(self.kind.key)).select(*self.kind.key).distinct()
        )
        probed = keys.select("*", self._word(), self._mask().alias("mask")).join(
            words, "word", "left"
        )
        return probed.selectExpr(
            *self.kind.key, "(bits & mask) <=> mask AS maybe_stored"
        )

    def _word(self) -> Column:
        return pmod(xxhash64(*self.kind.key), lit(self.n_words)).alias("word")

    def _mask(self) -> Column:
        """Build the key's bitmask, using each 6-bit slice of a second hash as a bit position within the word."""
        second_hash = f"xxhash64(xxhash64({', '.join(self.kind.key)}))"
        bit_positions = (
            f"int(shiftright({second_hash}, {6 * i}) & 63)" for i in range(BITS_PER_KEY)
        )
        return expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )
