"""Sample data and helpers for the text operator tests. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo min ter sa vu pre dal ion est".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of pseudowords mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        return (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.25
            else pseudoword
        )

    return "".join(
        generate_word() + rng.choice([*[" "] * 20, ". ", ", ", ".\n"])
        for _ in range(n_words)
    ).strip()


# Covers null, empty, very long, tied and duplicate rows; null and duplicate keys; and non-ASCII text.
EDGE_CASE_ROWS = [
    (100, None),
    (101, ""),
    (102, " \t\n\x0b"),
    (103, "one"),
    (104, "Two WORDS"),
    (105, "Été été x \U0001f642 ▁ \x00 a_b </s>\r\n"),
    (106, generate_text(106, 40_000)),
    (107, generate_text(107, 60)),
    (107, generate_text(107, 60)),
    (107, generate_text(108, 60)),
    (109, generate_text(107, 60)),
    (None, generate_text(110, 70)),
    (None, generate_text(111, 70)),
    (None, None),
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """key row doc words tokens start position term phrase count label draw seed block part rank ids score
    fingerprint component_id n_words n_hit items quality kept spans hits identity""".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset."""
    rows = df.select(*(columns or "*")).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_agrees_with_sql(result: DataFrame, folder: str, statement: str) -> None:
    """Assert that values and types match the DuckDB result, comparing only the columns the statement returns."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = connection.sql(statement).to_arrow_table()
    actual = result.select(*expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        Counter(tuple(row.values()) for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], []), "(unexpected rows, missing rows)"


def count_held_out_outcomes(
    spark: SparkSession, scores: DataFrame, folder: str, label_column: str
) -> Counter:
    """Count each (label, prediction) pair among the held-out documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return collect_row_counts(
        scores.filter("held_out").join(labels, "doc_id"), label_column, "predicted"
    )
