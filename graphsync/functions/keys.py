"""Key utilities: null checks, id generation, and the mixed key schema shared by nodes and edges."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, sha2, substring, to_json

from graphsync.model import EDGE, MIXED_KEY, NODE, Kind

ID_HEX_DIGITS = 32


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. A key with a null field never matches."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def generate_id(kind: Kind, graph_version: int) -> Column:
    """Generate a 128-bit hash id for a new record, so tasks need no coordination and reruns are deterministic.

    ``graph_version`` is the version of the graph being modified. It salts the hash to avoid colliding
    with an id previously assigned to the same key, which may still belong to an edge that was re-keyed.
    """
    hash_input = to_json(array(lit(str(graph_version)), *kind.key))
    return substring(sha2(hash_input, 256), 1, ID_HEX_DIGITS)


def to_mixed_key(df: DataFrame, kind: Kind) -> DataFrame:
    """Convert a node or edge DataFrame to the mixed key schema, renaming its id column (if any) to ``record_id``."""
    padded_key = [
        *kind.key,
        *["CAST(NULL AS STRING)"] * (len(EDGE.key) - len(kind.key)),
    ]
    key_exprs = [
        f"{value} AS {name}"
        for value, name in zip([f"'{kind.name}'", *padded_key], MIXED_KEY)
    ]
    non_key_columns = [column for column in df.columns if column not in kind.key]
    return df.selectExpr(*key_exprs, *non_key_columns).withColumnRenamed(
        kind.id, "record_id"
    )


def from_mixed_key(df: DataFrame, kind: Kind) -> DataFrame:
    """Filter a mixed-key DataFrame to one kind and restore that kind's column names."""
    key_exprs = [
        f"{mixed_name} AS {name}" for mixed_name, name in zip(MIXED_KEY[1:], kind.key)
    ]
    non_key_columns = [column for column in df.columns if column not in MIXED_KEY]
    return (
        df.filter(col("kind") == kind.name)
        .selectExpr(*key_exprs, *non_key_columns)
        .withColumnRenamed("record_id", kind.id)
    )


def union_kinds(get_df: Callable[[Kind], DataFrame]) -> DataFrame:
    """Union node and edge DataFrames using the mixed key schema. Edge-only columns are null for nodes."""
    return to_mixed_key(get_df(NODE), NODE).unionByName(
        to_mixed_key(get_df(EDGE), EDGE), allowMissingColumns=True
    )


def union_kinds_by_label(
    get_df: Callable[[Kind], DataFrame], *columns: Column | str
) -> DataFrame:
    """Union node and edge DataFrames, selecting ``kind``, the node or edge ``label``, and ``columns``."""
    nodes_df, edges_df = (
        get_df(kind).select(
            lit(kind.name).alias("kind"), col(kind.label).alias("label"), *columns
        )
        for kind in (NODE, EDGE)
    )
    return nodes_df.unionByName(edges_df)
