"""The data model: a directed, labeled property graph stored as a node table and an edge table.

A table goes through three stages, all with the same key columns:

* **rows** are raw export data: ``properties`` is an unparsed JSON string, and any column may be null;
* **records** are validated rows: ``properties`` is a sorted list of (name, value) entries;
* **stored records** also have store-assigned ids, and their keys are unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Use an array instead of a map: names may repeat, and Spark can neither compare nor sort maps.
PROPERTY_LIST_SCHEMA = "array<struct<name:string,value:string>>"

# Property names reserved for the store's internal metadata. Change detection ignores them.
RESERVED_NAMES = (
    "source",
    "nodeId",
    "edgeId",
    "nodeFromId",
    "nodeToId",
    "edgeLabel",
    "last_updated_timestamp",
)

# Load action for each key. KEEP marks a stored record that is absent from the export, and
# UNKNOWN marks a record whose lookup failed.
CREATE = "C"
UPDATE = "U"
SKIP = "S"
KEEP = "K"
UNKNOWN = "F"

# Per-record status of an operation.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
WITHHELD = "WITHHELD"
NOT_FOUND = "NOT_FOUND"
ALREADY_EXISTS = "ALREADY_EXISTS"
MISSING_ENDPOINT = "MISSING_ENDPOINT"
LOOKUP_FAILED = "LOOKUP_FAILED"

SOURCE_KEY = ("src_label", "src_name")
TARGET_KEY = ("dst_label", "dst_name")

# Key columns for tables that contain both nodes and edges. ``label`` and ``name`` identify the node,
# or the edge's source; the last three columns are null for nodes.
MIXED_KEY = ("kind", "label", "name", "dst_label", "dst_name", "edge_label")


def string_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema string that declares each name as a string column."""
    return ", ".join(f"{name} string" for name in names)


@dataclass(frozen=True)
class Kind:
    """Column names and schemas for nodes or edges, so that the same operator can handle both."""

    name: str
    key: tuple[str, ...]
    export_key: tuple[str, ...]
    wire_key: tuple[str, ...]
    label: str
    ids: tuple[str, ...]
    wire_ids: tuple[str, ...]

    @property
    def plural(self) -> str:
        return f"{self.name}s"

    @property
    def id(self) -> str:
        return self.ids[0]

    @property
    def endpoint_ids(self) -> tuple[str, ...]:
        return self.ids[1:]

    @property
    def join_key(self) -> list[str]:
        """Key columns with names before labels, since sorting is fastest with a high-cardinality column first."""
        return sorted(self.key, key=lambda column: column.endswith("_label"))

    @property
    def export_columns(self) -> tuple[str, ...]:
        return (*self.export_key, "properties", "timestamp")

    @property
    def record_columns(self) -> tuple[str, ...]:
        return (*self.key, "properties", "ts")

    @property
    def stored_columns(self) -> tuple[str, ...]:
        return (*self.ids, *self.record_columns)

    @property
    def key_schema(self) -> str:
        return string_columns_ddl(self.key)

    @property
    def deletion_schema(self) -> str:
        return f"{self.key_schema}, ts bigint"

    @property
    def export_schema(self) -> str:
        return f"{string_columns_ddl(self.export_key)}, properties string, timestamp bigint"

    @property
    def record_schema(self) -> str:
        return f"{self.key_schema}, properties {PROPERTY_LIST_SCHEMA}, ts bigint"

    @property
    def stored_schema(self) -> str:
        return f"{string_columns_ddl(self.ids)}, {self.record_schema}"


# Column names used in internal tables, in export files, and in the store's requests and responses.
NODE = Kind(
    name="node",
    key=("node_label", "node_name"),
    export_key=("nodelabel", "nodename"),
    wire_key=("nodeLabel", "nodeName"),
    label="node_label",
    ids=("node_id",),
    wire_ids=("nodeId",),
)
EDGE = Kind(
    name="edge",
    key=(*SOURCE_KEY, *TARGET_KEY, "edge_label"),
    export_key=(
        "nodelabelfrom",
        "nodenamefrom",
        "nodelabelto",
        "nodenameto",
        "edgelabelto",
    ),
    wire_key=(
        "nodeLabelFrom",
        "nodeNameFrom",
        "nodeLabelTo",
        "nodeNameTo",
        "edgeLabelTo",
    ),
    label="edge_label",
    ids=("edge_id", "src_id", "dst_id"),
    wire_ids=("edgeId", "nodeIdFrom", "nodeIdTo"),
)
KINDS = (NODE, EDGE)


@dataclass(frozen=True)
class Graph:
    """A node table and an edge table at the same stage, such as an export or a stored graph."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def build(cls, table_factory: Callable[[Kind], DataFrame]) -> Graph:
        return cls(table_factory(NODE), table_factory(EDGE))

    def __getitem__(self, kind: Kind) -> DataFrame:
        return getattr(self, kind.plural)
