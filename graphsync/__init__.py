"""Load, reconcile and validate property graphs with Apache Spark."""

from graphsync.model import EDGE, NODE, Graph, Kind
from graphsync.plans.comparison import diff_graphs
from graphsync.plans.load import load_export, load_graph, sync_records
from graphsync.remote.delivery import Remote, write_with_retry
from graphsync.remote.http_client import graphql_client
from graphsync.remote.load import load_graph_remote, preview_remote_load
from graphsync.remote.lookups import look_up_remote
from graphsync.remote.mirror import refresh_mirror
from graphsync.remote.replication import replicate_changes
from graphsync.session import build_session
from graphsync.sources.shards import read_export, read_shards
from graphsync.sources.store import GraphStore

__all__ = [
    "EDGE",
    "NODE",
    "Graph",
    "GraphStore",
    "Kind",
    "Remote",
    "build_session",
    "diff_graphs",
    "graphql_client",
    "load_export",
    "load_graph",
    "load_graph_remote",
    "look_up_remote",
    "preview_remote_load",
    "read_export",
    "read_shards",
    "refresh_mirror",
    "replicate_changes",
    "sync_records",
    "write_with_retry",
]
