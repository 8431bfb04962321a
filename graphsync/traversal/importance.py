"""Which nodes matter most: degrees and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from graphsync.model import NODE, Graph
from graphsync.operators.joins import lookup
from graphsync.sources.runs import Run
from graphsync.traversal.links import joinable, get_links, numbered


def node_degrees(graph: Graph) -> DataFrame:
    """Each node's ``out_degree`` and ``in_degree`` over attached edges, and its distinct other ``n_neighbours``."""
    ends = get_links(graph).selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (node_id, other, leaves)"
    )
    pairs = ends.groupBy("node_id", "other").agg(
        count_if("leaves").alias("outgoing"), count_if(~col("leaves")).alias("incoming")
    )
    degrees = pairs.groupBy("node_id").agg(
        F.sum("outgoing").alias("out_degree"),
        F.sum("incoming").alias("in_degree"),
        count_if(col("other") != col("node_id")).alias("n_neighbours"),
    )
    return (
        graph.nodes.join(degrees, "node_id", "left")
        .select(*NODE.key, *degrees.columns[1:])
        .fillna(0)
    )


def page_rank(graph: Graph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Each node's PageRank ``score`` over distinct attached (source, target) pairs. Scores add up to 1.

    A node without targets gives its score to all nodes. That amount is whatever did not travel
    along a link, so it is known from each step's write and needs no job of its own.
    """
    run = Run(graph.nodes.sparkSession)
    vertices, links = numbered(run, graph)
    links = run.write("links", links.distinct()).table
    shares = links.groupBy("src").agg((1 / count("*")).alias("share"))
    links = run.write("shares", lookup(links, shares, ["src"], "inner")).table

    # A node's score is the same ``base`` for all, plus the damped sum that it has ``received`` over links.
    n_nodes = max(vertices.rows, 1)
    base = 1 / n_nodes
    received = links.limit(0).selectExpr("src", "share AS received")
    from_links = damping * coalesce("received", lit(0.0))
    with joinable(links, "src") as join:
        for _ in range(iterations):
            sums = (
                join(received, "left")
                .groupBy("dst")
                .agg(F.sum((base + from_links) * col("share")))
            )
            saved = run.advance(
                "received",
                sums.toDF("src", "received"),
                {"passed_on": F.sum("received")},
            )
            base, received = (
                1 - damping * (saved.counts["passed_on"] or 0)
            ) / n_nodes, saved.table
    scored = vertices.table.join(
        received.withColumnRenamed("src", "vertex"), "vertex", "left"
    )
    return scored.select(*NODE.key, (base + from_links).alias("score"))
