"""Find the vertices that lie on a directed cycle, using two rows of state per vertex.

Each vertex is labelled with the minimum hash reachable forward and the minimum reachable backward.
Vertices on the same cycle share both labels, so links whose endpoints differ are on no cycle and are
dropped. A vertex whose two labels are equal is in the same strongly connected component as the label's
owner, and is therefore resolved. The remaining subgraph is searched again with a new hash seed and
decomposes quickly (Fleischer, Hendrickson and Pinar, 2000).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, xxhash64

from graphsync.operators.joins import lookup
from graphsync.sources.runs import Run


def find_vertices_on_cycles(run: Run, links: DataFrame) -> DataFrame:
    """Return each ``vertex`` on a directed cycle of ``links`` (src, dst), including self-loops."""
    cycle_dfs = [links.filter("src = dst").select("src")]
    links = links.filter("src != dst")
    while (
        saved := run.write(
            f"open_links_{len(cycle_dfs)}", _prune_source_vertices(links)
        )
    ).rows:
        labels = _propagate_min_labels(run, saved.table, seed=len(cycle_dfs))
        labelled_links = saved.table
        for endpoint in ("src", "dst"):
            labelled_links = lookup(
                labelled_links,
                labels.toDF(endpoint, f"{endpoint}_labels"),
                [endpoint],
                "inner",
            )
        same_label_links = labelled_links.filter("src_labels = dst_labels")
        candidate_links = same_label_links.selectExpr(
            "src", "dst", "src_labels.ahead = src_labels.behind AS settled"
        )
        candidate_links = run.write(
            f"kept_links_{len(cycle_dfs)}", candidate_links
        ).table
        cycle_dfs.append(candidate_links.filter("settled").select("src"))
        links = candidate_links.filter("NOT settled").select("src", "dst")
    return reduce(DataFrame.union, cycle_dfs).toDF("vertex").distinct()


def _prune_source_vertices(links: DataFrame) -> DataFrame:
    """Drop links whose source has no incoming link. In a hierarchy, this removes most links."""
    return lookup(
        links, links.selectExpr("dst AS src").distinct(), ["src"], "left_semi"
    )


def _propagate_min_labels(run: Run, links: DataFrame, seed: int) -> DataFrame:
    """Return each vertex with its minimum forward (``ahead``) and backward (``behind``) labels.

    In each iteration, a vertex takes the minimum of its own label, its neighbours' labels and the label
    of its label's owner. The last is pointer jumping, which makes long cycles converge in a logarithmic
    number of iterations.
    """
    adjacency = links.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, vertex, other)"
    )
    vertex_directions = (
        adjacency.select("vertex")
        .distinct()
        .select(explode(lit([True, False])).alias("forward"), "vertex")
    )
    initial_label = struct(
        xxhash64(lit(seed), "vertex").alias("hash"), col("vertex").alias("owner")
    )
    labels = vertex_directions.withColumn("label", initial_label)
    prev_checksum = None
    while True:
        saved = run.advance(
            "labels",
            labels,
            {"total": expr("string(sum(CAST(label.hash AS DECIMAL(38))))")},
        )
        if saved.counts["total"] == prev_checksum:
            label_pair_sql = "struct(min(if(forward, label, NULL)) AS ahead, min(if(forward, NULL, label)) AS behind)"
            return saved.table.groupBy("vertex").agg(expr(label_pair_sql))
        labels = saved.table
        prev_checksum = saved.counts["total"]
        propagation_links = adjacency.union(
            labels.select("forward", "vertex", "label.owner")
        )
        messages = lookup(
            propagation_links,
            labels.withColumnRenamed("vertex", "other"),
            ["other", "forward"],
            "inner",
        )
        candidate_labels = labels.unionByName(messages.drop("other"))
        labels = candidate_labels.groupBy("forward", "vertex").agg(
            F.min("label").alias("label")
        )
