"""Impute a missing categorical property from a node's other properties and its neighbours.

A node is described by **evidence**, each item being the ``value`` of a ``feature``: either one of its properties
or the known class (``answer``) of its neighbours over one edge label. The model is naive Bayes, stored as a
sparse table of (evidence, class) counts, so it supports any number of feature values and classes. Prediction is
a join that scores every class observed with any of a node's evidence, plus the majority class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from graphsync.functions.properties import strip_reserved, get_property_value
from graphsync.learning.tokens import build_token
from graphsync.model import EDGE, NODE, Graph
from graphsync.operators.endpoints import join_endpoints
from graphsync.operators.joins import lookup
from graphsync.sources.runs import JobResult, Run, SavedTable
from graphsync.sources.shards import write_shards

EVIDENCE_KEY = ["value", "feature"]
# Minimum pseudo-count used to smooth each feature value's counts towards the class priors.
MIN_SMOOTHING = 1.0
# Pseudo-count of node pairs for the prior that a feature is uninformative.
PRIOR_PAIRS = 10.0


def impute_property(
    graph: Graph,
    label: str,
    property_name: str,
    held_out: Column,
    output: str | None = None,
) -> JobResult:
    """Predict ``property_name`` for the ``label`` nodes that lack it, and write the ``proposals`` as node shards.

    The property is masked on nodes for which ``held_out`` is true, including when they act as neighbours.
    The result has ``actual`` and ``predicted`` for both missing and held-out nodes, for model evaluation.
    A node with no evidence seen in training gets the most common value.
    """
    run = Run(graph.nodes.sparkSession, output)
    nodes = graph.nodes.filter(col("node_label") == label).withColumn(
        "actual", get_property_value("properties", property_name)
    )
    other_properties = F.filter(
        strip_reserved("properties"), lambda entry: entry["name"] != property_name
    )
    nodes = nodes.withColumns(
        {"answer": when(~held_out, col("actual")), "properties": other_properties}
    )
    evidence = run.write("clues", _extract_evidence(graph.edges, nodes, label)).table

    class_counts = (
        nodes.filter("answer IS NOT NULL")
        .groupBy("answer")
        .agg(count("*").alias("size"))
    )
    metrics = {
        "nodes": "sum(size)",
        "squares": "sum(double(size) * size)",
        "commonest": "min((-size, answer)).answer",
    }
    metrics["top_share"] = "max(size) / sum(size)"
    class_stats = run.write(
        "answers", class_counts, {name: expr(sql) for name, sql in metrics.items()}
    )
    model = run.write(
        "model",
        _fit_imputation_model(run, evidence.filter("answer IS NOT NULL"), class_stats),
    ).table
    best_classes = _predict_values(
        evidence.filter("answer IS NULL").drop("answer"), model, class_stats
    )

    predicted_value = coalesce("best", lit(class_stats.counts["commonest"])).alias(
        "predicted"
    )
    target_nodes = nodes.filter("answer IS NULL").join(
        best_classes, "node_name", "left"
    )
    predictions = run.write(
        "predictions",
        target_nodes.select(*NODE.record_columns, "actual", predicted_value),
    ).table

    # A load overwrites the whole property list, so a proposal must include the node's other properties.
    imputed_properties = array_append(
        "properties",
        struct(lit(property_name).alias("name"), col("predicted").alias("value")),
    )
    proposals = predictions.filter("actual IS NULL AND predicted IS NOT NULL")
    write_shards(
        run,
        proposals.withColumn("properties", imputed_properties).fillna({"ts": 0}),
        NODE,
        "proposals",
    )
    return run.finish(predictions.select("node_name", "actual", "predicted"))


def _extract_evidence(edges: DataFrame, nodes: DataFrame, label: str) -> DataFrame:
    """Return each node's ``answer``, evidence and ``strength``. Neighbours are pre-aggregated to limit rows for hub nodes."""
    entries = nodes.select("node_name", "answer", inline(array_distinct("properties")))
    property_evidence = entries.select(
        "node_name",
        "answer",
        xxhash64("value"),
        build_token("own", col("name")),
        lit(1.0),
    )

    is_within_label = (
        (col("src_label") == label)
        & (col("dst_label") == label)
        & (col("src_name") != col("dst_name"))
    )
    joined_edges = join_endpoints(
        edges.filter(is_within_label).select(*EDGE.key),
        nodes.select(*NODE.key, "answer"),
        "inner",
    )
    both_directions = "stack(2, src_name, src_answer, dst_answer, dst_name, dst_answer, src_answer) AS (node, answer, seen)"
    votes = joined_edges.selectExpr("edge_label", both_directions).filter(
        "seen IS NOT NULL"
    )
    vote_counts = votes.groupBy("node", "answer", "seen", "edge_label").count()
    neighbour_evidence = vote_counts.select(
        "node",
        "answer",
        xxhash64("seen"),
        build_token("near", col("edge_label")),
        sqrt("count"),
    )
    return property_evidence.union(neighbour_evidence).toDF(
        "node_name", "answer", *EVIDENCE_KEY, "strength"
    )


def _fit_imputation_model(
    run: Run, examples: DataFrame, class_stats: SavedTable
) -> DataFrame:
    """Return the class prior (``share``) and evidence ``weight`` for each observed (evidence, class) pair.

    A feature's smoothing depends on how much more often than chance two nodes with the same value have the
    same class. It is minimal if they always do, and infinite if they do so no more often than chance.
    """
    counts = run.write(
        "counts", examples.groupBy(*EVIDENCE_KEY, "answer").agg(count("*").alias("n"))
    ).table
    n_nodes = class_stats.counts["nodes"] or 1
    chance_rate = (class_stats.counts["squares"] or 1) / n_nodes**2
    evidence_stats = counts.groupBy(*EVIDENCE_KEY).agg(
        expr("sum(double(n) * (n - 1)) AS alike"), expr("double(sum(n)) AS n")
    )
    agreement_rate = (F.sum("alike") + PRIOR_PAIRS * chance_rate) / (
        expr("sum(n * (n - 1))") + PRIOR_PAIRS
    )
    reliability = least(
        greatest(
            try_divide(agreement_rate - chance_rate, 1 - agreement_rate), lit(0.0)
        ),
        lit(1 / MIN_SMOOTHING),
    )
    features = run.write(
        "features", evidence_stats.groupBy("feature").agg(reliability.alias("trust"))
    ).table
    class_priors = class_stats.table.select(
        "answer", (col("size") / n_nodes).alias("share")
    )
    joined = lookup(
        lookup(counts, features, ["feature"], "inner"),
        class_priors,
        ["answer"],
        "inner",
    )
    return joined.selectExpr(
        *EVIDENCE_KEY, "answer", "share", "log1p(n * trust / share) AS weight"
    )


def _predict_values(
    evidence: DataFrame, model: DataFrame, class_stats: SavedTable
) -> DataFrame:
    """Return each node's highest-scoring class as ``best``, breaking ties by ascending value.

    A class never observed with any of a node's evidence is scored by its prior alone. Weights are non-negative,
    so among those classes only the majority class can win.
    """
    contributions = lookup(evidence, model, EVIDENCE_KEY, "inner").selectExpr(
        "node_name", "answer", "share", "strength * weight AS gain"
    )
    majority_class_cols = (
        lit(class_stats.counts["commonest"]),
        lit(class_stats.counts["top_share"]),
        lit(0.0),
    )
    score = expr("round(ln(max(share)) + sum(gain), 9) AS score")
    scored = (
        contributions.union(evidence.select("node_name", *majority_class_cols))
        .groupBy("node_name", "answer")
        .agg(score)
    )
    return scored.groupBy("node_name").agg(expr("min((-score, answer)).answer AS best"))
