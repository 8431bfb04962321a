"""Predefined queries that each train a model on a dataset folder and apply it.

Each holds out a fixed fraction of the examples, so its result can also be used to evaluate the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from graphsync.learning import anomalies, duplicates, imputation, refusals, reviews
from graphsync.remote.calls import join_call_logs
from graphsync.sources.dataset import Dataset


def predict_write_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the refusal risk for the records of every fourth request, training on the other requests."""
    dataset = Dataset(spark, folder)
    calls = join_call_logs(dataset.requests(), dataset.replies(), "inner")
    return refusals.predict_refusals(calls, held_out=col("request_id") % 4 == 0).table


def infer_missing_property(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the segment of accounts that have none and of held-out accounts."""
    return imputation.impute_property(
        Dataset(spark, folder).graph(), "account", "segment", _is_held_out("node_id")
    ).table


def suggest_duplicate_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to three accounts that may have the same holder as each account, training on SAME_AS edges."""
    return duplicates.suggest_duplicates(
        Dataset(spark, folder).graph(), "account", "SAME_AS", _is_held_out("edge_id")
    )


def flag_unusual_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Score how anomalous each pending update is for its label, and flag those that should be held back."""
    dataset = Dataset(spark, folder)
    return anomalies.flag_unusual_updates(dataset.export(), dataset.graph()).table


def screen_reviewed_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the risk that each update in the extra shards is corrupt, training on three quarters of the manual reviews."""
    dataset = Dataset(spark, folder)
    return reviews.screen_updates(
        dataset.export("extra"),
        dataset.graph(),
        dataset.reviews(),
        col("review_id") % 4 == 0,
    ).table


def _is_held_out(id_column: str) -> Column:
    return substring(id_column, -1, 1).isin("0", "1", "2")
