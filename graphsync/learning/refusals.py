"""Predict which records the store is likely to refuse, so that a load can send them separately."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    octet_length,
    size,
    transform,
)

from graphsync.functions.json_text import to_compact_json
from graphsync.functions.properties import coalesce_properties
from graphsync.learning.tokens import (
    fit_classifier,
    magnitude_tokens,
    risk,
    build_token,
)
from graphsync.remote.calls import filter_by_task, explode_sent_records
from graphsync.remote.protocol import INSERT, UPDATE
from graphsync.sources.runs import JobResult, Run


@dataclass(frozen=True)
class RefusalModel:
    """Scores a record using features known before it is sent: task, labels, endpoints, property names and size."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, folder: str) -> RefusalModel:
        """Load the model that ``predict_refusals`` saved in its result folder."""
        return cls(PipelineModel.load(f"{folder}/model"))

    def score(self, records: DataFrame) -> DataFrame:
        """Add a ``risk`` column, from 0 to 1, to records that have a mixed key, ``properties`` and a ``task``."""
        scored = self.pipeline.transform(
            records.withColumn("tokens", _feature_tokens())
        )
        return scored.select(*records.columns, risk())


def predict_refusals(
    calls: DataFrame, held_out: Column, output: str | None = None
) -> JobResult:
    """Train on the first attempts of inserts and updates that got a usable reply, and save the model.

    Records for which ``held_out`` is true are excluded from training and returned with ``refused``
    and their predicted ``risk``, for model evaluation. If there is no training data, no model is
    saved and every risk is 0.5.
    """
    run = Run(calls.sparkSession, output)
    first_attempts = filter_by_task(calls, INSERT, UPDATE).filter("attempt = 1")
    records = explode_sent_records(
        first_attempts,
        "request_id",
        "task",
        expr("reply IS NOT NULL AS usable"),
        properties=True,
    )
    labeled = records.filter("usable").withColumns(
        {"refused": ~col("acknowledged"), "held_out": held_out}
    )
    examples = run.write("examples", labeled, {"training": count_if(~col("held_out"))})

    train_df = examples.table.filter("NOT held_out")
    test_df = examples.table.filter("held_out")
    if n_training := examples.counts["training"]:
        featurized = train_df.withColumns(
            {"tokens": _feature_tokens(), "target": col("refused").cast("int")}
        )
        test_df = RefusalModel(
            fit_classifier(featurized, n_training, f"{run.folder}/model")
        ).score(test_df)
    else:
        test_df = test_df.withColumn("risk", lit(0.5))
    return run.finish(test_df.select("request_id", "pos", "refused", "risk"))


def _feature_tokens() -> Column:
    """Build a record's feature tokens. Nodes and edge endpoints share tokens, so the model can learn node contention."""
    properties = coalesce_properties("properties")
    return concat(
        array(
            build_token("any"),
            build_token("task", col("task")),
            build_token("label", coalesce("edge_label", "label")),
            build_token("node", col("label"), col("name")),
            build_token("node", col("dst_label"), col("dst_name")),
        ),
        transform(properties, lambda entry: build_token("has", entry["name"])),
        magnitude_tokens(size(properties), "entries"),
        magnitude_tokens(
            octet_length(to_compact_json(properties)), "bytes", per_doubling=4
        ),
    )
