"""Classify rows whose features are an array of string ``tokens``.

Labels and property names are dynamic, so features cannot be fixed columns.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    transform,
)

# Feature hashing keeps the model size fixed without dropping any tokens.
NUM_FEATURES = 1 << 18
PRIOR_STRENGTH = 5.0
MAX_ITERATIONS = 30
RISK_DIGITS = 4


def fit_classifier(examples: DataFrame, n_examples: int, path: str) -> PipelineModel:
    """Fit a logistic regression from ``tokens`` to ``target``, a zero-based class index, and save it at ``path``.

    Returns the reloaded model, because a freshly fitted one references its session and cannot be sent to executors.
    """
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", binary=True, numFeatures=NUM_FEATURES
    )
    regression = LogisticRegression(
        labelCol="target",
        regParam=PRIOR_STRENGTH / n_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    Pipeline(stages=[hasher, regression]).fit(examples.select("tokens", "target")).save(
        path
    )
    return PipelineModel.load(path)


def risk() -> Column:
    """Return the probability that the target is not 0, for rows transformed by a fitted classifier."""
    return F.round(1 - vector_to_array(col("probability"))[0], RISK_DIGITS).alias(
        "risk"
    )


def build_token(*parts: Column | str) -> Column:
    """Concatenate columns and string literals into a single token."""
    return concat_ws("|", *(lit(part).cast("string") for part in parts))


def magnitude_tokens(
    amount: Column, *parts: Column | str, per_doubling: int = 1
) -> Column:
    """Return one token per log-scale bucket up to ``amount``, so that similar amounts share most of their tokens."""
    max_bucket = floor(log2(greatest(amount, lit(1))) * per_doubling).cast("int")
    return transform(
        sequence(lit(0), max_bucket), lambda bucket: build_token(*parts, bucket)
    )
