"""Train a classifier on manual reviews to screen unreviewed updates for corruption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    flatten,
    length,
    lit,
    size,
    startswith,
    substring_index,
    transform,
    when,
)

from graphsync.functions.keys import from_mixed_key
from graphsync.functions.properties import strip_reserved
from graphsync.learning.anomalies import all_pending_updates, new_features
from graphsync.learning.tokens import (
    fit_classifier,
    magnitude_tokens,
    risk,
    build_token,
)
from graphsync.model import KINDS, MIXED_KEY, Graph
from graphsync.sources.runs import JobResult, Run
from graphsync.sources.shards import write_shards


def screen_updates(
    export: Graph,
    stored: Graph,
    reviews: DataFrame,
    held_out: Column,
    output: str | None = None,
    max_risk: float = 0.2,
) -> JobResult:
    """Score each pending update's ``risk`` of being corrupt, and write those that pass as shards for loading.

    ``reviews`` has one ``corrupt`` verdict per ``record_id`` and ``ts``. A reviewed update is ``held`` according
    to its verdict; other updates are held if their risk exceeds ``max_risk``. Reviews for which ``held_out`` is true
    are only included in the result, for model evaluation. If there is no training data, every risk is 0.5.
    """
    run = Run(reviews.sparkSession, output)
    verdicts = reviews.select(
        "record_id", "ts", "corrupt", when(~held_out, col("corrupt")).alias("known")
    )
    with_verdicts = all_pending_updates(export, stored).join(
        verdicts, ["record_id", "ts"], "left"
    )
    updates = run.write("updates", with_verdicts, {"known": count("known")})

    property_cols = {
        "old": strip_reserved("stored_properties"),
        "new": strip_reserved("properties"),
    }
    featurized = updates.table.withColumns(property_cols).withColumn(
        "tokens", _feature_tokens()
    )
    if n_labeled := updates.counts["known"]:
        examples = featurized.filter("known IS NOT NULL").withColumn(
            "target", col("known").cast("int")
        )
        scored = (
            fit_classifier(examples, n_labeled, f"{run.folder}/model")
            .transform(featurized)
            .select("*", risk())
        )
    else:
        scored = featurized.withColumn("risk", lit(0.5))

    is_held = coalesce("known", col("risk") > max_risk).alias("held")
    decisions = scored.select(
        *MIXED_KEY, "record_id", "properties", "ts", "known", "corrupt", "risk", is_held
    )
    screened = run.write("screened", decisions, {"held": count_if("held")}).table
    for kind in KINDS:
        write_shards(
            run,
            from_mixed_key(screened.filter("NOT held"), kind),
            kind,
            f"released_{kind.plural}",
        )
    return run.finish(
        screened.drop("properties").withColumn("known", col("known").isNotNull())
    )


def _feature_tokens() -> Column:
    """Build feature tokens for what an update adds, removes and changes, each with and without a label prefix."""
    label = coalesce("edge_label", "label")
    old = col("old")
    new = col("new")
    changed_entries = array_except(new, old)
    removed_names = array_except(old["name"], new["name"])

    def classify_change(entry: Column) -> Column:
        is_truncated = exists(
            old, lambda old_entry: startswith(old_entry["value"], entry["value"])
        )
        return (
            when(array_contains(old["value"], entry["value"]), "moved")
            .when(is_truncated, "cut")
            .otherwise("written")
        )

    tokens = concat(
        new_features(),
        transform(new_features(), lambda feature: substring_index(feature, " is ", -1)),
        transform(changed_entries, classify_change),
        transform(
            changed_entries,
            lambda entry: build_token("length", entry["name"], length(entry["value"])),
        ),
        transform(removed_names, lambda name: build_token("loses", name)),
        transform(
            array_except(new["name"], old["name"]),
            lambda name: build_token("gains", name),
        ),
        magnitude_tokens(size(changed_entries), "rewrites", per_doubling=2),
        magnitude_tokens(size(removed_names) + 1, "losses", per_doubling=2),
        magnitude_tokens(
            size(new) - size(array_distinct(new)) + 1, "repeats", per_doubling=2
        ),
    )
    return flatten(
        transform(tokens, lambda token: array(token, build_token(label, token)))
    )
