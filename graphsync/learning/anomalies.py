"""Anomaly detection that quarantines updates likely to come from a corrupted export.

Records are described by human-readable **features** (the ``trait`` column), such as
``price is a decimal of 1 to 7 characters``. The stored graph provides per-label feature frequencies, and an
update is anomalous if it introduces a feature that is rare among stored records. Because the store is the
baseline, this works even when most of the export is corrupt. Each update's change size is compared
with the other updates for the same label.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_union,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    length,
    lit,
    log,
    log2,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from graphsync.functions.keys import union_kinds, union_kinds_by_label, from_mixed_key
from graphsync.functions.properties import strip_reserved
from graphsync.model import KINDS, MIXED_KEY, Graph
from graphsync.operators.changes import pending_updates
from graphsync.operators.joins import lookup, ensure_parallelism
from graphsync.operators.validation import get_latest_valid_records
from graphsync.sources.runs import JobResult, Run
from graphsync.sources.shards import write_shards

# Order matters: the first pattern that matches the whole value determines its format.
VALUE_FORMAT_PATTERNS = {
    "blank": r"\s*",
    "a boolean": "true|false",
    "an integer": "[0-9]+",
    "a decimal": r"[0-9]+\.[0-9]+",
    "a negative number": r"-[0-9]+(\.[0-9]+)?",
    "a date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "a placeholder": r"NaN|None|(?i:null|n/a)|\\N|#[A-Z/]+!?",
    "quoted text": '".*"',
    "garbled text": r"(?s).*[\x00-\x08\ufffd].*",
}
# Sentinel feature added to every record, so its count is the group size.
ANY = "any"
IN_STORE, AMONG_UPDATES = "store", "updates"
GROUP_COLUMNS = ["kind", "label", "measure"]


def flag_unusual_updates(
    export: Graph,
    stored: Graph,
    output: str | None = None,
    *,
    rarity: float = 0.001,
    smoothing: float = 50,
) -> JobResult:
    """Score each pending update by its rarest feature, and write the updates that pass as loadable shards.

    Returns one row per update with ``surprise`` (surprisal in bits), ``reason`` (the rarest feature) and
    ``held`` (whether that feature's smoothed frequency is at most ``rarity``). Per-label counts are smoothed with
    ``smoothing`` pseudo-observations distributed like all nodes or all edges, so even small labels can be scored.
    """
    run = Run(export.nodes.sparkSession, output)
    updates_df = run.write("updates", all_pending_updates(export, stored)).table
    features_df = run.write("traits", _extract_update_features(updates_df)).table
    frequencies_df = run.write(
        "frequencies", _count_feature_frequencies(stored, features_df)
    ).table

    feature_stats_df = features_df
    for scope, group_keys in (("label", GROUP_COLUMNS), ("kind", ["kind", "measure"])):
        counts_df = frequencies_df.groupBy(*group_keys, "trait").agg(
            F.sum("count").alias(f"in_{scope}")
        )
        totals_df = counts_df.filter(col("trait") == ANY).select(
            *group_keys, col(f"in_{scope}").alias(f"of_{scope}")
        )
        feature_stats_df = lookup(
            lookup(feature_stats_df, counts_df, [*group_keys, "trait"]),
            totals_df,
            group_keys,
        ).fillna(0)
    smoothed_count = col("in_label") + smoothing * zeroifnull(
        try_divide("in_kind", "of_kind")
    )
    smoothed_total = col("of_label") + smoothing
    score = struct(
        (smoothed_count <= rarity * smoothed_total).alias("held"),
        log2((smoothed_total + 1) / (smoothed_count + 1)).alias("surprise"),
        col("trait").alias("reason"),
    )
    max_scores_df = feature_stats_df.groupBy("record_id", "kind").agg(
        F.max(score).alias("worst")
    )
    scored_df = updates_df.join(max_scores_df, ["record_id", "kind"]).select(
        *MIXED_KEY, "record_id", "properties", "ts", "worst.*"
    )
    results_df = run.write("verdicts", scored_df, {"held": count_if("held")}).table
    for kind in KINDS:
        write_shards(
            run,
            from_mixed_key(results_df.filter("NOT held"), kind),
            kind,
            f"released_{kind.plural}",
        )
    return run.finish(
        results_df.select(*MIXED_KEY, "record_id", "surprise", "reason", "held")
    )


def all_pending_updates(export: Graph, stored: Graph) -> DataFrame:
    """Return the latest exported nodes and edges that would overwrite stored content, in the mixed key schema."""
    return union_kinds(
        lambda kind: pending_updates(
            get_latest_valid_records(export[kind], kind), stored[kind], kind
        )
    )


def new_features() -> Column:
    """Return the features present in a pending update but not in its stored record."""
    return array_except(
        _extract_features("properties", "ts"),
        _extract_features("stored_properties", "stored_ts"),
    )


def _extract_update_features(updates_df: DataFrame) -> DataFrame:
    """Extract each update's change size and the new features to compare against the stored baseline."""
    id_columns = ("record_id", "kind", coalesce("edge_label", "label").alias("label"))
    change_sizes_df = updates_df.select(
        *id_columns,
        lit(AMONG_UPDATES).alias("measure"),
        _describe_change_size().alias("trait"),
    )
    return change_sizes_df.union(
        updates_df.select(*id_columns, lit(IN_STORE), explode(new_features()))
    )


def _count_feature_frequencies(
    stored: Graph, update_features_df: DataFrame
) -> DataFrame:
    """Build the frequency model by counting stored records and updates per label and feature."""
    stored_feature = explode(array_append(_extract_features("properties", "ts"), ANY))
    stored_features_df = union_kinds_by_label(
        lambda kind: ensure_parallelism(stored[kind]), lit(IN_STORE), stored_feature
    )
    change_sizes_df = update_features_df.filter(col("measure") == AMONG_UPDATES)
    size_features_df = change_sizes_df.select(
        *GROUP_COLUMNS, explode(array("trait", lit(ANY))).alias("trait")
    )
    return (
        size_features_df.union(stored_features_df)
        .groupBy(*GROUP_COLUMNS, "trait")
        .count()
    )


def _extract_features(properties_column: str, ts_column: str) -> Column:
    entries = strip_reserved(properties_column)
    ts = col(ts_column)
    timestamp_feature = (
        when(
            ts > 0, _concat_words("timestamp has", length(ts.cast("string")), "digits")
        )
        .when(ts <= 0, "timestamp is not positive")
        .otherwise("timestamp is null")
    )
    size_feature = _concat_words("has", _log_bucket(size(entries), 2), "properties")
    value_features = transform(
        entries,
        lambda entry: _concat_words(
            entry["name"], "is", _classify_value_format(entry["value"])
        ),
    )
    return array_union(array(timestamp_feature, size_feature), value_features)


def _classify_value_format(value: Column) -> Column:
    matches = (
        when(value.rlike(rf"\A(?:{pattern})\z"), name)
        for name, pattern in VALUE_FORMAT_PATTERNS.items()
    )
    description = _concat_words(
        coalesce(*matches, lit("text")),
        "of",
        _log_bucket(length(value), 8),
        "characters",
    )
    return when(value.isNull(), "null").otherwise(description)


def _describe_change_size() -> Column:
    n_overwritten = size(
        array_except(strip_reserved("stored_properties"), "properties")
    )
    return _concat_words("replaces or removes", _log_bucket(n_overwritten, 2), "values")


def _log_bucket(count: Column, base: int) -> Column:
    """Bucket a count by powers of ``base`` and return the bucket label, such as ``8 to 63``."""
    lower_bounds = [
        base**exponent for exponent in range(math.ceil(math.log(2**31, base)))
    ]
    bucket_labels = [
        "0",
        *(
            f"{lower} to {lower * base - 1}" if lower * base > 2 else "1"
            for lower in lower_bounds
        ),
    ]
    return lit(bucket_labels)[floor(log(float(base), count + 0.5)) + 1]


def _concat_words(*words: Column | str) -> Column:
    return concat_ws(" ", *(lit(word).cast("string") for word in words))
