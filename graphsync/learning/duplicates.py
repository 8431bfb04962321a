"""Suggest duplicate nodes based only on their property values.

Known duplicate links are used to learn which properties identify a node and the weight of agreement on each
(Fellegi and Sunter, 1969). Two values agree **fully** if they have the same words, ignoring case and order,
and **partly** if they share the first or second half of their sorted words.

The search uses recursive blocking and returns the same result as an all-pairs comparison. Nodes are grouped by
agreement key, and small groups are compared exhaustively. In an oversized group, each node is compared only with
the members whose names sort first, and the group is split again by every more frequent key of another property.
Any two nodes therefore either meet in a small group or reach the group defined by all their shared keys, whose
first members score at least as high and win ties. A node stops searching a group only when an upper bound on the
score shows that no remaining member can be among its top matches.

Pairs are scored within their group and only each member's top matches are emitted, so shuffle and write volume
scales with the number of group memberships, not the number of pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    expr,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from graphsync.functions.binding import let, with_column_once
from graphsync.functions.properties import strip_reserved
from graphsync.model import EDGE, NODE, SOURCE_KEY, TARGET_KEY, Graph
from graphsync.operators.endpoints import join_endpoints
from graphsync.operators.joins import lookup, ensure_parallelism
from graphsync.sources.runs import Run, count_by_value

PARTLY, FULLY = 1, 2
MIN_WEIGHT = 0.01
# Properties are not independent, so the log odds are divided by this to avoid overconfident scores.
TEMPERATURE = 3
SMALL, CROWDED = "small", "crowded"
# The cost is the negated score, so the best match sorts first.
MATCH_LIST_SCHEMA = "array<struct<cost:double,match_name:string>>"


@dataclass(frozen=True)
class MatchModel:
    """Models the log odds that two nodes are duplicates as ``prior`` plus one agreement weight per property.

    ``weights`` has a positive ``weight`` for each ``field`` and ``level``.
    """

    prior: float
    weights: DataFrame


def suggest_duplicates(
    graph: Graph, label: str, link_label: str, held_out: Column, top_k: int = 3
) -> DataFrame:
    """Return the ``top_k`` likeliest duplicates of each ``label`` node, with ``match_rank`` and a 0 to 1 ``score``.

    Links for which ``held_out`` is true, and their reverse links, are excluded from training.
    """
    nodes = graph.nodes.filter(col("node_label") == label)
    nodes = ensure_parallelism(
        nodes.select(*NODE.key, strip_reserved("properties").alias("entries"))
    )
    links = graph.edges.filter(
        (col("edge_label") == link_label) & (col("src_name") != col("dst_name"))
    )
    reversed_held_out = (
        links.filter(held_out)
        .select(*TARGET_KEY, *SOURCE_KEY, "edge_label")
        .toDF(*EDGE.key)
    )
    known_links = (
        links.filter(~held_out)
        .select(*EDGE.key)
        .join(reversed_held_out, EDGE.join_key, "left_anti")
    )
    return find_top_matches(nodes, fit_match_model(nodes, known_links), top_k)


def fit_match_model(nodes: DataFrame, known_links: DataFrame) -> MatchModel:
    """Fit agreement weights as the log odds ratio of agreement between linked pairs and random pairs."""
    run = Run(nodes.sparkSession)
    n_nodes = nodes.count()
    n_pairs = n_nodes * (n_nodes - 1) / 2
    known_pairs = run.write(
        "known_pairs",
        join_endpoints(known_links, nodes, "inner").select(
            "src_entries", "dst_entries"
        ),
    )

    group_sizes = (
        nodes.select(inline(_agreement_keys("entries")))
        .groupBy("text", "field", "level")
        .count()
    )
    chance_counts = group_sizes.selectExpr(
        "field", "level", "double(count) * (count - 1) / 2 AS pairs", "0 AS links"
    )
    shared = array_intersect(
        _agreement_keys("src_entries"), _agreement_keys("dst_entries")
    )
    levels = array_distinct(transform(shared, lambda key: key.dropFields("text")))
    link_counts = known_pairs.table.select(inline(levels), lit(0), lit(1))

    def agreement_weight(level: int) -> Column:
        n_links, chance = (
            expr(f"sum(if(level = {level}, {name}, 0))") for name in ("links", "pairs")
        )
        chance = (chance + 1) / (n_pairs + 2)
        # Smooth so that rarer agreements get higher weights even when there are no known links.
        return _log_odds((n_links + sqrt(chance)) / (known_pairs.rows + 1)) - _log_odds(
            chance
        )

    partial_weight = greatest(agreement_weight(PARTLY), lit(MIN_WEIGHT))
    level_weights = array(
        partial_weight, greatest(agreement_weight(FULLY), partial_weight + MIN_WEIGHT)
    ).alias("weights")
    by_field = chance_counts.union(link_counts).groupBy("field").agg(level_weights)
    weights = by_field.selectExpr(
        "field",
        f"stack(2, {PARTLY}, weights[0], {FULLY}, weights[1]) AS (level, weight)",
    )
    prior = math.log((known_pairs.rows + 1) / (max(n_pairs - known_pairs.rows, 0) + 1))
    return MatchModel(prior, run.write("weights", weights).table)


def find_top_matches(
    nodes: DataFrame, model: MatchModel, top_k: int = 3, group_size: int = 50
) -> DataFrame:
    """Return each node's ``top_k`` matches under the model, breaking ties by ascending name.

    Groups larger than ``group_size`` are split instead of compared exhaustively. This affects performance only.
    """
    run, finished = Run(nodes.sparkSession), []
    # The state has one row per node: its best matches so far and its groups, each identified by key indexes into ``own``.
    initial_groups = expr(
        "transform(own, (key, at) -> named_struct('agreed', array(at), 'asking', true))"
    )
    state = _build_node_profiles(run, nodes, model).withColumns(
        {"best": array().cast(MATCH_LIST_SCHEMA), "groups": initial_groups}
    )
    metrics = {"asking": count_if(array_contains("groups.asking", True))}
    while (saved := run.write(f"search_{len(finished)}", state, metrics)).counts[
        "asking"
    ]:
        finished.append(saved.table.filter("size(groups) = 0"))
        state = _search_groups(
            run,
            saved.table.filter("size(groups) > 0"),
            model,
            top_k,
            max(group_size, top_k + 1),
        )
    matches = reduce(DataFrame.unionByName, finished, saved.table).select(
        "node_name", posexplode("best")
    )
    return matches.selectExpr(
        "node_name", "pos + 1 AS match_rank", "col.match_name", "-col.cost AS score"
    )


def _build_node_profiles(run: Run, nodes: DataFrame, model: MatchModel) -> DataFrame:
    """Collect each node's non-unique keys into ``own``, sorted by field and weight, with their frequency in ``holders``."""
    keys = nodes.select("node_name", inline(_agreement_keys("entries")))
    keys = lookup(keys, model.weights, ["field", "level"], "inner")
    keys = keys.select(
        "node_name", xxhash64("field", "level", "text").alias("id"), "field", "weight"
    )
    keys = run.write("keys", keys).table
    key_counts = run.write(
        "sizes",
        keys.groupBy("id").agg(count("*").alias("holders")).filter("holders > 1"),
    ).table
    sorted_keys = expr("sort_array(collect_list((field, weight, holders, id))) AS own")
    return (
        lookup(keys, key_counts, ["id"], "inner").groupBy("node_name").agg(sorted_keys)
    )


def _search_groups(
    run: Run, state: DataFrame, model: MatchModel, top_k: int, group_size: int
) -> DataFrame:
    """Update each node's ``best`` matches from its ``groups``, then replace those with the subgroups of oversized ones."""
    members = state.selectExpr(
        "node_name", "own", f"get(best, {top_k - 1}).cost AS to_beat", "inline(groups)"
    )
    members = members.withColumn(
        "group", expr("xxhash64(transform(agreed, at -> own[at].id))")
    )
    group_stats = members.groupBy("group").agg(
        count("*").alias("n"), bool_or("asking").alias("asked")
    )
    size_class = when(col("n") > group_size, CROWDED).otherwise(SMALL).alias("size")
    active_groups = group_stats.filter("asked AND n > 1").select("group", size_class)
    groups = run.advance(
        "groups", active_groups, count_by_value("size", CROWDED), split_by="size"
    )

    small_group_members = lookup(members, groups.part(SMALL), ["group"], "left_semi")
    small_group_matches = _compare_all_pairs(small_group_members, model, top_k)
    best_matches = _top_distinct_matches(
        concat("best", coalesce("found", array())), top_k
    )
    new_matches = _top_distinct_matches(flatten(collect_list("found")), top_k).alias(
        "found"
    )
    if not groups.counts[CROWDED]:
        joined = state.join(
            small_group_matches.groupBy("node_name").agg(new_matches),
            "node_name",
            "left",
        )
        return joined.select(
            "node_name",
            best_matches.alias("best"),
            *(F.slice(x, 1, 0).alias(x) for x in ("own", "groups")),
        )

    candidates = run.advance(
        "offers",
        _select_group_candidates(
            lookup(members, groups.part(CROWDED), ["group"], "left_semi"), top_k
        ),
    ).table
    oversized_group_matches = lookup(members, candidates, ["group"], "inner").select(
        "node_name",
        when(col("asking"), _top_candidates(model, top_k)).alias("found"),
        struct(
            "agreed",
            when(col("asking"), array_max("offered.name")).alias("last_offered"),
        ).alias("crowd"),
    )
    by_node = oversized_group_matches.unionByName(
        small_group_matches, allowMissingColumns=True
    ).groupBy("node_name")
    joined = state.join(
        by_node.agg(new_matches, collect_list("crowd").alias("crowds")),
        "node_name",
        "left",
    )
    subgroups = flatten(
        transform("crowds", lambda group: _split_oversized_group(group, model, top_k))
    )
    next_state = joined.withColumn("best", best_matches).withColumn(
        "groups", coalesce(subgroups, array())
    )
    return next_state.select(
        "node_name", when(size("groups") > 0, col("own")).alias("own"), "best", "groups"
    )


def _compare_all_pairs(members: DataFrame, model: MatchModel, top_k: int) -> DataFrame:
    """Compare each active (``asking``) member of a small group with all others and return its matches in ``found``."""
    search_info = expr(
        "if(asking, struct(to_beat, own.field AS field, own.weight AS weight), NULL) AS asker"
    )
    candidates = members.select(
        "group", col("node_name").alias("name"), col("own.id").alias("ids"), search_info
    )
    # Map-side collect_list does not reduce the data, so aggregating after the shuffle saves a sort.
    groups = (
        candidates.repartition("group")
        .groupBy("group")
        .agg(expr("collect_list((name, ids, asker)) AS offered"))
    )
    active_members = groups.selectExpr(
        "offered", "inline(filter(offered, member -> member.asker IS NOT NULL))"
    )
    keys_sql = "transform(ids, (id, at) -> named_struct('field', asker.field[at], 'weight', asker.weight[at], 'id', id))"
    active_members = with_column_once(
        active_members.selectExpr("*", "name AS node_name", "asker.to_beat"),
        "own",
        expr(keys_sql),
    )
    matches = with_column_once(active_members, "found", _top_candidates(model, top_k))
    return matches.select("node_name", "found").filter("size(found) > 0")


def _select_group_candidates(members: DataFrame, top_k: int) -> DataFrame:
    """Collect the first ``top_k + 1`` members by name of each oversized group, with their key ids, into ``offered``."""
    # Spark applies the rank limit within each task, so no large group is shuffled in full.
    rank = row_number().over(Window.partitionBy("group").orderBy("name"))
    ranked = members.selectExpr(
        "group", "node_name AS name", "own.id AS ids"
    ).withColumn("place", rank)
    return (
        ranked.filter(col("place") <= top_k + 1)
        .groupBy("group")
        .agg(expr("collect_list((name, ids)) AS offered"))
    )


def _top_candidates(model: MatchModel, top_k: int) -> Column:
    """Return a member's ``top_k`` matches among the ``offered`` candidates, dropping those whose cost exceeds ``to_beat``."""

    def score_candidate(candidate: Column) -> Column:
        shared = F.filter(
            "own", lambda key: array_contains(candidate["ids"], key["id"])
        )
        return struct(
            (-_match_score(shared, model)).alias("cost"),
            candidate["name"].alias("match_name"),
        )

    def is_eligible(match: Column) -> Column:
        return (match["match_name"] != col("node_name")) & (
            isnull("to_beat") | (match["cost"] <= col("to_beat"))
        )

    return _top_distinct_matches(
        F.filter(transform("offered", score_candidate), is_eligible), top_k
    )


def _top_distinct_matches(matches: Column, top_k: int) -> Column:
    return F.slice(sort_array(array_distinct(matches)), 1, top_k)


def _split_oversized_group(group: Column, model: MatchModel, top_k: int) -> Column:
    """Return the subgroups for a member of an oversized group, one per key that can extend the group.

    Keys are added in order of increasing frequency, at most one per field, so each combination is generated once.
    Pairs that depend on a group can score only on its ``agreed`` keys and their extensions, and the remaining
    candidates sort after ``last_offered``. If that bound cannot improve a member's top matches, ``asking`` is
    set to false, but the member remains a candidate for others.
    """
    node_keys = col("own")
    kth_best = get("best", top_k - 1)
    key_indexes = sequence(lit(0), size(node_keys) - 1)

    def can_extend(index: Column, agreed: Column) -> Column:
        key = node_keys[index]
        last_key = node_keys[agreed[0]]
        sorts_later = when(
            key["holders"] == last_key["holders"], key["id"] > last_key["id"]
        )
        is_new_field = forall(agreed, lambda i: node_keys[i]["field"] != key["field"])
        return (
            sorts_later.otherwise(key["holders"] > last_key["holders"]) & is_new_field
        )

    def build_subgroup(agreed: Column) -> Column:
        reachable_keys = F.filter(
            node_keys, lambda _, i: array_contains(agreed, i) | can_extend(i, agreed)
        )
        min_cost = -_match_score(reachable_keys, model)
        kth_cost = kth_best["cost"]
        can_win_tie = group["last_offered"] < kth_best["match_name"]
        can_improve = kth_best.isNull() | when(
            can_win_tie, min_cost <= kth_cost
        ).otherwise(min_cost < kth_cost)
        return struct(
            agreed.alias("agreed"),
            (group["last_offered"].isNotNull() & can_improve).alias("asking"),
        )

    extension_indexes = F.filter(key_indexes, lambda i: can_extend(i, group["agreed"]))
    return transform(
        transform(extension_indexes, lambda i: concat(array(i), group["agreed"])),
        build_subgroup,
    )


def _match_score(shared: Column, model: MatchModel) -> Column:
    return 1 / (
        1 + exp(-(model.prior + let(shared, _sum_max_field_weights)) / TEMPERATURE)
    )


def _sum_max_field_weights(shared: Column) -> Column:
    """Sum the maximum weight of each field. The keys in ``shared`` must be sorted by field and weight."""
    max_per_field = F.filter(
        shared, lambda key, i: ~key["field"].eqNullSafe(get(shared, i + 1)["field"])
    )
    return aggregate(max_per_field, lit(0.0), lambda acc, key: acc + key["weight"])


def _agreement_keys(entries_col: str) -> Column:
    """Build up to three (field, level, text) keys per entry. Two nodes agree at a level if they share a key."""

    def build_keys(field: Column, words: Column) -> Column:
        n_words = size(words)
        half = shiftright(size(words), 1)
        spans = [
            (FULLY, words),
            (PARTLY, F.slice(words, 1, half)),
            (PARTLY, F.slice(words, half + 1, n_words)),
        ]
        keys = array(
            *(
                _build_agreement_key(field, level, array_join(span, " "))
                for level, span in spans
            )
        )
        return F.slice(keys, 1, when(n_words > 1, len(spans)).otherwise(n_words))

    def keys_for_entry(entry: Column) -> Column:
        words = regexp_extract_all(
            lower(coalesce(entry["value"], lit(""))), lit(r"\S+"), 0
        )
        return let(
            sort_array(words),
            lambda sorted_words: build_keys(entry["name"], sorted_words),
        )

    return array_distinct(flatten(transform(entries_col, keys_for_entry)))


def _build_agreement_key(field: Column, level: int, text: Column) -> Column:
    return struct(field.alias("field"), lit(level).alias("level"), text.alias("text"))


def _log_odds(probability: Column) -> Column:
    """Return the log odds, or null if ``probability`` is 1 or more, which can happen with multi-valued properties."""
    return log(try_divide(probability, 1 - probability))
