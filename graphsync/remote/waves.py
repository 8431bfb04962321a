"""Schedule edges across parallel writers so that no two writers lock the same node concurrently.

Nodes are partitioned into twice as many buckets as there are writers, so every edge maps to a bucket pair.
A wave assigns one pair to each writer, and no two writers share a bucket. Spark counts the edges per
pair, and the waves are scheduled on the driver from that small table.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from graphsync.model import EDGE, NODE, SOURCE_KEY, TARGET_KEY
from graphsync.operators.endpoints import explode_endpoints
from graphsync.operators.validation import get_valid_keys
from graphsync.remote.encoding import require_positive
from graphsync.sources.runs import Run

HUBS_PER_BUCKET = 64
WAVES_PER_WRITER = 4

BucketPair = tuple[int, int]


def assign_waves(edge_rows: DataFrame, writers: int = 8) -> DataFrame:
    """Assign a ``wave`` (less than ``4 * writers``) and a ``writer`` to each distinct key of the valid edge rows."""
    require_positive(writers=writers)
    num_buckets = 2 * writers
    run = Run(edge_rows.sparkSession)
    edge_keys = run.write("keys", get_valid_keys(edge_rows, EDGE)).table
    hubs = broadcast(
        run.write("hubs", _assign_hub_buckets(edge_keys, num_buckets)).table
    )
    for endpoint_key, bucket_column in ((SOURCE_KEY, "a"), (TARGET_KEY, "b")):
        edge_keys = edge_keys.join(
            hubs.toDF(*endpoint_key, bucket_column), list(endpoint_key), "left"
        )
        edge_keys = edge_keys.withColumn(
            bucket_column,
            coalesce(bucket_column, pmod(F.hash(*endpoint_key), num_buckets)),
        )
    edge_keys = edge_keys.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})

    edge_counts = Counter(
        {(a, b): n for a, b, n in edge_keys.groupBy("a", "b").count().collect()}
    )
    schedules = _schedule_first_fit_decreasing(
        edge_counts, writers
    ), _schedule_round_robin(writers)
    feasible_schedules = (
        schedule
        for schedule in schedules
        if len(schedule) <= WAVES_PER_WRITER * writers
    )
    best_schedule = min(
        feasible_schedules,
        key=lambda waves: sum(
            max(edge_counts[pair] for pair in wave) for wave in waves
        ),
    )
    slots = [0] * num_buckets**2
    for wave, pairs in enumerate(best_schedule):
        for writer, (a, b) in enumerate(pairs):
            slots[a * num_buckets + b] = wave * writers + writer
    slot = lit(slots)[col("a") * num_buckets + col("b")]
    return edge_keys.select(
        *EDGE.key,
        floor(slot / writers).cast("int").alias("wave"),
        (slot % writers).alias("writer"),
    )


def _schedule_first_fit_decreasing(
    edge_counts: Counter[BucketPair], writers: int
) -> list[list[BucketPair]]:
    """Assign each pair, largest first, to the first wave it fits, so that similarly sized pairs share a wave."""
    waves: list[list[BucketPair]] = []
    for pair in sorted(edge_counts, key=lambda pair: (-edge_counts[pair], pair)):
        candidates = (
            wave
            for wave in waves
            if len(wave) < writers and set(pair).isdisjoint(chain(*wave))
        )
        if (wave := next(candidates, None)) is None:
            waves.append(wave := [])
        wave.append(pair)
    return waves


def _schedule_round_robin(writers: int) -> list[list[BucketPair]]:
    """Schedule every bucket pair in the fewest waves, which is optimal when all pairs have the same edge count.

    Uses the circle method: the last bucket is fixed and the others form a ring. Wave w pairs the fixed bucket
    with bucket w, and pairs the buckets at equal offsets on either side of w. Two more waves cover intra-bucket edges.
    """
    ring_size = 2 * writers - 1
    inter_bucket_waves = [
        [
            (wave, ring_size),
            *(
                tuple(
                    sorted(((wave - offset) % ring_size, (wave + offset) % ring_size))
                )
                for offset in range(1, writers)
            ),
        ]
        for wave in range(ring_size)
    ]
    return inter_bucket_waves + [
        [(bucket, bucket) for bucket in range(start, start + writers)]
        for start in (0, writers)
    ]


def _assign_hub_buckets(edge_keys: DataFrame, num_buckets: int) -> DataFrame:
    """Assign a fixed number of highest-degree nodes to buckets in snake order to balance the load.

    Hash partitioning could put two hubs in one bucket, but is good enough for all other nodes. Degree ties
    are broken by hash, because nodes whose names sort together are often connected.
    """
    sort_key = struct(-col("count"), xxhash64(*NODE.key), *NODE.key).alias("hub")
    hubs = (
        explode_endpoints(edge_keys)
        .groupBy(*NODE.key)
        .count()
        .select(sort_key)
        .orderBy("hub")
        .limit(HUBS_PER_BUCKET * num_buckets)
    )
    ranked = hubs.agg(sort_array(collect_list("hub")).alias("hubs"))
    cycle_position = col("pos") % (2 * num_buckets)
    bucket = least(cycle_position, 2 * num_buckets - 1 - cycle_position).alias("bucket")
    return ranked.select(posexplode("hubs").alias("pos", "hub")).select(
        "hub.node_label", "hub.node_name", bucket
    )
