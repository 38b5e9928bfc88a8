"""Iterative graph algorithms built on joins and aggregations, with periodic checkpointing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.operators.frames import null_safe_join, union_all
from rainfare.storage.scratch import checkpoint, materialize

_CHECKPOINT_INTERVAL = 8


def compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    """Sum ``outgoing`` and ``incoming`` weight per ``node`` of (origin, target, weight) edges."""
    zero = F.lit(0).cast("long")
    endpoints = F.stack(F.lit(2), "origin", "weight", zero, "target", zero, "weight")
    return (
        edges.select(endpoints.alias("node", "outgoing", "incoming"))
        .groupBy("node")
        .agg(F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("incoming"))
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each node's weighted degrees and weighted PageRank, to an L1 error of ``tolerance``.

    Dangling nodes link to a virtual hub (the null node) that links to every node. This
    redistributes their rank evenly without a global sum per iteration, and only scales the result,
    which is normalized. The iterations between two checkpoints form a single plan, in which Spark
    distributes the transitions only once.

    Rank sinks (groups of nodes with no outgoing edges) limit the convergence rate to the damping
    factor. When that is detected, a single extrapolation removes this error component
    (Haveliwala et al., 2003).
    """
    edges = materialize(edges)
    nodes = materialize(compute_weighted_degrees(edges))
    node_count = max(nodes.count(), 1)
    hub = F.lit(None).cast("long")
    edges_with_degrees = edges.join(nodes, F.col("origin") == F.col("node"))
    transition_dfs = [
        edges_with_degrees.select(
            "origin", "target", F.col("weight") / F.col("outgoing")
        ),
        nodes.select("node", hub, (F.col("outgoing") == 0).cast("double")),
        nodes.select(hub, "node", F.lit(1 / node_count)),
    ]
    transitions = materialize(
        union_all(df.toDF("node", "target", "chance") for df in transition_dfs)
    )
    teleport = F.when(F.col("target").isNull(), 0.0).otherwise(
        (1 - damping) / node_count
    )
    new_rank = (teleport + F.sum(F.col("rank") * F.col("chance")) * damping).alias(
        "rank"
    )

    ranks = nodes.select("node", F.lit(1 / node_count).alias("rank"))
    decay = damping**_CHECKPOINT_INTERVAL
    error, has_extrapolated = 2.0, False
    while error > tolerance:
        previous_ranks = ranks
        for _ in range(_CHECKPOINT_INTERVAL):
            ranks = (
                null_safe_join(ranks, transitions, ["node"])
                .groupBy("target")
                .agg(new_rank)
            )
            ranks = ranks.toDF("node", "rank")
        ranks = checkpoint(ranks)
        worst_case_error = error * decay
        estimated_error = _l1_distance(ranks, previous_ranks) * decay / (1 - decay)
        error = min(worst_case_error, estimated_error)
        if (
            not has_extrapolated
            and error > tolerance
            and abs(estimated_error / worst_case_error - 1) < 0.1
        ):
            ranks = _extrapolate_ranks(ranks, previous_ranks, decay)
            error = 2 * estimated_error
            has_extrapolated = True

    non_hub_ranks = ranks.dropna(subset="node")
    normalized_rank = F.col("rank") / non_hub_ranks.agg(F.sum("rank")).scalar()
    return nodes.join(non_hub_ranks.withColumn("rank", normalized_rank), "node")


def _extrapolate_ranks(
    ranks: DataFrame, previous_ranks: DataFrame, decay: float
) -> DataFrame:
    """Extrapolate the ranks to their limit, assuming the deltas shrink by a factor of ``decay``."""
    terms = ranks.unionByName(previous_ranks.withColumn("rank", -decay * F.col("rank")))
    return checkpoint(
        terms.groupBy("node").agg((F.sum("rank") / (1 - decay)).alias("rank"))
    )


def _l1_distance(ranks: DataFrame, other_ranks: DataFrame) -> float:
    signed_ranks = ranks.unionByName(other_ranks.withColumn("rank", -F.col("rank")))
    abs_diffs = signed_ranks.groupBy("node").agg(F.abs(F.sum("rank")).alias("gap"))
    return abs_diffs.agg(F.sum("gap")).first()[0] or 0.0


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by ``cost``, breaking ties by hop count (``legs``).

    ``edges`` has one row per (origin, target) with a positive integer ``cost``. Each iteration
    extends only the paths improved by the previous one, until no path improves. Paths from a node
    to itself are excluded.
    """
    # Encode cost and hop count in one number so that a plain hash aggregate minimizes both.
    radix = edges.count() + 2
    encoded_edges = edges.select(
        "origin", "target", (F.col("cost") * radix + 1).alias("length")
    )
    # Zero-length self-loops keep each existing path as a candidate alongside its extensions.
    self_loops = encoded_edges.select(
        "origin", F.col("origin").alias("target"), F.lit(0).alias("length")
    )
    next_hops = materialize(
        encoded_edges.unionByName(self_loops.distinct()).toDF(
            "via", "beyond", "further"
        )
    )
    join_condition = F.col("improved") & (F.col("target") == F.col("via"))
    hop_length = F.coalesce("further", F.lit(0))
    new_length = F.min(F.col("length") + hop_length)
    old_length = F.min(F.when(hop_length == 0, F.col("length")))
    # The paths are few but the join fans out, so set the partition count regardless of data size.
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism

    paths = encoded_edges.withColumn("improved", F.lit(True))
    while not paths.filter("improved").isEmpty():
        paths = checkpoint(
            paths.repartition(num_partitions, "origin")
            .join(next_hops, join_condition, "left")
            .groupBy("origin", F.coalesce("beyond", "target").alias("target"))
            .agg(
                new_length.alias("length"),
                (~new_length.eqNullSafe(old_length)).alias("improved"),
            )
            .filter(F.col("origin") != F.col("target"))
        )
    return paths.select(
        "origin",
        "target",
        F.expr(f"length DIV {radix}").alias("cost"),
        F.pmod("length", F.lit(radix)).cast("int").alias("legs"),
    )
