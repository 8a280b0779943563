"""PageRank for nodes that link through shared source keys (outlets), such as hosts that log in from an IP."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tripline.operators.joins import lookup_table
from tripline.sources.folders import materialize, materialize_measured, release

_STEPS_PER_PASS = 6


def pagerank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-8,
    links_per_task: int = 2_000_000,
) -> DataFrame:
    """Compute each node's ``in_degree``, ``out_degree`` and converged PageRank ``score``; scores sum to 1.

    ``nodes (node, outlet)`` gives each node's outlet, or null. ``links (outlet, node)`` defines an
    edge from every node with that outlet to the target node, excluding self-loops. These edges are
    never expanded, since a shared outlet would multiply them; rank is aggregated per outlet instead.

    Teleportation and dangling nodes contribute equally to all nodes, so scores are proportional to the solution of
    ``x = 1 + damping * inflow(x)``. This avoids a global sum per step; scores are normalized at the end.
    ``tolerance`` is relative and applies to each score, not just their sum. Each step shuffles only
    the flows, and an outlet with more than ``links_per_task`` links is salted into several buckets.
    """
    owner_counts = (
        nodes.filter("outlet IS NOT NULL")
        .groupBy("outlet")
        .agg(count("*").alias("owners"))
    )
    links = materialize(
        links.distinct()
        .join(lookup_table(owner_counts), "outlet")
        .join(nodes.withColumnRenamed("outlet", "onward"), "node")
        .withColumn("own", col("outlet").eqNullSafe(col("onward")).cast("bigint"))
        .filter("owners > own")
    )
    nodes = materialize(_with_degrees(nodes, links, damping))
    source_nodes = nodes.filter("out_degree > 0").withColumn(
        "lanes", ceil(col("targets") / links_per_task)
    )
    base_flows = lookup_table(
        source_nodes.groupBy("outlet", "lanes").agg(F.sum("share").alias("own_flow"))
    )
    damped_shares = source_nodes.select(
        "node",
        (damping * col("share")).alias("share"),
        col("lanes").alias("onward_lanes"),
    )
    salted_links, n_links = materialize_measured(
        links.join(base_flows, "outlet")
        .join(damped_shares, "node", "left")
        .withColumn("lane", pmod(xxhash64("node"), "lanes"))
        .select("outlet", "lane", "own_flow", "node", "share", "onward", "onward_lanes")
    )
    # Shuffle the links once and cache them. Partitions lost with an executor are rebuilt from the materialized table.
    n_partitions = max(
        math.ceil(n_links / links_per_task),
        nodes.sparkSession.sparkContext.defaultParallelism,
    )
    cached_links = salted_links.repartition(n_partitions, "outlet", "lane").persist()
    try:
        cached_links.count()
        # Changes decay geometrically, so all remaining passes add at most q / (1 - q) times the last change.
        q = damping**_STEPS_PER_PASS
        propagated = _iterate_until_converged(
            cached_links.filter("share IS NOT NULL"), tolerance * (1 - q) / q
        )
        inflow = materialize(
            _with_flow(cached_links, propagated)
            .groupBy("node")
            .agg(F.sum("flow").alias("inflow"))
        )
    finally:
        cached_links.unpersist()
    release(links, salted_links, propagated)
    raw_score = (1 + damping * zeroifnull("inflow")) / col("echo")
    scored_nodes, total_score = materialize_measured(
        nodes.join(inflow, "node", "left").select(
            "node", "in_degree", "out_degree", raw_score.alias("score")
        ),
        F.sum("score"),
    )
    return scored_nodes.withColumn("score", col("score") / lit(total_score))


def _with_degrees(nodes: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """Add each node's in- and out-degree, ``share`` of rank sent per edge, and self-loop correction ``echo``.

    A node that is a target of its own outlet receives its own contribution back. This inflates its
    rank by a known factor, ``echo``, which is divided out.
    """
    in_degrees = links.groupBy("node").agg(
        F.sum(col("owners") - col("own")).alias("in_degree"), F.max("own").alias("own")
    )
    target_counts = lookup_table(
        links.groupBy("outlet").agg(count("*").alias("targets"))
    )
    self_loops = zeroifnull("own")
    out_degree = col("out_degree")
    return (
        nodes.join(target_counts, "outlet", "left")
        .join(in_degrees, "node", "left")
        .withColumn("in_degree", zeroifnull("in_degree"))
        .withColumn("out_degree", zeroifnull("targets") - self_loops)
        .withColumn(
            "echo", 1 + damping * zeroifnull(try_divide(self_loops, out_degree))
        )
        .withColumn("share", try_divide(lit(1), out_degree * col("echo")))
        .drop("own")
    )


def _with_flow(salted_links: DataFrame, propagated: DataFrame) -> DataFrame:
    """Add each outlet's per-edge ``flow``: the base contribution of its nodes plus the rank they propagate."""
    salted_flows = propagated.select(
        "outlet", "relayed", explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    )
    # With one row per salt bucket the build side is not skewed, and a shuffled hash join avoids sorting the links.
    joined = salted_links.join(
        salted_flows.hint("shuffle_hash"), ["outlet", "lane"], "left"
    )
    return joined.withColumn("flow", col("own_flow") + zeroifnull("relayed"))


def _propagate_flow(flows: DataFrame) -> DataFrame:
    by_next_outlet = flows.groupBy(
        col("onward").alias("outlet"), col("onward_lanes").alias("lanes")
    )
    return by_next_outlet.agg(expr("sum(flow * share) AS relayed"))


def _iterate_until_converged(salted_links: DataFrame, tolerance: float) -> DataFrame:
    """Return each outlet's ``relayed`` flow once the maximum relative change in a pass is within ``tolerance``."""
    current = materialize(
        _propagate_flow(salted_links.withColumn("flow", col("own_flow")))
    )
    max_change = 1.0
    while max_change > tolerance:
        propagated = previous = current
        for _ in range(_STEPS_PER_PASS):
            propagated = _propagate_flow(_with_flow(salted_links, propagated))
        previous_flows = previous.selectExpr("outlet", "relayed AS before").hint(
            "shuffle_hash"
        )
        current, max_change = materialize_measured(
            propagated.join(previous_flows, "outlet"),
            expr("zeroifnull(max(1 - before / relayed))"),
        )
        release(previous)
    return current
