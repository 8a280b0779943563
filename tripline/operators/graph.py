"""Iterative graph algorithms implemented as joins and aggregations.

Each iteration is materialized to the shared folder, which truncates lineage and limits recomputation after
executor loss to one iteration. Aggregations combine map-side and joins read materialized tables, so Spark
can split the skewed partition of a high-degree node. Only a convergence metric is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tripline.operators.joins import lookup_table, union_all
from tripline.sources.folders import materialize, materialize_measured

# Broadcast up to this many unresolved forest nodes (a few megabytes) to avoid shuffling the ancestor join.
_FEW_NODES = 200_000


def _contract_local_components(edges: DataFrame, batches_per_chunk: int) -> DataFrame:
    """Replace each chunk of edges with edges from each ``node`` to one ``hub`` per local component.

    This is the map-side combine for connected components. A chunk is a bounded number of Arrow batches.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            endpoints = pa.concat_arrays(
                [batch[side] for side in (0, 1) for batch in chunk]
            ).dictionary_encode()
            pairs = endpoints.indices.to_numpy().reshape(2, -1)
            hub = np.arange(len(endpoints.dictionary))
            while pairs.size:
                np.minimum.at(hub, pairs.max(axis=0), pairs.min(axis=0))
                while (hub != hub[hub]).any():
                    hub = hub[hub]
                pairs = hub[pairs][:, hub[pairs[0]] != hub[pairs[1]]]
            yield pa.record_batch(
                [endpoints.dictionary, endpoints.dictionary.take(hub)], ["node", "hub"]
            )

    return edges.mapInArrow(contract_partition, edges.toDF("node", "hub").schema)


def connected_components(edges: DataFrame, batches_per_chunk: int = 100) -> DataFrame:
    """Label every ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into its hub
    with the lowest hash. The graph shrinks by a constant factor per iteration, even for long chains.
    """
    star_edges, n_remaining = materialize_measured(
        _contract_local_components(edges.select("a", "b"), batches_per_chunk)
    )
    merge_maps: list[DataFrame] = []
    while n_remaining or not merge_maps:
        min_hash_hub = min_by("hub", xxhash64(lit(len(merge_maps)), "hub"))
        merge_map = lookup_table(
            star_edges.groupBy("node").agg(min_hash_hub.alias("into"))
        )
        merge_maps.append(merge_map)
        contracted_edges = (
            star_edges.join(merge_map.toDF("node", "a"), "node")
            .join(merge_map.toDF("hub", "b"), "hub")
            .filter("a != b")
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
        star_edges, n_remaining = materialize_measured(
            _contract_local_components(contracted_edges, batches_per_chunk)
        )
    # Compose the mappings from smallest to largest, so that only the last join is as large as the graph.
    labels = merge_maps.pop().toDF("node", "component")
    for merge_map in reversed(merge_maps):
        labels = merge_map.join(
            labels.toDF("into", "component"), "into", "left"
        ).select("node", coalesce("component", "into").alias("component"))
    return labels


def find_roots(forest: DataFrame) -> DataFrame:
    """Follow ``parent`` links from each ``node`` of a forest to its ``root``.

    Takes ``(node, parent, parent_marked)`` and returns ``node, parent, root, depth`` and
    ``below_mark``, which is true if any ancestor is marked. Pointer jumping keeps the number of
    iterations logarithmic in the depth, and resolved nodes are not rewritten.
    """
    unresolved_metric = count_if(~col("done"))
    state, n_remaining = materialize_measured(
        forest.select(
            "node",
            "parent",
            coalesce("parent", "node").alias("root"),
            col("parent").isNotNull().cast("int").alias("depth"),
            coalesce("parent_marked", lit(False)).alias("below_mark"),
            col("parent").isNull().alias("done"),
        ),
        unresolved_metric,
    )
    resolved: list[DataFrame] = []
    while n_remaining:
        ancestors = union_all([*resolved, state]).select(
            col("node").alias("root"),
            struct("root", "depth", "below_mark", "done").alias("up"),
        )
        resolved.append(state.filter("done"))
        next_state = (
            state.filter("NOT done")
            .hint("broadcast" if n_remaining <= _FEW_NODES else "merge")
            .join(ancestors, "root")
            .selectExpr(
                "node",
                "parent",
                "up.root",
                "depth + up.depth AS depth",
                "below_mark OR up.below_mark AS below_mark",
                "up.done",
            )
        )
        state, n_remaining = materialize_measured(next_state, unresolved_metric)
    return union_all([*resolved, state]).drop("done")


def compute_earliest_arrivals(
    starts: DataFrame, outlets: DataFrame, moves: DataFrame
) -> DataFrame:
    """Compute earliest arrivals from ``starts (node, time)`` along paths with strictly increasing times.

    A reached node can follow the temporal edges ``moves (outlet, node, time)`` of its outlet, given by
    ``outlets (node, outlet)``. Many nodes may share an outlet without duplicating its edges.
    Returns ``node``, the earliest time ``reached_at`` and the ``fewest_hops`` of any path. After
    iteration k all k-hop paths are covered, and only nodes that just improved are expanded.
    """
    outlets = lookup_table(outlets)
    moves = materialize(moves)
    improved_metric = count_if("improved")
    reached, n_improved = materialize_measured(
        starts.groupBy("node")
        .agg(F.min("time").alias("reached_at"))
        .withColumns({"fewest_hops": lit(0), "improved": lit(True)}),
        improved_metric,
    )
    hops = 0
    while n_improved:
        hops += 1
        frontier_outlets = (
            reached.filter("improved")
            .join(outlets, "node")
            .groupBy("outlet")
            .agg(F.min("reached_at").alias("since"))
        )
        arrivals = (
            moves.join(frontier_outlets, "outlet")
            .filter("time > since")
            .select("node", "time")
        )
        is_earlier = F.min("time") < F.min("reached_at")
        reached, n_improved = materialize_measured(
            union_all([reached, arrivals])
            .groupBy("node")
            .agg(
                least(F.min("reached_at"), F.min("time")).alias("reached_at"),
                coalesce(F.min("fewest_hops"), lit(hops)).alias("fewest_hops"),
                coalesce(is_earlier, F.min("reached_at").isNull()).alias("improved"),
            ),
            improved_metric,
        )
    return reached.drop("improved")
