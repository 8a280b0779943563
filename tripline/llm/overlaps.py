"""Verify candidate pairs of sets exactly, without shuffling a copy of a set for every pair.

Build-side sets are split into blocks that fit in a task's memory. Each probe-side set is streamed once
per block, along with its candidate ids in that block. Each pair therefore adds only two ids to a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, pmod, xxhash64

from tripline.llm.batches import map_partitions
from tripline.llm.frames import store
from tripline.operators.joins import union_all

# Target block size and fixed overhead per set, both measured in shingles.
_BLOCK_SHINGLES, _SET_OVERHEAD = 1 << 20, 32
# Each block's probe side is salted, so that even a single set's candidates are spread across all cores.
_PARTITIONS_PER_CORE = 4


class _ShingleSetBlock:
    """A block of sets, dictionary-encoded as indices into the sorted array of their distinct shingles."""

    def __init__(self, sets: Iterable[tuple[int, list[int]]]) -> None:
        shingles_by_id = {
            text_id: np.array(shingles, np.int64) for text_id, shingles in sets
        }
        self._known, indices = np.unique(
            np.concatenate([*shingles_by_id.values()]), return_inverse=True
        )
        self._places = dict(
            zip(
                shingles_by_id,
                np.split(indices, np.cumsum([*map(len, shingles_by_id.values())])),
            )
        )
        self._is_marked = np.zeros(len(self._known), bool)

    def overlaps(
        self, shingles: np.ndarray, candidate_ids: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of ``shingles`` with each candidate set in this block."""
        indices = np.searchsorted(self._known[:-1], shingles)
        matched_indices = indices[self._known[indices] == shingles]
        candidate_sets = [self._places[candidate_id] for candidate_id in candidate_ids]
        sizes = np.array([*map(len, candidate_sets)])
        self._is_marked[matched_indices] = True
        intersection_sizes = np.add.reduceat(
            self._is_marked[np.concatenate(candidate_sets)],
            np.cumsum(sizes) - sizes,
            dtype=np.int64,
        )
        self._is_marked[matched_indices] = False
        return intersection_sizes, sizes + len(shingles) - intersection_sizes


def _compare_blocks(rows: Iterator[tuple], percent: int) -> Iterator[tuple]:
    """Yield similar pairs. Each run of rows with null ``partners`` is a block and must precede its probe rows."""
    for is_build_side, group in groupby(rows, lambda row: row[2] is None):
        if is_build_side:
            block = _ShingleSetBlock(row[:2] for row in group)
            continue
        for text_id, shingles, candidate_ids in group:
            intersection_sizes, union_sizes = block.overlaps(
                np.array(shingles, np.int64), candidate_ids
            )
            for i in np.flatnonzero(100 * intersection_sizes >= percent * union_sizes):
                yield text_id, candidate_ids[i], float(
                    intersection_sizes[i] / union_sizes[i]
                )


def filter_similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs ``a, b`` with a Jaccard ``similarity`` of ``percent`` or more.

    ``sets`` must have ``text_id, size, shingles`` for every id in ``pairs``, and those sets must be non-empty.
    """
    pairs = store(pairs.toDF("a", "b"))
    shingles = sets.select("text_id", "shingles")
    build_sets = sets.join(
        pairs.select(col("b").alias("text_id")).distinct(), "text_id"
    )
    n_blocks = (
        build_sets.agg(F.sum(col("size") + _SET_OVERHEAD)).first()[0] or 0
    ) // _BLOCK_SHINGLES + 1
    n_salts = _PARTITIONS_PER_CORE * sets.sparkSession.sparkContext.defaultParallelism
    partition_keys = pmod(xxhash64("b"), n_blocks).alias("block"), pmod(
        xxhash64("a"), n_salts
    ).alias("lane")
    build_side = pairs.select(*partition_keys, col("b").alias("text_id")).distinct()
    probe_side = pairs.groupBy(col("a").alias("text_id"), *partition_keys).agg(
        collect_list("b").alias("partners")
    )
    sorted_rows = (
        union_all([build_side, probe_side])
        .join(shingles.hint("merge"), "text_id")
        .repartition("block", "lane")
        .sortWithinPartitions("block", "lane", isnotnull("partners"))
        .select("text_id", "shingles", "partners")
    )
    return map_partitions(
        sorted_rows,
        partial(_compare_blocks, percent=percent),
        "a bigint, b bigint, similarity double",
    )
