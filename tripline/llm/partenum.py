"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets are guaranteed to share one.

Similar sets whose larger size falls in a given band have a bounded Hamming distance. The domain is split
into enough groups that one has at most one difference, and each group into three partitions. Each pair
of partitions in a group forms a signature, so at least one signature is unaffected by the differences.

More groups are used than strictly required. This redundancy lets a set drop its empty signatures, which
would match everything, as well as some of its most frequent signatures.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from tripline.llm.batches import splitmix64

_PARTITIONS_PER_GROUP = 3
_DIFFERENCES_PER_GROUP = 1
_SUBSETS = np.array(
    [
        *combinations(
            range(_PARTITIONS_PER_GROUP), _PARTITIONS_PER_GROUP - _DIFFERENCES_PER_GROUP
        )
    ]
)
_SURPLUS_SHARE, _SURPLUS_GROUPS = 0.25, 2


def _max_hamming_distance(size: int, other_size: int, percent: int) -> int:
    """Return the maximum symmetric difference size of two sets with Jaccard similarity of at least ``percent``."""
    return (100 - percent) * (size + other_size) // (100 + percent)


def _size_bands(size: int, max_candidate_size: int, percent: int) -> Iterator[int]:
    """Yield the upper bound of each size band that can contain the larger of a set and a candidate match."""
    upper_bound = 0
    while upper_bound < max(size, max_candidate_size):
        upper_bound = (upper_bound + 1) * 100 // percent
        if upper_bound >= size:
            yield upper_bound


def signatures(
    elements: np.ndarray, max_shared: int, percent: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(band, n_droppable, signatures)`` for each size band of a set of uniformly distributed hashes.

    At most ``max_shared`` of the elements occur in other sets. Two similar sets still share a signature
    as long as each drops at most ``n_droppable`` signatures from the end of the same global ordering.
    """
    size = len(elements)
    max_candidate_size = (100 + percent) * max_shared // percent - size
    for band in _size_bands(size, max_candidate_size, percent):
        min_groups = (_max_hamming_distance(band, band, percent) + 1) / (
            _DIFFERENCES_PER_GROUP + 1
        )
        n_groups = int(min_groups * (1 + _SURPLUS_SHARE)) + _SURPLUS_GROUPS
        partition_ids = (elements % np.uint64(n_groups * _PARTITIONS_PER_GROUP)).astype(
            np.int64
        )
        sums = np.zeros(n_groups * _PARTITIONS_PER_GROUP, np.uint64)
        np.add.at(sums, partition_ids, elements)
        is_nonempty = (
            np.bincount(partition_ids, minlength=len(sums)).reshape(
                -1, _PARTITIONS_PER_GROUP
            )
            > 0
        )
        subset_sums = sums.reshape(-1, _PARTITIONS_PER_GROUP)[:, _SUBSETS].sum(
            axis=2
        ) + np.arange(len(_SUBSETS), dtype=np.uint64)
        raw_signatures = subset_sums[is_nonempty[:, _SUBSETS].any(axis=2)]
        # Differences needed to change every signature. Each dropped signature lowers this by at most one.
        min_differences = int(
            np.minimum(is_nonempty.sum(axis=1), _DIFFERENCES_PER_GROUP + 1).sum()
        )
        n_droppable = (
            min_differences
            - 1
            - _max_hamming_distance(size, min(band, max_candidate_size), percent)
        )
        if n_droppable < 0:
            # Tiny sets that occupy few partitions may share only an empty signature, so also match on elements.
            raw_signatures = np.union1d(raw_signatures, elements)
        yield band, n_droppable, splitmix64(raw_signatures + np.uint64(band << 8))
