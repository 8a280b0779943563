"""Longest common subsequence (LCS) of two integer sequences in linear memory (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def _lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    right_array = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_array == item)), out=row[1:]
        )
    return row


def _iter_matching_indices(
    left: list[int], right: list[int], offset: int
) -> Iterator[int]:
    min_len = min(len(left), len(right))
    prefix_len = next((i for i in range(min_len) if left[i] != right[i]), min_len)
    suffix_len = next(
        (i for i in range(min_len - prefix_len) if left[~i] != right[~i]),
        min_len - prefix_len,
    )
    yield from range(offset, offset + prefix_len)
    left, right, offset = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
        offset + prefix_len,
    )
    if len(left) > 1 and right:
        head = left[: len(left) // 2]
        tail = left[len(left) // 2 :]
        split_index = (
            _lengths(head, right) + _lengths(tail[::-1], right[::-1])[::-1]
        ).argmax()
        yield from _iter_matching_indices(head, right[:split_index], offset)
        yield from _iter_matching_indices(tail, right[split_index:], offset + len(head))
    elif len(left) == 1 and left[0] in right:
        yield offset
    yield from range(offset + len(left), offset + len(left) + suffix_len)


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending indices in ``left`` of one longest common subsequence with ``right``."""
    common_items = set(left).intersection(right)
    left_indices = [index for index, item in enumerate(left) if item in common_items]
    matched = _iter_matching_indices(
        [left[index] for index in left_indices],
        [item for item in right if item in common_items],
        0,
    )
    return [left_indices[index] for index in matched]
