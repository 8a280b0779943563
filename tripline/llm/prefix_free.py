"""Prefix-free parsing (Boucher et al., 2019) and fixed-depth suffix sorting from the dictionary and parse.

A window is a trigger if its minimum rolling hash is at its first or last position. This depends only
on the window, as the parsing requires, and unlike a hash modulo p it also bounds the distance
between triggers, even in periodic text. A phrase runs from one trigger to the end of the next.

Every suffix consists of a phrase suffix followed by a suffix of the parse. Suffixes that start in the
same phrase share a *context*: the ``head`` (the phrase up to its closing trigger), the ``stem`` (the
bytes from that trigger on that all of them cover) and the ``tail`` (the bytes that only later suffixes
cover). Suffixes that match to the full depth have equal stems, so each stem can be sorted independently.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripline.llm.batches import run_start_mask

_BLOCK_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PrefixFreeParser:
    """Splits text into phrases so that every span of ``depth`` bytes contains a complete phrase."""

    def __init__(self, depth: int) -> None:
        if depth < 4:
            raise ValueError("repeats must be at least four bytes long")
        self.depth = depth
        self.gram = min(8, depth // 4)
        self.gap = min(256, (depth - self.gram) // 3)
        self.window = self.gap + self.gram
        self.stem = depth - self.gap + 1

    def _block_triggers(self, block: bytes) -> np.ndarray:
        ngrams = np.ndarray(
            len(block) - self.gram + 1, "<u8", block + bytes(8), strides=1
        )
        hashes = (
            (ngrams & np.uint64(256**self.gram - 1)) * _HASH_MULTIPLIER >> 32
        ).astype(np.uint32)
        rolling_min, width = hashes, 1
        while width <= self.gap:
            step = min(width, self.gap + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return np.flatnonzero(
            (rolling_min == hashes[: -self.gap]) | (rolling_min == hashes[self.gap :])
        )

    def triggers(self, text: bytes) -> list[int]:
        """Return trigger start offsets. Any ``gap`` consecutive windows include at least one trigger."""
        offsets = []
        for start in range(0, len(text) - self.window + 1, _BLOCK_BYTES):
            offsets += (
                self._block_triggers(
                    text[start : start + _BLOCK_BYTES + self.window - 1]
                )
                + start
            ).tolist()
        return offsets

    def tail_cuts(self, triggers: list[int], trigger: int, tail: bytes) -> bytes:
        """Return the offsets in a trigger's tail where each subsequent phrase's non-overlapping bytes start."""
        base_offset = trigger + self.stem - self.window
        tail_triggers = triggers[
            bisect_right(triggers, base_offset) : bisect_left(
                triggers, base_offset + len(tail)
            )
        ]
        return bytes([0, *(offset - base_offset for offset in tail_triggers)])


def _lengths(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_parse_suffix_array(
    stems: np.ndarray, tails: Sequence[bytes], phrase_offsets: Sequence[bytes]
) -> np.ndarray:
    """Sort contexts by stem, then by the dictionary ranks of the phrases that follow.

    No phrase is a prefix of another, so this is equivalent to lexicographic byte order.
    """
    n_phrases = _lengths(phrase_offsets)
    sizes = _lengths(tails)
    starts = np.repeat(sizes.cumsum() - sizes, n_phrases) + np.frombuffer(
        b"".join(phrase_offsets), np.uint8
    )
    parse = _to_binary_array(
        b"".join(tails), np.append(starts, sizes.sum())
    ).dictionary_encode()
    ranks = pc.rank(parse.dictionary).to_numpy()[parse.indices.to_numpy()]
    suffixes = _to_binary_array(
        ranks.astype(">u4").tobytes(), 4 * np.append(0, n_phrases.cumsum())
    )
    sort_keys = pa.table({"stem": stems, "suffix": suffixes})
    return (
        pc.sort_indices(sort_keys, [("stem", "ascending"), ("suffix", "ascending")])
        .to_numpy()
        .astype(np.int64)
    )


def _build_lcp_array(
    stems: np.ndarray, tails: Sequence[bytes], order: np.ndarray, gap: int
) -> np.ndarray:
    """Return each tail's common prefix length with its predecessor in ``order``, or -1 where a new stem starts."""
    padded = np.frombuffer(
        b"".join(tail.ljust(gap) for tail in tails), np.uint8
    ).reshape(-1, gap)[order]
    mismatches = padded[1:] != padded[:-1]
    sizes = _lengths(tails)[order]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))
    return np.where(run_start_mask(stems[order]), -1, np.append(0, lcp))


def _dictionary_suffix_ranks(
    dictionary: Sequence[bytes], gap: int
) -> Iterator[np.ndarray]:
    """Yield the dictionary's inverse suffix array one suffix length at a time, each induced from the previous."""
    padded = np.frombuffer(
        b"".join(phrase.rjust(gap) for phrase in dictionary), np.uint8
    ).reshape(-1, gap)
    sizes = _lengths(dictionary)
    ranks = np.zeros(len(dictionary), np.int64)
    yield ranks
    for length in range(1, sizes.max() + 1):
        active_ids = np.flatnonzero(sizes >= length)
        sort_keys = (
            padded[active_ids, -length].astype(np.int64) * len(dictionary)
            + ranks[active_ids]
        )
        ranks[active_ids] = np.unique(sort_keys, return_inverse=True)[1]
        yield ranks


def sort_suffixes(
    stems: np.ndarray,
    heads: Sequence[bytes],
    tails: Sequence[bytes],
    phrase_offsets: Sequence[bytes],
    gap: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each ``offset``, sort the suffixes that start that many bytes before their context's trigger.

    Suffixes are sorted by phrase suffix, then by parse suffix. Yields the offset, the sorted context
    indices, and a mask of the suffixes that differ from their predecessor within the depth. Suffixes
    shorter than the depth are excluded, and suffixes with different offsets always differ.
    """
    order = _build_parse_suffix_array(stems, tails, phrase_offsets)
    lcp = _build_lcp_array(stems, tails, order, gap)
    phrases = pa.array(heads, pa.binary()).dictionary_encode()
    phrase_ids = phrases.indices.to_numpy()[order]
    head_sizes = _lengths(heads)[order]
    tail_sizes = _lengths(tails)[order]
    for offset, suffix_ranks in enumerate(
        _dictionary_suffix_ranks(phrases.dictionary.to_pylist(), gap)
    ):
        min_tail_size = gap - 1 - offset
        indices = np.flatnonzero((head_sizes >= offset) & (tail_sizes >= min_tail_size))
        sort_keys = (
            suffix_ranks[phrase_ids[indices]] * (len(order) + 1)
            + np.cumsum(lcp < min_tail_size)[indices]
        )
        key_order = np.argsort(sort_keys)
        yield offset, order[indices[key_order]], run_start_mask(sort_keys[key_order])
