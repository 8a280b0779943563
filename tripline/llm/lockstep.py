"""Run a vectorized Viterbi search over many text segments at once, one array operation per step.

All paths converge between two characters that are never adjacent in any piece, regardless of the
preceding text. The text is split at these boundaries, and each segment is searched independently and
finalized at its end. Segments long enough to stall the batch fall back to the streaming search.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np

from tripline.llm.viterbi import StreamingViterbi

_MAX_LANE_LENGTH = 64
# Approximate number of characters searched at a time, regardless of text length.
_BLOCK_SIZE = 600_000
_NUM_CODE_POINTS = 0x110000
_TABLE_BITS = 21


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _pack_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - _TABLE_BITS
    ).view(np.int64)


class _Cache:
    """Applies a function of two integers element-wise, memoizing recent results in a fixed-size hash table."""

    def __init__(self, compute: Callable[[int, int], int], dtype: type) -> None:
        self._compute = compute
        self._keys = np.full(1 << _TABLE_BITS, -1)
        self._values = np.zeros(1 << _TABLE_BITS, dtype)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pairs(left, right)
        slots = _hash_to_slots(keys)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = np.array(
                [self._compute(*divmod(key, 1 << 32)) for key in new_keys.tolist()]
            )
            target_slots, first_indices = np.unique(
                _hash_to_slots(new_keys), return_index=True
            )
            self._keys[target_slots], self._values[target_slots], values[misses] = (
                new_keys[first_indices],
                computed[first_indices],
                computed[inverse],
            )
        return values


class LockstepViterbi:
    """Viterbi search over integer symbols: indices into ``names``, followed by out-of-vocabulary characters."""

    def __init__(self, search: StreamingViterbi) -> None:
        self._search = search
        self.names = ["", *search.scores]
        self._symbols = {name: index for index, name in enumerate(self.names)}
        self._prefixes = sorted(search.prefixes)
        self._states = {prefix: index for index, prefix in enumerate(self._prefixes)}

        def build_symbol_lookup(
            piece_values: list, unknown_value: float, dtype: type
        ) -> np.ndarray:
            return np.append(
                np.array([0, *piece_values], dtype),
                np.full(_NUM_CODE_POINTS, unknown_value, dtype),
            )

        self._lengths = build_symbol_lookup([*map(len, search.scores)], 1, np.int32)
        self._scores = build_symbol_lookup(
            [*search.scores.values()], search.unknown_score, float
        )
        longest_suffixes = (
            [*search.pieces_ending(name[1:]), ""][0] for name in search.scores
        )
        self._shorter = build_symbol_lookup(
            [*map(self._symbol, longest_suffixes)], 0, np.int32
        )
        # Mark the character bigrams that occur within a piece. A hash collision only loses a split point.
        bigrams = _to_code_points(
            "".join(a + b for name in search.scores for a, b in pairwise(name))
        )
        self._joined = np.zeros(1 << _TABLE_BITS, bool)
        self._joined[_hash_to_slots(_pack_pairs(bigrams[::2], bigrams[1::2]))] = True
        self._moves = _Cache(self._move, np.int64)
        self._may_follow = _Cache(
            lambda right, left: search.may_follow(self._name(right), self._name(left)),
            bool,
        )

    def _symbol(self, name: str) -> int:
        return (
            self._symbols[name]
            if name in self._symbols
            else len(self.names) + ord(name)
        )

    def _name(self, symbol: int) -> str:
        return (
            self.names[symbol]
            if symbol < len(self.names)
            else chr(symbol - len(self.names))
        )

    def _move(self, state: int, code_point: int) -> int:
        """Return the next state in the high 32 bits and the longest piece ending there in the low 32 bits."""
        text = self._prefixes[state] + chr(code_point)
        return self._states[self._search.unfinished_end(text)] << 32 | self._symbol(
            self._search.pieces_ending(text)[0]
        )

    def _extend(
        self,
        backpointers: np.ndarray,
        path_scores: np.ndarray,
        positions: np.ndarray,
        symbols: np.ndarray,
        step: int,
    ) -> None:
        """Set the backpointers at ``positions``, trying the pieces that end there from longest to shortest."""
        while len(positions):
            lengths = self._lengths[symbols]
            prev_positions = np.where(lengths > step, -1, positions - lengths)
            if self._search.by_merges:
                backpointers[positions] = symbols
                active = np.flatnonzero(
                    ~self._may_follow(symbols, backpointers[prev_positions])
                )
            else:
                candidate_scores = path_scores[prev_positions] + self._scores[symbols]
                is_better = (backpointers[positions] == 0) | (
                    candidate_scores > path_scores[positions]
                )
                (
                    backpointers[positions[is_better]],
                    path_scores[positions[is_better]],
                ) = (symbols[is_better], candidate_scores[is_better])
                active = np.flatnonzero(lengths > 1)
            positions = positions[active]
            symbols = self._shorter[symbols[active]]

    def pieces(
        self, text: str, forced_boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols of the best tokenization of a text and the index of each piece's last character."""
        is_boundary = np.ones(len(text) + 1, bool)
        for start in range(0, len(text), _BLOCK_SIZE):
            code_points = _to_code_points(text[start : start + _BLOCK_SIZE + 1])
            is_boundary[start + 1 : start + len(code_points)] = ~self._joined[
                _hash_to_slots(_pack_pairs(code_points[:-1], code_points[1:]))
            ]
        is_boundary[forced_boundaries] = True
        symbols = [np.zeros(0, np.int32)]
        positions = [np.zeros(0, np.int64)]
        start = 0
        while start < len(text):
            end = min(start + _BLOCK_SIZE, len(text))
            end += is_boundary[end:].argmax()
            block_symbols, block_positions = self._search_block(
                text[start:end], is_boundary[start : end + 1]
            )
            symbols.append(block_symbols)
            positions.append(block_positions + start)
            start = end
        return np.concatenate(symbols), np.concatenate(positions)

    def _search_block(
        self, text: str, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        code_points = _to_code_points(text)
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        # The extra last element is a sentinel representing the start of every segment.
        backpointers, path_scores, is_piece_end = (
            np.zeros(len(text) + 1, dtype) for dtype in (np.int32, float, bool)
        )

        is_long = lengths > _MAX_LANE_LENGTH
        for start, length in zip(starts[is_long], lengths[is_long]):
            symbols = np.fromiter(
                map(self._symbol, self._search.pieces(text[start : start + length])),
                np.int32,
            )
            positions = start - 1 + self._lengths[symbols].cumsum()
            backpointers[positions], is_piece_end[positions] = symbols, True

        positions, step = starts[~is_long], 0
        states = np.zeros_like(positions)
        while len(positions):
            transitions = self._moves(states, code_points[positions])
            self._extend(
                backpointers, path_scores, positions, transitions & 0xFFFFFFFF, step
            )
            active = np.flatnonzero(~is_boundary[positions + 1])
            positions = positions[active] + 1
            states = transitions[active] >> 32
            step = step + 1

        end_offsets = boundaries[1:][~is_long]
        while len(end_offsets):
            is_piece_end[end_offsets - 1] = True
            end_offsets = end_offsets - self._lengths[backpointers[end_offsets - 1]]
            end_offsets = end_offsets[~is_boundary[end_offsets]]
        return backpointers[is_piece_end], np.flatnonzero(is_piece_end)
