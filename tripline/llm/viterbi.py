"""Segment a character stream into vocabulary pieces using a Viterbi search over a bounded window.

Unigram models score a path by summing its piece scores. BPE models allow two pieces to be adjacent
only if applying the merges to their combined characters yields the same two pieces. Exactly one path
through a text meets this constraint, and it equals the BPE encoding of the whole text (Berglund and
van der Merwe, 2023). The same search therefore reproduces the token ids of both model types.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_CACHE_SIZE = 1 << 15


def _find_convergence_point(backpointers: list[str], n_paths: int) -> int:
    """Return the latest boundary shared by all paths ending at the last ``n_paths`` boundaries."""
    frontier = set(range(len(backpointers) - n_paths, len(backpointers)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - len(backpointers[latest]))
    return frontier.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(backpointers[boundary])
        boundary -= len(path[-1])
    return path[::-1]


class StreamingViterbi:
    """A streaming Viterbi segmenter. ``scores`` holds log probabilities, or merge priorities if ``by_merges``."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self.scores = scores
        self.by_merges = by_merges
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.prefixes = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self._longest = max(map(len, scores))
        memoize = lru_cache(_CACHE_SIZE)
        self.unfinished_end = memoize(self._unfinished_end)
        self.pieces_ending = memoize(self._pieces_ending)
        self.may_follow = memoize(self._may_follow)

    def _unfinished_end(self, text: str) -> str:
        """Return the longest suffix of ``text`` that is a prefix of a piece."""
        return next(
            text[start:]
            for start in range(len(text) + 1)
            if text[start:] in self.prefixes
        )

    def _pieces_ending(self, text: str) -> tuple[str, ...]:
        """Return the pieces that are suffixes of ``text``, longest first."""
        suffixes = (text[start:] for start in range(len(text)))
        return tuple(
            suffix for suffix in suffixes if suffix in self.scores or len(suffix) == 1
        )

    def _may_follow(self, right: str, left: str) -> bool:
        """Check whether BPE on ``left + right`` yields the same pieces, merging by priority, leftmost first."""
        parts = [*left, *right, None]
        get_priority = self.scores.get
        no_merge = -math.inf
        priorities = [
            get_priority(first + second, no_merge)
            for first, second in zip(parts, parts[1:-1])
        ] + [no_merge]
        while (best := max(priorities)) > no_merge:
            i = priorities.index(best)
            merged = parts[i] = parts[i] + parts.pop(i + 1)
            del priorities[i]
            if i:
                priorities[i - 1] = get_priority(parts[i - 1] + merged, no_merge)
            if parts[i + 1] is not None:
                priorities[i] = get_priority(merged + parts[i + 1], no_merge)
        return parts == ([left, right, None] if left else [right, None])

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the best segmentation incrementally. Each out-of-vocabulary character is its own piece."""
        # Each backpointer is the last piece of the best path to a boundary since the last commit.
        backpointers, next_check = [""], self._longest
        path_scores = deque([0.0], self._longest)
        prefix = ""
        for character in characters:
            candidates, prefix = self.pieces_ending(
                prefix + character
            ), self.unfinished_end(prefix + character)
            if self.by_merges:
                piece = next(
                    piece
                    for piece in candidates
                    if self.may_follow(piece, backpointers[-len(piece)])
                )
            else:
                scores = [
                    path_scores[-len(piece)]
                    + self.scores.get(piece, self.unknown_score)
                    for piece in candidates
                ]
                path_scores.append(max(scores))
                piece = candidates[scores.index(path_scores[-1])]
            backpointers.append(piece)
            if len(backpointers) > next_check:
                # Only paths ending where a piece can still start remain active.
                convergence_point = _find_convergence_point(
                    backpointers, len(prefix) + 1
                )
                yield from _backtrack(backpointers, convergence_point)
                del backpointers[:convergence_point]
                # Check less often while paths have not converged, to keep the search linear.
                next_check = max(self._longest, 2 * len(backpointers))
        yield from _backtrack(backpointers, len(backpointers) - 1)
