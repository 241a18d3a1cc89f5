"""Compute sequence packing patterns and their repeat counts from a length histogram.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
It enumerates all combinations of a few lengths that fill the window, then uses non-negative least
squares (NNLS) to find the repeat counts that best fit the histogram. The rounded counts are applied
while enough pieces remain, and the remainder is packed greedily.

Lengths are grouped into ``BINS`` bins to keep the NNLS problem small for any window. Binning wastes
no capacity, because the shortest member of each combination is replaced by the best-fitting pieces.
The plan's size depends on the window, not on the number of documents.

Some histograms cannot be packed efficiently, for example when a corpus is full of duplicates just
over half a window long. ``merge_underfilled_patterns`` packs the pieces of their least-filled
sequences contiguously instead.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

BINS = 128
DEPTH = 4
# Fraction by which a plan may exceed the minimum sequence count before pieces are split.
MAX_EXCESS = 0.002


class Pattern(NamedTuple):
    """An ordered mapping from piece length to count, used for ``repeats`` sequences."""

    lengths: Mapping[int, int]
    repeats: int


def plan_packing(
    histogram: Mapping[int, int], window: int, depth: int = DEPTH
) -> list[Pattern]:
    """Assign all pieces in a length histogram to sequences of at most ``window`` tokens."""
    unassigned = _UnassignedPieces(histogram, window)
    patterns = []
    for combination, repeats in solve_repeats(histogram, window, depth):
        patterns += unassigned.draw(combination[:-1], repeats)
    return [*patterns, *unassigned.draw((), math.inf)]


def merge_underfilled_patterns(
    patterns: Sequence[Pattern], window: int, max_excess: float = MAX_EXCESS
) -> list[Pattern]:
    """Merge the least-filled patterns into one until the plan is within ``max_excess``.

    The merged pattern comes last and can span multiple sequences, so pieces that cross a sequence
    boundary must be split. It is empty if the plan is already within the limit.
    """
    retained = sorted(patterns, key=_count_pattern_tokens, reverse=True)
    min_sequences = -(
        -sum(_count_pattern_tokens(pattern) * pattern.repeats for pattern in retained)
        // window
    )
    num_sequences = sum(pattern.repeats for pattern in retained)
    merged: Counter[int] = Counter()
    merged_tokens = 0
    while (
        num_sequences + -(-merged_tokens // window) > (1 + max_excess) * min_sequences
    ):
        underfilled = retained.pop()
        merged.update(
            {
                length: copies * underfilled.repeats
                for length, copies in underfilled.lengths.items()
            }
        )
        merged_tokens += _count_pattern_tokens(underfilled) * underfilled.repeats
        num_sequences -= underfilled.repeats
    return [*retained, Pattern(merged, 1)]


def solve_repeats(
    histogram: Mapping[int, int], window: int, depth: int = DEPTH
) -> list[tuple[list[int], int]]:
    """Return the selected combinations of length bins, longest first, with their repeat counts."""
    max_bin = _class_of(window, window)
    bin_counts = np.zeros(max_bin + 1)
    for length, count in histogram.items():
        bin_counts[_class_of(length, window)] += count
    combinations = np.array(list(_partitions(max_bin, depth, max_bin)))
    usage = np.zeros((max_bin + 1, len(combinations)))
    np.add.at(usage, (combinations, np.arange(len(combinations))[:, None]), 1)
    # Weight residuals by token count so that leftover pieces are short and easy to pack.
    weights = np.arange(max_bin + 1)
    repeats = np.rint(
        non_negative_least_squares(usage * weights[:, None], bin_counts * weights)
    )
    return [
        ([size for size in combinations[i].tolist() if size], int(repeats[i]))
        for i in np.flatnonzero(repeats)
    ]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``|matrix @ x - target|`` over ``x >= 0`` with the Lawson-Hanson active-set method.

    The solution has no more positive entries than the matrix has rows, which limits rounding error.
    """
    solution = np.zeros(matrix.shape[1])
    norms = np.linalg.norm(matrix, axis=0)
    tolerance = 1e-9 * np.linalg.norm(target)
    for _ in range(10 * len(matrix)):
        support = np.flatnonzero(solution)
        gains = (target - matrix[:, support] @ solution[support]) @ matrix / norms
        gains[support] = 0
        if gains.max() <= tolerance:
            break
        support = np.append(support, gains.argmax())
        while (trial := np.linalg.lstsq(matrix[:, support], target)[0]).min(
            initial=0
        ) < 0:
            current = solution[support]
            negative = np.flatnonzero(trial < 0)
            step_sizes = current[negative] / (current[negative] - trial[negative])
            solution[support] = np.maximum(
                current + step_sizes.min() * (trial - current), 0
            )
            blocking_index = negative[step_sizes.argmin()]
            solution[support[blocking_index]] = 0
            support = np.delete(support, blocking_index)
        solution[support] = trial
    return solution


def _count_pattern_tokens(pattern: Pattern) -> int:
    return sum(length * copies for length, copies in pattern.lengths.items())


def _class_of(length: int, window: int) -> int:
    return (2 * length * min(BINS, window) + window) // (2 * window)


def _partitions(total: int, num_parts: int, max_part: int) -> Iterator[tuple[int, ...]]:
    """Partition ``total`` into ``num_parts`` non-increasing integers from ``max_part`` to zero."""
    if num_parts == 0:
        yield ()
        return
    for first in range(min(total, max_part), math.ceil(total / num_parts) - 1, -1):
        for rest in _partitions(total - first, num_parts - 1, first):
            yield first, *rest


class _UnassignedPieces:
    """Counts, by length, of the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int], window: int) -> None:
        self._window = window
        self._counts = dict(histogram)
        self._lengths = sorted(length for length, count in histogram.items() if count)

    def draw(self, bins: Sequence[int], limit: float) -> Iterator[Pattern]:
        """Allocate up to ``limit`` sequences that start with one piece from each of ``bins``."""
        while limit and (lengths := self._compose(bins)):
            repeats = min(
                limit, *(self._counts[length] // n for length, n in lengths.items())
            )
            for length, copies in lengths.items():
                self._counts[length] -= copies * repeats
                if not self._counts[length]:
                    self._lengths.remove(length)
            limit -= repeats
            yield Pattern(lengths, repeats)

    def _compose(self, bins: Sequence[int]) -> Counter[int] | None:
        selected: Counter[int] = Counter()
        capacity = self._window
        for target_bin in bins:
            bin_end = bisect_right(
                range(capacity + 1),
                target_bin,
                key=lambda n: _class_of(n, self._window),
            )
            length = self._longest(bin_end - 1, selected)
            if _class_of(length, self._window) != target_bin:
                return None
            selected[length] += 1
            capacity -= length
        while length := self._longest(capacity, selected):
            copies = min(capacity // length, self._counts[length] - selected[length])
            selected[length] += copies
            capacity -= copies * length
        return selected

    def _longest(self, max_length: int, selected: Counter[int]) -> int:
        """Return the largest available piece length up to ``max_length``, or 0 if there is none."""
        for i in reversed(range(bisect_right(self._lengths, max_length))):
            length = self._lengths[i]
            if self._counts[length] > selected[length]:
                return length
        return 0
