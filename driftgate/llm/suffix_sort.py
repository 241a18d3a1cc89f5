"""Suffix array and longest common prefix (LCP) construction by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009) on disk-backed priority queues, following Bingmann,
Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).

A suffix is *L-type* (falling) if it is larger than the next suffix, and *S-type* otherwise. An
*LMS* suffix (seed) is an S-type suffix that directly follows an L-type one. Given the sorted LMS
suffixes, an ascending scan induces all L-type suffixes and a descending scan all S-type suffixes:
popping a suffix pushes its predecessor. The LMS suffixes are sorted by recursing on a reduced text
in which each LMS substring is replaced by its rank (its *name*). As in the 2013 paper, recursion
stops once the reduced text can be sorted within the memory budget.

Each queue entry holds a position and its LCP with the adjacent suffix in the scan. The LCP of two
suffixes pushed into the same bucket is one more than the minimum LCP popped between their
successors. When that is unknown (for LMS suffixes and at block boundaries), the entry holds a
lower bound, which is extended by comparing symbols when it is popped.

The suffix array is streamed in blocks and never materialized. The text and lookup tables of each
recursion level are stored in ``ScratchSpace`` arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from driftgate.llm.spill import BLOCK_SIZE, RankQueue, ScratchSpace
from driftgate.llm.tasks import find_runs

MAX_COMMON_PREFIX = 254
MAX_TEXT_LENGTH = 2**31 - 2

# Suffix positions, and the LCP of each suffix with the previously yielded one.
Blocks = Iterator[tuple[np.ndarray, np.ndarray]]

# Entries are packed as ``position << 9 | given << 8 | lcp``; ``given`` means queued before the scan.
_POSITION_SHIFT, _GIVEN = 9, 1 << 8
_BLOCK_BITS = BLOCK_SIZE.bit_length()
_IN_MEMORY_BYTES_PER_SYMBOL = 64


def descending_suffixes(
    text: np.ndarray, max_lcp: int, scratch: ScratchSpace, alphabet_size: int = 256
) -> Blocks:
    """Yield blocks of all suffixes of ``text`` in descending lexicographic order.

    Each position is paired with its LCP length with the previously yielded suffix, capped at
    ``max_lcp``.
    """
    if len(text) > MAX_TEXT_LENGTH or not 0 < max_lcp <= MAX_COMMON_PREFIX:
        raise ValueError(
            f"at most {MAX_TEXT_LENGTH} symbols and prefixes of {MAX_COMMON_PREFIX} are kept"
        )
    if len(text):
        level = _RecursionLevel(text, alphabet_size, scratch)
        for positions, lcp, _ in level.induce(level.sorted_seeds(max_lcp), max_lcp):
            yield positions, lcp


class _RecursionLevel:
    """One SA-IS recursion level: its text, LMS positions and bucket sizes."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, scratch: ScratchSpace
    ) -> None:
        self._text, self._scratch = text, scratch
        self._sizes, self._falling, self._seeded = (
            scratch.zeros(alphabet_size, np.int32) for _ in range(3)
        )
        lms_positions = scratch.zeros(len(text) // 2, np.int32)
        cursor, one = len(lms_positions), np.int32(1)
        for start, is_l_type, block_lms in _classify_suffixes(text):
            symbols = text[start : start + len(is_l_type)]
            np.add.at(self._sizes, symbols, one)
            np.add.at(self._falling, symbols, is_l_type.astype(np.int32))
            np.add.at(self._seeded, text[block_lms], one)
            lms_positions[cursor - len(block_lms) : cursor] = block_lms
            cursor -= len(block_lms)
        self._seeds = lms_positions[cursor:]

    def sorted_seeds(self, max_lcp: int) -> Blocks:
        """Yield the LMS suffixes in descending order, with lower bounds on their LCPs."""
        lms_positions = self._seeds
        if not len(lms_positions):
            return
        reduced, num_names = self._reduce()
        # Each name in the reduced text covers at least two original symbols.
        max_reduced_lcp = (max_lcp + 1) // 2
        if len(reduced) * _IN_MEMORY_BYTES_PER_SYMBOL <= self._scratch.memory_bytes:
            reduced_suffixes = _sorted_in_memory(reduced, max_reduced_lcp)
        else:
            reduced_suffixes = descending_suffixes(
                reduced, max_reduced_lcp, self._scratch, num_names
            )
        for indices, lcp in reduced_suffixes:
            positions = lms_positions[indices].astype(np.int64)
            yield positions, np.minimum(
                lms_positions[indices + lcp] - positions, max_lcp
            )

    def induce(
        self, lms_blocks: Iterable[tuple[np.ndarray, np.ndarray]], max_lcp: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Given descending LMS suffixes, yield ``(positions, lcp, is_l_type)`` in the same order."""
        text, length = self._text, len(self._text)
        size = int(self._falling.sum()) + len(self._seeds)
        asc_queue = RankQueue(self._scratch, size)
        lms_heads = self._heads(self._falling, self._seeded, from_top=True)
        for positions, lcp in lms_blocks:
            ranks = size - 1 - _allocate_ranks(lms_heads, text[positions])
            asc_queue.push(ranks[::-1], _reverse_scan_entries(positions, lcp)[::-1])
        del lms_heads

        heads = self._heads(self._falling, self._seeded)
        asc_queue.push(
            _allocate_ranks(heads, text[-1:]),
            np.array([(length - 1) << _POSITION_SHIFT]),
        )
        desc_queue = RankQueue(self._scratch, length)
        final_heads = self._heads(self._sizes)
        for positions, lcp, is_given in self._scan(
            asc_queue, heads, max_lcp, ascending=True
        ):
            (l_indices,) = (~is_given).nonzero()
            ranks = (
                length - 1 - _allocate_ranks(final_heads, text[positions[l_indices]])
            )
            desc_queue.push(
                ranks[::-1], _reverse_scan_entries(positions, lcp)[l_indices[::-1]]
            )
        del asc_queue, final_heads

        heads = self._heads(self._sizes, from_top=True)
        yield from self._scan(desc_queue, heads, max_lcp, ascending=False)

    def _scan(
        self, queue: RankQueue, heads: np.ndarray, max_lcp: int, ascending: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pop all suffixes, pushing each predecessor that comes later in the scan order."""
        text = self._text
        previous = np.array([len(text)])
        for entries in queue.drain():
            positions = entries >> _POSITION_SHIFT
            is_given = entries & _GIVEN != 0
            lcp = entries.astype(np.uint8)
            if max_lcp:
                neighbours = np.concatenate((previous, positions[:-1]))
                previous = positions[-1:]
                lcp = _extend_common_prefixes(
                    text, neighbours, positions, lcp, max_lcp
                ).astype(np.uint8)
            current = text[positions]
            preceding = text[positions - 1]
            induces = (
                preceding >= current
                if ascending
                else (preceding < current) | ((preceding == current) & ~is_given)
            )
            (sources,) = (induces & (positions > 0)).nonzero()
            if len(sources):
                symbols = preceding[sources].astype(np.int64)
                keys = (symbols if ascending else -symbols) << _BLOCK_BITS | sources
                keys.sort()
                sources = keys & ((1 << _BLOCK_BITS) - 1)
                symbols = preceding[sources]
                induced = (positions[sources] - 1) << _POSITION_SHIFT
                if max_lcp and len(sources) > 1:
                    range_min = np.minimum.reduceat(
                        np.append(lcp[1:], lcp[:1]), sources
                    )[:-1]
                    induced_lcp = np.minimum(range_min + 1, max_lcp)
                    induced[1:] |= induced_lcp * (symbols[1:] == symbols[:-1])
                queue.push(_allocate_ranks(heads, symbols), induced)
            yield positions, lcp, is_given

    def _reduce(self) -> tuple[np.ndarray, int]:
        """Replace each LMS substring with its rank; return the reduced text and its alphabet size."""
        text, lms_positions = self._text, self._seeds
        # LMS positions are never adjacent, so ``position >> 1`` is a unique index. Each slot holds
        # the substring's length at first and is later overwritten with its name.
        table = self._scratch.zeros(len(text) // 2 + 1, np.int32)
        for start in range(0, len(lms_positions), BLOCK_SIZE):
            block = lms_positions[start : start + BLOCK_SIZE + 1]
            table[block[:-1] >> 1] = np.diff(block) + 1
        table[lms_positions[-1] >> 1] = len(text) - lms_positions[-1] + 1

        num_names, previous = 0, np.array([len(text)])
        for positions, _, is_l_type in self.induce(self._seeds_by_symbol(), 0):
            s_positions = positions[(~is_l_type).nonzero()]
            block_lms = s_positions[
                (
                    (text[s_positions - 1] > text[s_positions]) & (s_positions > 0)
                ).nonzero()
            ]
            if len(block_lms):
                neighbours = np.concatenate((previous, block_lms[:-1]))
                previous = block_lms[-1:]
                lengths = table[block_lms >> 1]
                lcp = _extend_common_prefixes(
                    text, neighbours, block_lms, np.zeros_like(block_lms), lengths
                )
                names = num_names + (lcp < lengths).cumsum()
                table[block_lms >> 1], num_names = names, int(names[-1])

        reduced = self._scratch.zeros(len(lms_positions), np.int32)
        for start in range(0, len(lms_positions), BLOCK_SIZE):
            reduced[start : start + BLOCK_SIZE] = (
                num_names - table[lms_positions[start : start + BLOCK_SIZE] >> 1]
            )
        return reduced, num_names

    def _seeds_by_symbol(self) -> Blocks:
        """Yield blocks of LMS positions sorted by first symbol only, enough to sort LMS substrings."""
        for start in range(0, len(self._seeds), BLOCK_SIZE):
            block = self._seeds[start : start + BLOCK_SIZE]
            keys = np.sort(self._text[block].astype(np.int64) << 31 | block)
            yield keys[::-1] & (2**31 - 1), np.zeros(len(block), np.uint8)

    def _heads(self, *counts: np.ndarray, from_top: bool = False) -> np.ndarray:
        """Return the first rank of each symbol's bucket, in descending order if ``from_top``."""
        heads = self._scratch.zeros(len(self._sizes) + 1, np.int32)
        for bucket_counts in counts:
            heads[1:] += bucket_counts[::-1] if from_top else bucket_counts
        np.add.accumulate(heads, out=heads)
        return heads[-2::-1] if from_top else heads[:-1]


def _sorted_in_memory(text: np.ndarray, max_lcp: int) -> Blocks:
    """Sort the suffixes of a small text by prefix doubling, re-sorting only tied suffixes."""
    length = len(text)
    ranks = np.append(text.astype(np.int64), -1)
    order = np.arange(length)
    tied = np.arange(length)
    prefix_length = 1
    while len(tied):
        positions = order[tied]
        keys = ranks[positions] * (length + 1) + ranks.take(
            positions + prefix_length, mode="clip"
        )
        key_order = keys.argsort()
        order[tied] = positions = positions[key_order]
        starts, counts = find_runs(keys[key_order])
        ranks[positions] = tied[starts].repeat(counts)
        tied = tied[(counts > 1).repeat(counts)]
        prefix_length = 2 * prefix_length
    order = np.append(length, order[::-1])
    for start in range(0, length, BLOCK_SIZE):
        block = order[start : start + BLOCK_SIZE + 1]
        yield block[1:], _extend_common_prefixes(
            text, block[:-1], block[1:], np.zeros_like(block[1:]), max_lcp
        )


def _classify_suffixes(
    text: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's start offset, L-type mask and LMS positions, last block first."""
    next_is_l_type = True
    for end in range(len(text), 0, -BLOCK_SIZE):
        start = max(end - BLOCK_SIZE, 0)
        symbols = text[start : end + 1].astype(np.int64)
        deltas = np.append(
            np.diff(symbols), [0] * (end == len(text)) + [-1 if next_is_l_type else 1]
        )
        # Within a run of equal symbols, every suffix has the same type as the last one.
        (run_ends,) = deltas.nonzero()
        is_l_type = np.repeat(deltas[run_ends] < 0, np.diff(run_ends, prepend=-1))
        yield start, is_l_type[:-1], start + 1 + np.flatnonzero(
            is_l_type[:-1] & ~is_l_type[1:]
        )
        next_is_l_type = is_l_type[0]


def _allocate_ranks(heads: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Allocate the next free rank in each symbol's bucket. Equal symbols must be adjacent."""
    starts, counts = find_runs(symbols)
    buckets = symbols[starts]
    first_ranks = heads[buckets]
    heads[buckets] = first_ranks + counts
    return (first_ranks - starts).repeat(counts) + np.arange(len(symbols))


def _reverse_scan_entries(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Pack ``_GIVEN`` entries for the reverse scan, where each takes the next entry's LCP."""
    entries = positions << _POSITION_SHIFT | _GIVEN
    entries[:-1] |= lcp[1:]
    return entries


def _extend_common_prefixes(
    text: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    lower_bounds: np.ndarray,
    max_lcp: np.ndarray | int,
) -> np.ndarray:
    """Extend ``lower_bounds`` to the exact LCPs of suffixes ``a`` and ``b``, up to ``max_lcp``."""
    lcp = lower_bounds.astype(np.int64)
    limits = np.minimum(len(text) - np.maximum(a, b), max_lcp)
    next_matches = text.take(a + lcp, mode="clip") == text.take(b + lcp, mode="clip")
    (active,) = (next_matches & (lcp < limits)).nonzero()
    lcp[active] += 1
    while len(active):
        # Compare one symbol at a time while many pairs are active; widen the window as they finish.
        width = min(max(1024 // len(active), 1), 128)
        active_lcp, limit = lcp[active], limits[active]
        offsets = active_lcp + np.arange(width)[:, None]
        left = text.take(a[active] + offsets, mode="clip")
        is_equal = left == text.take(b[active] + offsets, mode="clip")
        num_matched = (
            is_equal[0]
            if width == 1
            else np.logical_and.accumulate(is_equal).sum(axis=0)
        )
        lcp[active] = active_lcp = np.minimum(active_lcp + num_matched, limit)
        active = active[((num_matched == width) & (active_lcp < limit)).nonzero()]
    return lcp
