"""Select an anchor for each sliding window of a text so that identical windows share an anchor.

The anchor is the window's minimizer (Roberts et al., 2004): the smallest hash among its substrings
of about a third of its length. Adjacent windows usually share a minimizer, so a text has few
anchors, and a window whose anchor occurs nowhere else cannot be a duplicate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Highly repetitive text produces long runs with the same anchor, so runs are split at this length.
MAX_RUN = 256

_WINDOW_BATCH_SIZE = 1 << 14
_POSITION_BITS = 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows ``[start, end)`` in text ``row`` that share ``anchor``.

    ``occurrences`` is the number of positions at which the run's windows selected the anchor.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def find_anchor_runs(
    content: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchorRuns:
    """Group all windows of ``window_size`` bytes in the texts at ``offsets`` into anchor runs."""
    row_ends = offsets[1:] - window_size + 1
    row_starts = offsets[:-1][row_ends > offsets[:-1]]
    if not len(row_starts):
        return AnchorRuns(*np.empty((5, 0), np.int64))
    batch_starts = range(0, len(content) - window_size + 1, _WINDOW_BATCH_SIZE)
    batch_results = (
        _select_anchors(content, batch_start, window_size)
        for batch_start in batch_starts
    )
    change_points, anchors, positions = map(np.concatenate, zip(*batch_results))
    position_changed = _run_start_mask(positions)
    change_points = change_points[position_changed]
    anchors = anchors[position_changed]

    starts = np.sort(np.concatenate((change_points, row_starts)), kind="stable")
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(content)), row_ends[rows])
    valid_idx = np.flatnonzero(ends > starts)
    rows = rows[valid_idx]
    anchors = anchors[np.searchsorted(change_points, starts[valid_idx], "right") - 1]
    starts = starts[valid_idx] - offsets[rows]
    ends = ends[valid_idx] - offsets[rows]

    first_idx = np.flatnonzero(
        _run_start_mask(rows)
        | _run_start_mask(anchors)
        | _run_start_mask(starts // MAX_RUN)
    )
    last_idx = np.append(first_idx[1:], len(rows)) - 1
    return AnchorRuns(
        rows[first_idx],
        starts[first_idx],
        ends[last_idx],
        anchors[first_idx],
        last_idx - first_idx + 1,
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _select_anchors(
    content: np.ndarray, batch_start: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the window offset, anchor hash and anchor position for each anchor change in a batch."""
    chunk = content[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size - 1]
    anchor_bytes = 1 << max((window_size // 3).bit_length() - 1, 0)
    hashed_bytes = min(anchor_bytes, 8)
    ngrams = np.ndarray(
        len(chunk) - hashed_bytes + 1, f"<u{hashed_bytes}", chunk, strides=(1,)
    )
    hashes = _mix_hashes(ngrams.astype(np.uint64))
    while hashed_bytes < anchor_bytes:
        hashes = _mix_hashes(hashes[:-hashed_bytes]) + hashes[hashed_bytes:]
        hashed_bytes *= 2

    keys = hashes.view(np.int64) & -(1 << _POSITION_BITS) | np.arange(len(hashes))
    span = 1
    num_candidates = window_size - anchor_bytes + 1
    while step := min(span, num_candidates - span):
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    change_points = np.flatnonzero(_run_start_mask(keys))
    anchors, positions = np.divmod(keys[change_points], 1 << _POSITION_BITS)
    return batch_start + change_points, anchors, batch_start + positions


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(31)) * _HASH_MULTIPLIER
