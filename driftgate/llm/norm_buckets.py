"""Top-k maximum inner product search between a block of queries and a block of vectors.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). Vectors are bucketed by norm and
scanned in descending norm order. A query's score threshold, divided by its norm and the bucket's
largest norm, gives its cosine threshold for that bucket. If this exceeds 1, the bucket is skipped.
A high threshold restricts each coordinate of a match to a narrow range, which is looked up in
sorted lists; a low one only allows pruning by norm. The remaining candidates are verified by
computing their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from driftgate.llm.tasks import concat_ranges, find_runs

# A bucket ends where norms drop below this fraction of its largest, subject to these size limits.
LENGTH_RATIO = 0.9
MIN_BUCKET = 32
MAX_BUCKET = 1024
# At or above this cosine, coordinate pruning is cheaper than a matrix product of the whole bucket.
COORDINATE_COSINE = 0.9
FOCUS_COORDINATES = 4
QUERY_BATCH_SIZE = 512
# Widens every bound so that rounding errors never prune a match.
TOLERANCE = 1e-6

_VERIFY_BATCH_COMPONENTS = 1 << 21
_DOUBLE_PRECISION_LIMIT = 2.0**52

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vectors:
    """Integer or double row vectors with their ids and Euclidean norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    @cached_property
    def directions(self) -> np.ndarray:
        return self.values / np.where(self.norms > 0, self.norms, 1)[:, None]

    @cached_property
    def sorted_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted ``_coordinate_sort_key`` keys of the unit vectors, and their row indices."""
        keys = _coordinate_sort_key(
            np.arange(self.values.shape[1]), self.directions
        ).ravel()
        order = np.argsort(keys)
        return keys[order], order // self.values.shape[1]


def find_top_k_matches(
    queries: Vectors, thresholds: np.ndarray, vectors: Vectors, k: int
) -> Matches:
    """Return query ids, vector ids and scores for the top ``k`` matches of each query.

    A match must score at least the query's threshold. Ties are broken by the smaller id, and a
    vector with the same id as the query is excluded.
    """
    buckets = list(_bucket_by_norm(vectors))
    matches = []
    for start in range(0, len(queries.ids), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        rows, ids, scores = _search(
            queries[batch], thresholds[batch].copy(), buckets, k
        )
        matches.append((queries.ids[batch][rows], ids, scores))
    return tuple(map(np.concatenate, zip(*matches)))


def _bucket_by_norm(vectors: Vectors) -> Iterator[Vectors]:
    remaining = vectors[np.lexsort((vectors.ids, -vectors.norms))]
    while len(remaining.ids):
        num_similar = np.count_nonzero(
            remaining.norms[:MAX_BUCKET] >= LENGTH_RATIO * remaining.norms[0]
        )
        size = max(num_similar, MIN_BUCKET)
        yield remaining[:size]
        remaining = remaining[size:]


def _search(
    queries: Vectors, thresholds: np.ndarray, buckets: list[Vectors], k: int
) -> Matches:
    best = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.values.dtype),
    )
    for bucket in buckets:
        with np.errstate(divide="ignore", invalid="ignore"):
            cosines = (
                np.where(
                    thresholds > 0, thresholds / (queries.norms * bucket.norms[0]), -1
                )
                - TOLERANCE
            )
        norm_rows = np.flatnonzero(cosines < COORDINATE_COSINE)
        coord_rows = np.flatnonzero((cosines >= COORDINATE_COSINE) & (cosines <= 1))
        if not len(norm_rows) and not len(coord_rows):
            break
        candidates = [best]
        if len(norm_rows):
            rows, ids, scores = _prune_by_length(
                queries[norm_rows], thresholds[norm_rows], bucket, k
            )
            candidates.append((norm_rows[rows], ids, scores))
        if len(coord_rows):
            rows, ids, scores = _prune_by_coordinates(
                queries[coord_rows], cosines[coord_rows], bucket
            )
            candidates.append((coord_rows[rows], ids, scores))
        rows, ids, scores = map(np.concatenate, zip(*candidates))
        order = np.flatnonzero(
            (ids != queries.ids[rows]) & (scores >= thresholds[rows])
        )
        order = order[np.lexsort((ids[order], -scores[order], rows[order]))]
        _, counts = find_runs(rows[order])
        ranks = concat_ranges(np.zeros_like(counts), counts)
        top_k = order[ranks < k]
        kth = order[ranks == k - 1]
        best = rows[top_k], ids[top_k], scores[top_k]
        thresholds[rows[kth]] = scores[kth]
    return best


def _prune_by_length(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors, k: int
) -> Matches:
    if (thresholds > 0).all():
        min_norm = (thresholds / queries.norms).min() * (1 - TOLERANCE)
        bucket = bucket[: max(np.count_nonzero(bucket.norms >= min_norm), 1)]
    exact_type = queries.values.dtype
    fits_float64 = queries.norms.max() * bucket.norms[0] < _DOUBLE_PRECISION_LIMIT
    working_type = np.float64 if fits_float64 else exact_type
    scores = queries.values.astype(working_type) @ bucket.values.astype(working_type).T
    if len(bucket.ids) > k and np.isinf(thresholds).any():
        # Keep k + 1 scores, since one may be the query matching itself.
        thresholds = np.maximum(
            thresholds, np.partition(scores, -k - 1, axis=1)[:, -k - 1]
        )
    rows, columns = np.nonzero(scores >= thresholds[:, None])
    return rows, bucket.ids[columns], scores[rows, columns].astype(exact_type)


def _prune_by_coordinates(
    queries: Vectors, cosines: np.ndarray, bucket: Vectors
) -> Matches:
    """Score the vectors whose focus coordinates are within each query's feasible ranges.

    The angles that a match and its query make with an axis differ by at most the angle between
    the two vectors.
    """
    focus = np.argsort(-np.abs(queries.directions), axis=1)[:, :FOCUS_COORDINATES]
    angles = np.arccos(
        np.take_along_axis(queries.directions, focus, axis=1).clip(-1, 1)
    )
    max_angles = np.arccos(cosines)[:, None]
    lower = np.cos(np.minimum(angles + max_angles, np.pi)) - TOLERANCE
    upper = np.cos(np.maximum(angles - max_angles, 0)) + TOLERANCE

    keys, key_rows = bucket.sorted_lists
    starts = np.searchsorted(keys, _coordinate_sort_key(focus[:, 0], lower[:, 0]))
    counts = (
        np.searchsorted(keys, _coordinate_sort_key(focus[:, 0], upper[:, 0]), "right")
        - starts
    )
    rows, columns = (
        np.repeat(np.arange(len(counts)), counts),
        key_rows[concat_ranges(starts, counts)],
    )
    for i in range(1, focus.shape[1]):
        values = bucket.directions[columns, focus[rows, i]]
        feasible = (values >= lower[rows, i]) & (values <= upper[rows, i])
        rows, columns = rows[feasible], columns[feasible]

    scores = np.empty(len(rows), queries.values.dtype)
    batch_size = max(_VERIFY_BATCH_COMPONENTS // bucket.values.shape[1], 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        scores[batch] = np.vecdot(
            queries.values[rows[batch]], bucket.values[columns[batch]]
        )
    return rows, bucket.ids[columns], scores


def _coordinate_sort_key(coordinates: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Map each coordinate's values in [-1, 1] to a disjoint range of a single sort key."""
    return 4.0 * coordinates + values
