"""Deduplicate passages across a corpus using sharded suffix sorting.

A *window* is a substring of ``length`` bytes at any offset in a document. Sharding is by content,
so all copies of a window land in the same shard and the result is exact for the whole corpus:

1. Assign every window an anchor (see ``anchors``). A window with a unique anchor has no duplicates.
2. Extract the remaining windows as excerpts and group them based only on the anchor. A rare anchor
   uses the group of the first document containing it, which keeps long passages contiguous; a
   frequent anchor gets its own group, which distributes boilerplate across all tasks.
3. Deduplicate identical excerpts before the shuffle, keeping the first occurrence.
4. Pack groups into shards and use ``suffix_sort`` to make identical windows adjacent. Keep the
   first occurrence of each; every other window in an excerpt is a duplicate.

After step 3, a passage is a single excerpt regardless of how often it occurs. If a group's distinct
excerpts still exceed one shard (for example, the text around a line found in a third of the
corpus), the group is exploded into individual windows and deduplicated as in step 3.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first

from driftgate.llm.anchors import find_anchor_runs
from driftgate.llm.spill import BLOCK_SIZE, ScratchSpace
from driftgate.llm.suffix_sort import MAX_COMMON_PREFIX, descending_suffixes
from driftgate.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    counts_to_offsets,
    pack_bytes,
    find_runs,
    slice_text_batches,
    unpack_bytes,
    unpack_lists,
)
from driftgate.operators.frames import aggregate, pin
from driftgate.operators.skew import salted_lookup
from driftgate.session import checkpoint_and_clean_shuffle, new_work_folder

PASSAGE_BYTES = 100
# An anchor is frequent if it occurs more often than this.
MAX_RARE = 8
# A long document gets one group per block of this size, which bounds rare-anchor group sizes.
OWNED_BYTES = 1 << 16

_RANGES_SCHEMA = "doc_id long, start long, end long"


@dataclass(frozen=True)
class ShardLimits:
    """Shard size and memory limits for suffix sorting. These do not affect the result.

    Attributes:
        shard_bytes: Bytes of text sorted per shard, and the maximum size of a group. May be much
            larger than ``memory_bytes``.
        memory_bytes: Approximate memory budget for a sort's queues and tables before they spill
            to disk under the session's shared directory.
    """

    shard_bytes: int = 8 << 20
    memory_bytes: int = 96 << 20


def remove_repeated_passages(
    docs: DataFrame,
    length: int = PASSAGE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    limits: ShardLimits = ShardLimits(),
) -> DataFrame:
    """Remove every byte covered by a window that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Windows may overlap, never span documents, and are compared on the original input.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal spans, as ``start`` and ``end`` in
    UTF-8 bytes) and ``kept`` (the remaining bytes, since a span may end inside a character). Null
    is treated as an empty string, and texts shorter than a window are unchanged. Rows with the same
    id are treated as copies of one document and each get its result. Rows with a null id are
    dropped, and other columns are ignored.
    """
    if not 0 < length <= MAX_COMMON_PREFIX:
        raise ValueError(
            f"passages must have 1 to {MAX_COMMON_PREFIX} bytes, not {length}"
        )
    texts = select_id_and_text(docs, id_column, text_column)
    candidates = checkpoint_and_clean_shuffle(_find_candidate_runs(texts, length))
    first_seen = checkpoint_and_clean_shuffle(
        _find_first_occurrences(
            _distinct_excerpts(texts, candidates, length), length, limits
        )
    )
    bounds = candidates.selectExpr(
        "doc_id", "suspects.start AS starts", "suspects.end AS ends"
    )
    joined = texts.join(bounds, "doc_id", "left").join(first_seen, "doc_id", "left")
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(joined, partial(_remove_duplicate_windows, length), schema)


def _find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's runs of candidate duplicate windows, with their group ids."""
    schema = f"{_RANGES_SCHEMA}, anchor long, lane long, occurrences long"
    anchor_runs = map_batches(texts, partial(_find_anchors, length), schema)
    by_anchor = Window.partitionBy("anchor", "lane").orderBy("doc_id", "start")
    by_anchor = by_anchor.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    owner = first(expr(f"xxhash64(doc_id, start DIV {OWNED_BYTES})")).over(by_anchor)
    with_totals = anchor_runs.withColumns(
        {"total": F.sum("occurrences").over(by_anchor), "owner": owner}
    )
    candidates = with_totals.filter("total > 1")
    run = f"struct(start, end, if(total > {MAX_RARE}, anchor, owner) AS group_id)"
    return aggregate(
        candidates, ["doc_id"], f"sort_array(collect_set({run})) AS suspects"
    )


def _find_anchors(length: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        runs = find_anchor_runs(*unpack_bytes(batch["text"]), length)
        doc_ids = batch["doc_id"].to_numpy()[runs.row]
        # An anchor that is frequent within this batch needs no global count. One run stays unsalted
        # to mark it as frequent for other batches, and the rest are salted to avoid a hot key.
        _, first_indices, inverse = np.unique(
            runs.anchor, return_index=True, return_inverse=True
        )
        is_frequent = np.bincount(inverse, runs.occurrences)[inverse] > MAX_RARE
        salts = np.where(is_frequent, doc_ids | 1, 0)
        salts[first_indices] = 0
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": runs.start,
                "end": runs.end,
                "anchor": runs.anchor,
                "lane": salts,
                "occurrences": np.where(is_frequent, MAX_RARE + 1, runs.occurrences),
            }
        )


def _distinct_excerpts(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    schema = "doc_id long, start long, group_id long, content binary"
    excerpts = map_batches(
        texts.join(candidates, "doc_id"), partial(_extract_excerpts, length), schema
    )
    return checkpoint_and_clean_shuffle(
        _keep_first_per_key(excerpts, "group_id", "content")
    )


def _keep_first_per_key(rows: DataFrame, *keys: str) -> DataFrame:
    return aggregate(rows, keys, "min(struct(doc_id, start)) AS first").select(
        *keys, "first.*"
    )


def _extract_excerpts(length: int, batches: Batches) -> Batches:
    """Merge adjacent runs in the same group and extract the bytes they cover."""
    for batch in slice_text_batches(batches):
        content, offsets = unpack_bytes(batch["text"])
        candidates, list_offsets = unpack_lists(batch["suspects"])
        rows = np.repeat(np.arange(len(batch)), np.diff(list_offsets))
        starts, ends, groups = (candidates.field(i).to_numpy() for i in range(3))
        can_merge = (
            (rows[1:] == rows[:-1])
            & (groups[1:] == groups[:-1])
            & (starts[1:] == ends[:-1])
        )
        first_runs = np.flatnonzero(np.append(True, ~can_merge))
        byte_starts = offsets[rows[first_runs]] + starts[first_runs]
        byte_ends = (
            offsets[rows[first_runs]]
            + ends[np.append(first_runs[1:], len(rows)) - 1]
            + length
            - 1
        )
        # An excerpt can only be out of bounds if rows have the same id but different texts.
        in_bounds = byte_ends <= offsets[rows[first_runs] + 1]
        first_runs, text = first_runs[in_bounds], content.tobytes()
        excerpts = [
            text[start:end]
            for start, end in zip(
                byte_starts[in_bounds].tolist(), byte_ends[in_bounds].tolist()
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[first_runs]),
                "start": starts[first_runs],
                "group_id": groups[first_runs],
                "content": pa.array(excerpts, pa.binary()),
            }
        )


def _find_first_occurrences(
    excerpts: DataFrame, length: int, limits: ShardLimits
) -> DataFrame:
    """Return each document's ranges of candidate windows that have no earlier occurrence."""
    folder = new_work_folder(excerpts.sparkSession, "suffixes")
    excerpts = _flag_oversized_groups(excerpts, limits.shard_bytes)
    sorted_excerpts = (
        excerpts.filter("NOT is_crowded")
        .repartition("group_id")
        .sortWithinPartitions("group_id", "doc_id", "start")
    )
    shard_ranges = map_batches(
        sorted_excerpts, partial(_sort_shards, length, limits, folder), _RANGES_SCHEMA
    )

    shifts = expr(f"explode(sequence(0, length(content) - {length}))")
    windows = excerpts.filter("is_crowded").withColumn("shift", shifts)
    windows = windows.selectExpr(
        "doc_id",
        "start + shift AS start",
        f"substring(content, shift + 1, {length}) AS content",
    )
    fallback_ranges = _keep_first_per_key(windows, "content").selectExpr(
        "doc_id", "start", "start + 1 AS end"
    )
    agg_exprs = "collect_list(start) AS new_starts", "collect_list(end) AS new_ends"
    return aggregate(shard_ranges.union(fallback_ranges), ["doc_id"], *agg_exprs)


def _flag_oversized_groups(excerpts: DataFrame, shard_bytes: int) -> DataFrame:
    """Add ``is_crowded``, which is true if the excerpt's group exceeds ``shard_bytes``."""
    sizes = aggregate(excerpts, ["group_id"], "sum(length(content)) AS size")
    oversized = pin(sizes.filter(col("size") > shard_bytes))
    if oversized.local is None:
        joined = salted_lookup(
            excerpts, oversized.frame, ["group_id"], ["doc_id", "start"], "left"
        )
    else:
        joined = excerpts.join(oversized.for_join(), "group_id", "left")
    return joined.withColumn("is_crowded", col("size").isNotNull()).drop("size")


def _sort_shards(
    length: int, limits: ShardLimits, folder: str, batches: Batches
) -> Batches:
    for _, shard_batches in groupby(
        _assign_shards(batches, limits.shard_bytes), itemgetter(0)
    ):
        with ScratchSpace(folder, limits.memory_bytes) as scratch:
            yield _sort_shard(map(itemgetter(1), shard_batches), length, scratch)


def _assign_shards(
    batches: Batches, shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign each group to the shard that contains its first byte."""
    bytes_read, last_group, last_shard = 0, None, 0
    for batch in slice_text_batches(batches, "content"):
        groups, (_, offsets) = batch["group_id"].to_numpy(), unpack_bytes(
            batch["content"]
        )
        group_starts, counts = find_runs(groups)
        shards = (bytes_read + offsets[group_starts]) // shard_bytes
        if groups[0] == last_group:
            shards[0] = last_shard
        bytes_read = bytes_read + offsets[-1]
        last_group = groups[-1]
        last_shard = shards[-1]
        shards = np.repeat(shards, counts)
        for start, count in zip(*find_runs(shards)):
            yield shards[start], batch.slice(start, count)


def _sort_shard(
    batches: Iterable[pa.RecordBatch], length: int, scratch: ScratchSpace
) -> pa.RecordBatch:
    """Return first-occurrence window ranges. Each group's excerpts must be in corpus order."""
    excerpt_metadata = []

    def iter_contents() -> Iterator[np.ndarray]:
        for batch in batches:
            content, offsets = unpack_bytes(batch["content"])
            excerpt_metadata.append(
                np.array([batch["doc_id"], batch["start"], np.diff(offsets)])
            )
            yield content

    text = scratch.joined(iter_contents())
    doc_ids, starts, sizes = np.hstack(excerpt_metadata)
    offsets = counts_to_offsets(sizes)
    is_window = scratch.zeros(len(text), bool)
    for start, end in pairwise(offsets.tolist()):
        is_window[start : end - length + 1] = True
    is_first = _mark_first_windows(text, is_window, length, scratch)

    ranges = []
    for block_start in range(0, len(text), 16 * BLOCK_SIZE):
        positions = block_start + np.flatnonzero(
            is_first[block_start : block_start + 16 * BLOCK_SIZE]
        )
        rows = np.searchsorted(offsets, positions, "right") - 1
        run_starts, counts = find_runs(positions + rows - np.arange(len(positions)))
        range_starts = (
            starts[rows[run_starts]] + positions[run_starts] - offsets[rows[run_starts]]
        )
        ranges.append((doc_ids[rows[run_starts]], range_starts, range_starts + counts))
    return pa.record_batch(list(np.hstack(ranges)), ["doc_id", "start", "end"])


def _mark_first_windows(
    text: np.ndarray, is_window: np.ndarray, length: int, scratch: ScratchSpace
) -> np.ndarray:
    """Mark the earliest window in each run of sorted suffixes sharing a ``length``-byte prefix."""
    sentinel = len(text)
    is_first = scratch.zeros(sentinel + 1, bool)
    earliest = sentinel
    for positions, lcp in descending_suffixes(text, length, scratch):
        windows = np.append(
            earliest, np.where(is_window[positions], positions, sentinel)
        )
        run_minima = np.minimum.reduceat(
            windows, np.append(0, np.flatnonzero(lcp < length) + 1)
        )
        is_first[run_minima[:-1]], earliest = True, run_minima[-1]
    is_first[earliest] = True
    return is_first[:sentinel]


def _remove_duplicate_windows(length: int, batches: Batches) -> Batches:
    """Remove the bytes covered by candidate windows that are not first occurrences."""
    for batch in slice_text_batches(batches):
        content, offsets = unpack_bytes(batch["text"])
        # First-occurrence ranges lie inside the candidate ranges, so pairing the sorted endpoints
        # gives the set difference.
        starts = np.sort(_to_byte_offsets(batch, offsets, length, "starts", "new_ends"))
        ends = np.sort(_to_byte_offsets(batch, offsets, length, "ends", "new_starts"))
        starts, ends = starts[ends > starts], ends[ends > starts] + length - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
        rows = rows[is_boundary[:-1]]
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]

        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        run_lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(content)
        )
        retained_bytes = content[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        retained_offsets = offsets - counts_to_offsets(ends - starts)[span_offsets]
        bounds = [starts - offsets[rows], ends - offsets[rows]]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": pack_bytes(retained_bytes, retained_offsets, pa.binary()),
            }
        )


def _to_byte_offsets(
    batch: pa.RecordBatch, offsets: np.ndarray, length: int, *columns: str
) -> np.ndarray:
    """Convert lists of per-document window indices to byte offsets within the batch."""
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    byte_offsets = []
    for column in columns:
        values, list_offsets = unpack_lists(batch[column])
        rows = np.repeat(np.arange(len(batch)), np.diff(list_offsets))
        byte_offsets.append(
            offsets[rows] + np.minimum(values.to_numpy(), window_counts[rows])
        )
    return np.concatenate(byte_offsets)
