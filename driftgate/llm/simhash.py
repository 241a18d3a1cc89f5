"""Near-duplicate detection using SimHash, with pigeonring candidate filtering.

The filter follows Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity
Search" (VLDB 2018). A fingerprint is treated as a ring of eight segments. If two fingerprints differ
in at most ``d`` bits, there is a start segment from which every chain of ``l`` consecutive segments
differs in at most ``l * d / 8`` bits. Only a few of a chain's leading segments can differ, so the
rest form a bucket key. Pairs within a bucket are filtered on the whole chain before the full
Hamming distance is computed.

Identical fingerprints are deduplicated first. Large buckets are split into tiles, and each task
emits a spanning forest instead of all matching pairs, so no task or shuffle holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from driftgate.llm.tasks import Batches, make_arrow_udf, select_id_and_text, map_batches
from driftgate.operators.components import connected_components
from driftgate.operators.frames import aggregate
from driftgate.operators.skew import salted_lookup
from driftgate.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SEGMENTS, SEGMENT_BITS = 8, 8
# At a distance of 3 this gives 24 keys of 32 bits; 7 would give 56 keys of 40 bits.
KEYED_CHAIN = 5
TILE_SIZE = 1024

_SHINGLE_BATCH_SIZE = 60_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits) and ``component_id`` for every document.

    Documents are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ID in the connected component. Null, empty and blank texts get
    fingerprint 0, which is matched like any other. Duplicate rows are preserved, rows with a null
    ID are dropped, and other columns are ignored.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [fingerprint(content, shingle_words) for content in contents], pa.int64()
        )

    fingerprint_udf = make_arrow_udf(docs.sparkSession, fingerprint_batch, "long")
    texts_df = select_id_and_text(docs, id_column, text_column)
    fingerprints_df = checkpoint(
        texts_df.select("doc_id", fingerprint_udf("text").alias("fingerprint"))
    )
    return group_fingerprints(fingerprints_df, max_distance)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bitwise strict majority of the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Every occurrence of a shingle is counted,
    and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLE_BATCH_SIZE]).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hash_bytes)).tobytes(), "little", signed=True
    )


def group_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    keyed_chain: int = KEYED_CHAIN,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add ``component_id`` to ``doc_id`` and ``fingerprint``. No setting causes missed matches.

    Args:
        keyed_chain: Number of leading chain segments used to build bucket keys. Higher values
            produce more keys per fingerprint and fewer false positives per bucket.
        tile_size: Approximate number of fingerprints on each side of a task's pairwise comparison.
    """
    if not 0 <= max_distance < SEGMENTS or not 1 <= keyed_chain <= SEGMENTS:
        raise ValueError(
            f"the distance must be below {SEGMENTS}, and the chain within the ring"
        )
    tiles_df = _assign_tiles(
        df.select("fingerprint").distinct(), max_distance, keyed_chain, tile_size
    )
    sorted_df = tiles_df.repartition("tile").sortWithinPartitions("tile", "start")
    edges_df = map_batches(
        sorted_df, partial(_find_spanning_edges, max_distance), "a long, b long"
    )
    roots_df = connected_components(edges_df, salted=True).toDF("fingerprint", "root")

    doc_roots_df = salted_lookup(df, roots_df, ["fingerprint"], ["doc_id"], "left")
    doc_roots_df = checkpoint(
        doc_roots_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    components_df = aggregate(doc_roots_df, ["root"], "min(doc_id) AS component_id")
    result_df = salted_lookup(doc_roots_df, components_df, ["root"], ["doc_id"])
    return result_df.select("doc_id", "fingerprint", "component_id")


def chain_masks(max_distance: int, keyed_chain: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start segment, mask of equal bits)`` for each pattern the distance budgets allow."""
    num_wildcards = _distance_budget(keyed_chain, max_distance)
    for wildcards in combinations(range(keyed_chain), num_wildcards):
        if all(
            _distance_budget(offset + 1, max_distance) > used
            for used, offset in enumerate(wildcards)
        ):
            for start in range(SEGMENTS):
                key_segments = {
                    (start + n) % SEGMENTS
                    for n in range(keyed_chain)
                    if n not in wildcards
                }
                mask = bytes(
                    0xFF * (segment in key_segments) for segment in range(SEGMENTS)
                )
                yield start, int.from_bytes(mask, "little", signed=True)


def within_budgets(differences: np.ndarray, max_distance: int) -> np.ndarray:
    """Return indices of the XOR differences whose chain from the lowest segment stays in budget."""
    candidates = np.arange(len(differences))
    for chain_length in range(1, SEGMENTS):
        # A chain only needs checking when the next segment would increase its budget.
        if _distance_budget(chain_length + 1, max_distance) > _distance_budget(
            chain_length, max_distance
        ):
            chain = differences[candidates] & np.uint64(
                (1 << chain_length * SEGMENT_BITS) - 1
            )
            candidates = candidates[
                np.bitwise_count(chain) <= _distance_budget(chain_length, max_distance)
            ]
    return candidates


def _distance_budget(chain_length: int, max_distance: int) -> int:
    return chain_length * max_distance // SEGMENTS


def _assign_tiles(
    df: DataFrame, max_distance: int, keyed_chain: int, tile_size: int
) -> DataFrame:
    """Assign fingerprints to tiles so that every pair in a bucket shares at least one ``tile``.

    Each bucket is hash-partitioned into bands of about ``tile_size``; each pair of bands is a tile.
    """
    key_exprs = ", ".join(
        f"struct({start} AS start, xxhash64({mask_index}, fingerprint & {mask}L) AS bucket)"
        for mask_index, (start, mask) in enumerate(
            chain_masks(max_distance, keyed_chain)
        )
    )
    bucketed_df = df.selectExpr("fingerprint", f"inline(array({key_exprs}))")
    bucket_sizes_df = bucketed_df.groupBy("bucket").count().filter("count > 1")
    bands_df = bucket_sizes_df.selectExpr(
        "bucket", f"ceil(count / {int(tile_size)}) AS bands"
    )
    band_pairs_df = salted_lookup(
        bucketed_df, bands_df, ["bucket"], ["fingerprint"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), bands) AS band",
        "explode(sequence(0L, bands - 1)) AS other",
    )
    tile_expr = "xxhash64(bucket, least(band, other), greatest(band, other)) AS tile"
    return band_pairs_df.selectExpr(tile_expr, "start", "fingerprint")


def _find_spanning_edges(max_distance: int, batches: Batches) -> Batches:
    """Yield edges for complete tiles, buffering the last tile as it may span into the next batch."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, np.array([column.to_numpy() for column in batch.columns])]
        )
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        pending = rows[:, last_tile_start:]
        yield _build_spanning_forest(*rows[:, :last_tile_start], max_distance)
    yield _build_spanning_forest(*pending, max_distance)


def _build_spanning_forest(
    tiles: np.ndarray, starts: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint to the smallest in its component, vectorized across all tiles."""
    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    bits = fingerprints.astype(np.uint64)
    shifts = (starts * SEGMENT_BITS).astype(np.uint64)
    rotated = bits >> shifts | bits << (64 - shifts) % 64
    tile_ends = np.searchsorted(tiles, tiles, "right")
    left, offset = np.arange(len(tiles)), 1
    while len(left := left[left + offset < tile_ends[left]]):
        unconnected = left[roots[nodes[left]] != roots[nodes[left + offset]]]
        differences = rotated[unconnected] ^ rotated[unconnected + offset]
        candidates = within_budgets(differences, max_distance)
        matches = unconnected[
            candidates[np.bitwise_count(differences[candidates]) <= max_distance]
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.record_batch({"a": values[non_roots], "b": values[roots[non_roots]]})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
