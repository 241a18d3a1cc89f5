"""Pack tokenised documents into training sequences with little padding.

``tokenize_pieces`` splits a document only if it exceeds the context window. ``pack_pieces`` builds
a histogram of piece lengths, solves the packing with ``packing_plan``, and assigns each piece a
slot by its length and rank. ``assemble_sequences`` concatenates the token ids, while
``build_packed_layout`` computes the layout without shuffling them.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from driftgate.llm.packing_plan import (
    MAX_EXCESS,
    Pattern,
    merge_underfilled_patterns,
    plan_packing,
)
from driftgate.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    named,
    counts_to_offsets,
    pack_bytes,
    concat_ranges,
    sanitize_utf8,
    slice_text_batches,
    unpack_bytes,
    unpack_lists,
)
from driftgate.llm.words import WordCache
from driftgate.operators.frames import aggregate, create_local_df, pin
from driftgate.session import checkpoint

WINDOW = 4096
# Number of shards used to rank pieces of equal length, so a common length does not cause skew.
RANK_SHARDS = 1024

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = (
    "length long, first long, until long, copies long, sequence_id long, offset long"
)
_SPACING_PROBE = " It's  a\ttest,\n\nof 12 spaces .\r\n é \x0b\x0c end "


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: Path | str,
    eos_id: int,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text in full, append ``eos_id``, and split into pieces of at most ``window``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers). A null or empty text yields only ``eos_id``. Duplicate rows produce duplicate
    pieces, rows with a null id are dropped, and other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(_Encoder(tokenizer_path))

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            sizes = np.diff(offsets) + 1
            piece_counts = -(-sizes // window)
            rows = np.repeat(np.arange(len(batch)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
            lengths = np.minimum(sizes[rows] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": sizes[rows],
                    "ids": pack_bytes(
                        ids.view(np.uint8), 4 * counts_to_offsets(lengths), pa.binary()
                    ),
                }
            )

    texts = select_id_and_text(docs, id_column, text_column)
    return map_batches(
        texts.withColumn("text", sanitize_utf8("text")),
        tokenize_batches,
        _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    window: int = WINDOW,
    shards: int = RANK_SHARDS,
    max_excess: float = MAX_EXCESS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    ordered by their ids, so the result is independent of partitioning, and duplicate rows each get
    a slot. Other columns are preserved; existing ``sequence_id`` and ``offset`` columns are
    replaced. Empty input returns no rows. Raises ValueError if a length is null or not between 1
    and ``window``.

    Args:
        max_excess: Fraction by which the sequence count may exceed the theoretical minimum. If
            whole pieces need more, some are split into two rows, each with its own ``start``,
            ``length`` and slice of ``ids`` (if present). Pass ``math.inf`` to disable splitting.
    """
    piece_struct = struct(
        *map(named, pieces.drop("sequence_id", "offset").columns)
    ).alias("piece")
    shard = pmod(xxhash64("doc_id", "start"), lit(shards)).alias("shard")
    sharded = checkpoint(pieces.select("length", shard, piece_struct))

    # Invalid lengths are grouped under null, so the histogram has at most ``window + 1`` rows.
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(sharded.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {window}")
    patterns = merge_underfilled_patterns(
        plan_packing(histogram, window), window, max_excess
    )
    slots = create_local_df(
        pieces.sparkSession, _generate_slots(patterns), _SLOTS_SCHEMA
    )

    candidates = _rank_by_length(sharded).join(broadcast(slots), "length")
    assigned = candidates.filter("rank >= first AND rank < until").selectExpr(
        "piece",
        "sequence_id + (rank - first) DIV copies AS sequence_id",
        "offset + (rank - first) % copies * length AS offset",
    )
    return _split_overflow(assigned, window, has_ids=("ids", "binary") in pieces.dtypes)


def build_packed_layout(
    docs: DataFrame,
    tokenizer_path: Path | str,
    eos_id: int,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise and pack ``docs``, replacing each piece's token ids with the checksum ``ids_crc32``.

    Nulls and duplicates are handled as in ``tokenize_pieces``. Token ids are not retained, so a
    document is tokenised again if packing splits one of its pieces.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    pieces = tokenize_pieces(texts, tokenizer_path, eos_id, window)
    checksums = pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    packed = checkpoint(pack_pieces(checksums, window))
    is_whole = expr(
        f"start % {window} = 0 AND length = least(doc_tokens - start, {window})"
    )
    if packed.filter(~is_whole).isEmpty():
        return packed

    fragments = pin(
        packed.filter(~is_whole).withColumn("origin", expr(f"start - start % {window}"))
    )
    split_docs = texts.join(fragments.for_join(), "doc_id", "left_semi").distinct()
    source_pieces = tokenize_pieces(
        split_docs, tokenizer_path, eos_id, window
    ).selectExpr("doc_id", "start AS origin", "crc32(ids) AS ids_crc32", "ids")
    matched = source_pieces.join(
        fragments.for_join(), ["doc_id", "origin", "ids_crc32"]
    )
    sliced_ids = _slice_ids(col("ids"), col("start") - col("origin"), col("length"))
    recomputed = matched.withColumn("ids_crc32", crc32(sliced_ids)).select(
        *packed.columns
    )
    # Deduplicate: rows with the same id but different texts can still have a piece in common.
    return packed.filter(is_whole).union(recomputed.distinct())


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, window: int = WINDOW
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` and ``piece_lengths``.

    A sequence is padded to ``window`` unless its length is a power of two. Trainers can use
    ``piece_lengths`` to mask cross-document attention.
    """
    sorted_parts = "array_sort(collect_list(struct(offset, length, ids))) AS parts"
    sequences = aggregate(packed, ["sequence_id"], sorted_parts, "sum(length) AS used")
    pad_length = f"if(bit_count(used) = 1, 0, int({int(window)} - used))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length}))"
    token_ids = "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    return sequences.selectExpr(
        "sequence_id",
        f"concat({token_ids}, {padding}) AS ids",
        "parts.length AS piece_lengths",
    )


def _rank_by_length(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, numbered consecutively across shards."""
    keys = ["length", "shard"]
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    offsets = (
        df.groupBy(*keys)
        .count()
        .select(*keys, (running_total - col("count")).alias("earlier"))
    )
    row_num = row_number().over(
        Window.partitionBy(*keys).orderBy("piece.doc_id", "piece.start")
    )
    return df.join(offsets, keys).withColumn("rank", col("earlier") + row_num - 1)


def _split_overflow(df: DataFrame, window: int, has_ids: bool) -> DataFrame:
    """Split pieces at sequence boundaries and move the overflow into subsequent sequences."""
    head_length = f"least({window} - offset % {window}, piece.length)"
    head = f"struct(0L AS skipped, {head_length} AS taken)"
    tail = f"struct({head_length} AS skipped, piece.length - {head_length} AS taken)"
    fragments = df.selectExpr(
        "*", f"inline(filter(array({head}, {tail}), part -> part.taken > 0))"
    )
    piece = col("piece")
    start = col("skipped")
    length = col("taken")
    fragment = piece.withField("start", piece["start"] + start).withField(
        "length", length
    )
    if has_ids:
        fragment = fragment.withField("ids", _slice_ids(piece["ids"], start, length))
    return fragments.withColumn("piece", fragment).selectExpr(
        "piece.*",
        f"sequence_id + (offset + skipped) DIV {window} AS sequence_id",
        f"(offset + skipped) % {window} AS offset",
    )


def _slice_ids(ids: Column, start: Column, length: Column) -> Column:
    return substring(ids, (4 * start + 1).cast("int"), (4 * length).cast("int"))


def _generate_slots(patterns: Iterable[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position for each length in each pattern."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, copies in lengths.items():
            first_rank = next_rank[length]
            next_rank[length] += copies * repeats
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += copies * length
        sequence_id += repeats


class _Encoder:
    """A ``tokenizers`` wrapper that caches encodings per word if the tokenizer drops whitespace."""

    def __init__(self, path: Path | str) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_ids, *ids_per_word = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_SPACING_PROBE, *_SPACING_PROBE.split())
        )
        drops_whitespace = probe_ids == [
            token for word_ids in ids_per_word for token in word_ids
        ]
        self._memo = WordCache(pa.large_binary()) if drops_whitespace else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        if self._memo is None:
            encoded = pa.array(self._encode_each(texts.to_pylist()), pa.large_binary())
            text_offsets = np.arange(len(texts) + 1)
        else:
            words, text_offsets = unpack_lists(pc.ascii_split_whitespace(texts))
            encoded = self._memo.apply(self._encode_each, words)
        content, byte_offsets = unpack_bytes(encoded)
        return content.view(np.uint32), byte_offsets[text_offsets] // 4

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        # Each task has one core, so leave parallelism to Spark.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]
