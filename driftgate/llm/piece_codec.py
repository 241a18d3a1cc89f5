"""SentencePiece encoding and decoding using a batched Viterbi search in NumPy.

Words of equal length are stacked into a matrix and processed together, one character per step. The
hashes of all substrings ending at that position are looked up in the sorted piece hashes, and a
single argmax gives every word its best score and backpointer. No shuffle is needed; each worker
holds the vocabulary, one batch of text and a bounded cache. A step costs the same for one word as
for thousands, so very long words with few others of the same length are instead encoded
individually, with their substrings looked up in chunks.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from driftgate.llm.piece_model import START, PieceModel
from driftgate.llm.tasks import (
    make_arrow_udf,
    named,
    counts_to_offsets,
    pack_bytes,
    concat_ranges,
    sanitize_utf8,
    unpack_bytes,
    unpack_lists,
)
from driftgate.llm.words import WordCache

WORDS_PER_MATRIX = 4096
# Words longer than LONG_WORD characters are batched only if at least MIN_LONG_WORDS share a length.
LONG_WORD, MIN_LONG_WORDS = 256, 16

_CHUNK_SIZE = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = _PAIR_SLOT_BITS = 20
# Each invalid UTF-8 byte decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_pieces(
    docs: DataFrame,
    model_path: Path | str,
    text_column: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Encode each full text as piece ids in ``output``, replacing any column of that name.

    Null and empty texts produce an empty list. All rows and other columns are preserved.
    """
    encode_udf = _make_codec_udf(docs, model_path, PieceCodec.encode, "array<int>")
    return docs.withColumn(output, encode_udf(sanitize_utf8(text_column)))


def decode_pieces(
    df: DataFrame, model_path: Path | str, ids_column: str = "ids", output: str = "text"
) -> DataFrame:
    """Decode each list of ids to text in ``output``, replacing any column of that name.

    A null list produces an empty string. Control pieces, null ids and out-of-vocabulary ids are
    skipped, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    decode_udf = _make_codec_udf(df, model_path, PieceCodec.decode, "string")
    return df.withColumn(output, decode_udf(named(ids_column)))


def encode_and_verify(
    docs: DataFrame,
    model_path: Path | str,
    text_column: str = "text",
    output: str = "encoding",
) -> DataFrame:
    """Like ``encode_pieces``, but also run a round-trip check in the same pass.

    ``output`` is a struct of ``ids`` and ``restored``, which is true if decoding reproduces the
    text. It is false if the model normalises the text or the text contains the space marker U+2581.
    """
    result_type = "struct<ids: array<int>, restored: boolean>"
    verify_udf = _make_codec_udf(docs, model_path, PieceCodec.round_trip, result_type)
    return docs.withColumn(output, verify_udf(sanitize_utf8(text_column)))


def _make_codec_udf(
    df: DataFrame, model_path: Path | str, method: Callable, result_type: str
) -> Callable[[Column], Column]:
    spark = df.sparkSession
    codec = spark.sparkContext.broadcast(PieceCodec(PieceModel(model_path)))
    return make_arrow_udf(
        spark, lambda values: method(codec.value, values), result_type
    )


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        keys = np.array([_key(text) for text in model.ids], np.uint64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._key_ids = np.array(list(model.ids.values()), np.int32)[order]
        self._may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_key[_top_bits(keys, _FILTER_BITS)] = True
        self._scores = np.array(model.scores)
        self._lengths = np.zeros(len(model.scores), np.int64)
        self._lengths[list(model.ids.values())] = [len(text) for text in model.ids]
        self._surfaces = pa.array(
            [*model.surfaces, *model.opening_surfaces], pa.large_binary()
        )
        self._memo = WordCache(pa.large_binary())
        self._pair_slots: np.ndarray | None = None

    def encode(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = self._model.words(texts)
        content, offsets = unpack_bytes(self._memo.apply(self._encode_words, words))
        id_offsets = (offsets[word_offsets] // 4).astype(np.int32)
        return pa.ListArray.from_arrays(id_offsets, content.view(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, id_offsets = unpack_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        vocab_size = len(self._scores)
        valid_indices = np.flatnonzero((ids >= 0) & (ids < vocab_size))
        ids = ids[valid_indices]
        id_offsets = valid_indices.searchsorted(id_offsets)
        boundaries = np.append(np.flatnonzero(self._model.ends_opening[ids]), len(ids))
        prefix_ends = np.minimum(
            boundaries[boundaries.searchsorted(id_offsets[:-1])] + 1, id_offsets[1:]
        )
        ids[concat_ranges(id_offsets[:-1], prefix_ends - id_offsets[:-1])] += vocab_size
        content, offsets = unpack_bytes(self._surfaces.take(ids))
        texts = pack_bytes(content, offsets[id_offsets], pa.binary()).to_pylist()
        return pa.array(map(_decode_utf8, texts), pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        restored = pc.equal(self.decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays([ids, restored], ["ids", "restored"])

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Return the ids of each word as packed 32-bit integers."""
        model = self._model
        runs_by_word = {
            w: model.split_unknown(w) for w in words if not model.alphabet.issuperset(w)
        }
        unsplit_words = [word for word in words if word not in runs_by_word]
        by_length = defaultdict(list)
        for word in unsplit_words + [
            run for runs in runs_by_word.values() for run in runs[::2] if run
        ]:
            by_length[len(word)].append(word)
        encoded = {"": b""}
        for length, bucket in by_length.items():
            for batch in batched(bucket, WORDS_PER_MATRIX):
                if length > LONG_WORD and len(batch) < MIN_LONG_WORDS:
                    encoded.update((word, self._encode_alone(word)) for word in batch)
                else:
                    encoded.update(zip(batch, self._trace_back(self._search(batch))))
        for word, runs in runs_by_word.items():
            encoded[word] = b"".join(
                (
                    np.array(model.unknown_ids(run), np.int32).tobytes()
                    if i % 2
                    else encoded[run]
                )
                for i, run in enumerate(runs)
            )
        return [encoded[word] for word in words]

    def _search(self, words: tuple[str, ...]) -> np.ndarray:
        """Return the last piece of the best path to each position (row) of each word (column)."""
        num_words = len(words)
        length = len(words[0])
        max_piece_length = self._lengths.max()
        codepoints = np.frombuffer(
            "".join(words).encode("utf-32-le"), np.uint32
        ).reshape(num_words, length)
        hashes = np.ones((length, num_words), np.uint64)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), START, np.int32)
        columns = np.arange(num_words)
        for end in range(1, length + 1):
            starts = slice(max(end - max_piece_length, 0), end)
            hashes[starts] = (
                hashes[starts] + codepoints[:, end - 1]
            ) * _HASH_MULTIPLIER
            match_indices, pieces = self._probe(hashes[starts].ravel())
            piece_scores = self._scores[pieces]
            if self._model.is_bpe:
                piece_scores[
                    ~self._may_follow(
                        backpointers[starts].ravel()[match_indices], pieces
                    )
                ] = -np.inf
            path_scores = np.full(hashes[starts].shape, -np.inf)
            path_scores.ravel()[match_indices] = (
                best_scores[starts].ravel()[match_indices] + piece_scores
            )
            # argmax picks the earliest start, which matches the tokenizer's tie-breaking rule.
            best_indices = path_scores.argmax(axis=0) * num_words + columns
            best_scores[end] = path_scores.ravel()[best_indices]
            backpointers[end] = pieces[match_indices.searchsorted(best_indices)]
        return backpointers

    def _encode_alone(self, word: str) -> bytes:
        """Encode one word with an unbatched Viterbi search, breaking ties as ``_search`` does."""
        is_unigram = not self._model.is_bpe
        may_follow = lru_cache(_CHUNK_SIZE)(self._model.may_follow)
        best_scores = array("d", [0.0]) + array("d", [-np.inf]) * len(word)
        backpointers = array("i", [START]) * len(best_scores)
        for start, end, piece, score in self._matches(word):
            path_score = best_scores[start] + score
            if path_score > best_scores[end] and (
                is_unigram or may_follow(backpointers[start], piece)
            ):
                best_scores[end], backpointers[end] = path_score, piece
        ids, end = array("i"), len(word)
        while end:
            ids.append(backpointers[end])
            end -= self._lengths.item(backpointers[end])
        return ids[::-1].tobytes()

    def _matches(self, word: str) -> Iterator[tuple[int, int, int, float]]:
        """Yield the start, end, id and score of every piece in ``word``, ordered by start."""
        codepoints = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        for chunk_start in range(0, len(codepoints), _CHUNK_SIZE):
            hashes = np.ones(_CHUNK_SIZE, np.uint64)
            matches = []
            for offset in range(chunk_start, chunk_start + self._lengths.max()):
                window = codepoints[offset : offset + _CHUNK_SIZE]
                hashes = (hashes[: len(window)] + window) * _HASH_MULTIPLIER
                matches.append(self._probe(hashes))
            positions, pieces = map(np.concatenate, zip(*matches))
            order = positions.argsort()
            starts = chunk_start + positions[order]
            pieces = pieces[order]
            fields = (
                starts,
                starts + self._lengths[pieces],
                pieces,
                self._scores[pieces],
            )
            yield from zip(*(field.tolist() for field in fields))

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in the vocabulary, and their piece ids."""
        (candidates,) = self._may_be_key[_top_bits(hashes, _FILTER_BITS)].nonzero()
        key_indices = self._keys.searchsorted(hashes[candidates]) % len(self._keys)
        is_match = self._keys[key_indices] == hashes[candidates]
        return candidates[is_match], self._key_ids[key_indices[is_match]]

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate ``PieceModel.may_follow`` for each pair, using a direct-mapped cache."""
        if self._pair_slots is None:
            self._pair_slots = np.full(1 << _PAIR_SLOT_BITS, -1, np.int64)
        vocab_size = len(self._scores)
        pairs = (left.astype(np.int64) - START) * vocab_size + right
        slots = _top_bits(pairs.view(np.uint64) * _HASH_MULTIPLIER, _PAIR_SLOT_BITS)
        entries = self._pair_slots[slots]
        (misses,) = (entries >> 1 != pairs).nonzero()
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            piece_ids = (new_pairs // vocab_size + START).tolist(), (
                new_pairs % vocab_size
            ).tolist()
            is_allowed = np.fromiter(map(self._model.may_follow, *piece_ids), bool)
            self._pair_slots[slots[misses]] = entries[misses] = (
                new_pairs << 1 | is_allowed
            )[inverse]
        return (entries & 1).astype(bool)

    def _trace_back(self, backpointers: np.ndarray) -> list[bytes]:
        on_path = np.zeros(backpointers.shape, bool)
        columns = np.arange(backpointers.shape[1])
        ends = np.full(len(columns), len(backpointers) - 1)
        while len(columns):
            on_path[ends, columns] = True
            ends = ends - self._lengths[backpointers[ends, columns]]
            columns, ends = columns[ends > 0], ends[ends > 0]
        ids = backpointers.T[on_path.T].tobytes()
        return [
            ids[a:b]
            for a, b in pairwise((4 * counts_to_offsets(on_path.sum(axis=0))).tolist())
        ]


def _key(text: str) -> int:
    key = 1
    for character in text:
        key = (key + ord(character)) * int(_HASH_MULTIPLIER) % 2**64
    return key


def _top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
