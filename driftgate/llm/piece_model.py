"""A SentencePiece vocabulary represented as a lattice for Viterbi search.

A unigram model selects the path with the highest sum of piece scores, breaking ties at every
position in favour of the longest last piece. A BPE model has no path scores, but its encoding is
the only path on which every pair of adjacent pieces would also stay unmerged if encoded in
isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The same search
therefore gives the exact BPE result once all other transitions are disallowed.
"""

from __future__ import annotations

import math
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from driftgate.llm.tasks import pack_bytes, unpack_bytes

# SentencePiece's space marker.
SPACE_MARK = "▁"
# Sentinel id for the predecessor of the first piece.
START = -1

_PieceType = ModelProto.SentencePiece
_NEG_INF = -math.inf


class PieceModel:
    """A unigram or BPE model. Models with user-defined or unused pieces are rejected.

    Attributes:
        ids: The id of each normal piece, keyed by its text with space markers replaced by spaces.
        scores: The score of each id.
        surfaces: The decoded bytes of each id.
        opening_surfaces: The decoded bytes at the start of a text, without the dummy prefix space.
        ends_opening: Whether each id ends the start-of-text state, so later ids use ``surfaces``.
        is_bpe: Whether this is a BPE model, in which case ``may_follow`` restricts the paths.
    """

    def __init__(self, path: Path | str) -> None:
        serialized = Path(path).read_bytes()
        model = ModelProto.FromString(serialized)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        self._texts = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        piece_types = [piece.type for piece in model.pieces]
        self.ids = {
            text: i
            for i, text in enumerate(self._texts)
            if piece_types[i] == _PieceType.NORMAL
        }
        self.scores = [piece.score for piece in model.pieces]
        self.is_bpe = trainer.model_type == TrainerSpec.BPE
        self.alphabet = frozenset("".join(self.ids))
        if (
            trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
            or trainer.treat_whitespace_as_suffix
            or not {_PieceType.USER_DEFINED, _PieceType.UNUSED}.isdisjoint(piece_types)
            or not self.alphabet <= self.ids.keys()
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")

        self._unknown_id = piece_types.index(_PieceType.UNKNOWN)
        self.byte_ids = {
            int(text[1:-1], 16): i
            for i, text in enumerate(self._texts)
            if piece_types[i] == _PieceType.BYTE
        }
        self.surfaces = [b""] * len(piece_types)
        self.surfaces[self._unknown_id] = trainer.unk_surface.encode()
        for text, piece in self.ids.items():
            self.surfaces[piece] = text.encode()
        for value, piece in self.byte_ids.items():
            self.surfaces[piece] = bytes([value])

        self._prefix = " " if normalizer.add_dummy_prefix else ""
        trims_whitespace = normalizer.remove_extra_whitespaces
        self.opening_surfaces = [
            surface.removeprefix(
                b" "
                * (
                    piece_type == _PieceType.NORMAL
                    and bool(trims_whitespace or self._prefix)
                )
            )
            for surface, piece_type in zip(self.surfaces, piece_types)
        ]
        effective_surfaces = (
            self.opening_surfaces if trims_whitespace else self.surfaces
        )
        self.ends_opening = np.array([bool(surface) for surface in effective_surfaces])
        needs_normalizer = normalizer.precompiled_charsmap or trims_whitespace
        self._normalizer = (
            SentencePieceProcessor(model_proto=serialized) if needs_normalizer else None
        )
        self._unknown_runs = re.compile(
            f"([^{re.escape(''.join(sorted(self.alphabet)))}]+)"
        )
        self._cuts = self._cut_table()
        self._merge_scores = {
            text: self.scores[piece] for text, piece in self.ids.items()
        }
        self._histories: dict[int, list[tuple[str, str, float]]] = {}

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise ``texts`` and split them at boundaries that no piece can span.

        Returns a flat array of words and each text's offset into it.
        """
        normalized = [self._normalize(text or "") for text in texts.to_pylist()]
        content, offsets = unpack_bytes(pa.array(normalized, pa.large_string()))
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._cuts[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_bytes(content, boundaries, pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def split_unknown(self, word: str) -> list[str]:
        """Split a word into alternating runs of known and unknown characters."""
        return self._unknown_runs.split(word)

    def unknown_ids(self, run: str) -> list[int]:
        """Encode unknown characters with byte fallback if available, else as one unknown piece."""
        if self.byte_ids:
            return [self.byte_ids[value] for value in run.encode()]
        return [self._unknown_id]

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenation of two pieces as exactly those pieces."""
        right_history = self._history(right)
        if not right_history or left == START:
            return bool(right_history)
        left_history = self._history(left)
        left_step = 0
        right_step = 0
        while True:
            _, tail, left_score = left_history[left_step]
            head, _, right_score = right_history[right_step]
            boundary_score = self._merge_scores.get(tail + head, _NEG_INF)
            # When scores tie, the leftmost merge is applied first.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NEG_INF:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return the first symbol, last symbol and next merge score at each merge step of a piece.

        The list is empty if BPE merging never produces the piece.
        """
        if piece not in self._histories:
            symbols, steps = list(self._texts[piece]), []
            while True:
                pair_scores = [
                    self._merge_scores.get(a + b, _NEG_INF)
                    for a, b in pairwise(symbols)
                ]
                best_score = max(pair_scores, default=_NEG_INF)
                steps.append((symbols[0], symbols[-1], best_score))
                if best_score == _NEG_INF:
                    break
                index = pair_scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._histories[piece] = steps if len(symbols) == 1 else []
        return self._histories[piece]

    def _normalize(self, text: str) -> str:
        if self._normalizer is not None:
            text = self._normalizer.normalize(text)
        elif text:
            text = self._prefix + text
        text = text.replace(SPACE_MARK, " ")
        # Without byte fallback an unknown run is one piece, so it must not be split into words.
        return (
            text
            if self.byte_ids
            else self._unknown_runs.sub(lambda match: match[0][0], text)
        )

    def _cut_table(self) -> np.ndarray:
        """Build a lookup table marking byte pairs that never occur within a piece or character."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for text in self.ids for pair in pairwise(text.encode())}:
            can_split[pair] = False
        return can_split.ravel()
