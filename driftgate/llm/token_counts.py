"""Count SentencePiece tokens without materialising the token ids.

An Aho-Corasick automaton yields all vocabulary matches in a word, ordered by end position. The
dynamic programming search stores only the best score and its token count at each position, so it
needs no backpointers or id sequences. See ``piece_model`` for the tie-breaking rules.
"""

from __future__ import annotations

import math
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftgate.llm.piece_model import START, PieceModel
from driftgate.llm.tasks import make_arrow_udf, counts_to_offsets, sanitize_utf8
from driftgate.llm.words import WordCache

MAX_CACHED_PAIRS = 300_000


def count_tokens(
    docs: DataFrame,
    model_path: Path | str,
    text_column: str = "text",
    output: str = "n_tokens",
) -> DataFrame:
    """Add the exact token count of each full text as column ``output``, without a shuffle.

    Null and empty texts have a count of 0. All rows and other columns are preserved; an existing
    ``output`` column is overwritten.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(TokenCounter(PieceModel(model_path)))
    count_udf = make_arrow_udf(spark, lambda texts: counter.value.count(texts), "long")
    return docs.withColumn(output, count_udf(sanitize_utf8(text_column)))


class TokenCounter:
    """Counts the tokens of each text in an Arrow array using a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._memo = WordCache(pa.int64())

    def count(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = self._model.words(texts)
        counts = self._memo.apply(
            lambda uncached: list(map(self._count_word, uncached)), words
        )
        return pa.array(np.diff(counts_to_offsets(counts.to_numpy())[word_offsets]))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for text, piece_id in self._model.ids.items():
            # A BPE segmentation is either valid or invalid, so all pieces get the same score.
            score = 0.0 if self._model.is_bpe else self._model.scores[piece_id]
            automaton.add_word(text, (piece_id, len(text), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _may_follow(self):
        return lru_cache(MAX_CACHED_PAIRS)(self._model.may_follow)

    def _count_word(self, word: str) -> int:
        if self._model.alphabet.issuperset(word):
            return self._search(word)
        segments = self._model.split_unknown(word)
        unknown_count = sum(
            len(self._model.unknown_ids(segment)) for segment in segments[1::2]
        )
        return unknown_count + sum(map(self._search, filter(None, segments[::2])))

    def _search(self, word: str) -> int:
        is_unigram = not self._model.is_bpe
        may_follow = self._may_follow
        # (score, token count, last piece id) per character; index -1 holds the initial state.
        states = [(-math.inf, 0, START)] * len(word) + [(0.0, 0, START)]
        for end, (piece_id, length, score) in self._automaton.iter(word):
            path_score, token_count, previous_id = states[end - length]
            path_score += score
            # Matches with the same end position arrive longest first; ties keep the first match.
            if path_score > states[end][0] and (
                is_unigram or may_follow(previous_id, piece_id)
            ):
                states[end] = (path_score, token_count + 1, piece_id)
        return states[-2][1]
