"""Cache per-word tokenisation results and locate tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_CACHE_BYTES = 48 << 20


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


class WordCache:
    """A worker-local LRU cache of per-word results, limited to ``max_bytes``."""

    def __init__(
        self, result_type: pa.DataType, max_bytes: int = WORD_CACHE_BYTES
    ) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)
        self._idle_calls = np.empty(0, np.int32)

    def apply(
        self, compute_fn: Callable[[list[str]], Sequence[Any]], words: pa.Array
    ) -> pa.Array:
        """Return the result for each of ``words``, calling ``compute_fn`` only for cache misses."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_string())
        # Build the hash table from this batch's words, which is cheaper than from the larger cache.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        new_results = compute_fn(new_words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays(
            [self._results, pa.array(new_results, self._results.type)]
        )
        self._idle_calls = np.append(
            self._idle_calls + 1, np.zeros(len(misses), np.int32)
        )
        self._idle_calls[hits] = 0
        results = self._results.take(cache_indices).take(encoded.indices)
        self._forget()
        return results

    def _forget(self) -> None:
        while self._words.nbytes + self._results.nbytes > self._max_bytes and len(
            self._words
        ):
            retained = np.argsort(self._idle_calls, kind="stable")[
                : len(self._words) * 4 // 5
            ]
            self._words, self._results = self._words.take(retained), self._results.take(
                retained
            )
            self._idle_calls = self._idle_calls[retained]
