"""Term extraction for text classification: words and word prefixes, hashed to 64-bit keys.

Prefixes approximate stemming, so what is learned from one rare inflection of a word generalizes to
the others in any language that inflects with suffixes.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftgate.llm.tasks import counts_to_offsets, find_runs

STEM_LENGTHS = range(3, 8)
# Longer words are hashed on this many leading characters plus their length.
WORD_LENGTH = 12
# Kana and ideographs are written without spaces, so each code point is treated as a word.
UNSPACED_CODE_POINTS = range(0x3040, 0xA000)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 18
_GAP, _LETTER, _WHOLE_WORD = range(3)


@cache
def _character_kinds() -> np.ndarray:
    char_types = np.full(sys.maxunicode + 1, _WHOLE_WORD, np.uint8)
    char_types[:0x10000] = [
        _LETTER if unicodedata.category(chr(code))[0] in "LMN" else _GAP
        for code in range(0x10000)
    ]
    char_types[UNSPACED_CODE_POINTS.start : UNSPACED_CODE_POINTS.stop] = _WHOLE_WORD
    return char_types


def term_keys(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash key of every term occurrence, in batches."""
    lowered = pc.utf8_lower(texts.fill_null("")).to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
    )
    char_types = _character_kinds()[code_points]
    is_boundary = (char_types[1:] != _LETTER) | (char_types[:-1] != _LETTER)
    starts = np.flatnonzero(is_boundary & (char_types[1:] != _GAP)) + 1
    lengths = np.flatnonzero(is_boundary & (char_types[:-1] != _GAP)) + 1 - starts
    row_offsets = np.searchsorted(
        starts, counts_to_offsets([len(text) + 1 for text in lowered])
    )
    rows = np.repeat(np.arange(len(lowered)), np.diff(row_offsets))
    keys = np.ones(len(starts), np.uint64)
    for prefix_length in range(1, WORD_LENGTH + 1):
        keys = (keys + code_points[starts + prefix_length - 1]) * _MULTIPLIER
        if prefix_length in STEM_LENGTHS:
            yield rows, keys.view(np.int64)
        has_more = (lengths > prefix_length) & (prefix_length < WORD_LENGTH)
        finished = np.flatnonzero(~has_more)
        active = np.flatnonzero(has_more)
        word_keys = (keys[finished] - lengths[finished].astype(np.uint64)) * _MULTIPLIER
        yield rows[finished], word_keys.view(np.int64)
        rows = rows[active]
        keys = keys[active]
        starts = starts[active]
        lengths = lengths[active]


def document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms in ``texts`` and the number of texts containing each."""
    rows, keys = map(np.concatenate, zip(*term_keys(texts)))
    terms, term_indices = np.unique(keys, return_inverse=True)
    flat_indices = np.sort(term_indices * len(texts) + rows)
    return terms, np.bincount(
        flat_indices[find_runs(flat_indices)[0]] // len(texts), minlength=len(terms)
    )


def count_terms(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies as row indices, term indices and counts. ``terms`` must be sorted."""
    shift = 64 - _FILTER_BITS
    may_match = np.zeros(1 << _FILTER_BITS, bool)
    may_match[terms >> shift] = True
    num_columns, flat_indices = max(len(terms), 1), []
    for rows, keys in term_keys(texts):
        candidates = np.flatnonzero(may_match[keys >> shift])
        term_indices = np.searchsorted(terms, keys[candidates]) % num_columns
        flat_indices.append(
            (rows[candidates] * num_columns + term_indices)[
                terms[term_indices] == keys[candidates]
            ]
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    starts, counts = find_runs(flat_indices)
    return *np.divmod(flat_indices[starts], num_columns), counts
