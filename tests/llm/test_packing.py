from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftgate.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from driftgate.llm.packing_plan import (
    merge_underfilled_patterns,
    non_negative_least_squares,
    plan_packing,
    solve_repeats,
)
from driftgate.llm.queries import PACKING_TOKENIZER, packed_pieces, packing_layout
from driftgate.llm.words import tokenizer_file
from driftgate.operators.frames import MAX_PINNED_ROWS_SETTING, create_local_df
from tests import support
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import records, collect_sorted_rows


def encode_token_ids(texts, tokenizer_name: str = PACKING_TOKENIZER) -> list[bytes]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def get_sequence_lengths(pieces) -> list[int]:
    """Return each sequence's token count, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def assert_valid_packing(pieces, texts) -> None:
    expected = encode_token_ids(texts)
    tokens_by_doc = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = expected[piece["doc_id"]]
        start = piece["start"]
        assert start == tokens_by_doc[piece["doc_id"]] and 4 * piece[
            "doc_tokens"
        ] == len(ids)
        assert piece["ids_crc32"] == zlib.crc32(
            ids[4 * start : 4 * (start + piece["length"])]
        )
        tokens_by_doc[piece["doc_id"]] += piece["length"]
    assert [4 * tokens_by_doc[n] for n in range(len(texts))] == list(map(len, expected))
    lengths = get_sequence_lengths(pieces)
    assert (
        max(lengths, default=0) <= 4096
        and len(lengths) <= 1.01 * sum(lengths) / 4096 + 1
    )


def test_packs_every_token_once_with_low_padding(spark, data_root, sample_texts):
    assert_valid_packing(
        records(packed_pieces(spark, str(data_root / "sf0.001"))), sample_texts
    )


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_text(1, 400_000)]], ids=len
)
def test_packing_layout_handles_edge_case_texts(spark, texts):
    docs = create_documents_df(
        spark, [*enumerate(texts), (None, "no id")], "start", "length", "ids"
    )
    assert_valid_packing(records(packing_layout(docs)), texts)


@pytest.mark.parametrize("pinned_rows", ["1000", "0"])
def test_packs_duplicates_just_over_half_a_window_with_low_padding(spark, pinned_rows):
    duplicate_text = " ".join(["one two three four five six seven"] * 300)
    texts = [*[duplicate_text] * 40, " ".join([duplicate_text] * 3), *EDGE_CASE_TEXTS]
    with support.settings(spark, {MAX_PINNED_ROWS_SETTING: pinned_rows}):
        assert_valid_packing(
            records(packing_layout(create_documents_df(spark, enumerate(texts)))), texts
        )


def test_splitting_duplicate_rows_preserves_token_count(spark):
    rows = [(1, f"{letter} " * 2099) for letter in "aaaAAbbb"]
    pieces = records(packing_layout(create_documents_df(spark, rows)))
    assert sorted(get_sequence_lengths(pieces)) == [8 * 2100 - 4 * 4096, *[4096] * 4]


def test_pack_pieces_slices_token_ids_unless_splitting_is_disabled(spark):
    ids = np.arange(5, dtype="<u4").tobytes()
    schema = "doc_id long, start long, length long, ids binary, taken string"
    pieces_df = create_local_df(
        spark, [(n, 0, 5, ids, "mine") for n in range(8)], schema
    )
    packed_rows = records(pack_pieces(pieces_df, window=8))
    assert get_sequence_lengths(packed_rows) == [8] * 5
    for row in packed_rows:
        assert row["ids"] == ids[4 * row["start"] :][: 4 * row["length"]]
        assert row["taken"] == "mine"
    assert (
        get_sequence_lengths(
            records(pack_pieces(pieces_df, window=8, max_excess=math.inf))
        )
        == [5] * 8
    )


def test_merges_only_underfilled_patterns():
    *unmerged, merged = merge_underfilled_patterns(
        plan_packing({5: 2 * 10**12, 7: 10**12}, 10), 10
    )
    assert unmerged == [({5: 2}, 10**12)] and merged == ({7: 10**12}, 1)
    assert merge_underfilled_patterns(plan_packing({5: 2000, 7: 2}, 10), 10)[-1] == (
        {},
        1,
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_assembled_sequences(spark, name):
    docs = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    packed_df = pack_pieces(
        tokenize_pieces(docs, tokenizer_file(name), 2, window=24), 24
    ).cache()
    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df, 7, 24))
    }
    restored = defaultdict(bytes)
    for doc_id, _, sequence_id, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += sequences[sequence_id]["ids"][
            4 * offset : 4 * (offset + length)
        ]
    assert list(restored.values()) == encode_token_ids(EDGE_CASE_TEXTS, name)
    for row in sequences.values():
        token_count = sum(row["piece_lengths"])
        padding = np.frombuffer(row["ids"], "<u4")[token_count:].tolist()
        assert padding == (
            [] if token_count.bit_count() == 1 else [7] * (24 - token_count)
        )


def test_packs_all_duplicate_pieces_regardless_of_partitioning(spark):
    rows = [(n // 2, 0, 3 if n % 3 else 5, "mine", "old") for n in range(300)]
    schema = "doc_id long, start long, length long, rank string, offset string"
    pieces_df = create_local_df(spark, [*rows, (None, None, 1, None, None)], schema)
    packed_df = pack_pieces(pieces_df, window=16, shards=4)
    assert sum(get_sequence_lengths(records(packed_df))) == 1101
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "rank",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(7), window=16, shards=4)
    )
    with pytest.raises(ValueError, match="100 pieces have no length"):
        pack_pieces(pieces_df, window=4)


def test_least_squares_finds_optimal_packing_where_greedy_fails():
    # Greedy longest-first packing would pair 5 with 4 and waste 10% of the window.
    histogram = {5: 1000, 4: 1000, 3: 3000, 2: 1000}
    packed_counts = Counter()
    for lengths, repeats in solve_repeats(histogram, 10):
        packed_counts.update(lengths * repeats)
    assert packed_counts == histogram
    assert sum(pattern.repeats for pattern in plan_packing(histogram, 10)) == 2000


def test_nnls_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    matrix = rng.random((20, 50))
    target = rng.random(20)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-8
        and abs(neg_gradient @ solution) < 1e-8
    )


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 300), st.integers(1, 5) | st.integers(1, 10**11)))
def test_packing_plan_covers_histogram_exactly(histogram):
    packed_counts = Counter()
    for lengths, repeats in plan_packing(histogram, 300, depth=3):
        assert repeats > 0 and sum(length * n for length, n in lengths.items()) <= 300
        packed_counts.update({length: n * repeats for length, n in lengths.items()})
    assert packed_counts == histogram
