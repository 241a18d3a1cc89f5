from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftgate.llm import passage_dedup
from driftgate.llm.anchors import find_anchor_runs
from driftgate.llm.passage_dedup import ShardLimits, remove_repeated_passages
from driftgate.llm.queries import repeated_passages
from driftgate.llm.spill import ScratchSpace
from driftgate.llm.suffix_sort import descending_suffixes
from driftgate.llm.tasks import counts_to_offsets
from driftgate.operators.frames import MAX_PINNED_ROWS_SETTING, pin
from tests import support
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows


def brute_force_dedup(texts, min_length: int = 100) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(content[start : start + min_length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append((doc_id, len(content), spans, deduplicated))
    return results


def generate_overlapping_texts(count: int) -> list[str]:
    """Return texts that share full passages, partial passages and lines just under 100 bytes."""
    rng = random.Random(5)
    shared_passages = [generate_text(n, 60) + " é" for n in range(6)] + [
        generate_text(9, 30)[:n] for n in (98, 99, 100)
    ]

    def generate_fragment() -> str:
        passage = rng.choice(shared_passages)
        substring = passage[rng.randrange(80) : rng.randrange(80, 400)]
        return rng.choice(
            [passage, substring, generate_text(rng.getrandbits(30), 9), "xy" * 90]
        )

    return [
        "".join(generate_fragment() for _ in range(rng.randrange(6)))
        for _ in range(count)
    ]


def assert_suffixes_sorted(content: bytes, max_lcp: int, scratch: ScratchSpace) -> None:
    blocks = descending_suffixes(np.frombuffer(content, np.uint8), max_lcp, scratch)
    suffixes = [
        pair for block in blocks for pair in zip(*(array.tolist() for array in block))
    ]
    ranks = {
        position: -index
        for index, (position, _) in enumerate([*suffixes, (len(content), 0)])
    }
    assert sorted(ranks) == list(range(len(content) + 1)) and len(suffixes) == len(
        content
    )
    for (larger, _), (smaller, lcp) in zip(suffixes, suffixes[1:]):
        assert (content[larger], ranks[larger + 1]) > (
            content[smaller],
            ranks[smaller + 1],
        )
        prefixes = [content[start : start + max_lcp] for start in (larger, smaller)]
        assert lcp == len(os.path.commonprefix(prefixes))


@settings(max_examples=150, deadline=None)
@given(st.binary() | st.text("ab", max_size=200).map(str.encode), st.integers(1, 3))
def test_suffix_order_and_longest_common_prefixes_are_correct(
    tmp_path_factory, content, copies
):
    with ScratchSpace(
        str(tmp_path_factory.getbasetemp()), memory_bytes=2048
    ) as scratch:
        assert_suffixes_sorted(content * copies, 12, scratch)


def test_suffix_sort_spills_multi_block_input_to_disk(tmp_path):
    content = "".join(generate_overlapping_texts(300)).encode()
    with ScratchSpace(str(tmp_path), memory_bytes=len(content)) as scratch:
        assert_suffixes_sorted(content, 100, scratch)
        assert scratch.spilled_bytes > 8 * len(content)
    assert not list(tmp_path.iterdir())


def test_suffix_sort_peak_memory_does_not_scale_with_input_size(tmp_path):
    peak_bytes = []
    for word_count in (50_000, 400_000):
        text = np.frombuffer(generate_text(1, word_count).encode(), np.uint8)
        tracemalloc.start()
        with ScratchSpace(str(tmp_path), memory_bytes=1 << 20) as scratch:
            blocks = descending_suffixes(text, 9, scratch)
            assert sum(len(positions) for positions, _ in blocks) == len(text)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 2 * peak_bytes[0]


@pytest.mark.parametrize("length", [1, 7, 100])
def test_identical_windows_have_the_same_anchor(length):
    contents = [text.encode() for text in generate_overlapping_texts(150)]
    offsets = counts_to_offsets([len(content) for content in contents])
    anchor_by_window, window_count = {}, 0
    runs = find_anchor_runs(
        np.frombuffer(b"".join(contents), np.uint8), offsets, length
    )
    for row, start, end, anchor, _ in zip(*runs):
        for position in range(start, end):
            assert (
                anchor_by_window.setdefault(
                    contents[row][position : position + length], anchor
                )
                == anchor
            )
        window_count += end - start
    assert window_count == sum(
        max(len(content) - length + 1, 0) for content in contents
    )


def test_repeated_passages_matches_brute_force(spark, data_root, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(sample_texts)
    ]
    assert (
        collect_sorted_rows(repeated_passages(spark, str(data_root / "sf0.001")))
        == expected
    )


@pytest.mark.parametrize(
    ("length", "limits"),
    [
        (100, ShardLimits()),
        (100, ShardLimits(3000, 1 << 14)),
        (13, ShardLimits(5000, 1 << 20)),
    ],
)
def test_result_is_independent_of_sharding(spark, length, limits):
    texts = [*EDGE_CASE_TEXTS, *generate_overlapping_texts(200), "q" * 100, "q" * 101]
    rows = list(enumerate(texts))
    docs = create_documents_df(
        spark, [*rows, rows[-1], (None, "q" * 200)], "start", "kept", "suspects"
    )
    expected = brute_force_dedup(texts, length)
    result_df = remove_repeated_passages(docs, length, limits=limits)
    assert collect_sorted_rows(result_df) == [*expected, expected[-1]]


@pytest.mark.parametrize(
    ("context_words", "pinned_rows"), [(0, "1000"), (20, "1000"), (20, "0")]
)
def test_skewed_groups_are_split_only_when_their_texts_differ(
    spark, monkeypatch, context_words, pinned_rows
):
    skewed_group_dfs = []
    monkeypatch.setattr(
        passage_dedup, "pin", lambda df: skewed_group_dfs.append(df) or pin(df)
    )
    texts = [
        generate_text(n, context_words) + generate_text(1000, 40) for n in range(200)
    ]
    with support.settings(spark, {MAX_PINNED_ROWS_SETTING: pinned_rows}):
        docs = create_documents_df(spark, enumerate(texts))
        result_df = remove_repeated_passages(docs, limits=ShardLimits(shard_bytes=3000))
        assert collect_sorted_rows(result_df) == brute_force_dedup(texts)
    assert skewed_group_dfs[0].isEmpty() == (context_words == 0)


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], [generate_text(1, 400_000) + generate_text(1, 30_000)]],
    ids=len,
)
def test_empty_and_very_long_input(spark, texts):
    result_df = remove_repeated_passages(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df) == brute_force_dedup(texts)


def test_preserves_row_count_when_different_texts_share_a_doc_id(spark):
    rows = [(n % 5, text) for n, text in enumerate(generate_overlapping_texts(40))]
    assert remove_repeated_passages(
        create_documents_df(spark, rows)
    ).toArrow().num_rows == len(rows)
