from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from driftgate.llm.queries import near_duplicate_groups
from driftgate.llm.simhash import (
    chain_masks,
    group_fingerprints,
    find_near_duplicates,
    within_budgets,
)
from driftgate.operators.frames import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            labels[a] != labels[b]
            and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
            <= max_distance
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_near_duplicate_groups_matches_brute_force(spark, data_root, sample_texts):
    fingerprints = list(map(plain_fingerprint, sample_texts))
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in enumerate(brute_force_components(fingerprints))
    ]
    assert (
        collect_sorted_rows(near_duplicate_groups(spark, str(data_root / "sf0.001")))
        == expected
    )


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, generate_text(1, 150_000), generate_text(1, 150_003)]],
    ids=len,
)
def test_edge_case_rows_match_brute_force(spark, texts):
    rows = list(enumerate(texts))
    docs = create_documents_df(
        spark, [*rows, *rows[:1], (None, "no id")], "fingerprint", "root"
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = list(
        zip(range(len(texts)), fingerprints, brute_force_components(fingerprints))
    )
    actual = [
        (n, fingerprint % 2**64, component_id)
        for n, fingerprint, component_id in collect_sorted_rows(
            find_near_duplicates(docs)
        )
    ]
    assert actual == expected[:1] + expected


@pytest.mark.parametrize(("distance", "tile_size"), [(3, 1024), (3, 16), (5, 64)])
def test_clustered_and_transitively_linked_fingerprints_match_brute_force(
    spark, distance, tile_size
):
    rng = random.Random(4)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(4)]
    fingerprints = [
        flip_random_bits(rng.choice(centres), rng.randrange(7)) for _ in range(500)
    ]
    for _ in range(20):
        fingerprints.append(flip_random_bits(fingerprints[-1], distance))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_df(
        spark, enumerate(signed), "doc_id long, fingerprint long"
    )
    result_df = group_fingerprints(fingerprints_df, distance, tile_size=tile_size)
    expected = brute_force_components(fingerprints, distance)
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("keyed_chain", range(1, 9))
def test_chain_filter_has_no_false_negatives_within_hamming_distance_three(keyed_chain):
    xor_diffs = [
        sum(1 << b for b in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    xor_diffs, matched = np.array(xor_diffs, np.uint64), np.zeros(len(xor_diffs), bool)
    for start, mask in chain_masks(3, keyed_chain):
        candidates = within_budgets(
            xor_diffs >> 8 * start | xor_diffs << (64 - 8 * start) % 64, 3
        )
        matched[candidates] |= xor_diffs[candidates] & np.uint64(mask % 2**64) == 0
    assert matched.all()


def test_chain_filter_prunes_dissimilar_pairs_with_matching_first_segments():
    xor_diffs = (
        np.random.default_rng(1).integers(2**48, size=100_000, dtype=np.uint64) << 16
    )
    assert len(within_budgets(xor_diffs, 3)) == 0
