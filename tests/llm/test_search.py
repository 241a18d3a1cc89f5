from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from driftgate.llm import norm_buckets
from driftgate.llm.expected import NEAREST_VECTORS_SQL
from driftgate.llm.norm_buckets import Vectors, find_top_k_matches
from driftgate.llm.queries import nearest_vectors
from driftgate.llm.search import top_inner_products
from driftgate.operators.frames import create_local_df
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_physical_plan,
    collect_sorted_rows,
)


def brute_force_knn(queries, vectors, k: int) -> list[tuple]:
    matches = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank + 1, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k])
        ]
    return matches


def generate_clustered_vectors(count: int, scale_sigma: float) -> np.ndarray:
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(12, 8))[rng.integers(12, size=count)]
    scales = 20 * rng.lognormal(sigma=scale_sigma, size=(count, 1))
    return np.rint((centres + rng.normal(size=(count, 8)) / 10) * scales).astype(
        np.int64
    )


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    result_df = nearest_vectors(spark, sample_dir)
    assert_same_rows(
        result_df.toArrow(), run_duckdb_query(sample_dir, NEAREST_VECTORS_SQL)
    )
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


@pytest.mark.parametrize("spread", [0.0, 0.3, 1.5])
def test_length_and_coordinate_pruning_preserve_top_k_matches(monkeypatch, spread):
    calls = []
    for name in ("_prune_by_length", "_prune_by_coordinates"):
        prune = getattr(norm_buckets, name)
        monkeypatch.setattr(
            norm_buckets,
            name,
            lambda *args, func=prune: calls.append(func) or func(*args),
        )
    values = generate_clustered_vectors(2500, spread)
    vectors = Vectors(np.arange(len(values)), values, np.linalg.norm(values, axis=1))
    matches = find_top_k_matches(vectors[::50], np.full(50, -np.inf), vectors, 7)
    rows = list(enumerate(values.tolist()))
    assert list(zip(*matches)) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(rows[::50], rows, 7)
    ]
    assert len(set(calls)) == 2


def test_blockwise_search_matches_brute_force_on_ties_and_edge_cases(spark):
    edge_cases = [
        [0] * 8,
        [],
        [3],
        [-1] * 9,
        [2**30 + 1] * 3,
        [2**30 + 1, 2**30, 2**30 + 1],
    ]
    rows = list(
        enumerate(
            [
                *edge_cases,
                *generate_clustered_vectors(200, 1.0).tolist(),
                *[[40] * 8] * 100,
            ]
        )
    )
    invalid_rows = [(None, [1]), (900, None), (901, [1, None]), (902, [2**62])]
    vectors_df = create_local_df(
        spark, rows + rows[:9] + invalid_rows, "vec_id long, embedding array<long>"
    )
    vectors_df = vectors_df.withColumns(
        {name: lit("other") for name in ("id", "norm", "block")}
    )
    result_df = top_inner_products(vectors_df, vectors_df, 5, block_size=40)
    assert collect_sorted_rows(result_df) == brute_force_knn(rows, rows, 5)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = [(n, [n - 1.5, 0.25]) for n in range(count)]
    invalid_rows = [(8, [math.nan, 1.0]), (9, [-math.inf, 1.0])][:count]
    vectors_df = create_local_df(
        spark, rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 20)
    ) == brute_force_knn(rows, rows, 20)
