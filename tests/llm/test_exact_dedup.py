from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from driftgate.llm.exact_dedup import DigestIndex, compute_text_digests
from driftgate.llm.expected import EXACT_DUPLICATES_SQL
from driftgate.llm.queries import exact_duplicates
from tests.llm.corpora import create_documents_df
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_physical_plan,
    collect_sorted_rows,
)

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_exact_duplicates_matches_reference_sql(spark, sample_dir):
    actual = exact_duplicates(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_duckdb_query(sample_dir, EXACT_DUPLICATES_SQL))


def test_deduplicate_handles_edge_case_rows(spark, tmp_path):
    long_text = "x" * 3_000_000
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (4, "A"), (None, "a")]
    rows += [(5, long_text), (6, long_text), (7, long_text + "y")]
    docs = create_documents_df(spark, rows, "digest", "keep_id", "_salt")
    result_df = DigestIndex(spark, str(tmp_path), buckets=2).deduplicate(docs).cache()
    assert collect_sorted_rows(result_df, *DEDUP_RESULT_COLUMNS) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text_sha256")[0] == (
        1,
        hashlib.sha256().hexdigest(),
    )


def test_reopened_index_deduplicates_incrementally_and_idempotently(spark, tmp_path):
    index = DigestIndex(spark, f"{tmp_path}/index", buckets=4)
    assert index.deduplicate(create_documents_df(spark, [])).count() == 0
    index.deduplicate(create_documents_df(spark, [(1, "old"), (2, "older")]))

    reopened = DigestIndex(spark, f"file://{tmp_path}/index", buckets=16)
    batch_df = create_documents_df(spark, [(10, "old"), (11, "new"), (12, "new")])
    for _ in range(2):
        actual = collect_sorted_rows(
            reopened.deduplicate(batch_df), *DEDUP_RESULT_COLUMNS
        )
        assert actual == [(10, 1, 1, False), (11, 12, 2, False), (12, 12, 2, True)]
    assert reopened.buckets == 4 and spark.sql("SHOW TABLES LIKE 'digest*'").isEmpty()
    assert collect_sorted_rows(reopened.entries(), "keep_id") == [(1,), (2,), (12,)]


def test_index_is_sorted_and_joined_without_index_side_shuffle(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    digests_df = compute_text_digests(
        create_documents_df(spark, [(n, str(n)) for n in range(200)])
    )
    index.append(digests_df)
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in Path(tmp_path).glob("part-*")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    plan = get_physical_plan(index.unseen(digests_df))
    index_side = plan[plan.rindex("+- Sort") :]
    assert "SortMergeJoin" in plan and "LeftAnti" in plan
    assert "Bucketed: true" in index_side and "Exchange" not in index_side


@pytest.mark.parametrize("buckets", [None, 5])
def test_compacted_index_has_one_sorted_file_per_bucket_and_still_deduplicates(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, f"{tmp_path}/old", buckets=2)
    for start_id in (0, 100):
        rows = [(n, str(n)) for n in range(start_id, start_id + 100)]
        index.append(compute_text_digests(create_documents_df(spark, rows)))
    for _ in range(2):
        compacted = index.compact_into(f"{tmp_path}/new", buckets)
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("new/part-*")
    ]
    assert len(digests_per_file) == (buckets or 2) and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert collect_sorted_rows(compacted.entries()) == collect_sorted_rows(
        index.entries()
    )
    result_df = compacted.deduplicate(
        create_documents_df(spark, [(500, "7"), (501, "new")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [(500, 7), (501, 501)]
