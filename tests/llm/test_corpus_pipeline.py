from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, expr, length

import corpus_pipeline
from driftgate.llm.queries import read_table
from driftgate.session import checkpoint
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import get_physical_plan, collect_sorted_rows


def run_pipeline_stages(spark, docs, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := checkpoint(stage(spark, docs, data_dir)))
    return results


def write_labels(spark, data_dir, toxic_ids: range, num_labels: int) -> str:
    labels = spark.range(num_labels).select(
        col("id").alias("doc_id"),
        col("id").isin(list(toxic_ids)).cast("int").alias("toxic"),
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    # The toxic term and the email address are synthetic test data.
    rows = [(n, generate_text(n, 50) + " zwarx, zwarx" * (n < 60)) for n in range(400)]
    rows += [
        (400, generate_text(400, 80)),
        (401, generate_text(400, 80)),
        (401, generate_text(400, 80)),
    ]
    rows += [
        (402, generate_text(402, 50_000)),
        (403, generate_text(402, 50_001)),
        (404, None),
        (None, "no id"),
    ]
    rows += [(405, generate_text(405, 30) + " someone@example.org")]
    docs = create_documents_df(spark, rows, "score", "kept", "component_id", "entities")
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    *filtered, packed = run_pipeline_stages(
        spark, docs, write_labels(spark, tmp_path, range(60), 400)
    )

    assert all(result.dtypes == docs.dtypes for result in filtered)
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, redacted_ids = (
        [n for (n,) in collect_sorted_rows(r, "doc_id")] for r in filtered
    )
    assert non_toxic_ids == [None, *range(60, 402), *range(401, 406)]
    assert exact_dedup_ids == [*range(60, 400), *range(401, 406)]
    assert near_dedup_ids == redacted_ids == [n for n in exact_dedup_ids if n != 403]
    changed = set(collect_sorted_rows(filtered[3], "doc_id", "text")) - set(rows)
    assert [(n, "someone" in text) for n, text in changed] == [(405, False)]
    assert collect_sorted_rows(packed.filter("start = 0"), "doc_id") == [
        (n,) for n in redacted_ids
    ]


def test_near_deduplication_does_not_broadcast_buckets(spark, monkeypatch):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record_plan(df):
        checkpointed = original_checkpoint(df)
        plans.append(get_physical_plan(df))
        return checkpointed

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_record_plan)
    docs = create_documents_df(
        spark,
        [
            (1, generate_text(402, 50_000)),
            (2, generate_text(402, 50_001)),
            (3, generate_text(3, 50)),
        ],
    )
    assert collect_sorted_rows(
        corpus_pipeline.remove_near_copies(spark, docs, ""), "doc_id"
    ) == [(1,), (3,)]
    bucketing_plans = [plan for plan in plans if "Generate" in plan]
    assert bucketing_plans and not any("Broadcast" in plan for plan in bucketing_plans)


@pytest.mark.parametrize("labels", [0, 50])
def test_pipeline_handles_empty_corpus(spark, tmp_path, labels):
    data_dir = write_labels(spark, tmp_path, range(10), labels)
    assert all(
        result.isEmpty()
        for result in run_pipeline_stages(
            spark, create_documents_df(spark, []), data_dir
        )
    )


def test_pipeline_packs_non_toxic_sample_documents(spark, sample_dir):
    packed = corpus_pipeline.run(spark, sample_dir).filter("start = 0")
    labelled = read_table(spark, sample_dir, "labels").join(packed, "doc_id", "left")
    retention_by_label = dict(
        labelled.groupBy("toxic").agg(count("start") / count("*")).collect()
    )
    assert retention_by_label[0] > 0.85 and retention_by_label[1] < 0.3


def test_pipeline_handles_invalid_utf8(spark, tmp_path):
    # The malformed text is synthetic test data.
    docs = create_documents_df(
        spark, [(n, generate_text(n, 20) + " zwarx" * (n < 8)) for n in range(40)]
    )
    docs = docs.withColumn("text", expr("text || string(X'20FFC3')"))
    *_, packed = run_pipeline_stages(
        spark, docs, write_labels(spark, tmp_path, range(8), 40)
    )
    assert collect_sorted_rows(packed, "doc_id") == [(n,) for n in range(8, 40)]
