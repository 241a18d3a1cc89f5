"""Results must not change when tasks are retried and shuffle files are lost."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

import corpus_pipeline
from driftgate.llm.queries import archived_pages, repeated_passages
from tests.support import collect_sorted_rows


def fail_first_attempts(spark, monkeypatch):
    """Fail each Arrow task's first attempt after it finishes its work, including file writes.

    Return an accumulator that counts the retries.
    """
    df_class = type(spark.range(0))
    retries = spark.sparkContext.accumulator(0)
    map_in_arrow = df_class.mapInArrow

    def map_and_fail(df, func, schema):
        def run_and_fail_once(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")
            retries.add(1)

        return map_in_arrow(df, run_and_fail_once, schema)

    monkeypatch.setattr(df_class, "mapInArrow", map_and_fail)
    return retries


def simulate_shuffle_loss(spark) -> None:
    context = spark.sparkContext._jsc.sc()
    context.env().mapOutputTracker().removeOutputsOnExecutor(context.env().executorId())


@pytest.mark.parametrize(
    "job", [archived_pages, repeated_passages, corpus_pipeline.run]
)
def test_job_output_is_unchanged_after_task_retries_and_shuffle_loss(
    spark, data_root, monkeypatch, job
):
    data_dir = str(data_root / "sf0.001")
    expected = collect_sorted_rows(job(spark, data_dir))
    retries = fail_first_attempts(spark, monkeypatch)
    result_df = job(spark, data_dir)
    assert collect_sorted_rows(result_df) == expected and retries.value > 0
    simulate_shuffle_loss(spark)
    assert collect_sorted_rows(result_df) == expected
