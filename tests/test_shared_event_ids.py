"""Test that shared event ID counts are exact and partition sizes stay bounded as input grows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from driftgate.operators.records import shared_event_ids
from driftgate.operators.skew import split_by_group_key
from tests.support import collect_sorted_rows, settings


def create_events_df(spark, num_rows: int, event_id_expr: str, patient_id_expr: str):
    return spark.range(0, num_rows, numPartitions=4).selectExpr(
        "'A' AS db_name",
        "string(NULL) AS schema_name",
        "'T' AS table_name",
        "'1' AS suffix",
        f"{event_id_expr} AS event_id",
        f"{patient_id_expr} AS patient_id",
        "string(NULL) AS patient_token_1",
        "string(NULL) AS patient_token_2",
    )


def get_partition_sizes(df) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_partition_size_is_bounded_regardless_of_shuffle_partitions_setting(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        sizes = get_partition_sizes(
            shared_event_ids(create_events_df(spark, 600_000, "id DIV 2", "id"))
        )
    assert sum(sizes) == 300_000 and max(sizes) < 130_000


def test_partition_size_stays_bounded_as_input_grows(spark):
    for num_rows in (10_000, 50_000):
        sizes = get_partition_sizes(
            shared_event_ids(
                create_events_df(spark, num_rows, "id DIV 2", "id"), task_rows=1000
            )
        )
        assert sum(sizes) == num_rows // 2 and max(sizes) < 650


@pytest.mark.parametrize(("patient_id", "patients"), [("id", 3000), ("id % 2", 2)])
def test_hot_event_id_is_counted_exactly_without_partition_skew(
    spark, patient_id, patients
):
    events_df = create_events_df(
        spark, 23_000, "if(id < 3000, 0, id DIV 2)", patient_id
    )
    actual = collect_sorted_rows(
        shared_event_ids(events_df, task_rows=1000), "event_id", "patients", "row_count"
    )
    assert actual == [
        (0, patients, 3000),
        *((event_id, 2, 2) for event_id in range(1500, 11_500)),
    ]
    partitioned_df, skewed_df = split_by_group_key(events_df, ["event_id"], 1000)
    assert (
        max(get_partition_sizes(partitioned_df)) < 1300
        and skewed_df.filter("event_id = 0").count() == 3000
    )


def test_empty_input_returns_no_shared_ids(spark):
    assert shared_event_ids(create_events_df(spark, 0, "id", "id")).isEmpty()
