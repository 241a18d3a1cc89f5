"""Test scalability and skew handling, using low thresholds to simulate large tables."""

from __future__ import annotations

import re
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc_nulls_last, row_number, spark_partition_id

from driftgate.operators.cleaning import deduplicate
from driftgate.operators.components import connected_components
from driftgate.operators.frames import MAX_PINNED_ROWS_SETTING, create_local_df, pin
from driftgate.operators.skew import (
    lookup,
    add_row_numbers,
    salted_lookup,
    top_n_per_group,
)
from driftgate.profiles import MEDICAL_EVENTS
from driftgate.queries.expected import expected_sql
from driftgate.queries.index import discover_reports
from driftgate.session import get_shared_folder
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_add_row_numbers_distributes_skewed_group_and_matches_window(spark):
    df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id % 70, NULL) AS g", "if(id % 3 = 0, id, NULL) AS x"
    )
    order_by = [desc_nulls_last("x")]
    window = Window.partitionBy("g").orderBy(*order_by)
    expected_df = df.withColumn("position", row_number().over(window))
    with settings(spark, NO_COALESCING):
        numbered_df = add_row_numbers(df, ["g"], order_by, max_window_rows=100)
        assert collect_sorted_rows(numbered_df) == collect_sorted_rows(expected_df)
        assert get_max_partition_fraction(numbered_df) < 0.4


def test_lookup_uses_aqe_skew_join_for_hot_key(spark):
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    joined_df = lookup(df, df.groupBy("k").count(), ["k"])
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | low_skew_thresholds):
        assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 3
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(top_df),
    )


@pytest.mark.parametrize(("splits", "cents"), [(64, "5L"), (1, "-id")])
def test_deduplicate_distributes_hot_key_across_partitions(
    spark, tmp_path, splits, cents
):
    duplicates_df = spark.range(0, 6400, numPartitions=splits).selectExpr(
        "'A' AS db_name",
        "'S' AS schema_name",
        "'1' AS suffix",
        "bigint(NULL) AS medical_event_id",
        "7L AS patient_id",
        f"if(id = 4321, 9L, {cents}) AS paid_cents",
    )
    duplicates_df.write.parquet(str(tmp_path / "copies"))
    with settings(spark, NO_COALESCING | {"spark.sql.files.maxPartitionBytes": "1m"}):
        result_df = deduplicate(
            spark.read.parquet(str(tmp_path / "copies")), MEDICAL_EVENTS
        )
        accepted_df = result_df.filter("verdict = 'accepted'")
        assert collect_sorted_rows(accepted_df, "paid_cents", "removed_rows") == [
            (9, 6399)
        ]
        assert (
            get_max_partition_fraction(result_df.filter("verdict = 'quarantined'"))
            < 0.3
        )


def test_deduplicate_shuffles_once_without_skew(spark):
    release_cols = "'A' AS db_name", "'S' AS schema_name", "'1' AS suffix"
    df = spark.range(999).selectExpr(
        *release_cols, "id DIV 2 AS medical_event_id", "7L AS patient_id"
    )
    assert (
        get_physical_plan(deduplicate(df, MEDICAL_EVENTS)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_salted_lookup_distributes_hot_key_without_aqe(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, id, NULL) AS k", "id")
    lookup_df = df.groupBy("k").count().filter("k IS DISTINCT FROM 3")
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_lookup(df, lookup_df, ["k"], ["id"], "left")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            lookup(df, lookup_df, ["k"], "left")
        )
        assert get_max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_does_not_broadcast_exploded_table(spark, how):
    df = spark.range(50).selectExpr("id", "explode(sequence(1, 400)) AS k")
    joined_df = salted_lookup(df, df.groupBy("k").count(), ["k"], ["id"], how)
    assert joined_df.toArrow()["count"].to_pylist() == [50] * 20_000
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_connected_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = Random(11)
    chain = rng.sample(range(1000, 1500), 500)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(node, node + 1) for node in range(2000, 2200)]
    edges += [(3500, node) for node in range(3000, 4000)]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(
            connected_components(create_local_df(spark, edges, "a int, b int"))
        )
        == expected
    )


@pytest.mark.parametrize("salted", [False, True])
def test_connected_components_size_estimate_does_not_grow_with_iterations(
    spark, salted
):
    estimates = []
    for num_edges in (1, 16):
        roots_df = connected_components(
            spark.range(num_edges).selectExpr("id", "id + 1"), salted
        )
        assert collect_sorted_rows(roots_df) == [
            (node + 1, 0) for node in range(num_edges)
        ]
        statistics = roots_df._jdf.queryExecution().optimizedPlan().stats()
        estimates.append(statistics.simpleString())
    assert estimates[0] == estimates[1]


def test_table_over_pin_limit_is_fully_checkpointed_and_not_broadcast(spark):
    with settings(spark, {MAX_PINNED_ROWS_SETTING: "99"}):
        large_table = pin(spark.range(100))
    assert pin(spark.range(3).selectExpr("repeat(string(id), 20000000)")).local is None
    assert large_table.local is None
    assert sorted(record["id"] for record in large_table.records()) == list(range(100))
    with settings(spark, NO_BROADCAST):
        assert "Broadcast" not in get_physical_plan(
            spark.range(5).join(large_table.for_join(), "id")
        )
        assert "Broadcast" in get_physical_plan(
            spark.range(5).join(pin(spark.range(100)).for_join(), "id")
        )


@pytest.mark.parametrize("name", ["qa_alert_report", "patient_churn", "patient_rollup"])
def test_reports_match_sql_with_zero_pin_limit_and_no_broadcast(
    spark, hostile_dir, name
):
    with settings(spark, NO_BROADCAST | {MAX_PINNED_ROWS_SETTING: "0"}):
        actual = discover_reports()[name](spark, hostile_dir).toArrow()
    assert_same_rows(actual, run_duckdb_query(hostile_dir, expected_sql(name)))


def test_duplicate_check_scans_tables_once_with_column_pruning_and_pushdown(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(discover_reports()["ht_duplicates"](spark, sample_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2
    for scan in scans:
        assert re.search(r"PushedFilters: \[.*In\(suffix", scan)
        assert not re.search("claim_note|paid_cents|fill_date", scan)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
