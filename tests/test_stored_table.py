from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from driftgate.operators.frames import create_local_df
from driftgate.sources import stored
from driftgate.sources.stored import StoredTable
from tests.support import collect_sorted_rows

SCHEMA = "a string, b string, n int"


def test_csv_round_trip_preserves_values_and_types(spark, tmp_path):
    texts = [None, "", " ", ' "a", b\\', "line\nbreak", "\r", "null", "±2% → 再"]
    timestamp = datetime(2025, 7, 1, 0, 0, 0, 123456, UTC)
    df = create_local_df(
        spark,
        [(text, 1e-7, timestamp, date(1900, 1, 1)) for text in texts]
        + [("x", None, None, None)],
        "text string, x double, at timestamp, day date",
    )
    table = StoredTable(spark, str(tmp_path), file_format="csv")
    table.overwrite(df)
    assert table.read().dtypes == df.dtypes
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_partition_values_with_special_characters_do_not_collide(spark, tmp_path):
    keys = [
        ("A_B", "C"),
        ("A", "B_C"),
        ("a@b", "c"),
        ("a", "b@c"),
        ("", "007"),
        ("../*", "é +%"),
    ]
    table = StoredTable(spark, str(tmp_path), ["a", "b"])
    table.overwrite(
        create_local_df(spark, [(*key, n) for n, key in enumerate(keys)], SCHEMA)
    )
    for n, key in enumerate(keys):
        assert collect_sorted_rows(table.read([key])) == [(*key, n)]


def test_replace_modifies_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["a", "b"])
    table.overwrite(create_local_df(spark, [(name, "s", 1) for name in "xyz"], SCHEMA))
    original_location = table.locations()["z", "s"]
    extra_column_df = create_local_df(
        spark, [("x", "s", 2, True)], f"{SCHEMA}, part boolean"
    )
    table.replace(extra_column_df, [("y", "s")])
    reopened = StoredTable(spark, str(tmp_path), ["a", "b"])
    assert collect_sorted_rows(reopened.read()) == [
        ("x", "s", 2, True),
        ("z", "s", 1, None),
    ]
    assert reopened.locations()["z", "s"] == original_location


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.overwrite(spark.range(2))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.append(table.read())
    assert table.read().count() == 4


def test_reading_unwritten_table_returns_empty_with_schema_and_raises_without(
    spark, tmp_path
):
    assert StoredTable(spark, str(tmp_path), schema=SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_writer_cleans_up_only_its_own_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "KEPT_COMMITS", 1)
    (tmp_path / "notes.txt").write_text("not part of the table")
    previous_writer = StoredTable(spark, str(tmp_path))
    previous_writer.overwrite(spark.range(1))
    table = StoredTable(spark, str(tmp_path))
    for num_rows in (2, 3, 4):
        table.overwrite(spark.range(num_rows))
    assert [Path(folder).name for folder in table.superseded()] == [
        "v00000001",
        "v00000003",
    ]
    assert (tmp_path / "notes.txt").exists()
    assert table.read().count() == previous_writer.read().count() == 4


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("driftgate.sources.stored.MERGED_APPENDS", 3)
    table = StoredTable(spark, str(tmp_path))
    for i in range(13):
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert collect_sorted_rows(table.read()) == [(i,) for i in range(13)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3
