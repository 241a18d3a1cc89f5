"""Test reading and writing the registry CSV. All names and addresses are fictitious."""

from __future__ import annotations

import csv

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from driftgate.operators.registry import classify_lines, get_pending_targets
from driftgate.sources.registry import read_targets, write_targets
from tests.support import records, collect_sorted_rows, settings


@pytest.fixture
def path(tmp_path):
    return tmp_path / "registry.csv"


def test_read_maps_columns_by_header_and_numbers_lines_in_order(spark, path):
    path.write_text(
        "\N{BYTE ORDER MARK}Email,STATUS,schema,Database,Fabric\r\n"
        " a@example.org ,,s,A,plaid\r\n"
        ", qa DONE ,s,B,Encounters+\r\n"
        ",QA  done,s,C,\r\n"
        ",,s,B,krd\r\n",
        encoding="utf-8",
    )
    registry_df = read_targets(spark, str(path))
    assert collect_sorted_rows(classify_lines(registry_df)) == [
        (1, "A", "s", "plaid", "a@example.org", "PENDING"),
        (2, "B", "s", "ht", "", "DONE"),
        (3, "C", "s", None, "", "PENDING"),
        (4, "B", "s", "krd", "", "REPEATED"),
    ]
    assert collect_sorted_rows(get_pending_targets(registry_df), "line_no") == [
        (1,),
        (3,),
    ]


def test_missing_optional_columns_default_to_blank(spark, path):
    path.write_text("Database,Schema\n007,s\n")
    assert collect_sorted_rows(classify_lines(read_targets(spark, str(path)))) == [
        (1, "007", "s", None, "", "PENDING")
    ]


@pytest.mark.parametrize("header", ["Database,Fabric", "Schema,Fabric"])
def test_read_rejects_missing_database_or_schema_column(spark, path, header):
    path.write_text(f"{header}\na,b\n")
    with pytest.raises(ValueError, match="has no column"):
        read_targets(spark, str(path))


def test_read_rejects_null_in_line_no_column(spark, path):
    path.write_text("line_no,Database,Schema\n5,A,s\n,B,s\n")
    with pytest.raises(PySparkException, match="a line has no line_no"):
        read_targets(spark, str(path)).collect()


def test_overwrite_preserves_order_extra_columns_and_special_characters(spark, path):
    notes = [
        ' a, "b" ',
        "one\ntwo",
        "c:\\dir\\",
        '\\"',
        "再提出",
        "#no comment",
        "x\r\ny",
        "",
    ]
    rows = [["Database", "Schema", "Fabric", "Status", "Email", "Owner's note.v2"]]
    rows += [
        [f"#D{9 - i}", "s", " Krd", "old", "", note] for i, note in enumerate(notes)
    ]
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)

    write_targets(
        read_targets(spark, str(path)).withColumn("status", lit("new")), str(path)
    )

    with path.open(newline="", encoding="utf-8") as file:
        saved_rows = list(csv.reader(file))
    assert saved_rows == [
        ["new" if cell == "old" else cell for cell in row] for row in rows
    ]
    assert [entry.name for entry in path.parent.iterdir()] == [path.name]


def test_saved_registry_is_readable_after_manual_edit(spark, path):
    path.write_text("Database,Schema\nA,s\n")
    write_targets(read_targets(spark, str(path)), str(path))
    path.write_text(path.read_text() + "B,s,krd,,\n")
    assert [row["db_name"] for row in records(read_targets(spark, str(path)))] == [
        "A",
        "B",
    ]


def test_overwrite_supports_hadoop_viewfs_mount(spark, path):
    path.write_text("Database,Schema\nA,s\n")
    uri = f"viewfs://registries/site/{path.name}"
    with settings(
        spark, {"fs.viewfs.mounttable.registries.link./site": path.parent.as_uri()}
    ):
        write_targets(read_targets(spark, uri).withColumn("status", lit("new")), uri)
    assert path.read_text().splitlines()[1] == "A,s,,new,"


def test_failed_write_preserves_original_file(spark, path):
    path.write_text("Database,Schema\nA,s\n")
    failing_df = read_targets(spark, str(path)).withColumn(
        "status", expr("string(int(db_name))")
    )
    with pytest.raises(PySparkException):
        write_targets(failing_df, str(path))
    assert path.read_text() == "Database,Schema\nA,s\n"


def test_round_trip_preserves_embedded_newlines_in_crlf_file(spark, path):
    path.write_bytes(b'Database,Schema,Note\r\nA,s,"x\r\ny"\r\nB,s,"x\ny\rz"\r\n')
    write_targets(read_targets(spark, str(path)), str(path))
    assert collect_sorted_rows(read_targets(spark, str(path)), "line_no", "Note") == [
        (1, "x\r\ny"),
        (2, "x\ny\rz"),
    ]


@pytest.mark.parametrize(
    "text", ["Database,Schema\nA,s\nB,s,extra\n", "Database,Schema,schema\n"]
)
def test_read_rejects_extra_fields_or_duplicate_headers(spark, path, text):
    path.write_text(text)
    with pytest.raises(
        ValueError, match="line 2 .* more cells than headers|repeats a header"
    ):
        read_targets(spark, str(path))
