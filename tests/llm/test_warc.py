from __future__ import annotations

import gzip
import io
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from driftgate.llm import warc, warc_format
from driftgate.llm.expected import ARCHIVED_PAGES_SQL
from driftgate.llm.queries import archived_pages
from driftgate.operators.frames import create_local_df
from tests.support import (
    START_TIME,
    assert_same_rows,
    run_duckdb_query,
    records,
    collect_sorted_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string, archive string"


def build_warc_record(record_id: int, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
    )
    header += f"X-Note: folded\r\n line\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def run_normalise_archives(spark, work_dir: Path, content: bytes):
    (work_dir / "input.warc.gz").write_bytes(content)
    path_rows = [(f"{work_dir}/input.warc.gz",)] * 2 + [(None,)]
    return warc.normalise_archives(
        create_local_df(spark, path_rows, "archive string"), f"{work_dir}/out"
    )


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    actual = archived_pages(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_duckdb_query(sample_dir, ARCHIVED_PAGES_SQL))


@pytest.mark.parametrize("copies", [0, 3])
def test_edge_case_pages_match_reference_sql(spark, tmp_path, copies):
    bodies = [None, "", "é漢🙂", "\r\n\r\nWARC/1.1\r\n\r\n", "x" * 3_000_000] * copies
    urls = [None, "http://example.org/a b\r\nWARC-Type: forged"]
    rows = [(n - 4, urls[n % 2], html, "other") for n, html in enumerate(bodies)]
    pq.write_table(
        create_local_df(spark, rows, PAGES_SCHEMA).toArrow(), tmp_path / "pages.parquet"
    )
    actual = archived_pages(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual, run_duckdb_query(str(tmp_path), ARCHIVED_PAGES_SQL))


def test_payloads_round_trip_and_small_duplicates_are_not_revisits(spark, tmp_path):
    rows = [
        (1, "ab"),
        (2, "ab"),
        (3, "long"),
        (3, "long"),
        (None, "long"),
        (4, "alone"),
    ]
    pages_df = create_local_df(
        spark, [(n, None, html, "other") for n, html in rows], PAGES_SCHEMA
    )
    written_df = warc.write_archives(
        pages_df, f"{tmp_path}/whole", START_TIME, max_records=4
    )
    archives_df = warc.normalise_archives(
        written_df, f"{tmp_path}/out", warc.plan_revisits(written_df, 3)
    )
    assert collect_sorted_rows(archives_df, "records") == [(2,), (4,)]
    records_df = warc.read_records(warc.read_index(archives_df))
    result_df = records_df.select(
        warc.extract_page_id("record_id"), warc.extract_page_id("refers_to"), "payload"
    )
    assert collect_sorted_rows(result_df) == [
        (None, 3, None),
        (1, None, b"ab"),
        (2, None, b"ab"),
        (3, None, b"long"),
        (3, 3, None),
        (4, None, b"alone"),
    ]


def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path):
    blocks = [b"", b"WARC/1.0\r\n\r\n", random.Random(1).randbytes(2_500_000), b"last"]
    original_records = [
        build_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    uncompressed = b"".join(original_records)
    archives_df = run_normalise_archives(
        spark,
        tmp_path,
        gzip.compress(uncompressed[:33]) + gzip.compress(uncompressed[33:]),
    )
    (archive,) = records(archives_df)
    content = Path(archive["archive"]).read_bytes()
    index_df = warc.read_index(archives_df)
    byte_ranges = collect_sorted_rows(index_df, "offset", "length")
    assert [
        gzip.decompress(content[offset : offset + length])
        for offset, length in byte_ranges
    ] == original_records
    assert gzip.decompress(content) == uncompressed
    selected_df = warc.read_records(index_df.filter("record_id = '<urn:x:3>'"))
    assert collect_sorted_rows(selected_df, "record_type", "payload") == [
        ("resource", b"last")
    ]


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(build_warc_record(1, b"abc"))[:-9],
        gzip.compress(build_warc_record(1, b"abc")[:-5]),
        b"plain",
    ],
    ids=["cut stream", "cut record", "no gzip"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    with pytest.raises(PythonException, match=r"DamagedArchive: .*input\.warc\.gz"):
        run_normalise_archives(spark, tmp_path, content)


def test_read_header_stops_at_size_limit_when_unterminated(monkeypatch):
    # This header is intentionally unterminated.
    monkeypatch.setattr(warc_format, "MAX_HEAD_BYTES", 100)
    stream = io.BytesIO(b"WARC/1.1\r\nX-Note: " + b"x" * 10_000)
    with pytest.raises(warc_format.DamagedArchive, match="does not end"):
        warc_format.read_header(stream)
    assert stream.tell() == 100


def test_large_payloads_are_emitted_in_small_batches():
    rows = [{"payload": bytes(2 << 20)}] * 4 + [{"payload": None}] * 300
    assert [len(batch) for batch in warc._batch_rows(rows)] == [2, 2, 256, 44]


def test_url_with_invalid_utf8_is_percent_encoded(spark, tmp_path):
    # The malformed URL is synthetic test data.
    pages_df = create_local_df(
        spark, [(1, "http://example.org/", "body", None)], PAGES_SCHEMA
    )
    pages_df = pages_df.withColumn("url", expr("url || string(X'FF')"))
    written_df = warc.write_archives(pages_df, str(tmp_path), START_TIME)
    assert collect_sorted_rows(written_df, "uri") == [("http://example.org/%EF%BF%BD",)]
