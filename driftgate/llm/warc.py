"""Write WARC archives, make them seekable, and read records by offset.

An archive compressed as a single gzip stream can only be read sequentially.
``normalise_archives`` decompresses each such file once, writes every record as a separate gzip
member, and adds a sidecar offset index. It can convert responses to revisit records in the same
pass, so deduplicating a crawl shuffles only digests, never payloads.

Tasks stream their files to and from shared storage. Every attempt writes to unique paths, and only
files listed in a returned DataFrame are valid output, so a lost executor at worst leaves orphans.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftgate.llm import warc_format
from driftgate.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    named,
    resolve_location,
    sanitize_utf8,
    slice_text_batches,
)
from driftgate.llm.warc_format import (
    BLANK_LINE,
    DamagedArchive,
    read_block,
    read_header,
)
from driftgate.operators.frames import aggregate
from driftgate.operators.skew import salted_lookup
from driftgate.session import checkpoint

# Roll over to a new archive at this uncompressed size or record count.
MAX_ARCHIVE_BYTES = 1 << 30
MAX_ARCHIVE_RECORDS = 100_000
COMPRESSION_LEVEL = 1
INDEX_SUFFIX = ".index.jsonl"

_GZIP_WINDOW = 31
_ROWS_PER_BATCH = 256
_HTTP_LENGTH = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\r?$")
_WRITTEN_SCHEMA = (
    "archive string, ordinal long, page_id long, record_id string, uri string, date string, "
    "payload_digest string, payload_bytes long"
)
_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, uri string"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)

Row = dict[str, Any]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    max_records: int = MAX_ARCHIVE_RECORDS,
) -> DataFrame:
    """Write pages as response records, compressing each archive as a single gzip stream.

    Returns one row per record: ``archive``, ``ordinal``, ``page_id``, ``record_id``, ``uri``,
    ``date``, ``payload_digest`` and ``payload_bytes``. Null HTML becomes an empty payload and a
    null URL becomes ``about:blank``. Duplicate rows and rows with a null id are still written.
    Extra columns are ignored, and empty input produces no files.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[Row]) -> Iterator[Row]:
        for first in rows:
            yield from _write_archive(
                chain([first], rows), _new_archive_path(output_dir), date, max_records
            )

    projected = pages.select(
        named(id_column).cast("long").alias("page_id"),
        sanitize_utf8(url_column).alias("url"),
        named(html_column).cast("binary").alias("payload"),
    )
    return checkpoint(_map_rows(projected, "payload", write_partition, _WRITTEN_SCHEMA))


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``, or null if absent."""
    return regexp_extract(record_id, "#page=(-?[0-9]+)>$", 1).try_cast("long")


def plan_revisits(manifest: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Find the records with duplicate payloads that can be replaced by revisit records.

    Among identical payloads of at least ``min_bytes``, the highest ``page_id`` remains a response
    (nulls sort lowest). Returns ``archive``, ``ordinal`` and ``original`` for each duplicate.
    """
    eligible = manifest.where(col("payload_bytes") >= min_bytes)
    original_sql = "max(struct(page_id, record_id, uri, date)) AS original"
    groups = aggregate(
        eligible, ["payload_digest"], original_sql, "count(*) AS copies"
    ).where("copies > 1")
    records = eligible.select("payload_digest", "record_id", "archive", "ordinal")
    duplicates = salted_lookup(
        records, groups, ["payload_digest"], spread_by=["record_id"]
    )
    return duplicates.where("record_id != original.record_id").select(
        "archive", "ordinal", "original"
    )


def normalise_archives(
    archives: DataFrame, output_dir: str, revisits: DataFrame | None = None
) -> DataFrame:
    """Rewrite the files listed in the ``archive`` column with one gzip member per record.

    The input may be a single gzip stream or have arbitrary member boundaries. Records of any type
    and size are copied byte for byte, except those listed in ``revisits`` (see ``plan_revisits``).
    Each new file gets a sidecar JSON Lines index with one entry per record.

    Returns ``source``, ``archive`` (the new file) and ``records``. Null and duplicate paths are
    skipped; a corrupt file raises an error that includes its path.
    """
    sources = archives.select("archive").dropna().distinct()
    n_partitions = max(sources.count(), 1)
    if revisits is not None:
        revisits_sql = "collect_list(struct(ordinal, original)) AS revisits"
        sources = sources.join(
            aggregate(revisits, ["archive"], revisits_sql), "archive", "left"
        )

    def rewrite_partition(rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            originals = {
                entry["ordinal"]: entry["original"]
                for entry in row.get("revisits") or ()
            }
            target = _new_archive_path(output_dir)
            record_count = _normalise_archive(row["archive"], target, originals)
            yield {"source": row["archive"], "archive": target, "records": record_count}

    schema = "source string, archive string, records long"
    return checkpoint(
        _map_rows(
            sources.repartition(n_partitions), "archive", rewrite_partition, schema
        )
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Read the indexes of the normalised files listed in the ``archive`` column.

    Returns ``archive``, ``offset``, ``length``, ``record_id``, ``record_type`` and ``uri``.
    """

    def read_partition(rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            filesystem, path = resolve_location(row["archive"] + INDEX_SUFFIX)
            with io.BufferedReader(filesystem.open_input_stream(path)) as lines:
                yield from ({**json.loads(line), **row} for line in lines)

    return _map_rows(
        archives.select("archive"), "archive", read_partition, _INDEX_SCHEMA
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read and decompress only the records referenced by the given ``read_index`` rows.

    Returns ``record_id``, ``record_type``, ``uri``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` and ``payload``. A response's digest is computed and must match its header. A
    revisit has a null payload and reports the digest and size of the original payload.
    """

    def read_partition(rows: Iterator[Row]) -> Iterator[Row]:
        for archive, entries in groupby(rows, itemgetter("archive")):
            filesystem, path = resolve_location(archive)
            with (
                _wrap_archive_errors(archive),
                filesystem.open_input_file(path) as file,
            ):
                for entry in entries:
                    yield _parse_member(file.read_at(entry["length"], entry["offset"]))

    return _map_rows(
        index.select("archive", "offset", "length"),
        "archive",
        read_partition,
        _RECORDS_SCHEMA,
    )


def _map_rows(
    df: DataFrame, sizing_column: str, partition_fn, schema: str
) -> DataFrame:
    """Pass each partition's rows through ``partition_fn``, which streams them to or from files."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        rows = (
            row
            for batch in slice_text_batches(batches, sizing_column)
            for row in batch.to_pylist()
        )
        for results in _batch_rows(partition_fn(rows)):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return map_batches(df, process_batches, schema)


def _batch_rows(rows: Iterable[Row]) -> Iterator[list[Row]]:
    """Group rows into batches, flushing at the row count or payload size limit."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload") or b"")
        if len(batch) == _ROWS_PER_BATCH or batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _new_archive_path(output_dir: str) -> str:
    return f"{output_dir}/{uuid.uuid4().hex}.warc.gz"


def _open_output_stream(location: str) -> BinaryIO:
    filesystem, path = resolve_location(location)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(
        path, compression=None, buffer_size=warc_format.CHUNK_BYTES
    )


@contextmanager
def _wrap_archive_errors(archive: str) -> Iterator[None]:
    try:
        yield
    except (DamagedArchive, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise DamagedArchive(f"{archive}: {error}") from error


def _write_archive(
    pages: Iterator[Row], archive: str, date: str, max_records: int
) -> Iterator[Row]:
    """Write pages until the size or record limit is reached, yielding a manifest row for each."""
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WINDOW)
    size = 0
    with _open_output_stream(archive) as file:
        for ordinal, page in enumerate(pages):
            payload, page_id = page["payload"] or b"", page["page_id"]
            record_id = f"<urn:uuid:{uuid.uuid4()}{'' if page_id is None else f'#page={page_id}'}>"
            uri = warc_format.as_uri(page["url"] or "about:blank")
            digest = warc_format.payload_digest(payload)
            record = warc_format.build_response_record(
                record_id, uri, date, payload, digest
            )
            file.write(compressor.compress(record))
            size += len(record)
            yield {
                "archive": archive,
                "ordinal": ordinal,
                "page_id": page_id,
                "record_id": record_id,
                "uri": uri,
                "date": date,
                "payload_digest": digest,
                "payload_bytes": len(payload),
            }
            if size >= MAX_ARCHIVE_BYTES or ordinal + 1 >= max_records:
                break
        file.write(compressor.flush())


def _normalise_archive(source: str, target: str, originals: Mapping[int, Row]) -> int:
    filesystem, path = resolve_location(source)
    offset = ordinal = 0
    with (
        _wrap_archive_errors(source),
        filesystem.open_input_stream(path, compression=None) as compressed,
        io.BufferedReader(
            gzip.GzipFile(fileobj=compressed), warc_format.CHUNK_BYTES
        ) as stream,
        _open_output_stream(target) as file,
        _open_output_stream(target + INDEX_SUFFIX) as index,
    ):
        while header := read_header(stream):
            block = read_block(stream, header)
            if ordinal in originals:
                http_header, _ = warc_format.split_http(header, next(block, b""))
                for _ in block:
                    pass
                header, block = warc_format.build_revisit_header(
                    header, http_header, originals[ordinal]
                ), [http_header]
            length = _write_member(file, chain([header.raw], block, [BLANK_LINE]))
            entry = {
                "offset": offset,
                "length": length,
                "record_id": header.fields.get("warc-record-id"),
                "record_type": header.fields.get("warc-type"),
                "uri": header.fields.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            offset, ordinal = offset + length, ordinal + 1
    return ordinal


def _write_member(file: BinaryIO, chunks: Iterable[bytes]) -> int:
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WINDOW)
    bytes_written = sum(file.write(compressor.compress(chunk)) for chunk in chunks)
    return bytes_written + file.write(compressor.flush())


def _parse_member(member: bytes) -> Row:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WINDOW))
    header = read_header(stream)
    http_header, payload = warc_format.split_http(
        header, b"".join(read_block(stream, header))
    )
    record_type = header.fields.get("warc-type")
    algorithm, _, declared_digest = header.fields.get(
        "warc-payload-digest", ""
    ).partition(":")
    if record_type == "revisit":
        length_match = _HTTP_LENGTH.search(http_header)
        digest = declared_digest or None
        size = length_match and int(length_match[1])
        payload = None
    else:
        digest = warc_format.payload_digest(payload)
        size = len(payload)
        is_comparable = algorithm == "sha1" and len(declared_digest) == len(digest)
        if (
            is_comparable
            and "warc-truncated" not in header.fields
            and declared_digest != digest
        ):
            raise DamagedArchive(
                f"the payload of {header.fields.get('warc-record-id')} has changed"
            )
    return {
        "record_id": header.fields.get("warc-record-id"),
        "record_type": record_type,
        "uri": header.fields.get("warc-target-uri"),
        "refers_to": header.fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }
