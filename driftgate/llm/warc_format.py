"""Read and write individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
# The standard profile URI for a revisit whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_BYTES = 1 << 20
MAX_HEAD_BYTES = 64 << 20


class DamagedArchive(ValueError):
    """Raised when an archive contains truncated or corrupt records."""


class RecordHeader(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lower-case name."""

    raw: bytes
    fields: dict[str, str]

    @classmethod
    def of(cls, fields: Mapping[str, object]) -> RecordHeader:
        lines = (f"{name}: {value}".encode() for name, value in fields.items())
        raw = b"\r\n".join((VERSION, *lines)) + BLANK_LINE
        return cls(raw, {name.lower(): str(value) for name, value in fields.items()})

    def changed(self, fields: Mapping[str, object], dropped: str) -> RecordHeader:
        """Return a copy of the header with ``fields`` set and the ``dropped`` field removed."""
        excluded = {name.lower() for name in (*fields, dropped)}
        retained = {
            name: value
            for name, value in _fields(self.raw)
            if name.lower() not in excluded
        }
        return RecordHeader.of({**retained, **fields})


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in upper-case Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def as_uri(url: str) -> str:
    """Percent-encode characters not allowed in a header URI, such as spaces and line breaks."""
    return quote(url, safe=string.punctuation)


def build_response_record(
    record_id: str, uri: str, date: str, payload: bytes, digest: str
) -> bytes:
    """Build a complete response record for an HTML page with HTTP status 200."""
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(payload),
    }
    return b"".join((RecordHeader.of(fields).raw, http_header, payload, BLANK_LINE))


def build_revisit_header(
    header: RecordHeader, http_header: bytes, original: Mapping[str, str]
) -> RecordHeader:
    """Build the header for a revisit of ``original`` whose block contains only ``http_header``."""
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
        "Content-Length": len(http_header),
    }
    return header.changed(fields, dropped="WARC-Block-Digest")


def split_http(header: RecordHeader, block: bytes) -> tuple[bytes, bytes]:
    """Split a record's block into its HTTP header (empty if absent) and its payload."""
    if not header.fields.get("content-type", "").startswith("application/http"):
        return b"", block
    http_header, separator, payload = block.partition(BLANK_LINE)
    return http_header + separator, payload


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record's header, or return None at the end of the archive."""
    while (line := stream.readline(MAX_HEAD_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise DamagedArchive(f"a record starts with {line[:20]!r}")
    lines = [line]
    remaining_bytes = MAX_HEAD_BYTES - len(line)
    while line not in (b"\r\n", b"\n"):
        lines.append(line := stream.readline(remaining_bytes))
        if not line:
            raise DamagedArchive(
                "a header is cut off" if remaining_bytes else "a header does not end"
            )
        remaining_bytes -= len(line)
    raw = b"".join(lines)
    header = RecordHeader(raw, {name.lower(): value for name, value in _fields(raw)})
    if not header.fields.get("content-length", "").isdecimal():
        raise DamagedArchive("a record has no length")
    return header


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the block after ``header`` in chunks, so that a record need not fit in memory."""
    remaining_bytes = int(header.fields["content-length"])
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))):
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes or stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise DamagedArchive("a record is not as long as its header says")


def _fields(raw: bytes) -> list[tuple[str, str]]:
    unfolded = raw.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    parts = (line.partition(":") for line in unfolded.split("\n")[1:])
    return [(name.strip(), value.strip()) for name, colon, value in parts if colon]
