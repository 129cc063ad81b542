"""Serialise and parse individual WARC 1.1 (ISO 28500) HTTP response and revisit records."""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from dataclasses import dataclass

from barlane.llm.zip_directory import BadArchiveError

GZIP_WBITS = 16 + zlib.MAX_WBITS
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_TERMINATOR = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


@dataclass(frozen=True)
class Record:
    """A WARC record: `headers` keyed by lowercase name, and its block without HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def format_record(
    headers: Mapping[str, object], payload: bytes, payload_size: int
) -> bytes:
    """Serialise a record as a standalone gzip member, omitting headers whose value is None."""
    block = _HTTP_HEADER_TEMPLATE % payload_size + _HEADER_TERMINATOR + payload
    fields = {
        **headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1{lines}".encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        1,
        GZIP_WBITS,
    )


def parse_record(data: bytes) -> Record:
    """Parse the first record in `data`, decompressing it if it is gzipped."""
    try:
        raw = (
            zlib.decompress(data, GZIP_WBITS) if data.startswith(_GZIP_MAGIC) else data
        )
    except zlib.error as error:
        raise BadArchiveError(f"the record cannot be decompressed: {error}") from error
    header_bytes, _, body = raw.partition(_HEADER_TERMINATOR)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    size = headers.get("content-length", "")
    if not (
        version.startswith("WARC/") and size.isdecimal() and int(size) <= len(body)
    ):
        raise BadArchiveError("the bytes are not a whole WARC record")
    block = body[: int(size)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return Record(headers, block.partition(_HEADER_TERMINATOR)[2] if is_http else block)
