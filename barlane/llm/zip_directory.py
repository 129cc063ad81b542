"""Locate ZIP members through the central directory, using only range reads.

Record layouts follow the PKWARE application note, sections 4.3 and 4.5.3.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_READ_CHUNK_BYTES = 1 << 20


class BadArchiveError(ValueError):
    """Raised when an archive is malformed or unsupported."""


@dataclass(frozen=True)
class _RecordFormat:
    """A ZIP record type: its signature and a struct layout that skips unused fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise BadArchiveError(
                f"a record with the signature {self.signature!r} is missing"
            )
        return struct.unpack_from(self.layout, data, offset)


_EOCD = _RecordFormat(b"PK\x05\x06", "<4x H 4x H I I H")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8x Q 4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<16x I 12x Q Q Q")
_DIRECTORY_ENTRY = _RecordFormat(b"PK\x01\x02", "<8x H H 4x I I I H H H 8x I")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26x H H")


@dataclass(frozen=True)
class Member:
    """A central directory entry. `packed_size` bytes follow the local header at offset `header`."""

    name: str
    method: int
    crc: int
    size: int
    packed_size: int
    header: int


def read_range(file: pa.NativeFile, position: int, size: int) -> bytes:
    """Read exactly `size` bytes starting at `position`."""
    if position < 0 or position + size > file.size():
        raise BadArchiveError(f"{size} bytes at {position} lie outside the file")
    return file.read_at(size, position)


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the entries of the central directory."""
    entry_count, size, position = _locate_central_directory(file)
    directory = read_range(file, position, size)
    offset = 0
    for _ in range(entry_count):
        flags, method, crc, packed_size, size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.fields(directory, offset)
        )
        name_offset = offset + _DIRECTORY_ENTRY.size
        extra_offset = name_offset + lengths[0]
        offset = name_offset + sum(lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise BadArchiveError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        yield Member(
            name,
            method,
            crc,
            *_resolve_zip64_values([size, packed_size, header_offset], extra),
        )


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset. Its local header and directory entry may differ in length."""
    header_size = _LOCAL_HEADER.size
    lengths = _LOCAL_HEADER.fields(read_range(file, member.header, header_size))
    return member.header + header_size + sum(lengths)


def content(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise BadArchiveError(f"{member.name} uses compression method {member.method}")
    decompress = (
        zlib.decompressobj(-zlib.MAX_WBITS).decompress if member.method else bytes
    )
    start, crc = read_data_offset(file, member), 0
    for offset in range(0, member.packed_size, _READ_CHUNK_BYTES):
        chunk = decompress(
            read_range(
                file,
                start + offset,
                min(_READ_CHUNK_BYTES, member.packed_size - offset),
            )
        )
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise BadArchiveError(f"{member.name} does not match its CRC")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    eocd_size = _EOCD.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature. The real EOCD's comment ends at EOF.
    eocd_offset = max(len(tail) - eocd_size + 1, 0)
    while (eocd_offset := tail.rfind(_EOCD.signature, 0, eocd_offset + 3)) >= 0:
        disk, entry_count, size, position, comment_size = _EOCD.fields(
            tail, eocd_offset
        )
        if eocd_offset + eocd_size + comment_size == len(tail):
            break
    else:
        raise BadArchiveError("there is no end of a central directory")
    if eocd_offset >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, eocd_offset - locator_size
    ):
        (zip64_eocd_offset,) = _ZIP64_LOCATOR.fields(tail, eocd_offset - locator_size)
        record = read_range(file, zip64_eocd_offset, _ZIP64_EOCD.size)
        disk, entry_count, size, position = _ZIP64_EOCD.fields(record)
    if disk:
        raise BadArchiveError("the archive is split over several files")
    return entry_count, size, position


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Return `values`, reading any that overflowed 32 bits from the ZIP64 extra field."""
    overflow_count = values.count(_SEE_ZIP64)
    offset = 0
    while overflow_count and offset + 4 + 8 * overflow_count <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, offset + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        offset += 4 + size
    return values
