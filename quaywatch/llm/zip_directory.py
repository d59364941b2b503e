"""Locate the members of a ZIP or ZIP64 archive by reading only the end of the file."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from quaywatch.llm.task_files import RangeReader

# Compression methods, record signatures and record layouts of the ZIP format. Unused fields are
# skipped as padding.
STORED, DEFLATED = 0, 8
_EOCD = b"PK\x05\x06", struct.Struct("<4s6xHIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<4s28xQQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4s4xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")
_EXTRA_64, _SEE_EXTRA_64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 1024 * 1024


class Member(NamedTuple):
    """Metadata for one file in a ZIP archive."""

    name: str
    method: int
    crc32: int
    stored_size: int
    header_offset: int


def _fields(
    record_spec: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> list:
    signature, layout = record_spec
    if len(data) < offset + layout.size or not data.startswith(signature, offset):
        raise ValueError(f"Damaged ZIP file: expected the record {signature!r}")
    return list(layout.unpack_from(data, offset))[1:]


def _locate_central_directory(read: RangeReader, file_size: int) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    (signature, eocd), (locator_signature, locator) = _EOCD, _ZIP64_EOCD_LOCATOR
    tail_size = min(file_size, locator.size + eocd.size + _MAX_COMMENT_BYTES)
    tail = read(file_size - tail_size, tail_size)
    # The signature can also appear in the archive comment. The real record's comment ends at EOF.
    pos = tail_size - eocd.size + 1
    while pos > 0 and (pos := tail.rfind(signature, 0, pos + len(signature) - 1)) >= 0:
        *directory_info, comment_length = _fields(_EOCD, tail, pos)
        if pos + eocd.size + comment_length != tail_size:
            continue
        if pos < locator.size or not tail.startswith(
            locator_signature, pos - locator.size
        ):
            return directory_info
        (offset,) = _fields(_ZIP64_EOCD_LOCATOR, tail, pos - locator.size)
        return _fields(_ZIP64_EOCD, read(offset, _ZIP64_EOCD[1].size))
    raise ValueError("Not a ZIP file, or cut short: it has no end record")


def _iter_zip64_values(extra: bytes) -> Iterator[int]:
    """Yield, in order, the ZIP64 extra field values that replace overflowed 32-bit fields."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _EXTRA_64:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]
    raise ValueError("Damaged ZIP file: a ZIP64 value is missing")


def list_members(read: RangeReader, file_size: int) -> Iterator[Member]:
    """Yield the archive's members in central directory order."""
    num_entries, size, offset = _locate_central_directory(read, file_size)
    directory, pos = read(offset, size), 0
    for _ in range(num_entries):
        flags, method, crc32, stored_size, raw_size, *lengths, header_offset = _fields(
            _DIRECTORY_ENTRY, directory, pos
        )
        name_start = pos + _DIRECTORY_ENTRY[1].size
        extra_start = pos + _DIRECTORY_ENTRY[1].size + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        values64 = _iter_zip64_values(directory[extra_start : extra_start + lengths[1]])
        values32 = (raw_size, stored_size, header_offset)
        _, stored_size, header_offset = (
            next(values64) if value == _SEE_EXTRA_64 else value for value in values32
        )
        yield Member(name, method, crc32, stored_size, header_offset)
        pos = name_start + sum(lengths)


def data_offset(read: RangeReader, member: Member) -> int:
    """Return a member's data offset. Reads the local header, whose length is not stored elsewhere."""
    size = _LOCAL_HEADER[1].size
    name_length, extra_length = _fields(_LOCAL_HEADER, read(member.header_offset, size))
    return member.header_offset + size + name_length + extra_length


def stream_member(read: RangeReader, member: Member) -> Iterator[bytes]:
    """Stream a stored or deflated member in chunks, verifying its checksum at the end."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    decompress = (
        zlib.decompressobj(-zlib.MAX_WBITS).decompress
        if member.method == DEFLATED
        else bytes
    )
    start, checksum = data_offset(read, member), 0
    for offset in range(0, member.stored_size, _READ_BYTES):
        chunk = decompress(
            read(start + offset, min(_READ_BYTES, member.stored_size - offset))
        )
        checksum = zlib.crc32(chunk, checksum)
        yield chunk
    if checksum != member.crc32:
        raise ValueError(f"{member.name} does not match its checksum")
