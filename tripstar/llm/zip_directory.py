"""List and read the members of a ZIP or ZIP64 archive using range reads, without extracting it."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record signatures and layouts. Unused fields are skipped with "x" pad bytes.
_END_SIGNATURE = b"PK\x05\x06"
_END = struct.Struct("<4s6xHIIH")
_LOCATOR_SIGNATURE = b"PK\x06\x07"
_LOCATOR = struct.Struct("<4s4xQ4x")
_END64_SIGNATURE = b"PK\x06\x06"
_END64 = struct.Struct("<4s28xQQQ")
_ENTRY_SIGNATURE = b"PK\x01\x02"
_ENTRY = struct.Struct("<4s4xHH4xIIIHHH8xI")
_LOCAL_SIGNATURE = b"PK\x03\x04"
_LOCAL = struct.Struct("<4s22xHH")
_EXTRA, _ZIP64_EXTRA_ID = struct.Struct("<HH"), 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF

_READ_CHUNK_BYTES = 1 << 16


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is corrupt or unsupported."""


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    crc32: int
    size: int
    stored_size: int
    header_offset: int


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset < 0 or length < 0 or offset + length > file.size():
        raise ArchiveError(f"bytes {offset} to {offset + length} lie outside the file")
    return file.read_at(length, offset)


def _unpack(
    layout: struct.Struct, signature: bytes, data: bytes, offset: int = 0
) -> tuple:
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise ArchiveError(f"the ZIP record {signature!r} is not where it should be")
    return layout.unpack_from(data, offset)[1:]


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(file.size(), _LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The signature can also appear in the archive comment, so look for the record whose comment ends at EOF.
    pos = tail.rfind(
        _END_SIGNATURE, 0, max(0, tail_size - _END.size + len(_END_SIGNATURE))
    )
    while pos >= 0 and pos + _END.size + _END.unpack_from(tail, pos)[-1] != tail_size:
        pos = tail.rfind(_END_SIGNATURE, 0, pos)
    if pos < 0:
        raise ArchiveError("the file doesn't end like a ZIP file")
    if pos >= _LOCATOR.size and tail.startswith(
        _LOCATOR_SIGNATURE, pos - _LOCATOR.size
    ):
        (offset,) = _unpack(_LOCATOR, _LOCATOR_SIGNATURE, tail, pos - _LOCATOR.size)
        return _unpack(_END64, _END64_SIGNATURE, read_range(file, offset, _END64.size))
    return _unpack(_END, _END_SIGNATURE, tail, pos)[:3]


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with the 64-bit values from the ZIP64 extra field."""
    zip64_values, pos = [], 0
    while pos + _EXTRA.size <= len(extra):
        header_id, size = _EXTRA.unpack_from(extra, pos)
        pos += _EXTRA.size
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = [
                int.from_bytes(extra[i : i + 8], "little")
                for i in range(pos, pos + size - 7, 8)
            ]
        pos += size
    if values.count(_ZIP64_SENTINEL) > len(zip64_values):
        raise ArchiveError("a ZIP64 extra field is missing")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]


def list_members(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Return the members listed in the central directory, keyed by name."""
    n_entries, directory_size, directory_offset = _locate_directory(file)
    directory = read_range(file, directory_offset, directory_size)
    pos = 0
    members = {}
    for _ in range(n_entries):
        (
            flags,
            method,
            crc32,
            stored_size,
            size,
            name_len,
            extra_len,
            comment_len,
            offset,
        ) = _unpack(_ENTRY, _ENTRY_SIGNATURE, directory, pos)
        name_end = pos + _ENTRY.size + name_len
        name = directory[pos + _ENTRY.size : name_end].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        values = _resolve_zip64_values(
            (size, stored_size, offset), directory[name_end : name_end + extra_len]
        )
        members[name] = ZipMember(name, method, crc32, *values)
        pos = name_end + extra_len + comment_len
    return members


def get_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Reads the local header, which can differ in length from the directory entry."""
    name_len, extra_len = _unpack(
        _LOCAL, _LOCAL_SIGNATURE, read_range(file, member.header_offset, _LOCAL.size)
    )
    return member.header_offset + _LOCAL.size + name_len + extra_len


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a stored or deflated member's content in chunks. A CRC mismatch raises only after the last chunk."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    data_offset = get_data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for bytes_read in range(0, member.stored_size, _READ_CHUNK_BYTES):
        chunk = read_range(
            file,
            data_offset + bytes_read,
            min(_READ_CHUNK_BYTES, member.stored_size - bytes_read),
        )
        chunk = chunk if member.method == STORED else decompressor.decompress(chunk)
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise ArchiveError(f"{member.name} fails its checksum")
