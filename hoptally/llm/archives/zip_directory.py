"""Locate the members of a ZIP or ZIP64 file from its central directory, without reading their data."""

from __future__ import annotations

from collections.abc import Iterator
from struct import calcsize, iter_unpack, unpack_from
from typing import NamedTuple

from pyarrow import NativeFile

from hoptally.llm.archives.warc import CorruptArchive

STORED, DEFLATED = 0, 8

# The signature of each structure in the ZIP specification, and a struct format for the required fields.
_EOCD = b"PK\5\6", "<4s8xIIH"  # directory size and offset, comment length
_ZIP64_LOCATOR = b"PK\6\7", "<4s4xQ4x"  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = b"PK\6\6", "<4s36xQQ"  # directory size and offset
_CENTRAL_DIRECTORY_HEADER = (
    b"PK\1\2",
    "<4s4xHH8xIIHHH8xI",
)  # flags, method, two sizes, three lengths, header offset
_LOCAL_HEADER = b"PK\3\4", "<4s22xHH"  # lengths of name and extra fields
_EXTRA_FIELD = "<HH"
_ZIP64_FIELD = 1
_IN_ZIP64_FIELD = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11


class ZipMember(NamedTuple):
    """A ZIP entry with its compression `method`, data `offset` in the file and compressed `size` in bytes."""

    name: str
    method: int
    offset: int
    size: int


def list_members(file: NativeFile) -> Iterator[ZipMember]:
    directory = file.read_at(*_find_central_directory(file))
    pos = 0
    while pos < len(directory):
        flags, method, size, uncompressed_size, *lengths, header_offset = _unpack(
            _CENTRAL_DIRECTORY_HEADER, directory, pos
        )
        name_length, extra_length, comment_length = lengths
        name_pos = pos + _struct_size(_CENTRAL_DIRECTORY_HEADER)
        extra_pos = name_pos + name_length
        pos = extra_pos + extra_length + comment_length
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchive(f"{name} is encrypted")
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset],
            directory[extra_pos : extra_pos + extra_length],
        )
        # The local header has its own extra fields, so it must be read to find the data offset.
        header_size = _struct_size(_LOCAL_HEADER)
        yield ZipMember(
            name,
            method,
            header_offset
            + header_size
            + sum(_unpack(_LOCAL_HEADER, file.read_at(header_size, header_offset))),
            size,
        )


def _find_central_directory(file: NativeFile) -> list[int]:
    """Return the central directory's size and offset."""
    signature = _EOCD[0]
    eocd_size = _struct_size(_EOCD)
    locator_size = _struct_size(_ZIP64_LOCATOR)
    tail_size = min(file.size(), locator_size + eocd_size + _LONGEST_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also appear in the comment. The real EOCD record is the one whose comment ends at EOF.
    pos = max(len(tail) - eocd_size + 1, 0)
    while (pos := tail.rfind(signature, 0, pos + len(signature) - 1)) >= 0:
        *size_and_offset, comment_length = _unpack(_EOCD, tail, pos)
        if pos + eocd_size + comment_length == len(tail):
            if pos < locator_size or not tail.startswith(
                _ZIP64_LOCATOR[0], pos - locator_size
            ):
                return size_and_offset
            (offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - locator_size)
            return _unpack(_ZIP64_EOCD, file.read_at(_struct_size(_ZIP64_EOCD), offset))
    raise CorruptArchive("the file does not end with a ZIP directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with the values from the ZIP64 extra field."""
    zip64_values, pos = [], 0
    while pos + calcsize(_EXTRA_FIELD) <= len(extra):
        field_id, length = unpack_from(_EXTRA_FIELD, extra, pos)
        pos += calcsize(_EXTRA_FIELD) + length
        if field_id == _ZIP64_FIELD and pos <= len(extra):
            zip64_values = [
                value
                for (value,) in iter_unpack(
                    "<Q", extra[pos - length : pos - length % 8]
                )
            ]
    if len(zip64_values) < values.count(_IN_ZIP64_FIELD):
        raise CorruptArchive("a ZIP64 field is missing")
    return [
        zip64_values.pop(0) if value == _IN_ZIP64_FIELD else value for value in values
    ]


def _struct_size(structure: tuple[bytes, str]) -> int:
    return calcsize(structure[1])


def _unpack(structure: tuple[bytes, str], data: bytes, offset: int = 0) -> list[int]:
    signature, layout = structure
    if not data.startswith(signature, offset) or offset + calcsize(layout) > len(data):
        raise CorruptArchive(f"expected a ZIP structure that begins with {signature!r}")
    return list(unpack_from(layout, data, offset)[1:])
