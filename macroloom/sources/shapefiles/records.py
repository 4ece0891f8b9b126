"""Record-level parsing of .shp and .dbf files, per the ESRI Shapefile Technical Description."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

from macroloom.sources.task_files import FileBytes

Content = bytes | FileBytes

SHP_HEADER_BYTES = 100
_RECORD_HEADER_BYTES = 8
_SHP_FILE_CODE, _SHP_VERSION = 9994, 1000
_DBF_BLOCK_BYTES = 32
_DBF_END_OF_FIELDS = b"\r"


class UnreadableError(ValueError):
    """Raised when a file or record cannot be parsed. The message is reported as the reason."""


def shapes_end_offset(content: Content) -> int:
    """Validate a .shp file's header and return the byte offset at which its records end."""
    header = content[:SHP_HEADER_BYTES]
    if len(header) < SHP_HEADER_BYTES:
        raise UnreadableError("invalid header")
    file_code, declared_words = struct.unpack_from(">i20xi", header)
    if (file_code, *struct.unpack_from("<i", header, 28)) != (
        _SHP_FILE_CODE,
        _SHP_VERSION,
    ):
        raise UnreadableError("invalid header")
    return min(len(content), 2 * declared_words)


def iter_shape_offsets(
    content: Content, offset: int = SHP_HEADER_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield the start and end byte offsets of each .shp record, starting at `offset`."""
    end_offset = shapes_end_offset(content)
    while offset < end_offset:
        body_start = offset + _RECORD_HEADER_BYTES
        start = offset
        offset = body_start + 2 * int.from_bytes(
            content[body_start - 4 : body_start], "big"
        )
        yield start, offset


def iter_shape_records(
    content: Content, offset: int = SHP_HEADER_BYTES
) -> Iterator[bytes | None]:
    """Yield each record's content starting at `offset`, or None for a truncated final record."""
    for start, end in iter_shape_offsets(content, offset):
        yield (
            content[start + _RECORD_HEADER_BYTES : end] if end <= len(content) else None
        )


class AttributeHeader(NamedTuple):
    """Record start offsets, plus each field's type code and byte slice, keyed by lowercase name."""

    starts: range
    types: dict[str, bytes]
    places: dict[str, slice]


def read_attribute_header(content: Content) -> AttributeHeader:
    """Parse and validate the header of a dBASE III file."""
    if len(content) <= _DBF_BLOCK_BYTES or ord(content[:1]) & 0b111 != 3:
        raise UnreadableError("invalid header")
    record_count, header_bytes, record_bytes = struct.unpack("<IHH", content[4:12])
    field_types, field_slices, width = {}, {}, 1
    for offset in range(
        _DBF_BLOCK_BYTES, header_bytes - _DBF_BLOCK_BYTES, _DBF_BLOCK_BYTES
    ):
        descriptor = content[offset : offset + _DBF_BLOCK_BYTES]
        if len(descriptor) < _DBF_BLOCK_BYTES or descriptor.startswith(
            _DBF_END_OF_FIELDS
        ):
            break
        name = descriptor[:11].partition(b"\0")[0].decode("latin-1").strip().lower()
        field_types[name], field_slices[name] = descriptor[11:12], slice(
            width, width + descriptor[16]
        )
        width += descriptor[16]
    if not _DBF_BLOCK_BYTES < header_bytes <= len(content) or width > record_bytes:
        raise UnreadableError("invalid header")
    end = min(len(content), header_bytes + record_count * record_bytes)
    return AttributeHeader(
        range(header_bytes, end, record_bytes), field_types, field_slices
    )


def iter_attribute_records(
    content: Content, skip_records: int = 0
) -> Iterator[dict[str, bytes] | None]:
    """Yield each dBASE III record's raw fields, keyed by lowercase name.

    Skips the first `skip_records` records and yields None for a truncated final record.
    """
    offsets, _, field_slices = read_attribute_header(content)
    for start in offsets[skip_records:]:
        record = content[start : start + offsets.step]
        is_complete = len(record) == offsets.step
        yield (
            {name: record[span].strip(b" \0") for name, span in field_slices.items()}
            if is_complete
            else None
        )
