"""Locate the members of a ZIP or ZIP64 file with a few range reads, following PKWARE's APPNOTE."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signatures and layouts of the ZIP records; "x" skips unused fields.
_EOCD = b"PK\x05\x06", struct.Struct("<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<16xI12xQQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")

_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 1 << 20


class BadArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a feature that prevents range reads."""


@dataclass(frozen=True)
class ZipMember:
    """A file in a ZIP archive. ``size`` is its compressed size in bytes."""

    name: str
    method: int
    checksum: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data, which requires reading its local header."""
        fixed_size = _LOCAL_HEADER[1].size
        lengths = _unpack(_LOCAL_HEADER, file.read_at(fixed_size, self.header_offset))
        return self.header_offset + fixed_size + sum(lengths)

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the uncompressed content in chunks of up to 1 MiB, then verify its CRC."""
        if self.method not in (STORED, DEFLATED):
            raise BadArchiveError(
                f"{self.name} is compressed by the unknown method {self.method}"
            )
        start, checksum = self.data_offset(file), 0
        raw_chunks = (
            file.read_at(min(_READ_BYTES, self.size - offset), start + offset)
            for offset in range(0, self.size, _READ_BYTES)
        )
        for chunk in (
            raw_chunks
            if self.method == STORED
            else inflate(raw_chunks, -zlib.MAX_WBITS)
        ):
            checksum = zlib.crc32(chunk, checksum)
            yield chunk
        if checksum != self.checksum:
            raise BadArchiveError(f"{self.name} does not match its checksum")


def read_directory(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Parse the central directory and return the members keyed by name."""
    count, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = {}
    for _ in range(count):
        header = _unpack(_CENTRAL_HEADER, directory, pos)
        (
            flags,
            method,
            checksum,
            compressed_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ) = header
        name_start = pos + _CENTRAL_HEADER[1].size
        extra_start = name_start + lengths[0]
        pos = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise BadArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        members[name] = ZipMember(
            name, method, checksum, compressed_size, header_offset
        )
    return members


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in chunks of up to 1 MiB."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        yield decompressor.flush()


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the member count, size and offset of the central directory."""
    locator_size = _ZIP64_EOCD_LOCATOR[1].size
    eocd_size = _EOCD[1].size
    length = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(length, file.size() - length)
    # The archive comment may also contain the signature. The real record's comment ends at EOF.
    pos = len(tail) - eocd_size + 1
    while (pos := tail.rfind(_EOCD[0], 0, max(pos + 3, 0))) >= 0:
        disk, count, size, offset, comment_length = _unpack(_EOCD, tail, pos)
        if pos + eocd_size + comment_length == len(tail):
            break
    else:
        raise BadArchiveError("there is no central directory")
    if pos >= locator_size and tail.startswith(
        _ZIP64_EOCD_LOCATOR[0], pos - locator_size
    ):
        (eocd64_offset,) = _unpack(_ZIP64_EOCD_LOCATOR, tail, pos - locator_size)
        disk, count, size, offset = _unpack(
            _ZIP64_EOCD, file.read_at(_ZIP64_EOCD[1].size, eocd64_offset)
        )
    if disk or offset + size > file.size():
        raise BadArchiveError("the central directory lies outside the file")
    return count, size, offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise BadArchiveError(f"the record {signature!r} is not where it should be")
    return layout.unpack_from(data, offset)
