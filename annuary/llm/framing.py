"""Length-prefixed binary records with checksums for corruption detection.

    length (8 bytes) | checksum of the length (4) | payload | checksum of the payload (4)

Integers are little-endian. Each checksum is a masked (rotated and offset) CRC-32, because a plain
CRC is weak on data with embedded CRCs and accepts some runs of zeros.
"""

import zlib
from collections.abc import Iterator
from typing import BinaryIO

_LENGTH_SIZE = 8
_CHECKSUM_SIZE = 4
_HEADER_SIZE = _LENGTH_SIZE + _CHECKSUM_SIZE
_MASK_OFFSET = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def encode_record(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_LENGTH_SIZE, "little")
    return b"".join([length, _checksum(length), payload, _checksum(payload)])


def decode_record(record: bytes) -> bytes:
    """Validate exactly one record and return its payload."""
    end = _HEADER_SIZE + _payload_size(record[:_HEADER_SIZE])
    payload = record[_HEADER_SIZE:end]
    if record[end:] != _checksum(payload):
        raise CorruptRecordError("the payload doesn't match its checksum")
    return payload


def iter_payloads(stream: BinaryIO) -> Iterator[bytes]:
    """Yield every payload in a file sequentially, for readers without an index."""
    while header := stream.read(_HEADER_SIZE):
        yield decode_record(
            header + stream.read(_payload_size(header) + _CHECKSUM_SIZE)
        )


def _payload_size(header: bytes) -> int:
    length = header[:_LENGTH_SIZE]
    if header[_LENGTH_SIZE:] != _checksum(length):
        raise CorruptRecordError("the length doesn't match its checksum")
    return int.from_bytes(length, "little")


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_SIZE, "little")
