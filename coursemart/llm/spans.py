"""Vectorized hashing of short byte spans across many texts, avoiding a Python call per span."""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

_CHUNK_BYTES = 1 << 17
# Spans of this many bytes or more are hashed individually.
_LONG_SPAN_BYTES = 32

_CRC_OF_ZEROS = np.array(
    [crc32(bytes(length)) for length in range(_LONG_SPAN_BYTES + 1)], np.uint32
)
# A CRC is linear: each byte adds a term that depends only on its value and offset from the end.
_CRC_TERMS = _CRC_OF_ZEROS[1:, None] ^ np.array(
    [
        [crc32(bytes([byte]) + bytes(offset)) for byte in range(256)]
        for offset in range(_LONG_SPAN_BYTES)
    ],
    np.uint32,
)
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def iter_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield chunks of whole texts, small enough for their working arrays to fit in CPU cache."""
    chunk, chunk_bytes = [], 0
    for text in texts:
        chunk.append(text.as_py())
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def crc32_of_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each ``data[start:end]`` as an unsigned 64-bit integer."""
    values = np.frombuffer(data, np.uint8)
    lengths = ends - starts
    hashes = _CRC_OF_ZEROS.take(lengths, mode="clip")
    pending = np.flatnonzero(lengths < _LONG_SPAN_BYTES)
    for offset, terms in enumerate(_CRC_TERMS):
        pending = pending.compress(lengths.take(pending) > offset)
        if not len(pending):
            break
        hashes[pending] ^= terms.take(values.take(ends.take(pending) - (offset + 1)))
    is_long = lengths >= _LONG_SPAN_BYTES
    hashes[is_long] = list(
        map(crc32, _slice_spans(data, starts[is_long], ends[is_long]))
    )
    return hashes.astype(np.uint64)


def xxh64_of_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``data[start:end]``."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    is_long = ends - starts >= _LONG_SPAN_BYTES
    lengths = np.where(is_long, 0, ends - starts)
    hashes = lengths.astype(np.uint64) + _P5 + seed
    for offset in (0, 8, 16):
        indices = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(uint64_view[starts[indices] + offset] * _P2, 31) * _P1
        hashes[indices] = _rotate_left(hashes[indices] ^ lane, 27) * _P1 + _P4
    indices = np.flatnonzero(lengths & 4 > 0)
    lane = uint64_view[starts[indices] + (lengths[indices] & 24)] & 0xFFFFFFFF
    hashes[indices] = _rotate_left(hashes[indices] ^ lane * _P1, 23) * _P2 + _P3
    for remaining in (3, 2, 1):
        indices = np.flatnonzero(lengths & 3 >= remaining)
        lane = uint64_view[ends[indices] - remaining] & 0xFF
        hashes[indices] = _rotate_left(hashes[indices] ^ lane * _P5, 11) * _P1
    for shift, factor in ((33, _P2), (29, _P3), (32, 1)):
        hashes = (hashes ^ hashes >> shift) * factor
    long_spans = _slice_spans(data, starts[is_long], ends[is_long])
    hashes[is_long] = np.fromiter(
        (xxh64_intdigest(span, seed) for span in long_spans), np.uint64
    )
    return hashes


def _slice_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
