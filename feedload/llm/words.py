"""Hashes of the words of many texts at once, computed with numpy over their bytes.

A word's hash depends on its bytes alone, so equal words meet across documents,
tasks and executors without a shared dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20  # bytes hashed at once
BASE = 0x9E3779B97F4A7C15 | 5  # odd, and 5 modulo 8, so its powers repeat as late as they can
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def splitmix(x: np.ndarray) -> np.ndarray:
    """The finishing steps of the splitmix64 generator: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[1])
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_bytes(separators: bytes) -> np.ndarray:
    """A value for each byte: 0 for separators, one value for both cases of A to Z."""
    values = splitmix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


#: Words are runs of anything but ASCII white space.
SPACED = word_bytes(bytes([32, *range(9, 14)]))
#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))

_UP, _DOWN = powers(BASE, PIECE + 1), powers(pow(BASE, -1, 1 << 64), PIECE + 1)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text, a null as an empty one."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else pa.binary()
    return [t or b"" for t in column.cast(kind).to_pylist()]


def word_hashes(texts: list[bytes], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin, with the total at the end."""
    stream = b"\n".join([*texts, b""])
    data = np.frombuffer(stream, np.uint8)
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for a, b in _pieces(data, values):
        own, at = _piece_hashes(values[data[a:b]])
        hashes.append(own)
        starts.append(at + a)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def _pieces(data: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about PIECE bytes that end between words."""
    a = 0
    while a < len(data):
        b = min(a + PIECE, len(data))
        while b < len(data):
            gaps = np.flatnonzero(values[data[max(a, b - 4096) : b]] == 0)
            if len(gaps):
                b = max(a, b - 4096) + int(gaps[-1]) + 1
                break
            b = min(b + 4096, len(data))  # a very long word: go on to its end
        yield a, b
        a = b


def _piece_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.concatenate([[False], codes != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(codes) <= PIECE else (powers(BASE, len(codes)), powers(pow(BASE, -1, 1 << 64), len(codes)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[: len(codes)], dtype=np.uint64)])
    return splitmix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def portions(texts: list[bytes], limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``limit`` bytes, one text at least."""
    return _ranges([len(t) for t in texts], limit)


def slices(batch: pa.RecordBatch, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows of a batch with about ``limit`` bytes of ``text``, so that only those become Python objects at once."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
    for a, b in _ranges(sizes, limit):
        yield batch.slice(a, b - a)


def _ranges(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    a, total = 0, 0
    for i, size in enumerate(sizes):
        if i > a and total + size > limit:
            yield a, i
            a, total = i, 0
        total += size
    if a < len(sizes):
        yield a, len(sizes)
