"""Vectorised hashing of the words of many texts at once.

A batch of texts is one run of UTF-8 bytes. A word's hash is the difference of
two prefix sums over those bytes (a polynomial hash modulo 2**64), so a whole
batch is hashed by a few numpy operations and no word is ever made a Python
string. Hashes have 64 bits: two given words or shingles collide with a
probability of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240613)
BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)

#: Bytes hashed per step; keeps the working arrays small and in cache.
CHUNK = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_LOWER_CODES = BYTE_CODES[_LOWER]

#: True for bytes of words; the others are space and the controls 9 to 13.
WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_powers: dict[str, np.ndarray] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        _powers["up"] = _power_series(_BASE, n)
        _powers["down"] = _power_series(_INVERSE, n)
    return _powers["up"], _powers["down"]


def _power_series(base: int, n: int) -> np.ndarray:
    series = np.full(n, base, dtype=np.uint64)
    series[0] = 1
    return np.multiply.accumulate(series)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are evenly spread."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of ordered pairs of hashes."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of each text in them
    (one more than there are texts). A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; no run crosses a bound."""
    if not len(inside):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    cut = np.zeros(len(inside) + 1, dtype=bool)
    cut[bounds] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | cut[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each byte range; the ranges are in order and don't overlap.
    With ``lower``, A to Z count as a to z."""
    codes = _LOWER_CODES if lower else BYTE_CODES
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + CHUNK, side="right")))
        if ends[j - 1] - first > CHUNK:  # one range longer than a chunk
            out[i] = _long_range(data[first : ends[i]], codes)
            i += 1
            continue
        up, down = power_tables(CHUNK)
        part = codes[data[first : ends[j - 1]]]
        part *= up[: len(part)]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part, out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * down[a % CHUNK]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def _long_range(data: np.ndarray, codes: np.ndarray) -> np.uint64:
    up, _ = power_tables(CHUNK)
    total = 0
    for at in range(0, len(data), CHUNK):
        part = codes[data[at : at + CHUNK]]
        total += int((part * up[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at, 2**64)
    return np.uint64(total % 2**64)


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the bounds of each text's words."""
    data, offsets = text_bytes(column)
    starts, ends = spans(WORD_BYTE[data], offsets)
    return range_hashes(data, starts, ends, lower), np.searchsorted(starts, offsets)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item, the text that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def windows(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words within a text, and the bounds of each
    text's runs. A text with fewer words has none."""
    size = np.diff(bounds)
    runs = np.maximum(size - n + 1, 0)
    new = np.concatenate(([0], np.cumsum(runs)))
    total = len(hashes) - n + 1
    if total <= 0 or not new[-1]:
        return np.zeros(0, dtype=np.uint64), new
    out = hashes[:total].copy()
    for k in range(1, n):
        out = combine(out, hashes[k : k + total])
    at = np.arange(new[-1]) - np.repeat(new[:-1], runs) + np.repeat(bounds[:-1], runs)
    return out[at], new


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``most`` text bytes, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def squeezed(values: np.ndarray) -> bytes:
    """64-bit values, compressed by the place of their bytes."""
    return len(values).to_bytes(8, "little") + pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unsqueezed(data: bytes, kind: type) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    raw = pa.decompress(data[8:], 8 * n, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(8, n).T).view(kind).ravel()


def by_part(block: int, table: str, parts: int, hashes: np.ndarray, *values: np.ndarray) -> list[tuple]:
    """Rows that carry sorted hashes and their values to the parts they fall in."""
    part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
    return [(block, int(part[a]), table, squeezed(np.diff(hashes[a:b], prepend=np.uint64(0))), *(squeezed(v[a:b]) for v in values)) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]
