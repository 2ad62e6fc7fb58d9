"""Words of Arrow text columns as 64-bit hashes, computed on the column's own bytes.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z are lower-cased first. A hash is a polynomial in the word's bytes, so every word of a block is
hashed with a few array operations and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19  # bytes hashed at once: bounds the working memory, whatever the length of a text
_SPANS = 1 << 15  # spans copied at once
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
EXACT = _BYTE.copy()  # tells upper from lower case
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    out[0] = 1
    np.multiply.accumulate(np.full(n - 1, base, np.uint64), out=out[1:])
    return out


_UP = _powers(_BASE, BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits; one to one."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows in them; NULL counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def row_slices(texts: pa.Array, most: int = 2 * BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges (start, stop) whose texts have about `most` bytes together, or that hold one longer text."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1
        stop = min(len(texts), max(start + 1, stop))
        yield start, stop
        start = stop


def _block_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _UP[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = _BYTE) -> np.ndarray:
    """Hashes of byte spans [start, end) in order. A span of more than BLOCK bytes is hashed part by part."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = int(np.searchsorted(ends, origin + BLOCK, "right"))
        if last == first:
            whole = 0
            for at in range(origin, ends[first], BLOCK):
                part = data[at: min(at + BLOCK, ends[first])]
                whole = (whole * _BASE + int(_block_hashes(part, np.array([0]), np.array([len(part)]), table)[0])) & _MASK
            hashes[first] = whole
            last = first + 1
        else:
            hashes[first:last] = _block_hashes(data[origin: ends[last - 1]], starts[first:last] - origin,
                                               ends[first:last] - origin, table)
        first = last
    return hashes


@dataclass
class Words:
    """Words of consecutive rows: their hashes, byte spans in `data`, and the n + 1 word offsets of the rows."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words(texts: pa.Array) -> Words:
    """Split and hash the words of every row."""
    data, offsets = text_bytes(texts)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a word starts or ends before this byte
    if len(data):
        edge[0], edge[-1] = inside[0], inside[-1]
        edge[1:-1] = inside[1:] != inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = np.unique(cuts[inside[cuts] & inside[cuts - 1]]) if len(cuts) else cuts  # rows that touch
    marks = np.flatnonzero(edge)
    if len(joined):
        marks = np.sort(np.concatenate([marks, joined, joined]))
    starts, ends = marks[0::2], marks[1::2]
    return Words(data, span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut spans longer than `most` bytes between characters: starts and ends of the parts, and each part's span."""
    count = np.maximum(1, -(-(ends - starts) // most))
    span = np.repeat(np.arange(len(starts)), count)
    number = np.arange(len(span)) - np.repeat(np.cumsum(count) - count, count)
    begin = starts[span] + number * most
    for _ in range(3):  # a character has up to three bytes after its first
        begin = begin - ((number > 0) & ((data[np.minimum(begin, len(data) - 1)] & 0xC0) == 0x80))
    last = np.append(number[1:] == 0, True) if len(number) else number.astype(bool)
    end = np.where(last, ends[span], np.append(begin[1:], 0)) if len(begin) else begin
    return begin, end, span


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copy byte spans one after the other: their bytes and the n + 1 offsets."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    out = np.empty(offsets[-1], data.dtype)
    for a in range(0, len(starts), _SPANS):  # the places of bytes take many times the space of the bytes
        b = min(a + _SPANS, len(starts))
        out[offsets[a]: offsets[b]] = data[np.arange(offsets[a], offsets[b]) + np.repeat(starts[a:b] - offsets[a:b], ends[a:b] - starts[a:b])]
    return out, offsets


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words in order; a shorter text is one run, no words give none."""
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k: len(hashes) - width + 1 + k]
    return mix(total + np.uint64(width))
