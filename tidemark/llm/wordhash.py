"""Vectorised words and word shingles of many texts at once.

Words are runs of bytes other than space and tab to carriage return; A-Z are
lower-cased. All words of a chunk of texts are hashed with a handful of array
operations, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def byte_values(fold_case: bool = True) -> np.ndarray:
    """A random number for each byte; A-Z get those of a-z when ``fold_case``."""
    values = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def running(values: np.ndarray) -> np.ndarray:
    """Sums modulo 2**64 of the first 0, 1, 2, ... values."""
    out = np.zeros(len(values) + 1, _U)
    np.cumsum(values, out=out[1:])
    return out


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, _U)
        self.down = np.ones(1, _U)

    def upto(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                p = np.full(n, base, _U)
                p[0] = 1
                setattr(self, name, np.cumprod(p, dtype=_U))


class Words(NamedTuple):
    """Words of some texts: ``hashes`` in order, text ``i`` has ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into chunks of about ``limit`` bytes: (first row, bytes, text offsets).

    A null text counts as empty; a longer text is a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, powers: Powers, values: np.ndarray) -> Words:
    """Hash every word of the texts that ``offsets`` cut from ``data``."""
    n = len(data)
    inside = np.ones(n + 2, bool)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    inside[0] = inside[-1] = False
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers.upto(n + 1)
    sums = running(values[data] * powers.up[:n])
    hashes = mix((sums[stops] - sums[starts]) * powers.down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, stops)


def shingles(found: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's begin.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    h, first = found.hashes, found.first
    n_words = np.diff(first)
    count = np.where(n_words >= width, n_words - width + 1, (n_words > 0).astype(np.int64))
    begin = np.concatenate([[0], np.cumsum(count)])
    factor = mix(np.arange(11, 11 + width, dtype=_U)) | _U(1)
    rolled = np.zeros(max(0, len(h) - width + 1), _U)
    for i in range(width):
        rolled += h[i:len(h) - width + 1 + i] * factor[i]
    text = np.repeat(np.arange(len(count)), count)
    at = first[text] + np.arange(begin[-1]) - begin[text]
    out = np.zeros(begin[-1], _U)
    long = n_words[text] >= width
    out[long] = rolled[at[long]]
    for i in np.flatnonzero((n_words > 0) & (n_words < width)):
        own = h[first[i]:first[i + 1]]
        out[begin[i]] = (own * factor[:len(own)]).sum(dtype=_U) + _U(len(own))
    return mix(out), begin


class Shingler:
    """Distinct shingles of the texts of Arrow columns."""

    def __init__(self, width: int = SHINGLE_WORDS) -> None:
        self.width, self.powers, self.values = width, Powers(), byte_values()

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        return words(data, offsets, self.powers, self.values)

    def sets(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, distinct shingles text by text in rising order, where each text's begin)."""
        for row, data, offsets in text_chunks(column):
            h, begin = shingles(self.words(data, offsets), self.width)
            for a, b in zip(begin[:-1], begin[1:]):
                h[a:b].sort()
            keep = np.ones(len(h), bool)
            keep[1:] = h[1:] != h[:-1]
            keep[begin[:-1][np.diff(begin) > 0]] = True
            kept = np.concatenate([[0], np.cumsum(keep)])
            yield row, h[keep], kept[begin]
