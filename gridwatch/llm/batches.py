"""Vectorised text helpers for Arrow batches: words, hashes and slices.

Everything here works on one slice of a column of texts as a flat array of
UTF-8 bytes, so a batch of documents costs a few numpy passes and no loop over
words. A word is a run of bytes other than space and 0x09 to 0x0D; UTF-8
continuation bytes are never white space, so byte and character rules agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler with good avalanche (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def byte_slices(
    column: pa.Array | pa.ChunkedArray, most_bytes: int = 1 << 20
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about ``most_bytes`` bytes, at least one row each.

    Yields (first row, offsets, bytes): row i of the slice is
    ``bytes[offsets[i]:offsets[i + 1]]``. Nulls are empty rows. A text longer
    than ``most_bytes`` is a slice of its own, never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], values[offsets[row] : offsets[end]]
        row = end


def words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each row) of all words of a slice; words never cross rows."""
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edge = inside[1:] != inside[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    cut = inner[inside[inner] & inside[inner + 1]]  # a word that would run on into the next row
    starts = np.flatnonzero(edge & inside[1:])
    ends = np.flatnonzero(edge & inside[:-1])
    if len(cut):
        cut = np.unique(cut)
        starts, ends = np.sort(np.concatenate((starts, cut))), np.sort(np.concatenate((ends, cut)))
    return starts, ends, np.searchsorted(starts, offsets)


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z, every other byte as it is."""
    return _LOWER[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes.

    A prefix sum of byte * base**position gives every word's polynomial hash
    at once; multiplying by the inverse power removes its position.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((mix(np.arange(1, 257, dtype=np.uint64)))[data] * powers(_BASE, len(data)), out=total[1:])
    back = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)[starts]
    return mix((total[ends] - total[starts]) * back + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word shingles and the row of each.

    A row with fewer than n words but at least one has its whole word
    sequence as its only shingle; a row without words has none.
    """
    rows = len(first) - 1
    counts = np.diff(first)
    owner = np.repeat(np.arange(rows), counts)
    found, where = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    if len(hashes) >= n:
        keep = owner[: len(hashes) - n + 1] == owner[n - 1 :]
        joined = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
        for i in range(n):
            joined = mix(joined + hashes[i : len(hashes) - n + 1 + i])
        found, where = joined[keep], owner[: len(joined)][keep]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        joined = np.zeros(len(short), dtype=np.uint64)
        for i in range(n - 1):
            has = counts[short] > i
            joined[has] = mix(joined[has] + hashes[first[short[has]] + i])
        found = np.concatenate((found, mix(joined + counts[short].astype(np.uint64))))
        where = np.concatenate((where, short))
        order = np.argsort(where, kind="stable")
        found, where = found[order], where[order]
    return found, where


def shingle_sets(column: pa.Array | pa.ChunkedArray, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bounds, values) by slice: row i's distinct shingle
    hashes, ascending, are ``values[bounds[i]:bounds[i + 1]]``."""
    for row, offsets, data in byte_slices(column):
        data = lower(data)
        starts, ends, first = words(offsets, data)
        found, where = shingles(word_hashes(data, starts, ends), first, n)
        order = np.lexsort((found, where))
        found, where = found[order], where[order]
        fresh = np.ones(len(found), dtype=bool)
        fresh[1:] = (found[1:] != found[:-1]) | (where[1:] != where[:-1])
        found, where = found[fresh], where[fresh]
        yield row, np.searchsorted(where, np.arange(len(offsets))), found
