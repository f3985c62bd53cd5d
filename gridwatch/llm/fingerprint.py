"""Short fingerprints of texts that tell how much two texts have in common.

One-permutation MinHash: every five-word shingle is hashed once and falls into
one of ``BINS`` bins, which keeps the least hash it gets. An empty bin takes
over the value of another one, visited in an order that is fixed for each bin
and random otherwise, so that any filled bin is equally likely (optimal
densification). Only the lowest bits of a value's hash are stored: one
hexadecimal digit per bin.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridwatch.llm.batches import byte_slices, lower, mix, shingles, word_hashes, words

SHINGLE = 5
BINS = 512
BITS = 4

_DIGITS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)

# Filled bins that are looked at together; bounds the memory of a step.
_TOGETHER = 4096


@functools.cache
def _visits() -> np.ndarray:
    """visits[j, i]: when bin i looks at bin j, times BINS, plus j."""
    order = np.random.default_rng(1).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
    return (order * BINS + np.arange(BINS)).T.astype(np.int32).copy()


def _fill(least: np.ndarray, empty: np.ndarray) -> None:
    """Give the empty bins of each row the value of the first filled bin they visit."""
    some = np.flatnonzero(empty.any(axis=1))
    sizes = BINS - empty[some].sum(axis=1)
    done = 0
    while done < len(some):
        here = some[done : done + max(1, int(np.searchsorted(np.cumsum(sizes[done:]), _TOGETHER, side="right")))]
        row, filled = np.nonzero(~empty[here])
        first = np.searchsorted(row, np.arange(len(here)))
        source = np.minimum.reduceat(_visits()[filled], first, axis=0) % BINS
        least[here] = np.where(empty[here], np.take_along_axis(least[here], source, axis=1), least[here])
        done += len(here)


def _fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for _, offsets, data in byte_slices(texts):
        data = lower(data)
        starts, ends, first = words(offsets, data)
        found, row = shingles(word_hashes(data, starts, ends), first, SHINGLE)
        rows = len(offsets) - 1
        has = np.bincount(row, minlength=rows) > 0
        place = (np.cumsum(has) - 1)[row] * BINS + (found % np.uint64(BINS)).astype(np.int64)
        least = np.full(has.sum() * BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(least, place, found // np.uint64(BINS))
        least = least.reshape(-1, BINS)
        _fill(least, least == np.iinfo(np.uint64).max)
        # Mixed with the bin's number, or different texts with few shingles could agree in all bins by chance.
        digits = _DIGITS[(mix(least + np.arange(BINS, dtype=np.uint64)) % np.uint64(1 << BITS)).astype(np.int64)]
        bounds = np.append(0, np.cumsum(has * BINS)).astype(np.int32)
        out.append(pa.StringArray.from_buffers(rows, pa.py_buffer(bounds), pa.py_buffer(digits.tobytes())))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    def digits(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = list(byte_slices(column, 1 << 62))
        return (parts[0][1], parts[0][2]) if parts else (np.zeros(1, np.int64), np.zeros(0, np.uint8))

    (a_bounds, a), (b_bounds, b) = digits(left), digits(right)
    has_a, has_b = np.diff(a_bounds) > 0, np.diff(b_bounds) > 0
    both = has_a & has_b
    a, b = a.reshape(-1, BINS)[both[has_a]], b.reshape(-1, BINS)[both[has_b]]
    chance = 1 / (1 << BITS)
    like = np.where(has_a | has_b, 0.0, 1.0)
    like[both] = np.maximum(0.0, ((a == b).mean(axis=1) - chance) / (1 - chance))
    return pa.array(like)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: a string of ``BINS`` hexadecimal digits.

    Words are what white space leaves apart, with A-Z in lower case. A text of fewer than five
    words counts as one shingle. Null, empty and blank texts have an empty fingerprint.
    Equal texts have equal fingerprints, and texts of any length are read whole.
    """
    return F.arrow_udf(_fingerprints, T.StringType())(text)


def likeness(left: Column, right: Column) -> Column:
    """The estimated share of shingles that two texts have in common, from 0 to 1.

    That is the share of equal digits, less those that are equal by chance. Two
    empty fingerprints are alike (1), an empty and another one aren't (0); a
    null counts as empty. The standard error is about 0.02 between texts of some length.
    """
    return F.arrow_udf(_likeness, T.DoubleType())(left, right)
