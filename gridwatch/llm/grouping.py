"""Groups of rows inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def gather(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The indices of all ranges starts[i]:ends[i], one after the other."""
    sizes = ends - starts
    total = int(sizes.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    before = np.cumsum(sizes) - sizes
    return np.arange(total) + np.repeat(starts - before, sizes)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each run of equal keys, also where it spans batches. The
    rows must arrive sorted by ``key``, a long column without nulls."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        start = 0
        for end in edges:
            piece = batch.slice(start, end - start)
            yield pa.Table.from_batches([*held, piece]).combine_chunks() if held else pa.Table.from_batches([piece])
            held, start = [], end
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
