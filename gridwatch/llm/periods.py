"""Stretches of a text that repeat with a fixed period, and the text without the repeats.

Words that equal the word ``q`` places later form stretches; a long enough one
is a run of period ``q``. Periods are searched octave by octave. For periods
from B to 2B, boundaries stand B words apart, and any stretch that matters
covers all words between two of them. So each boundary is compared with the
words B to 2B further on, and from those that match for B words the matches
are followed to both sides (the Z-function at the boundary, forwards and
backwards). Long texts are cut into overlapping tiles for each octave, which
are searched apart; what they find is joined by text and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.llm.batches import byte_slices, mix, word_hashes, words
from gridwatch.llm.grouping import gather
from gridwatch.llm.storage import Scratch

# A run has at least this many words and periods.
SHORTEST = 24
TIMES = 3

# Words between the boundaries of the first octave, which has the periods 1 to 15. In the shortest runs
# words match for 16 words or more, so they cover all 8 between two boundaries.
FIRST = 8

# Texts of more bytes are cut into tiles of at least so many words.
LONG_TEXT = 4 << 20
TILE = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_PIECES = "array<struct<period: bigint, low: bigint, high: bigint>>"
_RUNS = "array<struct<start: bigint, period: bigint, length: bigint>>"

# What the first search finds in a text: no run, some, or that it is a long one for the tiles.
NONE, SOME, LONG = range(3)


def _line_up(hashes: np.ndarray, first: np.ndarray, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """All rows' words in one array, with a value of its own before each row and
    after the last, and the place of each row's first word."""
    rows = len(first) - 1
    places = first[:-1] + np.arange(rows) + 1
    line = mix(np.arange((len(hashes) + rows) // largest * largest + 2 * largest + 1, dtype=np.uint64) + _ODD)
    line[np.arange(len(hashes)) + np.repeat(np.arange(rows), np.diff(first)) + 1] = hashes
    return line, places


def _stretches(line: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, end, period) of stretches in which every word equals the one a
    period later, for the octaves from ``low`` to ``high``. A long stretch comes
    in several pieces that touch or overlap."""
    names, found = [line], []  # names[k] identifies the 2**k words from each place on
    size = FIRST
    while size <= high:
        while 1 << (len(names) - 1) < size:
            step = 1 << (len(names) - 1)
            longer = names[-1].copy()
            longer[:-step] = mix(longer[:-step] * _ODD + names[-1][step:])
            names.append(longer)
        if size >= low:
            blocks = names[-1][: len(line) // size * size].reshape(-1, size)
            at, more = np.nonzero(blocks[1:] == blocks[:-1, :1])
            at, period = at * size, more + size
            if size == FIRST:
                near, less = np.nonzero(blocks[:, 1:] == blocks[:, :1])
                at, period = np.append(at, near * size), np.append(period, less + 1)
            start, end = at.copy(), at + size
            for k in range(len(names) - 2, -1, -1):
                end += (names[k][end] == names[k][end + period]).astype(np.int64) << k
                before = np.maximum(start - (1 << k), 0)
                start -= ((start >= 1 << k) & (names[k][before] == names[k][before + period])).astype(np.int64) << k
            found.append((start, end, period))
        size *= 2
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _joined(row: np.ndarray, period: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of the same row and period that touch or overlap, as one."""
    order = np.lexsort((end, start, period, row))
    row, period, start, end = (c[order] for c in (row, period, start, end))
    fresh = np.ones(len(row), dtype=bool)
    fresh[1:] = (row[1:] != row[:-1]) | (period[1:] != period[:-1]) | (start[1:] > end[:-1])
    last = np.append(np.flatnonzero(fresh)[1:] - 1, len(row) - 1)[: fresh.sum()]
    return row[fresh], period[fresh], start[fresh], end[last]


def _search(column: pa.Array) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """(first row, (row, period, start, end)) of the runs in slices of texts; each text is one tile for all octaves."""
    for at, offsets, data in byte_slices(column):
        starts, ends, first = words(offsets, data)
        longest = int(np.diff(first).max(initial=0))
        if longest < SHORTEST:
            continue
        line, places = _line_up(word_hashes(data, starts, ends), first, 1 << (longest // TIMES).bit_length())
        start, end, period = _stretches(line, 1, longest // TIMES)
        row = np.searchsorted(places, start, side="right") - 1
        inside = row == np.searchsorted(places, start + period, side="right") - 1
        row, period, start, end = _joined(row[inside], period[inside], start[inside], end[inside])
        long = end - start + period >= np.maximum(SHORTEST, TIMES * period)
        row, period, start, end = row[long], period[long], start[long], end[long]
        # Multiples of a period cover the same words.
        order = np.lexsort((period, end + period, start))
        row, period, start, end = (c[order] for c in (row, period, start, end))
        fresh = np.ones(len(row), dtype=bool)
        fresh[1:] = (start[1:] != start[:-1]) | ((end + period)[1:] != (end + period)[:-1])
        row, period, start, end = row[fresh], period[fresh], start[fresh], end[fresh]
        yield at, (row, period, start - places[row], end - places[row])


def _search_texts(long_text: int):
    """Add ``kind`` and ``pieces`` to each text. Long ones are left to the tiles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            long = pc.fill_null(pc.greater(pc.binary_length(text), long_text), False)
            none = np.zeros(0, dtype=np.int64)
            found = [(none,) * 4] + [(at + row, *more) for at, (row, *more) in _search(pc.if_else(long, "", text))]
            row, period, low, high = (np.concatenate(c) for c in zip(*found))
            counts = np.bincount(row, minlength=batch.num_rows)
            pieces = pa.StructArray.from_arrays([pa.array(period), pa.array(low), pa.array(high)], ["period", "low", "high"])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pieces)
            kind = np.where(long.to_numpy(zero_copy_only=False), LONG, np.where(counts > 0, SOME, NONE)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(kind)], [*batch.schema.names, "pieces", "kind"])

    return run


def _cut_tiles(tile: int):
    """Each text's words in overlapping tiles, anew for each octave of periods."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, offsets, data in byte_slices(batch.column("text"), 1):
                starts, ends, _ = words(offsets, data)
                hashes = word_hashes(data, starts, ends)
                size = FIRST
                while size <= len(hashes) // TIMES:
                    step = -(-max(tile, 4 * size) // size) * size
                    for start in range(0, len(hashes), step):
                        low = max(0, start - size)
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("row").slice(at, 1),
                                pa.array([size]),
                                pa.array([low]),
                                pa.array([hashes[low : start + step + 4 * size].tobytes()], pa.binary()),
                            ],
                            ["row", "size", "start", "words"],
                        )
                    size *= 2

    return run


def _search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, size, low, tile in zip(*(c.to_pylist() for c in batch.columns)):
            hashes = np.frombuffer(tile, dtype=np.uint64)
            line, places = _line_up(hashes, np.array([0, len(hashes)]), 2 * size)
            start, end, period = _stretches(line, size, size)
            _, period, start, end = _joined(np.zeros(len(start), np.int64), period, start, end)
            moved = low - places[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(start), row)), pa.array(period), pa.array(start + moved), pa.array(end + moved)], ["row", "period", "low", "high"]
            )


def _stitched(pieces: DataFrame) -> DataFrame:
    """Each row's runs by start and period, from the pieces that were found of them."""
    by_period = Window.partitionBy("row", "period").orderBy("low", "high")
    before = F.max("high").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (
        pieces.withColumn("fresh", (before.isNull() | (F.col("low") > before)).cast("int"))
        .withColumn("stretch", F.sum("fresh").over(by_period.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "period", "stretch")
        .agg(F.min("low").alias("start"), (F.max("high") - F.min("low") + F.col("period")).alias("length"))
    )
    # A run of a period is one of each multiple too; the smallest counts.
    runs = (
        stretches.where(F.col("length") >= F.greatest(F.lit(SHORTEST), TIMES * F.col("period")))
        .groupBy("row", "start", "length")
        .agg(F.min("period").alias("period"))
    )
    return runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, offsets, data in byte_slices(batch.column(1)):
            rows = len(offsets) - 1
            starts, ends, first = words(offsets, data)
            runs = batch.column(2).slice(at, rows)
            found = runs.flatten()
            row = np.repeat(np.arange(rows), runs.value_lengths().to_numpy())
            start, length, period = (found.field(n).to_numpy() for n in ("start", "length", "period"))
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(change, first[row] + start + period, 1)
            np.add.at(change, first[row] + start + length, -1)
            keep = np.cumsum(change)[:-1] == 0
            low, high = starts[keep], ends[keep]
            # Every kept word and one byte more, which becomes the space behind it.
            text = np.append(data, np.uint8(0x20))[gather(low, high + 1)]
            bounds = np.append(0, np.cumsum(high + 1 - low))
            text[bounds[1:] - 1] = 0x20
            cuts = bounds[np.append(0, np.cumsum(keep))[first]]
            inside = np.ones(len(text), dtype=bool)
            inside[cuts[1:][cuts[1:] > cuts[:-1]] - 1] = False  # none behind the last word
            cuts = np.append(0, np.cumsum(inside))[cuts]
            joined = pa.LargeStringArray.from_buffers(rows, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(text[inside].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, rows), joined.cast(pa.string()), runs], ["doc_id", "text", "runs"])


def collapse_runs(docs: DataFrame, long_text: int = LONG_TEXT, tile: int = TILE) -> DataFrame:
    """One row per document: doc_id, text, runs.

    ``runs`` lists (start, period, length) of the document's runs in this
    order, in words counted from 0. A run is a stretch of words with smallest
    period ``period``, of at least 24 words and three periods, that neither
    neighbouring word continues. ``text`` keeps only the first period of each:
    a word goes if any run contains it after that run's first period. The
    words left are joined by one space.

    A null text becomes an empty one. Every row counts for itself, also where
    it repeats a doc_id or has none. Other columns are left out. Texts of more
    than ``long_text`` bytes are searched in tiles of ``tile`` words or more,
    dealt over all tasks.
    """
    scratch = Scratch(docs.sparkSession, "periods")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    searched = scratch.keep(
        texts.mapInArrow(_search_texts(long_text), f"row long, doc_id long, text string, pieces {_PIECES}, kind int"), "searched", by="kind"
    )
    tiles = (
        searched.where(F.col("kind") == LONG)
        .select("row", "text")
        .mapInArrow(_cut_tiles(tile), "row long, size long, start long, words binary")
        .repartition("row", "size", "start")
    )
    found = searched.where(F.col("kind") == SOME).select("row", F.inline("pieces")).union(tiles.mapInArrow(_search_tiles, "row long, period long, low long, high long"))
    none = F.array().cast(_RUNS)
    # Only texts in which something was found meet the runs in a shuffle.
    with_runs = searched.where(F.col("kind") != NONE).join(_stitched(found), "row", "left").select("doc_id", "text", F.coalesce("runs", none).alias("runs"))
    without = searched.where(F.col("kind") == NONE).select("doc_id", "text", none.alias("runs"))
    return without.union(with_runs).mapInArrow(_collapse, f"doc_id long, text string, runs {_RUNS}")
