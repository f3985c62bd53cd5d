"""Packing documents into sequences of a fixed number of tokens.

The pieces are dealt to small shards. Several islands pack each shard with a
grouping genetic algorithm: an individual is a packing, and crossover puts
whole well-filled sequences of one parent into the other, drops the sequences
that now hold a piece twice, and fits the displaced pieces into the smallest
gaps that take them. Between epochs each island passes its best packing to the
next one. Pieces in poorly filled sequences are then packed again together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.grouping import runs
from gridwatch.llm.storage import Scratch
from gridwatch.llm.tokens import worker_encoder

CAPACITY = 2048
SHARD = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 6
GENERATIONS = 30

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(tokenizer: str, end: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            for row, bounds, ids in encoder.encode(batch.column(1), end):
                size = np.diff(bounds)
                parts = -(-size // capacity)
                owner = np.repeat(np.arange(len(size)), parts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
                start = piece * capacity
                length = np.minimum(size[owner] - start, capacity)
                raw, low = memoryview(ids.astype("<u4").tobytes()), bounds[owner] + start
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(low.tolist(), (low + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(size)).take(pa.array(owner)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(crc, pa.int64()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def best_fit(sizes: np.ndarray, pieces: np.ndarray, bins: np.ndarray, fill: list[int], capacity: int) -> None:
    """Put ``pieces``, in their order, each into the fullest sequence that takes it.

    ``bins`` (the sequence of each piece) and ``fill`` change in place. Bit g
    of ``gaps`` is set while some sequence has g free tokens.
    """
    free: dict[int, list[int]] = {}
    gaps = 0
    for b, used in enumerate(fill):
        if used < capacity:
            free.setdefault(capacity - used, []).append(b)
            gaps |= 1 << (capacity - used)
    for piece, size in zip(pieces.tolist(), sizes[pieces].tolist()):
        wide = gaps >> size
        if wide:
            gap = size + (wide & -wide).bit_length() - 1
            b = free[gap].pop()
            if not free[gap]:
                gaps ^= 1 << gap
        else:
            b, gap = len(fill), capacity
            fill.append(0)
        bins[piece] = b
        fill[b] += size
        if gap > size:
            left = free.setdefault(gap - size, [])
            if not left:
                gaps |= 1 << (gap - size)
            left.append(b)


def _tidy(bins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the sequences in use from 0, with the tokens in each."""
    _, bins = np.unique(bins, return_inverse=True)
    return bins, np.bincount(bins, weights=sizes).astype(np.int64)


def _fitness(fill: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; then, fuller ones beside emptier ones."""
    return -len(fill), float(((fill / capacity) ** 2).sum())


def crossover(
    a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, capacity: int, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """A packing made of well-filled sequences of b, what remains whole of a, and the rest by best fit."""
    (bins_a, fill_a), (bins_b, fill_b) = a, b
    given = (fill_b >= np.quantile(fill_b, 0.3)) & (random.random(len(fill_b)) < random.uniform(0.05, 0.5))
    moved = given[bins_b]
    broken = np.zeros(len(fill_a), dtype=bool)
    broken[bins_a[moved]] = True
    # The emptiest sequences are opened as well, so that their pieces find better places.
    broken |= fill_a <= np.quantile(fill_a, random.uniform(0, 0.1))
    bins = np.where(moved, bins_b + len(fill_a), bins_a)
    displaced = np.flatnonzero(~moved & broken[bins_a])
    placed = np.ones(len(sizes), dtype=bool)
    placed[displaced] = False
    kept, fill = _tidy(bins[placed], sizes[placed])
    bins = np.full(len(sizes), -1)
    bins[placed] = kept
    fill = fill.tolist()
    order = displaced[np.argsort(-sizes[displaced] * random.uniform(0.97, 1.03, len(displaced)), kind="stable")]
    best_fit(sizes, order, bins, fill, capacity)
    return bins, np.array(fill)


def evolve(sizes: np.ndarray, packings: list[np.ndarray], capacity: int, seed: int, population: int, generations: int) -> np.ndarray:
    """The best packing found from the given ones and new ones by best fit."""
    random = np.random.default_rng(seed)
    people = [_tidy(x, sizes) for x in packings]
    for i in range(len(people), population):
        bins, fill = np.full(len(sizes), -1), []
        noise = random.uniform(1 - 0.02 * i, 1 + 0.02 * i, len(sizes))
        best_fit(sizes, np.argsort(-sizes * noise, kind="stable"), bins, fill, capacity)
        people.append((bins, np.array(fill)))
    least = -(-int(sizes.sum()) // capacity)
    people.sort(key=lambda x: _fitness(x[1], capacity), reverse=True)
    for _ in range(generations):
        if len(people[0][1]) <= least:
            break
        first, second = sorted(random.choice(len(people), 2, replace=False))
        child = crossover(people[first], people[second], sizes, capacity, random)
        if _fitness(child[1], capacity) > _fitness(people[-1][1], capacity):
            people[-1] = child
            people.sort(key=lambda x: _fitness(x[1], capacity), reverse=True)
    return people[0][0]


def _island(capacity: int, population: int, generations: int):
    """Pieces sorted by island, once per packing that arrived (none: bin -1), to pieces with the best packing's bins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "island"):
            came = group.column("came").to_numpy()
            order = np.lexsort((*(group.column(x).to_numpy(zero_copy_only=False) for x in ("ids_crc32", "piece")), group.column("who").to_numpy(), came))
            group, came = group.take(pa.array(order)), came[order]
            n = int((came == came[0]).sum())
            sizes = group.column("length").to_numpy()[:n]
            bins = group.column("bin").to_numpy().reshape(-1, n)
            island = group.column("island")[0].as_py()
            best = evolve(sizes, [x for x in bins if x[0] >= 0], capacity, island & 0xFFFFFFFF, population, generations)
            best, fill = _tidy(best, sizes)
            in_order = np.argsort(best, kind="stable")
            before = np.cumsum(sizes[in_order]) - sizes[in_order]
            heads = np.flatnonzero(np.append(True, np.diff(best[in_order]) > 0))
            offset = np.empty(n, dtype=np.int64)
            offset[in_order] = before - before[heads][best[in_order]]
            out = group.slice(0, n)
            for name, values in (("bin", best), ("offset", offset), ("filled", fill[best]), ("n_bins", np.full(n, len(fill)))):
                column = pa.array(values.astype(np.int64))
                out = out.set_column(out.column_names.index(name), name, column) if name in out.column_names else out.append_column(name, column)
            yield from out.to_batches()

    return run


def _packed(pieces: DataFrame, scratch: Scratch, name: str, capacity: int, shard: int, islands: int, epochs: int, population: int, generations: int) -> DataFrame:
    """``pieces`` with shard, bin, offset, filled: the best packing of each shard."""
    shards = max(1, -(-pieces.count() // shard))
    rows = pieces.withColumn("who", F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()))
    rows = scratch.keep(rows.withColumn("shard", F.pmod("who", F.lit(shards))), f"{name}-shards")
    rows = rows.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))).selectExpr("*", "-1L as bin", "0L as came")
    columns = [*rows.columns]
    for epoch in range(epochs):
        if epoch:  # every island keeps its own packing and gets a copy of its neighbour's
            rows = rows.withColumn("came", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(min(1, islands - 1)).cast("long")))).withColumn(
                "at", F.expr(f"cast((at + came) % {islands} as int)")
            )
        rows = rows.select(*columns, (F.col("shard") * islands + F.col("at")).alias("island"))
        schema = ", ".join(f"{k} {v}" for k, v in rows.dtypes) + ", offset long, filled long, n_bins long"
        rows = scratch.keep(
            rows.repartition("island").sortWithinPartitions("island").mapInArrow(_island(capacity, population, generations), schema),
            f"{name}-epoch-{epoch}",
        )
    best = rows.groupBy("shard").agg(F.min(F.struct("n_bins", "at")).alias("best")).select("shard", F.col("best.at").alias("at"))
    return rows.join(best, ["shard", "at"])


def pack(
    docs: DataFrame,
    tokenizer: str,
    end: int = 0,
    capacity: int = CAPACITY,
    shard: int = SHARD,
    islands: int = ISLANDS,
    epochs: int = EPOCHS,
    population: int = POPULATION,
    generations: int = GENERATIONS,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids (a null text has none) followed by ``end``. One
    longer than ``capacity`` is cut into pieces of that length and a rest. The
    pieces of a sequence lie one after the other from offset 0. ids_crc32 is
    the checksum of a piece's ids as little-endian 32-bit numbers. Rows with a
    null or repeated doc_id are documents of their own; other columns are
    ignored.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = scratch.keep(texts.mapInArrow(_pieces(tokenizer, end, capacity), _PIECE), "pieces")
    names = pieces.columns
    settings = (capacity, shard, islands, epochs, population, generations)
    whole = pieces.where(F.col("length") == capacity).select(
        *names, (F.monotonically_increasing_id() * 4).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    first = _packed(pieces.where(F.col("length") < capacity), scratch, "first", *settings)
    number = F.shiftleft("shard", 32) + F.col("bin")
    # Sequences with much room are opened and their pieces packed once more, across the shards.
    roomy = F.col("filled") * 50 < capacity * 49
    again = _packed(first.where(roomy).select(*names), scratch, "again", *settings)
    return (
        whole.union(first.where(~roomy).select(*names, (number * 4 + 1).alias("sequence_id"), "offset"))
        .union(again.select(*names, (number * 4 + 2).alias("sequence_id"), "offset"))
    )
