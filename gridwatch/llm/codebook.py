"""Compressing vectors to short codes with one small codebook per part.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry of its position's codebook. The codebooks are fitted by
Lloyd's rounds over members that stay where they are: every (position, entry,
salt) owns the parts that are nearest to that entry. A round adds up the owned
parts, moves the entries to their means, and ships only those parts to another
owner whose nearest entry has changed.

All arithmetic is on whole numbers, so the result doesn't depend on how the
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.storage import Scratch

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

# Scaled components are held to this size, so that no sum of squares overflows.
LARGEST = 1 << 24

# Parts of one entry that an owner holds on average, at most.
MEMBERS = 1024

_PART = "row long, vec_id long, label {label}, position int, entry int, salt int, part array<int>, distance long, moved boolean"


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and the squared distance."""
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Doubles are faster and exact while every sum stays below 2**53.
    kind = np.float64 if parts.shape[1] * (2 * largest) ** 2 < 1 << 53 else np.int64
    parts, entries = parts.astype(kind), entries.astype(kind)
    distances = (parts * parts).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries * entries).sum(axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(parts)), found].astype(np.int64)


def _assign(codebooks: np.ndarray):
    """Find each part's nearest entry, and whether that is another one than before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = codebooks.shape[2]
        for batch in batches:
            if not batch.num_rows:
                continue
            position = batch.column("position").to_numpy()
            parts = batch.column("part").flatten().to_numpy().reshape(len(position), width)
            entry, distance = np.zeros(len(position), np.int32), np.zeros(len(position), np.int64)
            for p in np.unique(position):
                here = position == p
                entry[here], distance[here] = _nearest(parts[here], codebooks[p])
            moved = batch.column("entry").to_numpy() != entry
            new = {"entry": pa.array(entry), "distance": pa.array(distance), "moved": pa.array(moved)}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n) if n in batch.schema.names else None) for n in _NAMES], _NAMES)

    return run


_NAMES = [field.split()[0] for field in _PART.split(", ")]


def _updated(residents: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its members, rounded down; an entry without members stays.

    Only one row of sums per entry reaches the driver, as large as the codebooks themselves."""
    width = codebooks.shape[2]
    sums = residents.groupBy("position", "entry").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("part")[i]) for i in range(width)]).alias("total")
    )
    moved = codebooks.copy()
    for row in sums.collect():
        moved[row.position, row.entry] = [total // row.n for total in row.total]
    return moved


def vector_codes(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """One row per vector: vec_id, code, error, label_error, codebooks_sha256.

    ``rows`` has vec_id, embedding (array of floats) and label; other columns
    are ignored. Components become whole numbers, ``SCALE`` times as large and
    rounded down. ``code`` holds two hexadecimal digits for each part, ``error``
    is the squared distance between the vector and what its code stands for,
    and ``label_error`` adds that up over all vectors with the same label
    (those without a label together). ``codebooks_sha256`` is the digest of
    all entries, the same in every row.

    Each codebook starts as the parts of the vectors with the ``entries``
    smallest vec_ids. Vectors that are null or hold a null or a number that
    isn't finite are left out. Rows that repeat a vec_id count each; those
    without one are coded like any other and start a codebook last. A vector shorter than
    the longest one, or than a multiple of ``parts``, counts as ending in
    zeros. Components beyond 4,096 count as 4,096.
    """
    if not 0 < entries <= 256 or not 0 < parts <= 8:
        raise ValueError("a code has up to 8 parts of one byte each")
    scratch = Scratch(rows.sparkSession, "codes")
    embedding = F.col("embedding").cast("array<double>")
    scaled = F.transform(embedding, lambda x: F.greatest(F.least(F.floor(x * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    vectors = scratch.keep(
        rows.where(F.col("embedding").isNotNull() & F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).select(
            F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "label", scaled.alias("embedding")
        ),
        "vectors",
    )
    n, longest = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    width = max(1, -(-longest // parts))
    padded = F.slice(F.concat("embedding", F.array_repeat(F.lit(0), F.lit(width * parts) - F.size("embedding"))), F.col("position") * width + 1, width)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    codebooks = np.zeros((parts, len(first), width), dtype=np.int64)
    for i, (vector,) in enumerate(first):
        codebooks[:, i] = np.array(vector + [0] * (width * parts - len(vector)), dtype=np.int64).reshape(parts, width)

    residents = vectors.withColumn("position", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        "row",
        "vec_id",
        "label",
        "position",
        F.lit(-1).alias("entry"),
        F.pmod(F.xxhash64("row"), F.lit(-(-max(n, 1) // MEMBERS))).cast("int").alias("salt"),
        padded.alias("part"),
    )
    schema = _PART.format(label=vectors.schema["label"].dataType.simpleString())
    for turn in range(rounds):
        assigned = scratch.keep(residents.mapInArrow(_assign(codebooks), schema), f"assigned-{turn}", by="moved")
        arrived = scratch.keep(assigned.where("moved").repartition("position", "entry", "salt"), f"arrived-{turn}")
        scratch.drop("vectors", f"assigned-{turn - 1}", f"arrived-{turn - 1}")
        residents = assigned.where("not moved").unionByName(arrived)
        codebooks = _updated(residents, codebooks)

    place = F.expr(f"shiftleft(cast(entry as bigint), 8 * ({parts - 1} - position))")
    coded = scratch.keep(
        residents.mapInArrow(_assign(codebooks), schema)
        .groupBy("row", "vec_id", "label")
        .agg(F.bit_or(place).alias("code"), F.sum("distance").alias("error")),
        "coded",
    )
    scratch.drop("vectors", f"assigned-{rounds - 1}", f"arrived-{rounds - 1}")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.lpad(F.hex("code"), 2 * parts, "0")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
