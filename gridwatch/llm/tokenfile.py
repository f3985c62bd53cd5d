"""Token files: ids of many documents in patched frame-of-reference blocks.

A block holds up to 1,024 ids. Each is stored as its distance from the block's
smallest id, in as many bits as nine tenths of the distances need. The upper
bits of the larger ones stand in a list of exceptions.

Layout (little-endian): blocks; then the start of each block (u64); then, per
document, its doc_id (i64), whether it has one (u8) and its number of ids
(u64); then the numbers of ids, blocks and documents (3 u64).
A block: smallest id (u32), number of ids (u16), exceptions (u16), bits (u8),
packed distances, places of the exceptions (u16 each), their upper bits (u32 each).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.llm import files
from gridwatch.llm.storage import Scratch
from gridwatch.llm.tokens import worker_encoder

BLOCK = 1024
FITTING = 90
_HEAD = "<IHHB"
_TAIL = "<QQQ"


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Encode ids (uint32) as blocks; only the last may hold fewer than BLOCK."""
    out = []
    full = len(ids) // BLOCK
    parts = [ids[: full * BLOCK].reshape(full, BLOCK)] if full else []
    if len(ids) > full * BLOCK:
        parts.append(ids[full * BLOCK :].reshape(1, -1))
    for rows in parts:
        least = rows.min(axis=1)
        rows = rows - least[:, None]
        needed = np.frexp(rows.astype(np.float64))[1]  # bits of each distance
        width = np.percentile(needed, FITTING, axis=1, method="higher").astype(np.int64)
        blocks: list[bytes] = [b""] * len(rows)
        for bits in np.unique(width).tolist():
            which = np.flatnonzero(width == bits)
            some = rows[which]
            shifts = np.arange(bits, dtype=np.uint32)
            packed = np.packbits(((some[:, :, None] >> shifts) & 1).astype(np.uint8).reshape(len(some), -1), axis=1)
            for i, row, low in zip(which.tolist(), some, packed):
                over = np.flatnonzero(needed[i] > bits)
                head = struct.pack(_HEAD, int(least[i]), len(row), len(over), bits)
                blocks[i] = b"".join(
                    (head, low.tobytes(), over.astype("<u2").tobytes(), (row[over].astype(np.uint64) >> np.uint64(bits)).astype("<u4").tobytes())
                )
        out += blocks
    return out


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of one block."""
    least, n, over, bits = struct.unpack_from(_HEAD, data)
    at = struct.calcsize(_HEAD)
    size = -(-n * bits // 8)
    ids = np.zeros(n, dtype=np.uint32)
    if bits:
        flags = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * bits).reshape(n, bits)
        padded = np.zeros((n, 32), dtype=np.uint8)
        padded[:, :bits] = flags
        ids = np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel().copy()
    if over:
        places = np.frombuffer(data, "<u2", over, at + size)
        ids[places] |= np.frombuffer(data, "<u4", over, at + size + 2 * over) << np.uint32(bits)
    return ids + np.uint32(least)


class Writer:
    """Writes one token file as documents arrive; holds less than a block of ids."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self._left = stream, np.zeros(0, dtype=np.uint32)
        self._starts, self._at, self._ids = [], 0, 0
        self._docs: list[np.ndarray] = []
        self._given: list[np.ndarray] = []
        self._sizes: list[np.ndarray] = []

    def _put(self, ids: np.ndarray) -> None:
        for block in pack_blocks(ids):
            self._starts.append(self._at)
            self._stream.write(block)
            self._at += len(block)

    def add(self, docs: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        self._given.append(np.asarray(docs.is_valid()).astype(np.uint8))
        self._docs.append(docs.fill_null(0).to_numpy().astype("<i8"))
        self._sizes.append(sizes.astype("<u8"))
        self._ids += len(ids)
        ids = np.concatenate((self._left, ids))
        whole = len(ids) // BLOCK * BLOCK
        self._put(ids[:whole])
        self._left = ids[whole:]

    def close(self) -> tuple[int, int]:
        """Finish the file; returns the numbers of ids and documents."""
        self._put(self._left)
        docs = sum(map(len, self._docs))
        self._stream.write(np.array(self._starts, dtype="<u8").tobytes())
        for part in (self._docs, self._given, self._sizes):
            self._stream.write(b"".join(x.tobytes() for x in part))
        self._stream.write(struct.pack(_TAIL, self._ids, len(self._starts), docs))
        self._stream.close()
        return self._ids, docs


class Reader:
    """Reads any range of ids of a token file, with the few blocks that hold it."""

    def __init__(self, path: str):
        self._file = files.open_file(path)
        size = self._file.size()
        self.n_ids, blocks, docs = struct.unpack(_TAIL, self._file.read_at(struct.calcsize(_TAIL), size - struct.calcsize(_TAIL)))
        at = size - struct.calcsize(_TAIL) - 8 * blocks - 17 * docs
        index = self._file.read_at(size - struct.calcsize(_TAIL) - at, at)
        self._starts = np.append(np.frombuffer(index, "<u8", blocks), at).astype(np.int64)
        self.doc_ids = np.frombuffer(index, "<i8", docs, 8 * blocks)
        self.has_id = np.frombuffer(index, np.uint8, docs, 8 * (blocks + docs)).astype(bool)
        self.bounds = np.append(0, np.cumsum(np.frombuffer(index, "<u8", docs, 8 * blocks + 9 * docs).astype(np.int64)))

    def ids(self, start: int, end: int) -> np.ndarray:
        if start >= end:
            return np.zeros(0, dtype=np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        low = int(self._starts[first])
        data = self._file.read_at(int(self._starts[last + 1]) - low, low)
        cuts = self._starts[first : last + 2] - low
        found = np.concatenate([unpack_block(data[a:b]) for a, b in zip(cuts[:-1], cuts[1:])])
        return found[start - first * BLOCK : end - first * BLOCK]


def _write(folder: str, tokenizer: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        path, stream = files.create(folder, "part", ".tokens")
        writer = Writer(stream)
        for batch in batches:
            for row, bounds, ids in encoder.encode(batch.column(1), end):
                writer.add(batch.column(0).slice(row, len(bounds) - 1), np.diff(bounds), ids)
        ids, docs = writer.close()
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "path": [path], "n_ids": [ids], "n_docs": [docs]}
        )

    return run


def write_tokens(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Write the documents' ids as token files in ascending doc_id order.

    Returns the table of files: part, path, n_ids, n_docs and start, the ids in
    all files before. Each document's ids (none for a null text) are followed
    by ``end``. Documents without a doc_id come first; rows that repeat a
    doc_id follow each other in the order of their texts. Other columns are
    ignored.
    """
    scratch = Scratch(docs.sparkSession, "tokens")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = scratch.keep(
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_write(scratch.path("files"), tokenizer, end), "part long, path string, n_ids long, n_docs long"),
        "files-table",
    ).where("n_docs > 0")
    # One row per file, so one task can number them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("long")))


def read_tokens(parts: DataFrame) -> DataFrame:
    """(doc_id, start, ids) for every document of the files in ``parts``; start counts the ids before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, first, at, bounds, ids, doc_ids in _documents(batches):
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(first + bounds[:-1]), pa.ListArray.from_arrays((bounds - bounds[0]).astype(np.int32), pa.array(ids.astype(np.int32)))],
                ["doc_id", "start", "ids"],
            )

    return _by_file(parts).mapInArrow(run, "doc_id long, start long, ids array<int>")


def checksums(parts: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) for every document, computed from the files in ``parts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, first, at, bounds, ids, doc_ids in _documents(batches):
            raw, cuts = memoryview(ids.astype("<u4").tobytes()), (4 * (bounds - bounds[0])).tolist()
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(first + bounds[:-1]), pa.array(np.diff(bounds)), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return _by_file(parts).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _by_file(parts: DataFrame) -> DataFrame:
    """One task per file or a few of them."""
    files_ = parts.select("path", "start")
    return files_.repartition(max(1, parts.count()), "path")


def _documents(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[tuple]:
    """Runs of documents with about ``most`` ids each, read in order."""
    for batch in batches:
        for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            file, at = Reader(path), 0
            while at < len(file.doc_ids):
                until = max(at + 1, int(np.searchsorted(file.bounds, file.bounds[at] + most, side="right")) - 1)
                bounds = file.bounds[at : until + 1]
                doc_ids = pa.array(file.doc_ids[at:until], mask=~file.has_id[at:until])
                yield path, first, at, bounds, file.ids(int(bounds[0]), int(bounds[-1])), doc_ids
                at = until
