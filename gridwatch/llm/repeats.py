"""Repeated passages across documents, found with suffix arrays.

A passage is ``length`` bytes. To bring equal passages together without
shipping all text, each passage is filed under the smallest hash of its
16-byte grams: equal passages have equal grams, and neighbouring passages mostly
share that gram, so a run of them travels as one segment. Only grams that
occur in several documents matter. The segments filed together are
concatenated and the suffixes that start a passage sorted; neighbours in that
order with a common prefix of ``length`` bytes are equal passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.batches import byte_slices, mix
from gridwatch.llm.grouping import gather
from gridwatch.llm.storage import Scratch

LENGTH = 50
GRAM = 16
_RESULT = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text")
# Segments of a batch that are compared with each other before they travel.
CUT_BYTES = 64 << 20
# Text that one suffix array covers.
SORTED_BYTES = 4 << 20
# Grams with more occurrences are split by the passages themselves.
FREQUENT = 20_000


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number; ``data`` gets no copy."""
    return np.ndarray((max(len(data) - 7, 0),), dtype="<u8", buffer=data, strides=(1,))


def _segments(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, row, start, count): passages start..start+count-1 of a row are filed under key."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none, none, none, none
    eight = _eights(data)
    least = mix(eight[: len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) + eight[GRAM - 8 :])
    span, width = 1, length - GRAM + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = np.arange(len(least)) + length <= offsets[row + 1]
    edge = np.ones(len(least) + 1, dtype=bool)
    edge[1:-1] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    at = np.flatnonzero(edge)
    start, count = at[:-1], np.diff(at)
    good = inside[start]
    start, count = start[good], count[good]
    return least[start].view(np.int64), row[start], start - offsets[row[start]], count


def _filed(length: int, places: bool):
    """(who, doc_id, text) to the documents (or the places in them) under each key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            who, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, offsets, data in byte_slices(batch.column(2)):
                key, row, start, count = _segments(offsets, data, length)
                row = row + first
                if places:
                    columns = {"key": key, "who": who[row], "start": start, "count": count}
                else:
                    order = np.lexsort((doc[row], key))
                    key, document = key[order], doc[row[order]]
                    edge = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, dtype=np.int64)
                    last = np.append(edge[1:], len(key)) - 1 if len(key) else edge
                    columns = {"key": key[edge], "low": document[edge], "high": document[last], "n": last - edge + 1}
                yield pa.RecordBatch.from_pydict({k: pa.array(v.astype(np.int64)) for k, v in columns.items()})

    return run


def _cut(length: int):
    """Documents with the places found in them to segments: (key, doc_id, who, start, segment).

    Of equal segments in a batch only the one of the smallest doc_id travels.
    The others are repeats already and leave as (who, start, end) only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            who, doc, places = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            bounds = np.append(0, np.cumsum(pc.list_value_length(places).to_numpy()))
            start, count, key, frequent = (places.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
            held = []
            for first, offsets, data in byte_slices(batch.column(2)):
                of = slice(bounds[first], bounds[first + len(offsets) - 1])
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds[first : first + len(offsets)]))
                # Repeated rows of a document bring its places once more.
                _, once = np.unique(offsets[row] + start[of], return_index=True)
                row, at, n, number, split = (x[once] for x in (row, start[of], count[of], key[of], frequent[of]))
                low = offsets[row] + at
                whole, parts = np.flatnonzero(~split), np.flatnonzero(split)
                sizes = n[whole] + length - 1
                held.append((number[whole], first + row[whole], at[whole], sizes, data[gather(low[whole], low[whole] + sizes)]))
                if len(parts):
                    begin = gather(low[parts], low[parts] + n[parts])
                    row = np.repeat(row[parts], n[parts])
                    passages = np.lib.stride_tricks.sliding_window_view(data, length)[begin]
                    held.append((_hashes(data, begin, length), first + row, begin - offsets[row], np.full(len(begin), length), passages.ravel()))
                if sum(len(x[-1]) for x in held) >= CUT_BYTES:
                    yield _leaving(who, doc, held)
                    held = []
            if held:
                yield _leaving(who, doc, held)

    return run


def _hashes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A number for the ``length`` bytes from each position on."""
    eight, out = _eights(data), np.zeros(len(at), dtype=np.uint64)
    for step in (*range(0, length - 8, 8), length - 8):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + eight[at + step])
    return out.view(np.int64)


def _leaving(who: np.ndarray, doc: np.ndarray, held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Segments as (key, row, start, size, bytes) to the rows of ``_cut``."""
    key, row, start, size, data = (np.concatenate(x) for x in zip(*held))
    bounds = np.append(0, np.cumsum(size))
    segment = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    coded = segment.dictionary_encode()
    which, doc = coded.indices.to_numpy(), doc[row]
    least = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(least, which, doc)
    settled = doc > least[which]
    return pa.RecordBatch.from_pydict(
        {
            "key": pa.array(key, mask=settled),
            "doc_id": pa.array(doc, mask=settled),
            "who": pa.array(who[row]),
            "start": pa.array(start),
            "end": pa.array(start + size, mask=~settled),
            "segment": pc.if_else(pa.array(settled), None, segment).cast(pa.binary()),
        }
    )


def _alike(eight: np.ndarray, one: np.ndarray, two: np.ndarray, depth: int) -> np.ndarray:
    """Whether the ``depth`` bytes from each position in ``one`` equal those from its counterpart in ``two``."""
    same = np.arange(len(one))
    for step in (*range(0, depth - 8, 8), depth - 8):
        same = same[eight[one[same] + step] == eight[two[same] + step]]
    out = np.zeros(len(one), dtype=bool)
    out[same] = True
    return out


def suffix_array(text: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` (bytes) from the positions ``at``, ordered by their first ``depth`` bytes (8 at least).

    Also returns whether each differs in these bytes from the one before it.
    Suffixes are sorted by a few bytes at a time. Those that still tie are
    compared with their neighbours in full, so only groups that hold different
    ones are sorted further.
    """
    eight = _eights(np.concatenate((text, np.zeros(8, dtype=np.uint8))))
    value, tied, done = eight[at].byteswap(), np.arange(len(at)), 8
    at, differs = at.copy(), np.ones(len(at), dtype=bool)
    while len(tied):
        order = np.argsort(value)
        at[tied], value = at[tied[order]], value[order]
        fresh = np.append(True, value[1:] != value[:-1])
        differs[tied] = fresh
        later = np.flatnonzero(~fresh)
        unlike = np.zeros(len(tied), dtype=bool)
        unlike[later] = ~_alike(eight, at[tied[later] - 1], at[tied[later]], depth)
        group = np.cumsum(fresh) - 1
        mixed = np.zeros(group[-1] + 1, dtype=bool)
        mixed[group[unlike]] = True
        still = mixed[group]
        tied, group = tied[still], group[still].astype(np.uint64)
        width = min(7, (64 - len(at).bit_length()) // 8)  # bytes that fit beside the number of the group
        # The last step goes back to bytes that agree already, not beyond the depth.
        step = min(done, depth - width)
        value = (group << np.uint64(8 * width)) | (eight[at[tied] + step].byteswap() >> np.uint64(64 - 8 * width))
        done = step + width
    return at, differs


def _repeats(length: int, most_bytes: int):
    """Segments sorted by key to the parts of them that start earlier in another document."""

    def solve(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        who, doc, start = (rows.column(x).to_numpy() for x in ("who", "doc_id", "start"))
        # Equal segments need sorting once, on behalf of the smallest doc_id; larger ones repeat all of it.
        coded = rows.column("segment").combine_chunks().dictionary_encode()
        which, segment = coded.indices.to_numpy(), coded.dictionary.cast(pa.large_binary())
        least = np.full(len(segment), np.iinfo(np.int64).max)
        np.minimum.at(least, which, doc)
        bounds = np.frombuffer(segment.buffers()[1], dtype=np.int64)[: len(segment) + 1]
        text = np.frombuffer(segment.buffers()[2], dtype=np.uint8)
        whole = np.flatnonzero(doc > least[which])
        size = np.diff(bounds)
        spans = [(who[whole], start[whole], start[whole] + size[which[whole]])]

        owner = np.repeat(np.arange(len(segment)), size)
        # Only suffixes that start a passage inside one segment.
        order, first = suffix_array(text, gather(bounds[:-1], bounds[1:] - length + 1), length)
        document = least[owner[order]]
        earliest = np.minimum.reduceat(document, np.flatnonzero(first))[np.cumsum(first) - 1]
        repeated = np.zeros(len(text), dtype=bool)
        repeated[order[document > earliest]] = True
        at = np.flatnonzero(repeated)
        if len(at):
            new = np.append(True, (np.diff(at) != 1) | (owner[at[1:]] != owner[at[:-1]]))
            head, last = at[new], at[np.append(new[1:], True)]
            # Every place where the smallest document has the segment.
            same = np.flatnonzero(doc == least[which])
            same = same[np.argsort(which[same], kind="stable")]
            low, high = (np.searchsorted(which[same], owner[head], side=x) for x in ("left", "right"))
            row, run = same[gather(low, high)], np.repeat(np.arange(len(head)), high - low)
            shift = start[row] - bounds[which[row]]
            spans.append((who[row], head[run] + shift, last[run] + shift + length))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*spans)], ["who", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            sizes = np.cumsum(pc.binary_length(batch.column("segment")).to_numpy())
            edges = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
            if held and held[-1].column("key")[-1].as_py() != keys[0] and size >= most_bytes:
                yield solve(held)
                held, size = [], 0
            start = 0
            while start < len(keys):
                # As many whole keys as fit, at least one.
                done = sizes[start - 1] if start else 0
                fits = edges[edges > start]
                end = int(fits[max(0, np.searchsorted(sizes[fits - 1] - done + size, most_bytes, side="right") - 1)])
                held.append(batch.slice(start, end - start))
                size += int(sizes[end - 1] - done)
                start = end
                if start < len(keys):
                    yield solve(held)
                    held, size = [], 0
        if held:
            yield solve(held)

    return run


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, carried, text, spans) to what is left of each text."""
    for batch in batches:
        sizes, removed, runs, digests, texts = [], [], [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans")):
            data = (text or "").encode()
            kept, at, n = [], 0, 0
            if spans.is_valid:
                start, end = (spans.values.field(i).to_numpy() for i in range(2))
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(end[order])
                heads = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                n = len(heads)
                for a, b in zip(start[heads], reach[np.append(heads[1:], len(start)) - 1]):
                    kept.append(data[at:a])
                    at = b
            kept.append(data[at:])
            left = b"".join(kept)
            sizes.append(len(data))
            removed.append(len(data) - len(left))
            runs.append(n)
            digests.append(hashlib.sha256(left).hexdigest())
            # Characters that a cut has split are dropped.
            texts.append(None if text is None else b"".join(x.decode(errors="ignore").encode() for x in kept).decode())
        columns = [pa.array(x, pa.int64()) for x in (sizes, removed, runs)]
        columns += [pa.array(digests, pa.string()), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *columns, batch.column("carried")],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text", "carried"],
        )


def remove_repeats(
    docs: DataFrame,
    length: int = LENGTH,
    sorted_bytes: int = SORTED_BYTES,
    frequent: int = FREQUENT,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, text.

    Every byte covered by a passage of ``length`` bytes that also starts in a
    document with a smaller doc_id is removed; passages are judged on the input
    texts as UTF-8 and never cross documents. n_spans counts the maximal
    removed runs and kept_sha256 is the digest of the bytes that are left; text
    holds these without characters that a cut has split. A null text counts as
    an empty one and stays null. Rows without a doc_id lose nothing and take
    nothing from others; rows that repeat a doc_id take nothing from each
    other. Columns named in ``carry`` follow unchanged, others are ignored.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length)).select(
        F.xxhash64("doc_id", "text").alias("who"), "doc_id", "text"
    )
    keys = (
        known.mapInArrow(_filed(length, False), "key long, low long, high long, n long")
        .groupBy("key")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
        .where("low < high")
        .select("key", (F.col("n") > frequent).alias("frequent"))
    )
    keys = scratch.keep(keys, "keys")
    places = (
        known.mapInArrow(_filed(length, True), "key long, who long, start long, count long")
        .join(keys, "key")
        .groupBy("who")
        .agg(F.collect_list(F.struct("start", "count", "key", "frequent")).alias("places"))
    )
    places = scratch.keep(places, "places")
    segments = scratch.keep(
        known.dropDuplicates(["who"]).join(places, "who").select("who", "doc_id", "text", "places")
        .mapInArrow(_cut(length), "key long, doc_id long, who long, start long, end long, segment binary"),
        "segments",
    )
    found = (
        segments.where("segment is not null")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_repeats(length, sorted_bytes), "who long, start long, end long")
    )
    spans = found.union(segments.where("segment is null").select("who", "start", "end"))
    spans = scratch.keep(spans.groupBy("who").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    carried = F.struct(F.lit(0).alias("_"), *(F.col(c) for c in carry))
    left = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), carried.alias("carried"))
        .withColumn("who", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
        .join(spans, "who", "left")
        .select("doc_id", "carried", "text", "spans")
    )
    schema = (
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string, carried "
        + left.schema["carried"].dataType.simpleString()
    )
    return left.mapInArrow(_removed, schema).select(*_RESULT, *(F.col(f"carried.{c}") for c in carry))
