"""Near-duplicate documents by word shingles.

Each distinct shingle set gets a MinHash signature and is posted under every
(coordinate, value) pair of it. Two sets that are similar enough agree on many
coordinates, so most lists never need merging: with a set's pairs ordered from
rare to frequent, two sets that agree on at least ``agree`` coordinates share
a pair within the first ``shared - agree + 1`` of each (prefix), and sets with
fewer than ``agree`` shared pairs are skipped altogether. What remains falls
into families. Within one, shingles are ordered from rare to frequent too, and
only sets that share one of their first are candidates, so that pages with a
common template don't meet. Candidates that agree on ``agree`` coordinates are
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.llm.batches import mix, shingle_sets
from gridwatch.llm.components import connected
from gridwatch.llm.grouping import gather, runs
from gridwatch.llm.storage import Scratch

COORDINATES = 64
# Sets with similarity 0.75 agree on fewer than 30 of 64 coordinates with a
# probability of 4e-7.
AGREE = 30
# Shingles that are compared in one task: 2 million take 16 MB.
BLOCK = 2_000_000


def _digest(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set; the set must not be empty."""
    return mix(np.add.reduceat(mix(values), bounds[:-1]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def signatures(bounds: np.ndarray, values: np.ndarray, coordinates: int) -> np.ndarray:
    """The least hash of each set under every coordinate's own hash function; no set may be empty."""
    seeds = mix(np.arange(1, 2 * coordinates + 1, dtype=np.uint64))
    flips, factors = seeds[:coordinates], seeds[coordinates:] | np.uint64(1)
    found = np.zeros((len(bounds) - 1, coordinates), dtype=np.int32)
    for j in range(coordinates):
        least = np.minimum.reduceat((values ^ flips[j]) * factors[j], bounds[:-1])
        found[:, j] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return found


def _sketch(words: int, coordinates: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, values in shingle_sets(batch.column(1), words):
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                digest = np.zeros(len(sizes), dtype=np.int64)
                signature = np.zeros((len(sizes), coordinates), dtype=np.int32)
                if len(full):
                    solid = np.append(bounds[full], len(values))
                    digest[full] = _digest(solid, values)
                    signature[full] = signatures(solid, values, coordinates)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sizes)),
                        pa.array(sizes),
                        pa.array(digest, mask=sizes == 0),
                        pa.ListArray.from_arrays(
                            np.concatenate(([0], np.cumsum(np.where(sizes, coordinates, 0)))).astype(np.int32),
                            pa.array(signature[full].ravel()),
                        ),
                    ],
                    ["doc_id", "n_shingles", "digest", "signature"],
                )

    return run


def _shingled(words: int, coordinates: int):
    """(family, digest, text) to (family, digest, signature, shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, values in shingle_sets(batch.column("text"), words):
                part = batch.slice(row, len(bounds) - 1)
                raw = pa.py_buffer(values.tobytes())
                sets = pa.Array.from_buffers(
                    pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 8).astype(np.int64).tobytes()), raw]
                )
                same = np.zeros(len(bounds) - 1, dtype=bool)
                signature = np.zeros((len(bounds) - 1, coordinates), dtype=np.int32)
                full = np.flatnonzero(np.diff(bounds))
                if len(full):  # a repeated doc_id also brings the texts that aren't meant
                    solid = np.append(bounds[full], len(values))
                    same[full] = _digest(solid, values) == part.column("digest").to_numpy()[full]
                    signature[full] = signatures(solid, values, coordinates)
                ends = np.arange(len(bounds), dtype=np.int32) * 4 * coordinates
                packed = pa.Array.from_buffers(pa.binary(), len(same), [None, pa.py_buffer(ends), pa.py_buffer(signature)])
                out = pa.RecordBatch.from_arrays(
                    [part.column("family"), part.column("digest"), packed, sets.cast(pa.binary())],
                    ["family", "digest", "signature", "shingles"],
                )
                yield out.filter(pa.array(same))

    return run


class Group:
    """Shingle sets of one comparison, with an index of those not reached yet.

    Shingles are numbered from rare to frequent. Similar sets share so many
    that the rarest shared one is near the front of both: of the smaller set,
    which shares 2p / (100 + p) of its shingles at least, and of the larger,
    which shares p percent. Only these front parts are posted and looked up.
    """

    def __init__(self, sets: list[np.ndarray], signature: np.ndarray, percent: int, agree: int):
        self.signature, self.percent, self.agree = signature, percent, agree
        self.sizes = np.array([len(x) for x in sets])
        self.first = np.concatenate(([0], np.cumsum(self.sizes)))
        _, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), dtype=np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.shingle = rank[at][np.lexsort((rank[at], self.owner))]
        self.own = np.zeros(len(counts), dtype=bool)
        place = np.arange(len(self.shingle)) - self.first[self.owner]
        several = self.shingle >= np.count_nonzero(counts == 1)
        as_larger = self.sizes + (-percent * self.sizes) // 100
        as_smaller = self.sizes + (-2 * percent * self.sizes) // (100 + percent)
        self.larger = several & (place <= as_larger[self.owner])
        self.smaller = several & (place <= as_smaller[self.owner])
        self.confirmed = 0
        self.index(np.ones(len(sets), dtype=bool))

    def _post(self, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self.shingle[use], kind="stable")
        return self.owner[use][order], np.searchsorted(self.shingle[use][order], np.arange(len(self.own) + 1))

    def index(self, wanted: np.ndarray) -> None:
        use = wanted[self.owner]
        self.posted = [(self.larger, *self._post(use & self.smaller)), (self.smaller, *self._post(use & self.larger))]
        self.indexed = int(wanted.sum())

    def similar(self, x: int, wanted: np.ndarray) -> np.ndarray:
        """The indexed and ``wanted`` sets that are similar to set x."""
        span = slice(self.first[x], self.first[x + 1])
        near = np.zeros(len(self.sizes), dtype=bool)
        for front, lists, starts in self.posted:
            looked_up = self.shingle[span][front[span]]
            near[lists[gather(starts[looked_up], starts[looked_up + 1])]] = True
        near = np.flatnonzero(near & wanted)
        near = near[(self.signature[near] == self.signature[x]).sum(axis=1) >= self.agree]
        if not len(near):
            return near
        self.confirmed += len(near)
        self.own[self.shingle[span]] = True
        hits = self.own[self.shingle[gather(self.first[near], self.first[near + 1])]]
        self.own[self.shingle[span]] = False
        shared = np.add.reduceat(hits, np.cumsum(self.sizes[near]) - self.sizes[near], dtype=np.int64)
        return near[100 * shared >= self.percent * (self.sizes[near] + self.sizes[x] - shared)]


def spanning_links(group: Group, labels: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets that similar pairs connect.

    Sets with equal labels are connected already. A set is only compared with
    sets that nothing has reached yet, so a large group of near copies costs
    about one comparison per member, and no pair is listed twice.
    """
    fresh, links, left = np.ones(len(labels), dtype=bool), [], len(labels)
    for seed in range(len(labels)):
        if not fresh[seed]:
            continue
        stack = list(np.flatnonzero(fresh & (labels == labels[seed])))
        fresh[stack] = False
        left -= len(stack)
        while stack and left:
            if left < group.indexed // 2:
                group.index(fresh)
            x = stack.pop()
            for y in group.similar(x, fresh):
                if fresh[y]:
                    links.append((int(x), int(y)))
                    joined = np.flatnonzero(fresh & (labels == labels[y]))
                    fresh[joined] = False
                    left -= len(joined)
                    stack.extend(joined)
    return links


def _link(percent: int, agree: int):
    """Rows (task, digest, label, signature, shingles), sorted by task, to links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "task"):
            if group.num_rows < 2:
                continue
            sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group.column("shingles")]
            digest = group.column("digest").to_numpy()
            signature = np.stack([np.frombuffer(x.as_buffer(), dtype=np.int32) for x in group.column("signature")])
            links = spanning_links(Group(sets, signature, percent, agree), group.column("label").to_numpy())
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(digest[a]), pa.array(digest[b])], ["a", "b"])

    return run


def _compare(rows: DataFrame, percent: int, agree: int) -> DataFrame:
    return (
        rows.select("task", "digest", "label", "signature", "shingles")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_link(percent, agree), "a long, b long")
    )


def _families(sketches: DataFrame, scratch: Scratch, coordinates: int, agree: int) -> DataFrame:
    """(digest, family) of all sets that share a prefix pair with another set."""
    sets = sketches.where("n_shingles > 0 and doc_id is not null").dropDuplicates(["digest"])
    posts = scratch.keep(sets.select("digest", "signature"), "signatures").select(
        "digest", F.posexplode("signature").alias("at", "value")
    ).select("digest", F.expr("shiftleft(cast(at as bigint), 32) | (value & 4294967295L)").alias("pair"))
    common = posts.groupBy("pair").agg(F.count(F.lit(1)).alias("posted")).where("posted > 1")
    by_set = Window.partitionBy("digest")
    prefix = (
        posts.join(common, "pair")
        .withColumn("shared", F.count(F.lit(1)).over(by_set))
        .where(F.col("shared") >= agree)
        .withColumn("place", F.row_number().over(by_set.orderBy("posted", "pair")))
        .where(F.col("place") <= F.col("shared") - agree + 1)
        .select("digest", F.xxhash64("pair").alias("list"))
    )
    prefix = scratch.keep(prefix, "prefixes")
    stars = connected(prefix, scratch, "families")
    named = prefix.select("digest").distinct().join(stars.withColumnRenamed("id", "digest"), "digest", "left")
    return named.select("digest", F.coalesce("component", "digest").alias("family"))


def _links(sets: DataFrame, scratch: Scratch, percent: int, agree: int, block: int) -> DataFrame:
    """Confirmed links between the sets (family, digest, signature, shingles), enough to connect what is connected.

    A family of up to ``block`` shingles is one task. A larger one is cut into
    blocks: first each block is compared within itself, together with a few
    members that visit every block and so connect the blocks' main groups.
    Then only sets outside the family's largest group so far still meet the
    other blocks; members of that group needn't be compared with each other.
    """
    size = F.sum(F.length("shingles") / 8)
    sizes = sets.groupBy("family").agg(size.alias("total"), F.count(F.lit(1)).alias("members")).where("members > 1")
    sizes = scratch.keep(sizes.withColumn("blocks", F.ceil(F.col("total") / block).cast("long")), "sizes")
    sets = sets.join(sizes, "family")
    small = _compare(
        sets.where("blocks = 1").select(F.col("family").alias("task"), "digest", F.col("digest").alias("label"), "signature", "shingles"),
        percent,
        agree,
    )
    if sizes.where("blocks > 1").isEmpty():
        return scratch.keep(small, "links")
    large = sets.where("blocks > 1").withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))
    visits = F.pmod(F.xxhash64("digest", F.lit(1)), "members") < 16
    homes = F.when(visits, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    within = _compare(
        large.withColumn("home", F.explode(homes)).select(
            F.xxhash64("family", "home").alias("task"), "digest", F.col("digest").alias("label"), "signature", "shingles"
        ),
        percent,
        agree,
    )
    first = scratch.keep(small.union(within), "links-within")
    groups = connected(first, scratch, "groups").withColumnRenamed("id", "digest")
    large = large.join(groups, "digest", "left").withColumn("label", F.coalesce("component", "digest"))
    by_label = large.groupBy("family", "label").agg(F.count(F.lit(1)).alias("n"))
    main = by_label.groupBy("family").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    rows = scratch.keep(
        large.join(main, "family").select("family", "digest", "label", "blocks", "block", "signature", "shingles", (F.col("label") == F.col("main")).alias("settled")),
        "blocks",
    )
    # Sets outside the main group form blocks of their own, each of which meets every block of the family.
    loose = rows.where("not settled").groupBy("family").agg(F.ceil(size / block).cast("long").alias("groups"))
    rows = rows.join(loose, "family").withColumn("group", F.pmod(F.xxhash64("digest", F.lit(2)), "groups"))
    every = F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)
    settled = rows.where("settled").withColumn("other", F.explode(every)).withColumn("task", F.xxhash64("family", F.lit("main"), "block", "other"))
    with_main = rows.where("not settled").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn(
        "task", F.xxhash64("family", F.lit("main"), "other", "group")
    )
    between = rows.where("not settled").withColumn("other", F.explode(every)).withColumn(
        "task", F.xxhash64("family", F.lit("loose"), F.least("group", "other"), F.greatest("group", "other"))
    )
    across = _compare(settled.unionByName(with_main).unionByName(between), percent, agree)
    return scratch.keep(first.union(across), "links")


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    coordinates: int = COORDINATES,
    agree: int = AGREE,
    block: int = BLOCK,
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of distinct ``words``-word shingles
    (lower-cased, whole text) share at least ``percent`` percent of their
    union. component_id is the smallest doc_id that links reach; kept marks
    that document. A text with fewer words is one shingle. A document without
    words (null, empty or blank text) or without a doc_id is linked with
    nothing and kept. Rows that repeat a doc_id are documents of their own
    that happen to share the id. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = scratch.keep(
        texts.mapInArrow(_sketch(words, coordinates), "doc_id long, n_shingles long, digest long, signature array<int>"),
        "sketches",
    )
    families = scratch.keep(_families(sketches, scratch, coordinates, agree), "family-members")
    several = families.groupBy("family").count().where("count > 1").select("family")
    wanted = (
        sketches.where("doc_id is not null").join(families.join(several, "family"), "digest")
        .groupBy("digest", "family").agg(F.min("doc_id").alias("doc_id"))
    )
    sets = (
        texts.join(wanted.hint("shuffle_hash"), "doc_id")
        .select("family", "digest", "text")
        .mapInArrow(_shingled(words, coordinates), "family long, digest long, signature binary, shingles binary")
        .dropDuplicates(["digest"])
    )
    links = _links(scratch.keep(sets, "sets"), scratch, percent, agree, block)
    groups = connected(links, scratch, "components").withColumnRenamed("id", "digest")
    named = sketches.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "digest")).alias("group")
    )
    named = scratch.keep(named, "named")
    lowest = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    return named.join(lowest, "group", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("lowest", "doc_id").alias("component_id"),
        F.coalesce(F.col("lowest") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
