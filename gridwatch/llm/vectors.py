"""Near-duplicate vectors by cross-polytope hashing.

A hash turns a vector with three rounds of random signs and a fast Hadamard
transform and takes its largest coordinate, with the sign, as the bucket. Each
vector also goes into the bucket of its second largest one (multiprobe). Vectors
that share a bucket are compared exactly. Several tables make it practically
certain that every pair above the threshold meets in one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.batches import mix
from gridwatch.llm.components import connected, roots
from gridwatch.llm.grouping import runs
from gridwatch.llm.storage import Scratch

COSINE = 0.93
# Two vectors of cosine 0.93 share one of their two buckets per hash this often.
MEET = 0.88
MISSED = 1e-6
# Vectors of a bucket that are compared in one task.
BLOCK = 8192


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The vectors after a random rotation, padded to a power of two."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors
    random = np.random.default_rng(seed)
    for _ in range(3):
        x = x * random.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), -1)
            half *= 2
    return x


def buckets(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """The 2**hashes buckets of every vector in each table, as (vector, table, bucket)."""
    out = np.zeros((len(vectors), tables, 1), dtype=np.uint64)
    out += np.arange(1, tables + 1, dtype=np.uint64)[None, :, None]
    places = []
    for table in range(tables):
        found = out[:, table]
        for h in range(hashes):
            turned = rotated(vectors, 1000 * table + h)
            two = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            code = (2 * two + (np.take_along_axis(turned, two, axis=1) > 0) + 1).astype(np.uint64)
            found = mix(found[:, :, None] * np.uint64(1_000_003) + code[:, None, :]).reshape(len(vectors), -1)
        places.append(found)
    return np.stack(places, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as unit vectors in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _post(tables: int, hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("length"))
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                for start in range(0, part.num_rows, 1024):
                    some = part.slice(start, 1024)
                    found = buckets(_matrix(some.column("embedding")), tables, hashes)
                    salt = some.column("class").to_numpy().view(np.uint64)[:, None, None]
                    where = mix(found ^ salt).reshape(len(found), -1)
                    owner = pa.array(np.repeat(np.arange(len(where)), where.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(where.ravel().view(np.int64)), *(some.column(c).take(owner) for c in ("node", "copies", "class", "embedding"))],
                        ["bucket", "node", "copies", "class", "embedding"],
                    )

    return run


def _compare(cosine: float, tables: int, hashes: int):
    """Rows of a task to (node, n, root): similar vectors found here first, and what connects them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "task"):
            if group.num_rows < 2:
                continue
            group = group.combine_chunks()
            node, kind, copies, part = (group.column(c).to_numpy() for c in ("node", "class", "copies", "part"))
            here = np.uint64(group.column("bucket")[0].as_py() & 0xFFFFFFFFFFFFFFFF)
            x = _matrix(group.column("embedding").combine_chunks())
            several = part.min() != part.max()  # two blocks meet: pairs within one are another task's
            n, links, codes = np.zeros(len(x), dtype=np.int64), [], None
            for start in range(0, len(x), 512):
                a, b = np.nonzero(x[start : start + 512] @ x.T >= cosine)
                a = a + start
                good = (a < b) & (kind[a] == kind[b]) & (node[a] != node[b])
                if several:
                    good &= part[a] != part[b]
                a, b = a[good], b[good]
                if len(a) and codes is None:
                    codes = mix(buckets(x, tables, hashes) ^ kind.view(np.uint64)[:, None, None])
                for at in range(0, len(a), 1 << 16):
                    p, q = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
                    # Of all buckets that a pair shares, the smallest number counts it.
                    first = np.full(len(p), np.iinfo(np.uint64).max)
                    for table in range(tables):
                        for i in range(codes.shape[2]):
                            same = (codes[p, table, i][:, None] == codes[q, table]).any(axis=1)
                            first[same] = np.minimum(first[same], codes[p[same], table, i])
                    p, q = p[first == here], q[first == here]
                    n += np.bincount(p, weights=copies[q], minlength=len(x)).astype(np.int64)
                    n += np.bincount(q, weights=copies[p], minlength=len(x)).astype(np.int64)
                    if len(p):
                        links.append(roots(node[p], node[q]))
            if links:
                found, root = roots(*(np.concatenate(c) for c in zip(*links)))
                order = np.argsort(found)
                top = np.full(len(x), 0)
                at = np.searchsorted(found[order], node)
                linked = n > 0
                top[linked] = root[order][at[linked]]
                yield pa.RecordBatch.from_arrays([pa.array(c[linked]) for c in (node, n, top)], ["node", "n", "root"])

    return run


def near_vectors(rows: DataFrame, cosine: float = COSINE, meet: float = MEET, block: int = BLOCK) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``rows`` has vec_id, embedding (array of floats) and label. Vectors with
    equal labels and lengths are linked if their cosine is at least ``cosine``.
    n_links counts the other vectors linked directly, component_id is the
    smallest vec_id that links reach and kept marks that vector. A vector that is null,
    zero or empty, holds a null or a number that isn't finite, or has no
    label or vec_id is linked with nothing and kept. ``meet`` is how often two vectors at
    the threshold share a bucket of one hash; a lower threshold needs a lower value.
    """
    scratch = Scratch(rows.sparkSession, "vectors")
    embedding = F.col("embedding").cast("array<double>")
    sound = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists(embedding, lambda v: v != 0)
    )
    rows = rows.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(sound, F.xxhash64("label", "embedding")).alias("node"),
        F.when(sound, F.xxhash64("label", F.size("embedding"))).alias("class"),
        "embedding",
    )
    vectors = scratch.keep(
        rows.where("node is not null").groupBy("node", "class").agg(F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")),
        "distinct",
    )
    # More hashes per table keep buckets small as the data grows, and need more tables.
    n = vectors.count()
    width = 2 * (vectors.agg(F.max(F.size("embedding"))).first()[0] or 1)
    hashes = 1
    while n * (2 / width) ** hashes > 2000 and width > 4:
        hashes += 1
    tables = math.ceil(math.log(MISSED) / math.log(1 - meet**hashes))
    posts = vectors.withColumn("length", F.size("embedding")).mapInArrow(
        _post(tables, hashes), "bucket long, node long, copies long, class long, embedding " + vectors.schema["embedding"].dataType.simpleString()
    )
    posts = scratch.keep(posts, "posts")
    large = posts.groupBy("bucket").count().where(F.col("count") > block).select("bucket", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    tasks = posts.join(large, "bucket", "left").withColumn("part", F.when(F.col("parts").isNotNull(), F.expr("cast(pmod(node, parts) as int)")).otherwise(0))
    # Each two blocks of a large bucket meet in a task of their own.
    other = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    tasks = tasks.withColumn("other", F.explode(other)).withColumn("task", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
    found = scratch.keep(
        tasks.select("task", "bucket", "part", "node", "copies", "class", "embedding")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_compare(cosine, tables, hashes), "node long, n long, root long"),
        "found",
    )
    scratch.drop("posts")
    groups = connected(found.select("node", "root"), scratch, "components").withColumnRenamed("id", "node")
    counted = found.groupBy("node").agg(F.sum("n").alias("n"))
    nodes = vectors.select("node", "copies").join(counted, "node", "left").join(groups, "node", "left").select(
        "node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    named = scratch.keep(rows.select("vec_id", "node").join(nodes, "node", "left"), "named")
    lowest = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("lowest"))
    return named.join(lowest, "component", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("lowest", "vec_id").alias("component_id"),
        F.coalesce(F.col("lowest") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
