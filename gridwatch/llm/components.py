"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.storage import Scratch

# Edges that one task joins at once; 16 MB.
TOGETHER = 1_000_000


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, the smallest node connected to each) for the edges a[i] - b[i]."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    parent = np.arange(len(nodes))
    while True:
        px, py = parent[x], parent[y]
        apart = px != py
        if not apart.any():
            return nodes, nodes[parent]
        x, y, px, py = x[apart], y[apart], px[apart], py[apart]
        np.minimum.at(parent, np.maximum(px, py), np.minimum(px, py))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to its root."""
    found = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if found:
        node, root = roots(np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found]))
        moved = node != root
        yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(root[moved])], ["id", "component"])


def connected(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(id, component) for every node of ``edges`` (two long columns, no nulls)
    that isn't the smallest of its component; component is that smallest node.

    Each partition first shrinks to a spanning forest. Then nodes hang their
    larger neighbours, and next their smaller ones, on the smallest neighbour
    they see, until every component is a star; the number of rounds grows with
    the logarithm of the graph. Once few enough edges are left, one task ends it. Minima are aggregated before their shuffle and
    a node with very many edges is a skewed join key, which Spark splits.
    """
    a, b = edges.columns
    pairs = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("id"), F.least(a, b).alias("component")
    )
    table, turn = None, 0
    while True:
        forest = pairs.distinct().mapInArrow(_forest, "id long, component long")
        written = scratch.keep(forest, f"{name}-{turn}")
        if table is not None:
            scratch.drop(f"{name}-{turn - 1}")
        table = written
        uneven = (
            table.select("id", F.col("component").alias("up"))
            .union(table.select(F.col("component").alias("id"), F.col("component").alias("up")))
            .groupBy("id")
            .agg(F.min("up").alias("low"), F.max("up").alias("high"))
            .where("low <> high")
        )
        if uneven.isEmpty():
            return table
        if table.count() <= TOGETHER:  # what the partitions left fits in one
            return scratch.keep(table.coalesce(1).mapInArrow(_forest, "id long, component long"), f"{name}-joined")
        both = table.union(table.select("component", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("component")).alias("low"))
        larger = both.where("component > id").join(least, "id").select(F.col("component").alias("id"), F.col("low").alias("component"))
        larger = larger.distinct()
        least = larger.groupBy("id").agg(F.min("component").alias("low"))
        smaller = larger.join(least, "id")
        pairs = smaller.select("id", F.col("low").alias("component")).union(
            smaller.where("component <> low").select(F.col("component").alias("id"), F.col("low").alias("component"))
        )
        turn += 1
