"""Connected components on random graphs."""

import random

import pytest

from gridwatch.llm import components
from gridwatch.llm.storage import Scratch


@pytest.mark.parametrize("together", [0, components.TOGETHER])
def test_components_equal_a_plain_search(spark, monkeypatch, together):
    monkeypatch.setattr(components, "TOGETHER", together)
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    least = {x: x for e in edges for x in e}
    for _ in least:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    # Far more partitions than edges each, so that no partition sees a whole component.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        frame = spark.createDataFrame(edges, "a long, b long")
        found = components.connected(frame, Scratch(spark, "test"), "graph").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.id: r.component for r in found} == {x: y for x, y in least.items() if x != y}
