"""Every stage of the pipeline on odd tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, kept boolean, n_chars long, n_bytes int, digest string, row long"


def _rows():
    rng = random.Random(3)

    def prose():
        return " ".join("".join(rng.choice("abcdeiou") for _ in range(rng.randint(3, 8))) for _ in range(120)) + "."

    texts = [prose() for _ in range(6)]
    rows = [(i, t, False, len(t), 7, "d", i) for i, t in enumerate(texts)]
    return [*rows, rows[2], (6, None, None, None, None, None, None), (7, "", True, 0, 1, "", 1), (None, texts[3], True, 1, 1, "x", 1), (9, texts[0] + " end", True, 1, 1, "x", 1)]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_tables(spark, name, stage):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    out = stage(spark, docs, "")
    found = out.collect()
    assert stage(spark, docs.limit(0), "").count() == 0
    assert {0, 1, 3, 4, 5} <= {r.doc_id for r in found}
    if name == "packing":
        return
    assert out.schema.simpleString() == docs.schema.simpleString()
    first = {r.doc_id: r for r in found}[1]
    assert tuple(first) == _rows()[1]  # a clean text and its other columns stay as they are
    if name == "near duplicates":
        assert sorted(r.doc_id for r in found if r.doc_id is not None and r.text) == [0, 1, 2, 3, 4, 5]
