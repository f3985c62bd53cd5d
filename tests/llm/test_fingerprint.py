"""Fingerprints against the share of common shingles. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from gridwatch.llm.fingerprint import BINS, fingerprint, likeness


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("words,error", [(3000, 0.03), (300, 0.04), (60, 0.07)])
def test_likeness_is_near_the_share_of_common_shingles(spark, words, error):
    rng = random.Random(words)
    rows = []
    for i in range(300):
        text = [f"w{rng.randrange(10**6)}" for _ in range(words)]
        cut = rng.randrange(words + 1)
        rows.append((" ".join(text), " ".join(text[:cut] + [f"v{rng.randrange(10**6)}" for _ in range(words - cut)])))
    frame = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in frame.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    wrong = []
    for (a, b), found in zip(rows, got):
        a, b = _shingles(a), _shingles(b)
        wrong.append(found - len(a & b) / len(a | b))
    assert (sum(x * x for x in wrong) / len(wrong)) ** 0.5 < error
    assert abs(sum(wrong) / len(wrong)) < error / 5  # right on average


def test_odd_texts(spark):
    texts = ["One two three four five six", "one two\tTHREE four\nfive  six ", "one two", "One  two", "two one", "", " \n", None, "x" * 300_000, "é " * 50_000]
    rows = {r.i: r.f for r in spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", fingerprint(F.col("t")).alias("f")).collect()}
    assert rows[0] == rows[1] and rows[2] == rows[3] != rows[4]
    assert rows[5] == rows[6] == rows[7] == ""
    assert {len(rows[i]) for i in (0, 2, 8, 9)} == {BINS}
    pairs = [("", ""), (None, ""), ("", rows[0]), (rows[0], rows[0]), (rows[0], rows[8]), (None, rows[0])]
    like = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").coalesce(1).select(likeness(F.col("a"), F.col("b"))).collect()]
    assert like[:4] == [1, 1, 0, 1] and like[4] < 0.1 and like[5] == 0
    assert spark.createDataFrame([], "t string").select(fingerprint(F.col("t"))).count() == 0
