"""Periodic runs against a search of every period. All texts are made up for the tests."""

import random
import re

import pytest

from gridwatch.llm.periods import collapse_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _runs(words):
    """All runs by comparing every word with the one each period later."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start + period >= max(24, 3 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, period, length) for (start, length), period in found.items())


def _texts():
    rng = random.Random(11)

    def some(n, of=40):
        return [f"w{rng.randrange(of)}" for _ in range(n)]

    texts = [" ".join(some(rng.randint(1, 200), rng.choice([2, 3, 40]))) for _ in range(40)]
    for period in (1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100, 250):
        unit = some(period)
        times = rng.choice([3, 4, 9, 30])
        whole = unit * times + unit[: rng.randrange(period)]
        texts.append("  ".join(some(rng.randint(0, 90)) + whole + some(rng.randint(0, 90))))
        texts.append("\n".join(unit + unit + some(1) + unit * 2))  # never three in a row
    inner = (some(2) * 12 + some(5)) * 4  # runs within the period of a run
    texts += [" ".join(inner), " ".join(some(30) + inner + ["é"] * 40), "na " * 700, " \t", "", None, "one", "a b " * 12, "a b " * 11 + "a", "x" * 5000]
    return texts


@pytest.mark.parametrize("long_text,tile", [(1 << 22, 1 << 18), (100, 8), (100, 200)])
def test_runs_equal_a_search_of_every_period(spark, long_text, tile):
    texts = _texts()
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)]
    rows += [(None, texts[50], None, None), (None, None, None, None), rows[60], rows[60], (rows[60][0], "same id " * 20, "", 0)]
    expected = []
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = _runs(words)
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        expected.append((doc, " ".join(w for i, w in enumerate(words) if i not in gone), runs))
    frame = spark.createDataFrame(rows, "doc_id long, text string, digest string, start int").repartition(3)
    got = [(r.doc_id, r.text, [(x.start, x.period, x.length) for x in r.runs]) for r in collapse_runs(frame, long_text, tile).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_no_documents_have_no_runs(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
