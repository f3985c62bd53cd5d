"""Vector codes against a plain loop over all rows. All vectors are made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from gridwatch.llm.codebook import vector_codes


def _expected(rows, parts, entries, rounds):
    kept = [(i, v, label) for i, v, label in rows if v is not None and None not in v and all(map(math.isfinite, v))]
    width = -(-max((len(v) for _, v, _ in kept), default=1) // parts)
    whole = [[min(4096 * 4096, math.floor(4096 * x)) for x in v] + [0] * (width * parts - len(v)) for _, v, _ in kept]
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in whole]
    order = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, kept[k][0], whole[k]))
    books = [[cut[k][p] for k in order[:entries]] for p in range(parts)]

    def nearest(p, part):
        found = [sum((a - b) ** 2 for a, b in zip(part, e)) for e in books[p]]
        return found.index(min(found)), min(found)

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for vector in cut:
                members[nearest(p, vector[p])[0]].append(vector[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for e, m in zip(books[p], members)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    codes = [[nearest(p, vector[p]) for p in range(parts)] for vector in cut]
    errors = [sum(d for _, d in c) for c in codes]
    by_label = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    return sorted(
        ((i, "".join(f"{e:02x}" for e, _ in c), error, by_label[label], digest) for (i, _, label), c, error in zip(kept, codes, errors)), key=str
    )


@pytest.mark.parametrize("parts,entries,rounds", [(8, 16, 6), (4, 3, 2), (8, 200, 1)])
def test_codes_equal_a_plain_loop(spark, parts, entries, rounds):
    rng = np.random.default_rng(7)
    rows = [(int(i) * 3 - 50, rng.normal(size=24).tolist(), int(i) % 3) for i in rng.permutation(150)]
    same = rng.normal(size=24).tolist()
    rows += [(1000 + i, same, None) for i in range(80)]  # one vector in a third of all rows
    rows += [(2000, None, 1), (2001, [1.0] * 23 + [None], 1), (2002, [1.0] * 23 + [float("inf")], 1), (2003, [float("nan")] * 24, 1)]
    rows += [(None, same, 1), (None, rows[0][1], None), rows[3], rows[3], (rows[4][0], same, 2), (3000, [0.5] * 5, 9), (3001, [], 9), (3002, [1e30] * 24, 4)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, code string, row int").repartition(5)
    got = sorted(map(tuple, vector_codes(frame, parts, entries, rounds).collect()), key=str)
    assert got == _expected(rows, parts, entries, rounds)


def test_no_usable_vector_gives_no_codes(spark):
    frame = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert vector_codes(frame).count() == 0 and vector_codes(frame.limit(0)).count() == 0
