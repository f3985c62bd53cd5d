"""Vectors, web pages and conversations. All rows are made up for the tests."""

import numpy as np
import pytest

from gridwatch.llm import preferences, vectors, webarchive


@pytest.mark.parametrize("block", [vectors.BLOCK, 7])
def test_near_vectors_equal_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(6, 24))
    rows = [(i, (base[i % 6] + rng.normal(0, 0.12, 24)).tolist(), i % 2) for i in range(60)]
    rows += [(100, rows[0][1], 0), (101, rows[0][1], 0), (102, rows[0][1], None), (103, None, 1), (104, [0.0] * 24, 1), (105, [float("nan")] * 24, 1)]
    rows += [(None, rows[1][1], 1), (106, [None] + [1.0] * 23, 0), (107, rows[0][1][:5], 0), (108, [], 0)]
    usable = [i for i, (v, x, label) in enumerate(rows) if v is not None and label is not None and x and None not in x and np.isfinite(x).all() and any(x)]
    links, group = {i: set() for i in range(len(rows))}, list(range(len(rows)))
    for i in usable:
        for j in usable:
            a, b = np.array(rows[i][1]), np.array(rows[j][1])
            if i != j and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93:
                links[i].add(j)
    for _ in rows:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(rows))]
    expected = []
    for i, row in enumerate(rows):
        least = min((rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None), default=None)
        expected.append((row[0], len(links[i]), least, row[0] is None or row[0] == least))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, vectors.near_vectors(frame, block=block).collect()), key=str) == sorted(expected, key=str)
    assert vectors.near_vectors(frame.limit(0)).count() == 0


def test_archive_finds_every_page_by_url(spark):
    rows = [(i, f"https://www.Host{i % 7}.example.org/p/{i % 90}?q=1", f"<p>{i % 50}</p>") for i in range(200)]
    rows += [(200, None, None), (201, "not a url", ""), (None, "http://[bad", "<p>ü</p>"), (5, rows[5][1], rows[5][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    captures = webarchive.write_archive(pages.repartition(3), date="2024-01-01T00:00:00Z")
    index = webarchive.build_index(captures, lines=10)
    found = webarchive.read_records(webarchive.lookup(captures.select("key"), index)).collect()
    assert sorted((str(r.page_id), r.payload_bytes) for r in found) == sorted((str(i), len((h or "").encode())) for i, _, h in rows)
    last = {}
    for i, _, html in rows:
        if i is not None:
            last[len(html or ""), html or ""] = max(i, last.get((len(html or ""), html or ""), -1))
    whole = {r.page_id: r for r in found}
    for i, _, html in rows[:200]:
        newest = last[len(html), html]
        assert (whole[i].record_type, whole[i].refers_to) == (("response", None) if i == newest else ("revisit", newest))
    one = spark.createDataFrame([(webarchive.url_key(rows[3][1]),)], "key string")
    wanted = sorted(i for i, url, _ in rows[:200] if webarchive.url_key(url) == webarchive.url_key(rows[3][1]))
    assert sorted(r.page_id for r in webarchive.lookup(one, index).collect()) == wanted
    empty = webarchive.write_archive(pages.limit(0))
    assert webarchive.lookup(empty.select("key"), webarchive.build_index(empty)).count() == 0


def test_preferences_share_the_prompt(spark):
    # Made-up chat turns.
    talk = [(1, s, 0, "user", "Hi") for s in ("chosen", "rejected")] + [(1, s, 1, "assistant", "Hello!") for s in ("chosen", "rejected")]
    talk += [(1, "chosen", 2, "user", "Why?"), (1, "rejected", 2, "user", "How?"), (1, "chosen", 3, "assistant", "Because.")]
    talk += [(2, "chosen", 0, None, None), (2, "chosen", 0, None, None), (None, "chosen", 0, "user", "x"), (3, "other", 0, "user", "x")]
    parts = preferences.preference_turns(spark.createDataFrame(talk, "pair_id long, side string, turn long, role string, text string"))
    assert parts.count() == 6
    rows = {r.pair_id: r for r in preferences.preference_examples(parts).collect()}
    assert rows[1].prompt == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello!<|im_end|>\n"
    assert rows[1].rejected == "<|im_start|>user\nHow?<|im_end|>\n" and rows[1].rejected_learn == []
    (learn,) = rows[1].chosen_learn
    assert rows[1].chosen[learn.start : learn.end] == "Because.<|im_end|>"
    assert rows[2].prompt == "" and rows[2].chosen == "<|im_start|>user\n<|im_end|>\n"


def test_revisits_name_the_record_of_their_response():
    def headers(*page):
        return webarchive.parse(webarchive.record(*page, "2024-01-01T00:00:00Z"))[0]

    response, revisit = headers(9, "http://a.example/", b"same", None), headers(2, "http://b.example/", b"same", 9)
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"] != revisit["WARC-Record-ID"]
    assert response["WARC-Record-ID"] != headers(9, "http://a.example/", b"other", None)["WARC-Record-ID"]
