"""Document operators against brute-force versions. All texts are made up for the tests."""

import hashlib
import itertools
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridwatch.llm import language_model, neardup, packing, pieces, quality, repeats, tokenfile
from gridwatch.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, who string, digest int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _documents():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abdeiklmnorstuäé") for _ in range(rng.randint(2, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) + ("." if rng.random() < 0.1 else "") for _ in range(n)) + "."

    base, passage = prose(120).split(), prose(40)
    texts = [prose(rng.randint(1, 150)) for _ in range(25)]
    for _ in range(12):  # near copies of one text, some further from it than others
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [f"{prose(20)}\n{passage}\n{prose(20)}" for _ in range(4)]
    texts += [None, "", " \n\t ", "word", "Word", "a b c", texts[0], texts[0], "na na na " * 60, prose(6000), "x" * 300, "漢字 kana ▁ <|endoftext|> é"]
    rows = [(i * 3 % 101, t, "other", 1) for i, t in enumerate(texts)]
    return [*rows, (None, texts[1], None, None), (None, None, None, None), rows[2], rows[2], (rows[3][0], "same id, other text", "", 0)]


ROWS = _documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _sets():
    for doc, text, *_ in ROWS:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("block", [neardup.BLOCK, 300])
def test_near_duplicates_equal_all_pairs(docs, block):
    sets, parent = list(_sets()), list(range(len(ROWS)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(range(len(ROWS)), 2):
        shared = len(sets[a] & sets[b])
        if ROWS[a][0] is not None and ROWS[b][0] is not None and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
            parent[max(top(a), top(b))] = min(top(a), top(b))
    least = {}
    for i, row in enumerate(ROWS):
        if row[0] is not None:
            least[top(i)] = min(least.get(top(i), 1 << 60), row[0])
    expected = [(r[0], len(sets[i]), least.get(top(i)), r[0] is None or r[0] == least[top(i)]) for i, r in enumerate(ROWS)]
    found = [tuple(r) for r in neardup.near_duplicates(docs, block=block).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def _numbered(sets):
    """A comparison of sets of numbers, each with its signature."""
    sets = [np.array(sorted(x), dtype=np.uint64) for x in sets]
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in sets])))
    signature = neardup.signatures(bounds, np.concatenate(sets), neardup.COORDINATES)
    return neardup.Group(sets, signature, 75, neardup.AGREE)


@pytest.mark.parametrize("common", [240, 320])
def test_pages_of_one_template_are_not_compared(common):
    pages = [{*range(common), *range(1000 * i, 1000 * i + 400 - common)} for i in range(1, 600)]
    copies = [{*pages[0], 7 * 10**6 + i} for i in range(50)]
    group = _numbered(pages + copies)
    links = neardup.spanning_links(group, np.arange(len(pages + copies)))
    assert len(links) == 50 and group.confirmed < 2000  # of 210,000 pairs


def test_candidates_hold_every_similar_set():
    rng = random.Random(4)
    for _ in range(60):
        sets = [set(rng.sample(range(size), rng.randint(max(1, size // 2), size))) for size in [rng.randint(1, 60)] * 12]
        group = _numbered(sets)
        group.agree = 0
        for x in range(12):
            alike = {y for y in range(12) if 100 * len(sets[x] & sets[y]) >= 75 * len(sets[x] | sets[y])}
            assert {x, *group.similar(x, np.ones(12, dtype=bool))} == alike


@pytest.mark.parametrize("depth", [16, 50])
def test_only_suffixes_that_start_a_passage_are_sorted(depth):
    # Made-up text of few letters with a long copy in it, so that suffixes tie for many bytes.
    text = np.random.default_rng(5).integers(97, 99, 3000).astype(np.uint8)
    text[2000:2400] = text[100:500]
    at = np.arange(0, len(text) - depth, 3)
    order, differs = repeats.suffix_array(text, at, depth)
    passages = [text[i : i + depth].tobytes() for i in order]
    assert sorted(order) == list(at)
    assert passages == sorted(passages)
    assert list(differs) == [True] + [a != b for a, b in zip(passages, passages[1:])]


@pytest.mark.parametrize("frequent", [repeats.FREQUENT, 3])
def test_repeats_equal_every_passage(docs, frequent):
    first = {}
    for doc, text, *_ in ROWS:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            if doc is not None:
                first[data[i : i + 50]] = min(first.get(data[i : i + 50], doc), doc)
    expected = []
    for doc, text, *_ in ROWS:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if doc is not None and first[data[i : i + 50]] < doc:
                gone[i : i + 50] = b"\1" * 50
        left = bytes(x for x, y in zip(data, gone) if not y)
        expected.append((doc, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest()))
    found = [tuple(r)[:5] for r in repeats.remove_repeats(docs, frequent=frequent, sorted_bytes=2000).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_quality_removes_poor_lines_and_documents(spark):
    good = "\n".join(" ".join(f"{w}{i}" for w in ("one", "plain", "line", "with", "words", "of", "its")) + " own." for i in range(12))
    menu = "Home | News | Sport | Weather"
    rows = [(1, good), (2, good + "\n" + menu), (3, "\n".join([menu + f" {i}" for i in range(40)])), (4, "Too short."), (5, None), (6, "buy now " * 60)]
    found = {r.doc_id: r for r in quality.quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].kept for i in range(1, 7)] == [True, True, False, False, False, False]
    assert found[1].clean_text == found[2].clean_text == good and found[5].clean_text is None
    assert found[6].base_failed and found[6].n_repeat_words == 120 and not found[3].n_dup_lines


def test_quality_measures_equal_a_plain_count(docs):
    expected = []
    for doc, text, *_ in ROWS:
        words, places, seen, repeated = WORD.findall(text or ""), {}, set(), 0
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i : i + 3]), []).append(i)
        covered = {p for at in places.values() if len(at) > 1 for i in at for p in (i, i + 1, i + 2)}
        for line in (text or "").split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        expected.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)))
    found = [tuple(r)[:6] for r in quality.quality(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_page_furniture_goes_in_several_languages(spark):
    furniture = ["Alle Rechte vorbehalten.", "Tous droits réservés", "Todos los derechos reservados.", "Read more"]
    prose = ["Sie lesen weiter.", "Elle lit bien.", "Leer es bueno.", "Er bestellt. " * 20 + "Alle Rechte vorbehalten."]
    rows = spark.createDataFrame([(x,) for x in furniture + prose], "line string")
    assert {r.line for r in rows.where(quality.keep_line(F.col("line"))).collect()} == set(prose)
    assert rows.where(~quality.keep_line(F.col("line"), "leer es")).count() == 1


def test_short_replies_stay(spark):
    lines = ["Why?", "Yes!", "Really?!", "No!!!", "Wow ???", "# $ %", "A line of plain words."]
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line for r in rows.where(quality.keep_line(F.col("line"))).collect()} == {"Why?", "Yes!", "Really?!", "A line of plain words."}


def _library_ids(name, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [end] for r in ROWS]


def test_token_files_hold_the_library_ids(docs):
    found = tokenfile.read_tokens(tokenfile.write_tokens(docs, tokenizer_file("byte_bpe_50k.json"), end=2)).collect()
    expected = [(r[0], ids) for r, ids in zip(ROWS, _library_ids("byte_bpe_50k.json", 2))]
    assert sorted(((r.doc_id, r.ids) for r in found), key=str) == sorted(expected, key=str)
    found.sort(key=lambda r: r.start)
    assert all(b.start == a.start + len(a.ids) for a, b in zip(found, found[1:]))
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids)


def _crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_checksums_are_those_of_the_library_ids(docs):
    found = tokenfile.checksums(tokenfile.write_tokens(docs, tokenizer_file("byte_bpe_50k.json"), end=2)).collect()
    expected = [(r[0], len(ids), _crc(ids)) for r, ids in zip(ROWS, _library_ids("byte_bpe_50k.json", 2))]
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in found), key=str) == sorted(expected, key=str)
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json")).collect()
    ids = [(r[0], ids) for r, ids in zip(ROWS, _library_ids("word_bpe_49k.json", 0))]
    expected = [(doc, i, _crc(x[i : i + 2048])) for doc, x in ids for i in range(0, len(x), 2048)]
    assert sorted(((r.doc_id, r.start, r.ids_crc32) for r in pieces), key=str) == sorted(expected, key=str)
    # At most one sequence more than the tokens fill.
    assert len({r.sequence_id for r in pieces}) <= -(-sum(len(x) for _, x in ids) // 2048) + 1


def test_packing_places_every_piece_once(docs):
    rows = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), capacity=256, shard=16).collect()
    expected = []
    for row, ids in zip(ROWS, _library_ids("word_bpe_49k.json", 0)):
        expected += [(row[0], i // 256, i, min(256, len(ids) - i)) for i in range(0, len(ids), 256)]
    assert sorted((tuple(r)[:4] for r in rows), key=str) == sorted(expected, key=str)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        assert at <= 256


def test_pieces_equal_the_library_and_decode(docs):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = [tuple(r) for r in pieces.decode(pieces.encode(docs, path), path).collect()]
    expected = [(r[0], model.encode(r[1] or ""), (r[1] or "").replace("▁", " ")) for r in ROWS]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_language_model_beats_word_counts_on_held_out_text(spark):
    # A made-up language in which each word mostly decides the next.
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(1500):
        at, text = rng.randrange(60), []
        for _ in range(60):
            text.append(words[at])
            at = (at * 7 + 3) % 60 if rng.random() < 0.8 else rng.randrange(60)
        texts.append((i, " ".join(text)))
    rows = language_model.score_texts(spark.createDataFrame([*texts, (None, None)], "doc_id long, text string")).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 1501 and len(held) > 100
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_language_model_tells_rare_words_apart(spark):
    # A made-up language: one of 8 markers, then a word that only follows this marker, mostly one of its 260 frequent ones.
    rng = random.Random(2)
    texts, held = [], [i for i in range(3000) if zlib.crc32(str(i).encode()) % 10 == 0]
    for i in set(range(3000)) - set(held):
        pairs = [(rng.randrange(8), rng.randrange(260) if rng.random() < 0.7 else rng.randrange(260, 500)) for _ in range(50)]
        texts.append((i, " ".join(f"m{k} w{k}x{j}" for k, j in pairs)))
    rare = [(rng.randrange(8), rng.randrange(260, 500)) for _ in range(1000)]
    for i, step in zip(held, (0, 1)):  # the same rare words after their own marker and after another
        texts.append((i, " ".join(f"m{(k + step) % 8} w{k}x{j}" for k, j in rare)))
    rows = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[held[0]] > rows[held[1]] + 0.1 * len(rare)


def test_logistic_is_close_enough_for_training():
    x = np.linspace(-2000, 2000, 400001, dtype=np.float32)
    exact = 1 / (1 + np.exp(np.clip(x.astype(np.float64), -700, 700)))
    assert np.abs(language_model._logistic(x.copy()) - exact).max() < 3e-4


def test_word_scores_of_a_class_sum_to_one():
    numbers = np.random.default_rng(3)
    context, word = numbers.normal(size=(2000, 32)).astype(np.float32), numbers.integers(0, 40, 2000)
    context[-50:], word[-50:] = context[0], np.arange(50)
    scores = language_model.word_scores(context, word, 50, np.arange(1950))
    assert abs(np.exp(scores[-50:]).sum() - 1) < 1e-4


def test_scoring_needs_no_table_over_all_pairs_of_classes(spark):
    unigram = np.full(3000, 1 / 3000)
    model = language_model.Model(unigram)
    first, second = model.tables()
    one, two, word = np.random.default_rng(4).integers(0, 3000, (3, 10000))
    assert np.allclose(model.scores(one, two, word), first[one, word] + second[two, word], atol=1e-5)

    lexicon = language_model.Lexicon(np.zeros(0, np.int64), np.zeros(0, np.int64), 2999)
    totals = spark.sparkContext.broadcast(model.totals())
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "held_out": [False], "text": ["some words made up for the test"]})
    assert totals.value.nbytes == first.nbytes
    tracemalloc.start()
    try:
        rows = sum(x.num_rows for x in language_model._score(lexicon, model, totals)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 1
    assert peak < first.nbytes / 4


def test_empty_tables_give_empty_results(nothing):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    assert neardup.near_duplicates(nothing).count() == 0
    assert repeats.remove_repeats(nothing).count() == 0
    assert quality.quality(nothing).count() == 0
    assert packing.pack(nothing, tokenizer).count() == 0
    assert tokenfile.checksums(tokenfile.write_tokens(nothing, tokenizer, end=2)).count() == 0
    assert language_model.score_texts(nothing).count() == 0


@pytest.mark.parametrize("width", [1, 32])
def test_gradients_are_summed_by_row(width):
    numbers = np.random.default_rng(3)
    for rows in (np.array([4]), np.arange(9), np.minimum(numbers.zipf(1.4, 500), 60), np.full(20, 7)):
        values = numbers.normal(size=(len(rows), width)).astype(np.float32)
        sums = language_model._Sums(rows, 61)
        expected = np.zeros((61, width))
        np.add.at(expected, rows, values)
        assert list(sums.rows) == sorted(set(rows.tolist()))
        np.testing.assert_allclose(sums.of(values), expected[sums.rows], atol=1e-4)
