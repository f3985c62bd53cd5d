"""Scoring texts with a log-bilinear model trained on the corpus.

A word's probability is that of its class after the two words before it,
times its own within the class. A frequent word is a class of its own; the
others are dealt by their hash to classes whose number grows with the square
root of the distinct words. The score of class w after u, v is
A[u]·T[w] + B[v]·T[w] + b[w]. Its normaliser over all classes is, for every
context at once, the matrix product exp(A·T + b) exp(B·T)', so each class's
log-probability is exact and costs a few lookups. Within a class every word
has a vector and a bias of its own, scored against the same A[u] + B[v] and
normalised over the class. One task holds the words of one class at a time,
never those of the whole corpus. As context, a word stands for its class.

Noise-contrastive estimation trains the parameters in numpy on every training
document. For the classes, each partition makes one pass from the same start,
and the results are averaged by their tokens. Words are trained class by class
on all places where the class occurs, starting from their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.batches import byte_slices, lower, mix, word_hashes, words
from gridwatch.llm.grouping import runs
from gridwatch.llm.storage import Scratch

# Frequent words that are classes of their own.
OWN = 2046
SIZE = 32
BATCH = 4096
# A class has far fewer tokens than a partition, so its words learn in smaller steps.
WORD_BATCH = 512
NOISE = 128
RATE = 0.05
# Words learn against contexts that stay as they are, which allows longer steps.
WORD_RATE = 0.2
SLICES = 16
END = 0x656E64  # stands for the end of a text among the word hashes


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bounds, hashes): the hashes of each row's words, then END."""
    for row, offsets, data in byte_slices(column):
        data = lower(data)
        starts, ends, first = words(offsets, data)
        bounds = first + np.arange(len(first))
        out = np.full(bounds[-1], END, dtype=np.int64)
        place = np.ones(len(out), dtype=bool)
        place[bounds[1:] - 1] = False
        out[place] = word_hashes(data, starts, ends).view(np.int64)
        yield row, bounds, out


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(x, return_counts=True) for _, _, x in _tokens(batch.column(0))]
        if found:
            word, which = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
            count = np.bincount(which, weights=np.concatenate([x for _, x in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(count)], ["word", "count"])


class Lexicon:
    """Classes of words: 0 is the end, then come the given frequent words, then ``shared`` classes dealt by hash."""

    def __init__(self, words_: np.ndarray, counts: np.ndarray, shared: int):
        order = np.argsort(words_)
        self.words, self.counts, self.shared = words_[order], counts[order], shared
        own = self.words != END
        self.number = np.where(own, np.cumsum(own), 0)
        self.first = int(own.sum()) + 1
        self.classes = self.first + shared

    def dealt(self, tokens: np.ndarray) -> np.ndarray:
        """The classes of words that have none of their own."""
        return self.first + (mix(tokens.view(np.uint64)) % np.uint64(self.shared)).astype(np.int64)

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(class, count) of each token; count -1 where the word shares its class."""
        if not len(self.words):
            return np.where(tokens == END, 0, self.dealt(tokens)), np.where(tokens == END, 0, -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        known = self.words[at] == tokens
        return np.where(known, self.number[at], self.dealt(tokens)), np.where(known, self.counts[at], -1)


def _class_counts(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, _ = lexicon.find(batch.column("word").to_numpy())
            sums = np.bincount(number, weights=batch.column("count").to_numpy(), minlength=lexicon.classes).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["class", "count"])

    return run


def _contexts(number: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two tokens before each; an end stands before the text."""
    one, two = np.roll(number, 1), np.roll(number, 2)
    starts = bounds[:-1]
    one[starts] = two[starts] = 0
    second = starts[np.diff(bounds) > 1] + 1
    two[second] = 0
    return one, two


class _Sums:
    """Sums of the values that belong to the same of ``n`` rows."""

    def __init__(self, rows: np.ndarray, n: int):
        # Numpy sorts 16-bit numbers by radix, several times as fast.
        self.order = np.argsort(rows.astype(np.uint16) if n <= 1 << 16 else rows, kind="stable")
        rows = rows[self.order]
        self.first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        self.rows = rows[self.first]
        self.few = 4 * len(self.rows) < len(rows)
        if self.few:
            return
        # Most rows occur once or twice. They are added as whole vectors, as numpy's own sums by group start anew for each column.
        size = np.diff(np.append(self.first, len(rows)))
        self.twice, self.often = np.flatnonzero(size == 2), np.flatnonzero(size > 2)
        start = self.first[self.often]
        self.bounds = np.stack((start, start + size[self.often]), axis=1).ravel()

    def of(self, values: np.ndarray) -> np.ndarray:
        """One sum for each of ``self.rows``."""
        values = values.take(self.order, axis=0)
        # Complex numbers add two columns at once.
        pairs = values.view(np.complex64) if values.shape[1] % 2 == 0 else values
        if self.few:
            return np.add.reduceat(pairs, self.first, axis=0).view(np.float32)
        total = values.take(self.first, axis=0)
        total[self.twice] += values.take(self.first[self.twice] + 1, axis=0)
        if len(self.often):
            bounds = self.bounds[:-1] if self.bounds[-1] == len(values) else self.bounds
            total[self.often] = np.add.reduceat(pairs, bounds, axis=0)[::2].view(np.float32)
        return total


def _climb(target: np.ndarray, past: np.ndarray, sums: _Sums, values: np.ndarray, rate: float) -> None:
    """Move rows of target along their summed gradients; ``past`` holds each row's squared gradients so far (Adagrad)."""
    total, rows = sums.of(values), sums.rows
    past[rows] += np.einsum("ij,ij->i", total, total) / np.float32(total.shape[1])
    total *= (np.float32(rate) / np.sqrt(past[rows] + np.float32(1e-6)))[:, None]
    target[rows] += total


def _logistic(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(x)) within 0.0003, in place. Steps of training need no more,
    and ten squarings of 1 + x / 1024 take a third of the time of the exponential."""
    x *= np.float32(1 / 1024)
    x += 1
    np.maximum(x, np.float32(0), out=x)
    with np.errstate(over="ignore", under="ignore"):
        for _ in range(10):
            np.multiply(x, x, out=x)
    x += 1
    return np.divide(1, x, out=x)


def _contrast(context: np.ndarray, t: np.ndarray, bias: np.ndarray, prior: np.ndarray, word: np.ndarray, drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the scores of each word, towards it, and of the noise drawn for all, to be taken away from the noise.

    ``prior`` is the logarithm of how often each word is expected among the noise."""
    own = np.einsum("ij,ij->i", context, t.take(word, axis=0)) + bias[word, 0] - prior[word]
    other = context @ -t[drawn].T
    other -= bias[drawn, 0] - prior[drawn]
    return _logistic(own), _logistic(other)


class Model:
    """Parameters of the log-bilinear model of classes."""

    def __init__(self, unigram: np.ndarray, size: int = SIZE):
        random = np.random.default_rng(7)
        n = len(unigram)
        self.parts = [random.normal(0, 0.1, (n, size)).astype(np.float32) for _ in range(3)]  # A, B and T
        self.parts.append(np.log(unigram).astype(np.float32)[:, None])
        self.noise = unigram
        self._sums, self._prior = np.cumsum(unigram)[:-1], np.log(NOISE * unigram).astype(np.float32)
        self._past = [np.zeros(n, dtype=np.float32) for _ in self.parts]

    def train(self, one: np.ndarray, two: np.ndarray, word: np.ndarray, random: np.random.Generator, rate: float) -> None:
        """One step of noise-contrastive estimation on a batch; the batch shares its noise words."""
        a, b, t, bias = self.parts
        drawn = np.searchsorted(self._sums, random.random(NOISE))
        away = -t[drawn]
        context = a.take(one, axis=0)
        context += b.take(two, axis=0)
        up, to_context = np.empty(len(word), dtype=np.float32), np.empty_like(context)
        to_drawn, drawn_bias = np.zeros_like(away), np.zeros(NOISE, dtype=np.float32)
        for at in range(0, len(word), WORD_BATCH):  # few enough for the processor's cache
            some = slice(at, at + WORD_BATCH)
            up[some], down = _contrast(context[some], t, bias, self._prior, word[some], drawn)
            np.matmul(down, away, out=to_context[some])
            to_drawn -= down.T @ context[some]
            drawn_bias -= down.sum(axis=0)
        to_context += up[:, None] * t.take(word, axis=0)
        to_word = np.concatenate((up[:, None] * context, to_drawn))
        n = len(t)
        rows = _Sums(np.concatenate((word, drawn)), n)
        to_bias = np.concatenate((up, drawn_bias))[:, None]
        gradients = ((_Sums(one, n), to_context), (_Sums(two, n), to_context), (rows, to_word), (rows, to_bias))
        for target, past, (where, values) in zip(self.parts, self._past, gradients):
            _climb(target, past, where, values, rate)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """(first, second): the score of w after u, v is first[u, w] + second[v, w]."""
        a, b, t, bias = self.parts
        return a @ t.T + bias[:, 0], b @ t.T

    def scores(self, one: np.ndarray, two: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The score of each word after u (one) and v (two), as in ``tables`` but without their memory."""
        a, b, t, bias = self.parts
        out = np.empty(len(word), dtype=np.float32)
        for at in range(0, len(word), BATCH):
            some = slice(at, at + BATCH)
            context = a.take(one[some], axis=0)
            context += b.take(two[some], axis=0)
            out[some] = np.einsum("ij,ij->i", context, t.take(word[some], axis=0)) + bias[word[some], 0]
        return out

    def totals(self) -> np.ndarray:
        """The logarithm of each context's normaliser, by u and v."""
        first, second = self.tables()
        high, top = first.max(axis=1), second.max(axis=1)
        return np.log(np.exp(first - high[:, None]) @ np.exp(second - top[:, None]).T) + high[:, None] + top


def _train(lexicon: Lexicon, unigram: np.ndarray):
    """Documents to the parameters after one pass over them, in slices: (part, tokens, values)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, random, seen = Model(unigram), np.random.default_rng(11), 0
        for batch in batches:
            for _, bounds, tokens in _tokens(batch.column(0)):
                number, _ = lexicon.find(tokens)
                one, two = _contexts(number, bounds)
                order = random.permutation(len(number))
                for at in range(0, len(order), BATCH):
                    some = order[at : at + BATCH]
                    model.train(one[some], two[some], number[some], random, RATE)
                seen += len(number)
        if seen:
            flat = np.concatenate([x.ravel() for x in model.parts])
            pieces = [x.tobytes() for x in np.array_split(flat, SLICES)]
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(SLICES), pa.int64()), "tokens": pa.array([seen] * SLICES, pa.int64()), "values": pieces})

    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by part to each part's mean, weighted by tokens."""
    part, total, weight = None, None, 0

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "values": [(total / weight).astype(np.float32).tobytes()]})

    for batch in batches:
        for p, tokens, values in zip(*(c.to_pylist() for c in batch.columns)):
            if p != part and part is not None:
                yield done()
            if p != part:
                part, total, weight = p, 0, 0
            total, weight = total + tokens * np.frombuffer(values, np.float32).astype(np.float64), weight + tokens
    if part is not None:
        yield done()


def _score(lexicon: Lexicon, model: Model, totals: Broadcast):
    """(doc_id, held_out, text) to what the classes give, and the words that share one with their contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, tokens in _tokens(batch.column("text")):
                number, count = lexicon.find(tokens)
                one, two = _contexts(number, bounds)
                score = (model.scores(one, two, number) - totals.value[one, two]) / np.log(10)
                shared = count < 0
                log = np.where(shared, 0, np.log10(np.maximum(count, 0) + 0.1))
                sums = [np.add.reduceat(x.astype(np.float64), bounds[:-1]) for x in (log, score, count > 0)]
                before = pa.array(np.append(0, np.cumsum(shared))[bounds].astype(np.int32))
                part = batch.slice(row, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in ("doc_id", "held_out")),
                        pa.array(np.diff(bounds)),
                        *(pa.array(x) for x in sums),
                        *(pa.ListArray.from_arrays(before, pa.array(x[shared])) for x in (tokens, one.astype(np.int32), two.astype(np.int32))),
                    ],
                    ["doc_id", "held_out", "n_tokens", "counts_log", "classes_log", "n_own", "word", "one", "two"],
                )

    return run


def _by_class(lexicon: Lexicon):
    """(who, held_out, word, one, two) of texts to the same lists by class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("word")).to_numpy()
            word, one, two = (batch.column(c).flatten().to_numpy() for c in ("word", "one", "two"))
            if not len(word):
                continue
            who = np.repeat(batch.column("who").to_numpy(), sizes)
            held = np.repeat(batch.column("held_out").to_numpy(zero_copy_only=False), sizes)
            number = lexicon.dealt(word)
            order = np.argsort(number, kind="stable")
            classes, starts = np.unique(number[order], return_index=True)
            bounds = pa.array(np.append(starts, len(order)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in (who, held, word, one, two)]
            yield pa.RecordBatch.from_arrays([pa.array(classes), *lists], ["class", "who", "held_out", "word", "one", "two"])

    return run


def _choices(context: np.ndarray, word: np.ndarray, n: int, train: np.ndarray) -> np.ndarray:
    """Log-probability of each place's word among n, learned from the places in ``train``."""
    share = np.bincount(word[train], minlength=n) + 0.1
    share /= share.sum()
    t, bias = np.zeros((n, context.shape[1]), dtype=np.float32), np.log(share).astype(np.float32)[:, None]
    past, random, sums = [np.zeros(n, dtype=np.float32) for _ in range(2)], np.random.default_rng(13), np.cumsum(share)[:-1]
    prior = np.log(min(n, NOISE) * share).astype(np.float32)
    order = random.permutation(train)
    for at in range(0, len(order), WORD_BATCH):
        some = order[at : at + WORD_BATCH]
        drawn = np.searchsorted(sums, random.random(min(n, NOISE)))
        near = context.take(some, axis=0)
        up, down = _contrast(near, t, bias, prior, word[some], drawn)
        rows = _Sums(np.concatenate((word[some], drawn)), n)
        _climb(t, past[0], rows, np.concatenate((up[:, None] * near, -(down.T @ near))), WORD_RATE)
        _climb(bias, past[1], rows, np.concatenate((up, -down.sum(axis=0)))[:, None], WORD_RATE)
    out = np.empty(len(word))
    for at in range(0, len(word), BATCH):
        # One row for each word, as numpy reduces many short rows slowly.
        scores = t @ context[at : at + BATCH].T
        scores += bias
        scores -= scores.max(axis=0)
        own = scores[word[at : at + BATCH], np.arange(scores.shape[1])]
        out[at : at + BATCH] = own - np.log(np.exp(scores, out=scores).sum(axis=0))
    return out


def word_scores(context: np.ndarray, word: np.ndarray, n: int, train: np.ndarray) -> np.ndarray:
    """Log-probability of each place's word (0 to n - 1) within its class.

    The words of a class form groups, as many as a group has words: first the
    group is chosen, then the word. Each choice is among few, and the
    probabilities of all words still add up to one."""
    width = max(1, math.isqrt(n))
    group = word // width
    out = _choices(context, group, -(-n // width), train)
    learns = np.zeros(len(word), dtype=bool)
    learns[train] = True
    order = np.argsort(group, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(places):
            first = group[places[0]] * width
            out[places] += _choices(context.take(places, axis=0), word[places] - first, min(width, n - first), np.flatnonzero(learns[places]))
    return out


def _within(model: Model):
    """Lists by class, sorted by it, to what their words add to each text."""
    a, b = model.parts[:2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "class"):
            who, held, word, one, two = (
                group.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("who", "held_out", "word", "one", "two")
            )
            train = np.flatnonzero(~held)
            known, counts = np.unique(word[train], return_counts=True)
            # The last number stands for a word that training never saw.
            at = np.searchsorted(known, word)
            at[np.append(known, 0)[at] != word] = len(known)
            score = word_scores(a.take(one, axis=0) + b.take(two, axis=0), at, len(known) + 1, train) / np.log(10)
            texts, which = np.unique(who, return_inverse=True)
            log = np.log10(np.append(counts, 0) + 0.1)[at]
            sums = [np.bincount(which, weights=x) for x in (log, score, at < len(known))]
            yield pa.RecordBatch.from_arrays([pa.array(texts), *map(pa.array, sums)], ["who", "others_log", "words_log", "n_others"])

    return run


def held_out(doc_id: Column) -> Column:
    """Every tenth document by the checksum of its id; one without an id is held out too."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 10 == 0


def score_texts(docs: DataFrame, own: int = OWN) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the lower-cased words of a text and one end; a null text has
    only the end. The model and all counts come from the documents that
    aren't held out. n_known counts tokens that these contain. base_score is
    the log10-probability of the text by smoothed word counts, score that by
    the model. Repeated rows are scored alike; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn(
        "held_out", held_out(F.col("doc_id"))
    )
    train = rows.where("not held_out").select("text")
    counts = train.mapInArrow(_counts, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    counts = scratch.keep(counts, "counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.where(F.col("word") != END).orderBy(F.desc("count"), "word").limit(own)
    top = frequent.union(counts.where(F.col("word") == END)).toPandas()
    lexicon = Lexicon(top["word"].to_numpy(np.int64), top["count"].to_numpy(np.int64), max(1, math.isqrt(distinct - len(top))))
    sums = counts.mapInArrow(_class_counts(lexicon), "class long, count long").groupBy("class").agg(F.sum("count").alias("count")).toPandas()
    scratch.drop("counts")
    unigram = np.zeros(lexicon.classes)
    unigram[sums["class"].to_numpy(np.int64)] = sums["count"]
    model = Model((unigram + 1) / (unigram + 1).sum())
    parameters = (
        train.mapInArrow(_train(lexicon, model.noise), "part long, tokens long, values binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_average, "part long, values binary")
    )
    found = sorted(map(tuple, scratch.keep(parameters, "parameters").collect()))
    if found:
        flat = np.concatenate([np.frombuffer(x, np.float32) for _, x in found])
        cuts = np.cumsum([x.size for x in model.parts])[:-1]
        model.parts = [x.reshape(old.shape) for x, old in zip(np.split(flat, cuts), model.parts)]
    # As a broadcast of its own the large table is held once by each Python worker, not also as part of the pickled function.
    totals = docs.sparkSession.sparkContext.broadcast(model.totals())
    scored = rows.mapInArrow(
        _score(lexicon, model, totals),
        "doc_id long, held_out boolean, n_tokens long, counts_log double, classes_log double, n_own double, "
        "word array<long>, one array<int>, two array<int>",
    )
    scored = scratch.keep(scored.withColumn("who", F.monotonically_increasing_id()), "scored")
    totals.unpersist()
    within = (
        scored.select("who", "held_out", "word", "one", "two")
        .mapInArrow(_by_class(lexicon), "class long, who array<long>, held_out array<boolean>, word array<long>, one array<int>, two array<int>")
        .repartition("class")
        .sortWithinPartitions("class", "who")
        .mapInArrow(_within(model), "who long, others_log double, words_log double, n_others double")
        .groupBy("who")
        .agg(*(F.sum(c).alias(c) for c in ("others_log", "words_log", "n_others")))
    )
    within = scratch.keep(within, "within")
    others_log, words_log, n_others = (F.coalesce(c, F.lit(0.0)) for c in ("others_log", "words_log", "n_others"))
    base = F.lit(float(np.log10(tokens + 0.1 * (distinct + 1))))
    return scored.drop("word", "one", "two").join(within, "who", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_own") + n_others).cast("long").alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("counts_log") + others_log - F.col("n_tokens") * base).alias("base_score"),
        (F.col("classes_log") + words_log).alias("score"),
    )
