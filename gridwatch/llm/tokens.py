"""Fast exact tokenisation of whole columns.

A tokenizer never merges across the white space before a word, so a text's ids
are those of its words (each with the white space in front of it), one after
the other. Words repeat a lot: a Python worker encodes each distinct one once,
however many partitions it handles, and texts are put together from these ids.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridwatch.llm.batches import _SPACE, byte_slices, word_hashes
from gridwatch.llm.grouping import gather

# Words that one call of the tokenizer encodes.
_TOGETHER = 8192

# Distinct words that a worker remembers, about 40 bytes each; beyond that it starts anew.
REMEMBERED = 1 << 21


def _units(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the parts of each row that can be encoded apart."""
    n = len(data)
    space = _SPACE[data]
    one, two = np.roll(data, 1), np.roll(data, 2)
    three = np.roll(data, 3)
    # The last byte of white space outside ASCII: U+0085, U+00A0 or one of three bytes (or a character near them).
    wide = ((two == 0xC2) & ((one == 0x85) | (one == 0xA0))) | (
        ((three == 0xE1) & (two == 0x9A)) | ((three == 0xE2) & ((two == 0x80) | (two == 0x81))) | ((three == 0xE3) & (two == 0x80))
    )
    after_word = ~np.roll(space, 1) & ~wide
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    after_word |= first[:n]
    cut = space & after_word
    # A single line break between two words stands alone.
    lead = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    cut |= (one == 0x0A) & np.roll(after_word, 1) & ~space & ~lead
    cut |= first[:n]
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], n)


class Encoder:
    """Encodes columns of texts with a tokenizers file, without special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # A special token between words keeps them apart, so that one call can encode many.
        special = [(i, x.content) for i, x in self._tokenizer.get_added_tokens_decoder().items() if x.special and not (x.lstrip or x.rstrip)]
        self._mark, self._between = special[0] if special else (-1, "")
        self._specials = tuple(x for _, x in special)
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, dtype=np.uint64)  # hashes of the words seen so far, ascending
        self._codes = np.zeros(0, dtype=np.int64)  # the place of each in _bounds
        self._bounds = np.zeros(1, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode these words of ``data`` and append their ids."""
        mark = np.frombuffer(self._between.encode(), dtype=np.uint8)
        source = np.concatenate((data, mark))
        found, sizes = [], []
        for at in range(0, len(starts), _TOGETHER):
            low, high = starts[at : at + _TOGETHER], ends[at : at + _TOGETHER]
            # Each word and then the mark, but for the last.
            lows, highs = np.full(2 * len(low) - 1, len(data)), np.full(2 * len(low) - 1, len(source))
            lows[::2], highs[::2] = low, high
            joined = source[gather(lows, highs)].tobytes().decode()
            apart = bool(self._specials) and sum(map(joined.count, self._specials)) == len(low) - 1
            if apart:
                ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype=np.uint32)
                marks = np.flatnonzero(ids == self._mark)
                found.append(np.delete(ids, marks))
                sizes.append(np.diff(np.concatenate(([-1], marks, [len(ids)]))) - 1)
            else:
                some = [data[a:b].tobytes().decode() for a, b in zip(low.tolist(), high.tolist())]
                each = [x.ids for x in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                found.append(np.array([i for x in each for i in x], dtype=np.uint32))
                sizes.append(np.array([len(x) for x in each]))
        self._bounds = np.append(self._bounds, np.cumsum(np.concatenate(sizes)) + self._bounds[-1])
        self._ids = np.concatenate((self._ids, *found))

    def _code(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place in _bounds of each of these words; encodes those that are new."""
        distinct, at, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self._known, distinct)
        fresh = np.ones(len(distinct), dtype=bool)
        inside = place < len(self._known)
        fresh[inside] = self._known[place[inside]] != distinct[inside]
        codes = np.empty(len(distinct), dtype=np.int64)
        codes[~fresh] = self._codes[place[~fresh]]
        if fresh.any():
            codes[fresh] = np.arange(fresh.sum()) + len(self._known)
            self._learn(data, starts[at[fresh]], ends[at[fresh]])
            self._known = np.insert(self._known, place[fresh], distinct[fresh])
            self._codes = np.insert(self._codes, place[fresh], codes[fresh])
        return codes[which]

    def _split(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _units(offsets, data)

    def encode(self, column: pa.Array, end: int | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yields (first row, bounds, ids) by slice: row i's ids, with ``end``
        appended if there is one, are ``ids[bounds[i]:bounds[i + 1]]``."""
        for row, offsets, data in byte_slices(column, 4 << 20):
            if len(self._known) > REMEMBERED:
                self._forget()
            rows = len(offsets) - 1
            if len(data):
                starts, ends = self._split(offsets, data)
                code = self._code(data, starts, ends)
                low, high = self._bounds[code], self._bounds[code + 1]
                counts = np.append(0, np.cumsum(high - low))[np.searchsorted(starts, offsets)]
                ids = self._ids[gather(low, high)]
            else:
                counts, ids = np.zeros(rows + 1, dtype=np.int64), np.zeros(0, dtype=np.uint32)
            if end is None:
                yield row, counts, ids
                continue
            # Make room for the end id after each row.
            bounds = counts + np.arange(rows + 1)
            out = np.full(bounds[-1], end, dtype=np.uint32)
            place = np.ones(len(out), dtype=bool)
            place[bounds[1:] - 1] = False
            out[place] = ids
            yield row, bounds, out


def worker_encoder(path: str) -> Encoder:
    """This Python worker's encoder for a tokenizers file, with the words it knows
    from earlier tasks.

    Spark sends this module to every task anew, so the encoders are kept in a
    module of their own, which stays for as long as the worker does."""
    kept = sys.modules.setdefault("gridwatch_encoders", types.ModuleType("gridwatch_encoders"))
    if not hasattr(kept, path):
        setattr(kept, path, Encoder(path))
    return getattr(kept, path)
