"""Encoding and decoding with the pieces of a SentencePiece model.

A text's pieces are those of its marked words (each with the white space in
front of it as "▁"). A forward pass finds the path of pieces to every prefix
of a word. The model's pieces are made by merging pairs in the order of their
scores, so a path is the right one if merging would leave each two neighbours
on it apart; exactly one path to a prefix has that property. The distinct
words of a slice are walked in sorted order, which is a depth-first walk
through their trie: the forward results of a common prefix are computed once
and serve every word below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.tokens import Encoder

MARK = "▁"
_NONE = (-np.inf, -1)


class Pieces:
    """The vocabulary of a model file: pieces with scores, and the pieces of single bytes."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.known, self.bytes_, self.raw = {}, [0] * 256, []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_[int(piece[3:5], 16)] = i
                self.raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.raw.append(b"")
            else:
                self.known[piece] = (model.get_score(i), i)
                self.raw.append(piece.replace(MARK, " ").encode())
        # How long a piece can be, by its last three characters.
        self.reach: dict[str, int] = {}
        for piece in self.known:
            if len(piece) > 2:
                self.reach[piece[-3:]] = max(len(piece), self.reach.get(piece[-3:], 0))
        # By piece: the pieces seen after it, and whether merging leaves the two apart.
        self.after: dict[str, dict[str, bool]] = {"": {}}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first, as long as the result is a piece."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.known.get(a + b, _NONE)[0] for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                break
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def apart(self, a: str, b: str) -> bool:
        """Whether merging the characters of a and b leaves exactly these two; with an empty a, exactly b."""
        found = self.after[a][b] = self.merged(a + b) == ([a, b] if a else [b])
        return found


def segment(words: list[str], pieces: Pieces) -> list[list[int]]:
    """The ids of each word, given in sorted order. A character that isn't a piece becomes its bytes."""
    known, reach, after, apart = pieces.known, pieces.reach, pieces.after, pieces.apart
    out, before = [], ""
    # For each prefix: the last piece on its path, where that begins, and what is known to follow it.
    last, begins, follow = [""], [0], [after[""]]
    for word in words:
        shared, most = 0, min(len(word), len(before))
        while shared < most and word[shared] == before[shared]:
            shared += 1
        del last[shared + 1 :], begins[shared + 1 :], follow[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            for start in range(max(0, end - reach.get(word[end - 3 : end] if end > 2 else "", 2)), end):
                piece = word[start:end]
                if piece in known or start == end - 1:
                    found = follow[start].get(piece)
                    if apart(last[start], piece) if found is None else found:
                        break
            last.append(piece)
            begins.append(start)
            follow.append(after.setdefault(piece, {}))
        found, end = [], len(word)
        while end:
            piece = known.get(last[end])
            if piece is not None:
                found.append(piece[1])
            else:
                found += [pieces.bytes_[b] for b in reversed(last[end].encode())]
            end = begins[end]
        out.append(found[::-1])
        before = word
    return out


class PieceEncoder(Encoder):
    """An encoder whose words are segmented by ``segment``."""

    def __init__(self, path: str):
        self._pieces = Pieces(path)
        self._forget()

    def _split(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        space = data == 0x20
        cut = space & ~np.roll(space, 1)
        cut[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        return starts, np.append(starts[1:], len(data))

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        marked = [raw[a:b].decode().replace(" ", MARK) for a, b in zip(starts.tolist(), ends.tolist())]
        order = sorted(range(len(marked)), key=marked.__getitem__)
        found: list[list[int]] = [[]] * len(marked)
        for i, ids in zip(order, segment([marked[i] for i in order], self._pieces)):
            found[i] = ids
        self._bounds = np.append(self._bounds, np.cumsum([len(x) for x in found]) + self._bounds[-1])
        self._ids = np.append(self._ids, np.fromiter((i for x in found for i in x), dtype=np.uint32))


def encode(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) of every document; a null or empty text has no ids.

    ``model`` is a SentencePiece file without normalisation rules. Repeated
    rows are encoded alike; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            # A text starts like any other word, with a mark.
            text = pc.fill_null(batch.column(1), "")
            text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " "))
            for row, bounds, ids in encoder.encode(text, None):
                lists = pa.ListArray.from_arrays((bounds - bounds[0]).astype(np.int32), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(lists)), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>"
    )


def decode(rows: DataFrame, model: str) -> DataFrame:
    """``rows`` (doc_id, ids) with their text, which is that of before ``encode`` (a null text comes back empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = np.array(Pieces(model).raw, dtype=object)
        for batch in batches:
            texts = [b"".join(raw[ids.values.to_numpy()])[1:].decode(errors="replace") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
