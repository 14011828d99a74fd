"""Pack token sequences into training windows online by the sum-of-squares rule."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from budgetlens.llm.tokens import encoder

WINDOW = 4096
OPEN_WINDOWS = 4096
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass
class Piece:
    """Tokens [start, start + length) of one document, as packed 32-bit ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:at * 4]),
                Piece(self.doc_id, self.start + at, self.doc_tokens, self.ids[at * 4:]))


@dataclass
class SumOfSquares:
    """Windows being filled, by fill level.

    A piece goes to the level (or a new window) that leaves the smallest sum of squared
    counts of partly filled windows. ``counts[level]`` is the number of windows at that
    level; levels 0 and ``window`` stay 0, as empty and full windows do not count.
    """

    window: int = WINDOW
    levels: dict[int, list[list[Piece]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.counts = np.zeros(self.window + 1, np.int64)
        self.open = 0

    def place(self, piece: Piece) -> list[Piece] | None:
        """Place a piece shorter than a window; return the window it filled, if it did."""
        size = piece.length
        before, after = self.counts[:self.window - size + 1], self.counts[size:]
        change = 2 * (after - before) + 2
        change[0] -= 1
        change[-1] -= 1
        usable = before > 0
        usable[0] = True
        level = int(np.flatnonzero(usable)[::-1][np.argmin(change[usable][::-1])])
        pieces = self._take(level) if level else []
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self._put(level + size, pieces)
        return None

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.open -= 1
        return self.levels[level].pop()

    def _put(self, level: int, pieces: list[Piece]) -> None:
        self.counts[level] += 1
        self.open += 1
        self.levels.setdefault(level, []).append(pieces)

    def close(self) -> Iterator[list[Piece]]:
        """Complete the open windows, fullest first, with pieces of the emptiest ones.

        What is left at the end fills sequences whose lengths are powers of two, which need
        no padding.
        """
        windows = [pieces for level in sorted(self.levels, reverse=True) for pieces in self.levels[level]]
        self.levels.clear()
        self.__post_init__()
        first, spare = 0, []
        while first < len(windows):
            pieces, first = windows[first], first + 1
            room = self.window - sum(piece.length for piece in pieces)
            while room and (spare or first < len(windows)):
                if not spare:
                    spare = windows.pop()
                piece = spare.pop()
                if piece.length > room:
                    piece, rest = piece.cut(room)
                    spare.append(rest)
                pieces.append(piece)
                room -= piece.length
            if room:
                spare = pieces[::-1]
            else:
                yield pieces
        while spare:
            room, pieces = 1 << (sum(piece.length for piece in spare).bit_length() - 1), []
            while room:
                piece = spare.pop()
                if piece.length > room:
                    piece, rest = piece.cut(room)
                    spare.append(rest)
                pieces.append(piece)
                room -= piece.length
            yield pieces


def pack_texts(texts: Iterator[tuple[int | None, str | None]], tokenizer_path: str, end_id: int, window: int) -> Iterator[list[Piece]]:
    """Encode texts one by one and yield each sequence as soon as it is full."""
    encode, packing, end = encoder(tokenizer_path).encode, SumOfSquares(window), struct.pack("<I", end_id)
    for doc_id, text in texts:
        ids = encode(text) + end
        rest = Piece(doc_id, 0, len(ids) // 4, ids)
        while rest.length >= window:
            full, rest = rest.cut(window)
            yield [full]
        if rest.length and (filled := packing.place(rest)):
            yield filled
        if packing.open > OPEN_WINDOWS:
            yield from packing.close()
    yield from packing.close()


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens, with no padding.

    Each document is its token ids and ``end_id``. Whole windows are cut off it; the rest is
    placed by ``SumOfSquares``. Returns one row per piece: ``doc_id``, ``start`` (the document's
    tokens before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (the piece's
    place in the sequence) and ``ids`` (packed little-endian unsigned 32-bit integers).

    Each task packs the documents it reads, so nothing is shuffled; at the end of a task its
    open windows are merged, and a last part shorter than a window goes into sequences of
    power-of-two lengths, which models take as they are. A null or empty text is its end id
    alone; repeated rows are packed each; an empty table gives an empty result. Only ``doc_id``
    and ``text`` are read. The table must give the same rows in the same order when a task is
    tried again, as a written table does.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        texts = ((key.as_py(), text.as_py()) for batch in batches for key, text in zip(batch.column(0), batch.column(1)))
        rows, held = [], 0
        for number, pieces in enumerate(pack_texts(texts, tokenizer_path, end_id, window)):
            offset = 0
            for piece in pieces:
                rows.append((piece.doc_id, piece.start, piece.length, piece.doc_tokens, first + number, offset, piece.ids))
                offset += piece.length
            held += offset
            if held > 1_000_000:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)

    return documents.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
