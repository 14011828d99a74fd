"""Rearrange documents so that a model learns to fill in a missing middle part.

A document is held as a piece table: descriptors that point into buffers which never change, one
with the text and one with the sentinels. Cutting the text splits a descriptor, an arrangement
puts descriptors in another order, and the inverse order gives the text back. Texts are hashed by
going through their descriptors, so no rearranged copy is needed for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from budgetlens.llm.words import runs, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
PLAIN = "plain"
#: How each form orders the pieces prefix, middle, suffix, <P>, <S>, <M>.
FORMS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
RUN_BYTES = 16_000_000


class Piece(NamedTuple):
    """A stretch of one of the buffers."""

    buffer: int
    start: int
    stop: int


class PieceTable:
    """A text as a row of pieces."""

    def __init__(self, buffers: Sequence[bytes | memoryview], pieces: list[Piece] | None = None) -> None:
        self.buffers = buffers
        self.pieces = [Piece(0, 0, len(buffers[0]))] if pieces is None else pieces

    def cut(self, places: Sequence[int]) -> PieceTable:
        """Split pieces so that one ends at each of the ascending ``places`` in the text; equal places give an empty piece."""
        pieces, places, at = [], list(places), 0
        for piece in self.pieces:
            start, stop = piece.start, at + piece.stop - piece.start
            while places and places[0] <= stop:
                cut = piece.start + places.pop(0) - at
                pieces.append(Piece(piece.buffer, start, cut))
                start = cut
            pieces.append(Piece(piece.buffer, start, piece.stop))
            at = stop
        return PieceTable(self.buffers, pieces)

    def arranged(self, order: Sequence[int]) -> PieceTable:
        """The pieces in another order."""
        return PieceTable(self.buffers, [self.pieces[i] for i in order])

    def parts(self) -> Iterator[memoryview]:
        for piece in self.pieces:
            yield memoryview(self.buffers[piece.buffer])[piece.start:piece.stop]

    def sha256(self) -> str:
        found = hashlib.sha256()
        for part in self.parts():
            found.update(part)
        return found.hexdigest()


def choices(doc_id: int | None, seed: int) -> list[int]:
    """Four repeatable numbers below 2^32 for a document."""
    found = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(found[i:i + 8], 16) for i in range(0, 32, 8)]


def line_ends(text: memoryview) -> np.ndarray:
    """Where each line of a text ends, its line feed included."""
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == 10) + 1
    return ends if not len(data) or data[-1] == 10 else np.append(ends, len(data))


def characters(part: memoryview) -> int:
    """Code points in UTF-8 text: all bytes but those that continue one."""
    return int(np.count_nonzero(np.frombuffer(part, np.uint8) & 0xC0 != 0x80))


def rearrange(text: memoryview, doc_id: int | None, rate: int, spm: int, seed: int) -> tuple[int, str, PieceTable]:
    """The number of lines, the form and the rearranged pieces of one text."""
    ends = line_ends(text)
    first, second, changed, kind = choices(doc_id, seed)
    whole = bytes(text)
    if not ends.size or changed % 100 >= rate or any(x in whole for x in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), PLAIN, PieceTable([text])
    form = "spm" if kind % 100 < spm else "psm"
    cuts = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    pieces = PieceTable([text]).cut([int(ends[x - 1]) if x else 0 for x in cuts]).pieces
    sentinels = [Piece(1, i, i + 3) for i in range(0, len(SENTINELS), 3)]
    return len(ends), form, PieceTable([text, SENTINELS], pieces + sentinels).arranged(FORMS[form])


def restored(output: bytes, form: str) -> PieceTable:
    """The original text as pieces of a rearranged one.

    Only rearranged texts hold sentinels beside those that were put in, and each of these holds
    one of a kind, so the first match is the right one.
    """
    if form == PLAIN:
        return PieceTable([output])
    order = FORMS[form]
    cuts = []
    for place in order[::2]:
        at = output.index(SENTINELS[3 * (place - 3):3 * (place - 2)], cuts[-1] if cuts else 0)
        cuts += [at, at + 3]
    pieces = PieceTable([output]).cut(cuts[1:])
    return pieces.arranged([order.index(x) for x in range(3)])


def fill_in_middle(documents: DataFrame, rate: int = 100, spm: int = 50, seed: int = 7) -> DataFrame:
    """Cut ``rate`` percent of the documents between lines into prefix, middle and suffix, and put the middle last.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``, ``output`` and
    ``output_sha256``. ``spm`` percent of the rearranged documents start with the suffix, the others
    with the prefix. A document's cuts and form follow from its id and ``seed`` alone.

    Null texts count as empty. Empty texts, and those that hold a sentinel themselves, stay as they
    are: their form is plain and their lengths are null. Repeated rows give equal rows; a null id
    counts as an empty one. Only ``doc_id`` and ``text`` are read.
    """
    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for run in runs(batch.column(1), RUN_BYTES):
                data, offsets = text_bytes(batch.column(1)[run])
                rows = []
                for doc_id, start, stop in zip(ids[run], offsets[:-1], offsets[1:]):
                    lines, form, table = rearrange(memoryview(data[start:stop]), doc_id, rate, spm, seed)
                    prefix = middle = None
                    if form != PLAIN:
                        parts = list(table.parts())
                        prefix, middle = (characters(parts[FORMS[form].index(x)]) for x in (0, 1))
                    rows.append((doc_id, lines, form, prefix, middle, b"".join(table.parts()), table.sha256()))
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()))]
                columns[5] = columns[5].cast(pa.string())
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        change, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")


def with_originals(rearranged: DataFrame) -> DataFrame:
    """The result of ``fill_in_middle`` with ``restored_sha256``, hashed from the text rebuilt from ``output`` and ``form``."""
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for run in runs(batch.column("output"), RUN_BYTES):
                texts = batch.column("output")[run].cast(pa.binary()).to_pylist()
                found += [restored(text, form).sha256() for text, form in zip(texts, batch.column("form")[run].to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), pa.array(found, pa.string())], [*names, "restored_sha256"])

    names = [x for x in rearranged.columns if x != "output"]
    kept = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in rearranged.schema if x.name != "output")
    return rearranged.mapInArrow(rebuild, f"{kept}, restored_sha256 string")
