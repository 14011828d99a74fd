"""Token shards stored as wavelet matrices: one compressed file that answers queries itself.

A file holds the ids of consecutive documents as one sequence. The sequence is kept as bit
planes, highest bit first; after each plane the sequence is stably parted into zeros and ones.
With rank and select on the planes a file gives the token at any place, counts a token in any
range and finds its occurrences without unpacking the sequence.

Layout: ``MAGIC``, then sections, each as an unsigned 64-bit length and that many bytes
compressed with zstd: document ids and token counts (64-bit integers, a null id as the smallest
integer), then each plane's bits, lowest bit of a byte first. All numbers are little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.storage import committed_file, opened_file, stored
from budgetlens.llm.tokens import encoder
from budgetlens.session import run_folder

MAGIC = b"WAVELET1"
SHARD_TOKENS = 8_000_000
NO_ID = -(1 << 63)
MANIFEST = "path string, part int, number int, documents long, tokens long"


class WaveletMatrix:
    """A sequence of unsigned integers as bit planes with rank and select."""

    def __init__(self, length: int, planes: list[bytes]) -> None:
        self.length, self.planes = length, planes
        self.words, self.ones, self.zeros = [], [], []
        for plane in planes:
            words = np.frombuffer(plane.ljust(-(-length // 64) * 8 + 8, b"\0"), "<u8")
            ones = np.zeros(len(words) + 1, np.int64)
            np.cumsum(np.bitwise_count(words), out=ones[1:])
            self.words.append(words)
            self.ones.append(ones)
            self.zeros.append(length - int(ones[-1]))

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        planes, rest = [], values
        for shift in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            bits = (rest >> shift & 1).astype(bool)
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            rest = np.concatenate([rest[~bits], rest[bits]])
        return cls(len(values), planes)

    def _rank(self, plane: int, at):
        """Ones before ``at`` in a plane."""
        at = np.asarray(at, np.int64)
        inside = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones[plane][at >> 6] + np.bitwise_count(self.words[plane][at >> 6] & inside)

    def access(self, at) -> np.ndarray:
        """The values at some places."""
        at, value = np.asarray(at, np.int64), np.zeros(np.shape(at), np.int64)
        for plane in range(len(self.planes)):
            bit = (self.words[plane][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            ones = self._rank(plane, at)
            at = np.where(bit == 1, self.zeros[plane] + ones, at - ones)
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of a value in [start, stop) lie below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            low, high = (int(x) for x in self._rank(plane, [start, stop]))
            one = value >> (len(self.planes) - 1 - plane) & 1
            start, stop = (self.zeros[plane] + low, self.zeros[plane] + high) if one else (start - low, stop - high)
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often a value occurs in [start, stop)."""
        low, high = self._range(value, start, self.length if stop is None else stop)
        return high - low

    def locate(self, value: int) -> np.ndarray:
        """All places of a value, in order."""
        at = np.arange(*self._range(value, 0, self.length))
        for plane in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - plane) & 1
            at = self._select(plane, one, at - self.zeros[plane] if one else at)
        return at

    def _select(self, plane: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """The places of the nth ones or zeros of a plane."""
        before = self.ones[plane] if bit else np.arange(len(self.ones[plane])) * 64 - self.ones[plane]
        word = np.searchsorted(before, nth, "right") - 1
        bits = np.unpackbits(self.words[plane][word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        seen = np.cumsum(bits == bit, axis=1)
        return word * 64 + np.argmax(seen > (nth - before[word])[:, None], axis=1)

    def values(self) -> np.ndarray:
        """The whole sequence, put back together from the last plane up."""
        rest = np.zeros(self.length, np.uint32)
        for plane, packed in enumerate(reversed(self.planes)):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=self.length, bitorder="little").view(bool)
            zeros, whole = self.length - int(np.count_nonzero(bits)), np.empty_like(rest)
            whole[~bits] = rest[:zeros]
            whole[bits] = rest[zeros:] | np.uint32(1 << plane)
            rest = whole
        return rest


def write_shard(uri: str, attempt: int, doc_ids: list[int | None], counts: list[int], ids: np.ndarray) -> None:
    """Write the documents' ids, one after the other, as one file."""
    keys = np.array([NO_ID if x is None else x for x in doc_ids], "<i8")
    with committed_file(uri, attempt) as out:
        out.write(MAGIC)
        for section in (keys.tobytes(), np.array(counts, "<i8").tobytes(), *WaveletMatrix.build(ids).planes):
            packed = pa.compress(section, "zstd", asbytes=True)
            out.write(struct.pack("<QQ", len(packed), len(section)) + packed)


def read_shard(uri: str) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """A file's document ids, their token counts and the wavelet matrix over all their tokens."""
    with opened_file(uri) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        sections = []
        while head := file.read(16):
            packed, size = struct.unpack("<QQ", head)
            sections.append(pa.decompress(file.read(packed), size, "zstd", asbytes=True))
    counts = np.frombuffer(sections[1], "<i8")
    keys = [None if x == NO_ID else x for x in np.frombuffer(sections[0], "<i8").tolist()]
    return keys, counts, WaveletMatrix(int(counts.sum()), sections[2:])


def write_token_shards(documents: DataFrame, tokenizer_path: str, end_id: int = 1, folder: str | None = None,
                       shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode whole texts and write them as shard files in ascending doc_id order.

    Returns the manifest: one row per file with ``path``, ``part`` and ``number`` (which order
    the files), ``documents``, ``tokens`` and ``start``, the tokens in all files before it. Each
    document is its ids and ``end_id``; a null or empty text is its end id alone. Rows without
    a doc_id come first, repeated rows are written each, and an empty table gives no file.
    Only ``doc_id`` and ``text`` are read. A file is closed once it holds ``shard_tokens``.
    """
    folder = folder or run_folder(documents.sparkSession, "token-shards")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode, end = TaskContext.get(), encoder(tokenizer_path).encode, struct.pack("<I", end_id)
        part, number, keys, counts, parts, held = task.partitionId(), 0, [], [], [], 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/tokens-{part:06d}-{number:06d}.wavelet"
            write_shard(path, task.taskAttemptId(), keys, counts, np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_pylist([{"path": path, "part": part, "number": number, "documents": len(keys), "tokens": held}],
                                              pa.schema([("path", pa.string()), ("part", pa.int32()), ("number", pa.int32()),
                                                         ("documents", pa.int64()), ("tokens", pa.int64())]))
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py()) + end
                keys.append(key.as_py())
                counts.append(len(ids) // 4)
                parts.append(ids)
                held += counts[-1]
                if held >= shard_tokens:
                    yield close()
                    number, keys, counts, parts, held = number + 1, [], [], [], 0
        if keys:
            yield close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """The documents in the files of a manifest: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts, matrix = read_shard(row["path"])
                ids, stops = matrix.values(), np.cumsum(counts)
                del matrix
                for low in range(0, len(keys), 1000):
                    chosen = slice(low, low + 1000)
                    pieces = [ids[stop - count:stop].tobytes() for stop, count in zip(stops[chosen], counts[chosen])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[chosen], pa.int64()), pa.array(stops[chosen] - counts[chosen] + row["start"]),
                         pa.array(counts[chosen]), pa.array(pieces, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    files = manifest.select("path", "start")
    return files.repartition(max(1, manifest.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
