"""Score texts with a bigram language model held in a log-frequency Bloom filter.

The filter keeps no n-grams, only bits. A count is stored as a level on a logarithmic scale, by
entering the n-gram once for each level up to its own. To read a count, membership is probed
level by level until a probe fails. The filter grows with the n-grams it holds, so that it errs
only rarely, and then by taking a count for larger than it is. While it is small, every worker
gets all of it; a larger one stays in segments, and the n-grams of the texts are sent to them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored
from budgetlens.llm.words import mix, runs, split_words

STEP = 1.25
#: The first level decides whether an n-gram was seen at all. Its ten probes in 24 bits an n-gram mistake one new n-gram in
#: some 50,000 for a seen one. Higher levels are only asked about n-grams that passed it, so they can do with less.
FIRST_PROBES, FIRST_BITS = 10, 24
PROBES, ENTRY_BITS = 3, 8
STRAYS = (1 - math.exp(-FIRST_PROBES / FIRST_BITS)) ** FIRST_PROBES
MAX_BITS = 3 << 29
KNOWN_WORDS = 1 << 19
SEGMENT_TOKENS = 2_000_000
CHUNK_BYTES = 1_000_000
CHUNKS_AT_ONCE = 16
ASKED_AT_ONCE = 500_000
COUNTED_AT_ONCE = 4_000_000
PRIOR = 200.0

END = np.uint64(0x5EED0F7E87A11E4D)
#: The lowest hash bit tells pairs from single words.
PAIR = np.uint64(1)
#: The least count of each level.
_FLOORS = np.unique(np.ceil(STEP ** np.arange(160)))
#: The count that a level stands for: the geometric middle of the counts that have it.
_COUNTS = np.r_[0.0, np.sqrt(_FLOORS[:-1] * np.maximum(_FLOORS[1:] - 1, _FLOORS[:-1]))]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased word hashes with ``END`` after each text, and where each text starts."""
    words = split_words(texts, lower=True)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def bigrams(sequence: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before; a text's first follows an end."""
    before = np.r_[END, sequence[:-1]]
    return mix(before * np.uint64(0xC2B2AE3D27D4EB4F) + sequence)


def grams(sequence: np.ndarray) -> np.ndarray:
    """The keys of all words and word pairs of a token sequence."""
    return np.concatenate([sequence & ~PAIR, bigrams(sequence) | PAIR])


def level(counts: np.ndarray) -> np.ndarray:
    """The level of each count: 1 for one, then one more for each factor of ``STEP``, or for each count while these are closer."""
    return np.searchsorted(_FLOORS, counts, "right").astype(np.int64)


def probes(at_level: int) -> int:
    """How many bits an entry of a level has."""
    return FIRST_PROBES if at_level == 1 else PROBES


def bits_for(levels: np.ndarray) -> int:
    """The bits that n-grams with these levels need."""
    return len(levels) * FIRST_BITS + int((levels - 1).sum()) * ENTRY_BITS


@dataclass
class CountFilter:
    """Bits of a log-frequency Bloom filter, in segments chosen by an n-gram's first hash bits.

    ``starts`` has the first bit of each segment and the end of the last; by default all are equally long.
    """

    bits: np.ndarray
    segments: int
    starts: np.ndarray | None = None

    def __post_init__(self) -> None:
        if self.starts is None:
            self.starts = np.arange(self.segments + 1) * (len(self.bits) * 8 // self.segments)

    def _places(self, keys: np.ndarray, at_level: int, probe: int) -> np.ndarray:
        spread = mix(keys ^ np.uint64((at_level * FIRST_PROBES + probe + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        segment = segment_of(keys, self.segments)
        return self.starts[segment] + ((spread >> np.uint64(32)).astype(np.int64) * np.diff(self.starts)[segment] >> 32)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        levels = level(counts)
        for at_level in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= at_level], levels[levels >= at_level]
            for probe in range(probes(at_level)):
                places = self._places(keys, at_level, probe)
                np.bitwise_or.at(self.bits, places >> 3, (1 << (places & 7)).astype(np.uint8))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key; 0 if it was never added."""
        levels, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for at_level in range(1, len(_FLOORS)):
            for probe in range(probes(at_level)):
                places = self._places(keys[left], at_level, probe)
                left = left[self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1]
            if not len(left):
                break
            levels[left] = at_level
        return levels

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, as near as its level tells; 0 if it was never added."""
        return _COUNTS[self.levels(keys)]


@dataclass
class StoredFilter:
    """A filter too large for every worker: a table of ``segment`` and its ``bits``."""

    parts: DataFrame
    segments: int


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.int64) * segments >> 32


def _by_segment(keys: np.ndarray, segments: int) -> Iterator[tuple[int, slice]]:
    """The segments that hold some of the sorted keys, and where those keys are."""
    edges = np.searchsorted(segment_of(keys, segments), np.arange(segments + 1))
    return ((int(x), slice(edges[x], edges[x + 1])) for x in np.flatnonzero(np.diff(edges)))


def _counted(batches: Iterator[pa.RecordBatch], grams) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct n-grams and their counts, for some millions of tokens at a time."""
    held, size = [], 0
    for batch in batches:
        for run in runs(batch.column(0)):
            held.append(grams(tokens(batch.column(0)[run])[0]))
            size += len(held[-1])
            if size > COUNTED_AT_ONCE:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: ``word`` (its hash) and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counted(batches, lambda sequence: sequence):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_filter(documents: DataFrame, total: int, max_bits: int = MAX_BITS) -> CountFilter | StoredFilter:
    """Count words and word pairs of all texts and enter them in a filter.

    Each segment is as long as its entries need. A filter of more than ``max_bits`` stays a table.
    """
    segments = max(1, -(-total // SEGMENT_TOKENS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counted(batches, grams):
            parts = [(x, keys[at].tobytes(), counts[at].astype(np.uint32).tobytes()) for x, at in _by_segment(keys, segments)]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*parts), (pa.int64(), pa.binary(), pa.binary()))],
                                             ["segment", "grams", "counts"])

    def enter(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows["grams"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint32)
        order = np.argsort(keys)
        keys, first = np.unique(keys[order], return_index=True)
        counts = np.add.reduceat(counts[order].astype(np.int64), first)
        part = CountFilter(np.zeros(bits_for(level(counts)) // 8 + 8, np.uint8), 1)
        part.add(keys, counts)
        return pa.table({"segment": rows["segment"][:1], "size": pa.array([len(part.bits)], pa.int64()), "bits": pa.array([part.bits.tobytes()], pa.binary())})

    dealt = documents.select("text").mapInArrow(deal, "segment long, grams binary, counts binary")
    parts = stored(dealt.groupBy("segment").applyInArrow(enter, "segment long, size long, bits binary"), "ngram-filter")
    if 8 * (parts.agg(F.sum("size")).first()[0] or 0) > max_bits:
        return StoredFilter(parts.select("segment", "bits"), segments)
    sizes = dict(parts.select("segment", "size").collect())
    starts = np.cumsum([0, *(sizes.get(x, 8) for x in range(segments))])
    bits = np.zeros(starts[-1], np.uint8)
    for segment, part in parts.select("segment", "bits").toLocalIterator():
        bits[starts[segment]:starts[segment + 1]] = np.frombuffer(part, np.uint8)
    return CountFilter(bits, segments, 8 * starts)


@dataclass
class Model:
    """The filter, the totals and the exact counts of the commonest words."""

    counts: CountFilter | StoredFilter | None
    total: int
    distinct: int
    words: np.ndarray
    word_counts: np.ndarray
    prior: float = PRIOR

    def exact(self, words: np.ndarray) -> np.ndarray:
        """Exact counts of the commonest words, and 0 for others."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        near = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[near] == words, self.word_counts[near], 0)

    def known_or(self, words: np.ndarray, counts_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Counts of words: exact ones where they are known, else as the filter has them."""
        exact = self.exact(words)
        return np.where(exact > 0, exact, counts_of(words & ~PAIR))

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the add-half probability of words with these counts."""
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))

    def log_probabilities(self, sequence: np.ndarray, counts_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """log10 of each token's probability after the one before, by the counts of n-grams that ``counts_of`` finds.

        A pair's count is set against the count of its first word; ``prior`` tokens drawn by the
        words' own frequencies are added to both, so a pair never seen still has a probability. The
        filter takes a few new pairs for seen ones; as many as are expected over the vocabulary count
        too, so that the probabilities of all words after one add up to about one.
        """
        words, at = np.unique(sequence, return_inverse=True)
        alone = self.known_or(words, counts_of)
        pairs, pair_at = np.unique(bigrams(sequence) | PAIR, return_inverse=True)
        together = counts_of(pairs)[pair_at]
        end = self.known_or(np.array([END]), counts_of)
        before = np.r_[end, alone[at[:-1]]]
        share = (alone[at] + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        return np.log10((np.minimum(together, before) + self.prior * share) / (before + self.prior + STRAYS * self.distinct))


def train(documents: DataFrame, known_words: int = KNOWN_WORDS, max_bits: int = MAX_BITS, prior: float = PRIOR) -> tuple[Model, DataFrame]:
    """Learn a model from all ``documents``; also return the exact count of every token.

    What every worker gets is bounded by ``known_words`` and ``max_bits``; the model itself is not.
    """
    vocabulary = stored(word_counts(documents), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = vocabulary.orderBy(F.desc("n"), "word").limit(known_words).toArrow()
    words, counts = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(words)
    return Model(build_filter(documents, total, max_bits), int(total), int(distinct), words[order], counts[order], prior), vocabulary


SCORES = "row long, doc_id long, n_tokens long, known long, base double, score double, rare array<long>"


def _scores(model: Model, counts_of: Callable[[np.ndarray], np.ndarray], doc_ids: pa.Array, sequence: np.ndarray, first: np.ndarray, row: int) -> pa.RecordBatch:
    """Scores of consecutive texts, numbered from ``row``, with the words that still have to be looked up."""
    exact = model.exact(sequence)
    rare = exact == 0
    base = np.add.reduceat(np.where(rare, 0.0, model.base(exact)), first[:-1])
    scores = np.add.reduceat(model.log_probabilities(sequence, counts_of), first[:-1])
    known = np.add.reduceat((~rare).astype(np.int64), first[:-1])
    edges = np.r_[0, np.cumsum(rare)][first]
    rest = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(sequence[rare].view(np.int64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(row, row + len(first) - 1)), doc_ids, pa.array(np.diff(first)), pa.array(known),
         pa.array(base), pa.array(scores), rest], ["row", "doc_id", "n_tokens", "known", "base", "score", "rare"])


def _score_at_workers(documents: DataFrame, model: Model) -> DataFrame:
    """Score texts where they are read, with the whole filter at every worker."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = shared.value, TaskContext.get().partitionId() << 36
        for batch in batches:
            for run in runs(batch.column(1)):
                sequence, first = tokens(batch.column(1)[run])
                yield _scores(model, model.counts.counts, batch.column(0)[run], sequence, first, row)
                row += len(first) - 1

    return documents.select("doc_id", "text").mapInArrow(score, SCORES)


def _score_by_segments(documents: DataFrame, model: Model) -> DataFrame:
    """Send the n-grams of a megabyte of text at a time to their segments and score with the levels that come back."""
    parts, segments = model.counts.parts, model.counts.segments
    shared = documents.sparkSession.sparkContext.broadcast(replace(model, counts=None))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for run in runs(batch.column(1), CHUNK_BYTES):
                sequence, first = tokens(batch.column(1)[run])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row]), pa.array([batch.column(0)[run].to_pylist()], pa.list_(pa.int64())), pa.array([first.tolist()], pa.list_(pa.int64())),
                     pa.array([len(sequence)]), pa.array([sequence.tobytes()], pa.binary())], ["chunk", "doc_ids", "first", "size", "tokens"])
                row += len(first) - 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, sequence in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = _asked(np.frombuffer(sequence.as_buffer(), np.uint64))
                of, asked = zip(*((x, keys[at].tobytes()) for x, at in _by_segment(keys, segments)))
                yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(of)), pa.array(of), pa.array(asked, pa.binary())], ["chunk", "segment", "grams"])

    def answer(asked: pa.Table, part: pa.Table) -> pa.Table:
        held = CountFilter(np.frombuffer(part["bits"][0].as_buffer() if len(part) else bytes(8), np.uint8), 1)
        wanted = asked["grams"].to_pylist()
        edges = np.cumsum([0, *(len(x) // 8 for x in wanted)])
        keys = np.frombuffer(b"".join(wanted), np.uint64)
        levels = b"".join(held.levels(keys[at:at + ASKED_AT_ONCE]).astype(np.uint8).tobytes() for at in range(0, len(keys), ASKED_AT_ONCE))
        return pa.table({"chunk": asked["chunk"], "segment": asked["segment"],
                         "levels": pa.array([levels[start:stop] for start, stop in zip(edges[:-1], edges[1:])], pa.binary())})

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        sequence = np.frombuffer(chunk["tokens"][0].as_buffer(), np.uint64)
        keys = _asked(sequence)
        levels = np.frombuffer(b"".join(answers.sort_by("segment")["levels"].to_pylist()), np.uint8)
        return pa.Table.from_batches([_scores(
            shared.value, lambda wanted: _COUNTS[levels[np.searchsorted(keys, wanted)]], chunk["doc_ids"][0].values,
            sequence, chunk["first"][0].values.to_numpy(), chunk["chunk"][0].as_py())])

    chunks = stored(documents.select("doc_id", "text").mapInArrow(
        cut, "chunk long, doc_ids array<long>, first array<long>, size long, tokens binary"), "token-chunks", CHUNKS_AT_ONCE)
    # Where far more text is scored than was learned from, each segment is probed in several tasks.
    shares = max(1, -(-(chunks.agg(F.sum("size")).first()[0] or 0) // max(1, model.total)))
    asked = chunks.select("chunk", "tokens").mapInArrow(ask, "chunk long, segment long, grams binary")
    asked = asked.withColumn("share", F.pmod(F.xxhash64("chunk"), F.lit(shares)))
    dealt = parts.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    answers = asked.groupBy("segment", "share").cogroup(dealt.groupBy("segment", "share")).applyInArrow(answer, "chunk long, segment long, levels binary")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, SCORES)


def _asked(sequence: np.ndarray) -> np.ndarray:
    """The distinct keys whose counts the model needs for a token sequence, sorted."""
    return np.unique(np.r_[grams(sequence), END & ~PAIR])


def score_texts(documents: DataFrame, model: Model, vocabulary: DataFrame) -> DataFrame:
    """Score every whole text with the model and with exact word counts.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in the
    training texts), ``train_tokens``, ``base_score`` (the sum of log10 of add-half word
    probabilities) and ``score`` (the model's log10 probability of the text). A null or empty text
    is its end alone; repeated rows are scored each; an empty table gives an empty result. Only
    ``doc_id`` and ``text`` are read.

    Words that are not among the model's commonest are looked up in ``vocabulary`` by a join.
    """
    score = _score_by_segments if isinstance(model.counts, StoredFilter) else _score_at_workers
    scored = stored(score(documents, model), "scores")
    whole = F.lit(model.total + 0.5 * (model.distinct + 1))
    rare = scored.select("row", F.explode("rare").alias("rare")).join(vocabulary, F.col("rare") == F.col("word"), "left")
    looked_up = rare.groupBy(F.col("row").alias("of")).agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / whole)).alias("more"), F.count("n").alias("found"))
    return scored.join(looked_up, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")
