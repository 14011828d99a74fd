"""Find documents with similar sets of word n-grams by an exact prefix-tree join.

All n-grams have one global order, rare ones first. Two sets that are similar enough must share
an n-gram among the first few of each, so sets that share such an n-gram meet in a block. The
sets of a block are stored in a prefix tree. A walk of the tree with another set counts the
overlap with a shared beginning once, and leaves a subtree as soon as what remains of both sets
cannot bring the overlap to the threshold. No pair is lost on the way, and none is estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.components import connected_components
from budgetlens.llm.storage import stored
from budgetlens.llm.tokens import release_encoders
from budgetlens.llm.words import mix, runs, split_words

SHINGLE_WORDS = 5
PERCENT = 80
FREQUENT = 1 << 18
COUNTED_AT_ONCE = 4_000_000
BLOCK_SETS = 1_000
#: One further n-gram is looked at for so many in a set.
FURTHER = 12
#: 64-bit words of the filter that keeps unneeded texts from being shuffled; a few dozen MB on each executor at most.
FILTER_WORDS = 1 << 19


class Order:
    """The global order of n-grams: by how frequent they are, then by hash."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(frequent)
        self.frequent = frequent[order]
        self.levels = np.minimum(np.log2(np.maximum(counts[order], 1)).astype(np.uint64), 15)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers that sort as the n-grams do."""
        keys = hashes >> np.uint64(4)
        if len(self.frequent):
            near = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            found = self.frequent[near] == hashes
            keys[found] |= self.levels[near[found]] << np.uint64(60)
        return keys


def shingle_hashes(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text, the hashes of its n-word windows, or of all its words if it has fewer."""
    for run in runs(texts):
        words = split_words(texts[run], lower=True)
        hashes, at = words.windows(n)
        bounds = np.searchsorted(at, words.first)
        for text, count in enumerate(words.counts):
            if 0 < count < n:
                own = words.hashes[words.first[text]:words.first[text + 1]]
                yield mix(np.array([sum(int(x) * (2 * i + 3) ** 9 for i, x in enumerate(own)) + int(count) & (1 << 64) - 1], np.uint64))
            else:
                yield hashes[bounds[text]:bounds[text + 1]]


def repeated(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that occur more than once in all arrays together, ascending, with their counts.

    The list is emptied on the way, so that its numbers are in memory only once while they are sorted.
    """
    keys = np.concatenate(held) if held else np.zeros(0, np.uint64)
    held.clear()
    keys.sort()
    again = np.flatnonzero(keys[1:] == keys[:-1])
    found, counts = np.unique(keys[again], return_counts=True)
    return found, counts + 1


def frequent_shingles(documents: DataFrame, n: int) -> Order:
    """The most frequent n-grams of all texts, ``FREQUENT`` at most, with their counts.

    A task reports those that repeat within about ``COUNTED_AT_ONCE`` n-grams. The order only
    decides how much work the join has; any order gives the same result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        held, size = [], 0

        def told() -> pa.RecordBatch:
            keys, counts = repeated(held)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["shingle", "n"])
        for batch in batches:
            for hashes in shingle_hashes(batch.column(0), n):
                held.append(hashes)
                size += len(hashes)
                if size > COUNTED_AT_ONCE:
                    yield told()
                    size = 0
        if held:
            yield told()

    counts = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    return Order(top["shingle"].to_numpy().view(np.uint64), top["n"].to_numpy())


def prefix_length(size: int, percent: int) -> int:
    """How many first n-grams of a set are looked at.

    Similar sets share one n-gram at least within the first ``size`` less ``percent`` of it, plus
    one. Each further n-gram in both prefixes is one more that they are sure to share.
    """
    return size - -(-percent * size // 100) + 1 + size // FURTHER


def set_key(keys: np.ndarray) -> int:
    """A 64-bit name of an ordered set."""
    places = np.arange(1, 2 * len(keys), 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return int(mix(np.array([np.sum(mix(keys ^ places))], np.uint64)).view(np.int64)[0])


class Node:
    """A part of the sets below it, from the end of its parent's part on."""

    __slots__ = ("part", "children", "ends", "least", "most")

    def __init__(self, part: np.ndarray, size: int) -> None:
        self.part, self.children, self.ends, self.least, self.most = part, {}, [], size, size


def _overlap(part: np.ndarray, other: np.ndarray) -> int:
    at = np.searchsorted(other, part)
    at[at == len(other)] = 0
    return int(np.count_nonzero(other[at] == part))


class PrefixTree:
    """Ordered sets in a tree, with the groups that similar ones form."""

    def __init__(self, percent: int) -> None:
        self.percent, self.root, self.group = percent, Node(np.zeros(0, np.uint64), 0), []
        self.root.least = 1 << 62

    def find(self, item: int) -> int:
        while self.group[item] != item:
            self.group[item] = item = self.group[self.group[item]]
        return item

    def links(self, keys: np.ndarray) -> list[int]:
        """Add a set; return earlier ones similar to it, one at least of each group that has any."""
        new, found = len(self.group), []
        self.group.append(new)
        size, stack = len(keys), [(node, 0, 0) for node in self.root.children.values()]
        while stack:
            node, shared, depth = stack.pop()
            if not node.children and all(self.find(x) == self.find(new) for x in node.ends):
                continue
            if not node.children and not self._possible(node.part, keys, shared, depth):
                continue
            shared += _overlap(node.part, keys)
            depth += len(node.part)
            for item in node.ends:
                if 100 * shared >= self.percent * (size + depth - shared) and self.find(item) != self.find(new):
                    found.append(item)
                    self.group[self.find(item)] = self.find(new)
            if node.children:
                left = size - int(np.searchsorted(keys, node.part[-1], "right"))
                other = min(max(depth + left, node.least), node.most)
                if (100 + self.percent) * (shared + min(other - depth, left)) >= self.percent * (size + other):
                    stack += [(child, shared, depth) for child in node.children.values()]
        self._insert(keys, new)
        return found

    def _possible(self, part: np.ndarray, keys: np.ndarray, shared: int, depth: int) -> bool:
        """Whether the last part of a set can bring it to the threshold, judged by its rarest n-grams."""
        needed = -(-self.percent * (len(keys) + depth + len(part)) // (100 + self.percent))
        spare = shared + min(len(part), len(keys) - shared) - needed
        if spare < 0:
            return False
        first = part[:2 * spare + 8]
        return len(first) - _overlap(first, keys) <= shared + len(part) - needed

    def _insert(self, keys: np.ndarray, item: int) -> None:
        node, rest, size = self.root, keys, len(keys)
        while True:
            node.least, node.most = min(node.least, size), max(node.most, size)
            if not len(rest):
                node.ends.append(item)
                return
            child = node.children.get(first := int(rest[0]))
            if child is None:
                node.children[first] = leaf = Node(rest, size)
                leaf.ends.append(item)
                return
            common = min(len(child.part), len(rest))
            differ = np.flatnonzero(child.part[:common] != rest[:common])
            common = int(differ[0]) if len(differ) else common
            if common < len(child.part):
                upper = Node(child.part[:common], size)
                upper.least, upper.most = child.least, child.most
                child.part = child.part[common:]
                upper.children[int(child.part[0])] = child
                node.children[first] = child = upper
            node, rest = child, rest[common:]


def shingle_sets(documents: DataFrame, order: Order, n: int, percent: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets, null without
    words) and ``prefix``, the first n-grams of the set. A task gives the prefix of equal sets once."""
    shared = documents.sparkSession.sparkContext.broadcast(order)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, known = shared.value, set()
        for batch in batches:
            sizes, ids, prefixes = [], [], []
            for hashes in shingle_hashes(batch.column(1), n):
                keys = np.unique(order.keys(hashes))
                sizes.append(len(keys))
                if not len(keys):
                    ids.append(None)
                    prefixes.append(None)
                    continue
                ids.append(set_key(keys))
                prefixes.append(None if ids[-1] in known else keys[:prefix_length(len(keys), percent)].view(np.int64))
                known.add(ids[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                                              pa.array(prefixes, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "prefix"])

    return documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_id long, prefix array<long>")


def _without_covered(members: DataFrame) -> DataFrame:
    """Leave out the hubs whose sets all meet at a larger hub anyway.

    Each hub is itself one of its sets, so it is compared with the largest hub that it belongs to.
    """
    sizes = members.groupBy(F.col("hub").alias("of")).agg(F.count("*").alias("size"))
    largest = members.join(sizes, F.col("hub") == F.col("of")).groupBy(F.col("set_id").alias("_of")).agg(
        F.max_by("hub", F.struct("size", "hub")).alias("within"))
    inner = members.join(largest, F.col("hub") == F.col("_of")).where("within != hub").select("hub", "set_id", "within")
    outer = members.select(F.col("hub").alias("_hub"), F.col("set_id").alias("_set"))
    alone = inner.join(outer, (F.col("within") == F.col("_hub")) & (F.col("set_id") == F.col("_set")), "left_anti").select(F.col("hub").alias("_alone"))
    covered = inner.select("hub").distinct().join(alone, F.col("hub") == F.col("_alone"), "left_anti").select(F.col("hub").alias("_covered"))
    return stored(members.join(covered, F.col("hub") == F.col("_covered"), "left_anti"), "join-members")


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Which sets meet in which block: ``hub``, ``part``, ``other`` and ``set_id``.

    A set that shares fewer n-grams with others than it is sure to share with a similar one
    (see ``prefix_length``) meets none. The others with a certain n-gram in their prefix meet at
    the smallest of them, their hub. A hub with many sets deals them out to parts, and each pair
    of parts is a block of its own.
    """
    def with_hubs(postings: DataFrame) -> DataFrame:
        # Both sides of the join read the same shuffled rows, so these are written once.
        postings = postings.repartition("shingle")
        hubs = postings.groupBy(F.col("shingle").alias("of")).agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last"))
        return postings.join(hubs.where("hub < last"), F.col("shingle") == F.col("of")).select("shingle", "set_id", "hub")

    chosen = sets.where("prefix IS NOT NULL")
    shared = stored(with_hubs(chosen.select("set_id", F.explode("prefix").alias("shingle"))).drop("hub").distinct(), "shared-shingles")
    sizes = chosen.groupBy(F.col("set_id").alias("_set")).agg(F.max("n_shingles").alias("_size"))
    enough = shared.groupBy(F.col("set_id").alias("_of")).count().join(sizes, F.col("_of") == F.col("_set")).where(
        F.col("count") > F.floor(F.col("_size") * percent / (100 * FURTHER))).select("_of")
    members = stored(with_hubs(shared.join(enough, F.col("set_id") == F.col("_of"), "left_semi")).select("hub", "set_id").distinct(), "join-members")
    members = _without_covered(members)
    parts = members.groupBy(F.col("hub").alias("of")).agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    dealt = members.join(parts, F.col("hub") == F.col("of")).select("hub", "set_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
    return dealt.select("hub", "set_id", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other"))


def _likely(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is among ``_id`` of ``wanted``, and a few others.

    The ids are kept as bits of a fixed number of words, so the table sent to the executors has a
    bounded size. The more ids there are, the more other documents pass; none of the wanted is lost.
    """
    bits = wanted.select(F.pmod(F.xxhash64("_id"), F.lit(64 * FILTER_WORDS)).alias("bit"))
    words = bits.groupBy(F.expr("bit div 64").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("_bits"))
    own = F.pmod(F.xxhash64("doc_id"), F.lit(64 * FILTER_WORDS))
    marked = documents.withColumns({"_at": F.floor(own / 64).cast("long"), "_bit": (own % 64).cast("int")})
    return marked.join(F.broadcast(words), F.col("_at") == F.col("_word")).where(F.getbit("_bits", F.col("_bit")) == 1).drop(
        "_at", "_bit", "_word", "_bits")


def similar_documents(documents: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Link documents whose sets of n-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest doc_id that links lead to, itself included. Words are runs of
    characters other than ASCII white space, with A to Z lower-cased. A text with fewer than
    ``n`` words has one shingle, all its words; one without words, or null, is linked with
    nothing. Repeated rows have equal sets and so are linked. An empty table gives an empty
    result. Only ``doc_id`` and ``text`` are read.

    Equal sets are joined once for all their documents. Where different texts share a doc_id, each
    text is linked by its own set. Shingles and sets are told apart by
    64-bit hashes.
    """
    order = frequent_shingles(documents, n)
    shared = documents.sparkSession.sparkContext.broadcast(order)
    sets = stored(shingle_sets(documents, order, n, percent), "shingle-sets")
    blocks = _blocks(sets, percent)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, block, tree, members = shared.value, None, None, []
        for batch in batches:
            blocks = zip(*(batch.column(i).to_pylist() for i in range(3)))
            pairs = []
            for at, set_id, hashes in zip(blocks, batch.column(3).to_pylist(), shingle_hashes(batch.column(4), n)):
                if at != block:
                    block, tree, members = at, PrefixTree(percent), []
                keys = np.unique(order.keys(hashes))
                if set_id in members[-1:] or set_key(keys) != set_id:
                    continue
                members.append(set_id)
                pairs += [(set_id, members[x]) for x in tree.links(keys)]
            a, b = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    # Any row of a set can bring its text: a null id cannot be looked up, so one is taken from another row.
    owners = sets.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("set_id").alias("of")).agg(F.min("doc_id").alias("_id"))
    wanted = stored(blocks.join(owners, F.col("set_id") == F.col("of")).select("hub", "part", "other", "set_id", "_id"), "join-texts")
    # The list of wanted texts grows with the documents, so both sides are always shuffled.
    texts = _likely(documents.select("doc_id", "text"), wanted)
    met = texts.join(wanted.hint("merge"), F.col("doc_id") == F.col("_id")).select("hub", "part", "other", "set_id", "text")
    ordered = met.repartition("hub", "part", "other").sortWithinPartitions("hub", "part", "other", "set_id")
    roots = connected_components(ordered.mapInArrow(join, "a long, b long"))
    firsts = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("_first"))
    rooted = firsts.join(roots, F.col("set_id") == F.col("node"), "left").select("set_id", "_first", F.coalesce("root", "set_id").alias("_root"))
    smallest = rooted.groupBy("_root").agg(F.min("_first").alias("_smallest"))
    named = rooted.join(smallest, "_root").select(F.col("set_id").alias("_set"), "_smallest")
    return sets.join(named, F.col("set_id") == F.col("_set"), "left").select(
        "doc_id", "n_shingles", F.coalesce("_smallest", "doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents, with all their columns, of which one stays per group of ``similar_documents``:
    the one with the smallest doc_id. Documents without a doc_id stay."""
    first = similar_documents(documents, n, percent).where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    whole = documents.select(F.struct("*").alias("_document"), F.col("doc_id").alias("_id"))
    known = whole.where("_id IS NOT NULL").join(first, F.col("_id") == F.col("_first"), "left_semi")
    return known.unionAll(whole.where("_id IS NULL")).select("_document.*")
