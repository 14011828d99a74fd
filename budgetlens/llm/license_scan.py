"""Find license phrases and copied license notices by diagonal voting.

Each window of k words in a text is joined to the places where a template has the same window.
The distance between the two places is the match's diagonal: an unchanged copy puts all of its
windows on one. Words that were added or left out move the rest of a copy to a diagonal nearby,
so neighbouring diagonals are merged. Every merged span is then read again and compared with
its template word by word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetlens.llm.license_texts import NOTICES, PHRASES
from budgetlens.llm.storage import stored

WINDOW = 4
#: Templates with fewer words than this must match as a whole: in short ones, one word tells licenses apart.
SHORT = 12
SLACK = 4
COVERAGE = 0.8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, A to Z in lower case: runs of letters, digits and all that is not ASCII."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def _window(words: Column, at: Column, size: int) -> Column:
    """A hash of ``size`` words from one on; near the end, of those that are left."""
    return F.xxhash64(F.lit(size), *[F.get(words, at + i) for i in range(size)])


def windows(words: Column, size: int) -> Column:
    """A hash of that many words from each word on."""
    return F.transform(words, lambda _, at: _window(words, at, size))


def likely_windows(words: Column, sizes: Sequence[int], pairs: Sequence[int]) -> Column:
    """Where one of the word ``pairs`` stands: its place ``at`` and the ``windows`` of each size from there on.

    The words are bound to a name first, so that they are found once and not anew for each window.
    """
    def of(found: Column) -> Column:
        return F.filter(F.transform(found, lambda _, at: F.when(_window(found, at, 2).isin(*pairs), F.struct(
            at.alias("at"), F.array(*[_window(found, at, x) for x in sizes]).alias("windows")))), lambda start: start.isNotNull())
    return F.transform(F.array(words), of)[0]


def templates(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per template: ``template``, ``label``, ``phrase``, ``whole`` (all words must match) and its ``template_words``."""
    rows = [(i, label, i < len(phrases), text) for i, (label, text) in enumerate([*phrases, *notices])]
    typed = spark.createDataFrame(rows, "template int, label string, phrase boolean, text string")
    split = typed.select("template", "label", "phrase", words(F.col("text")).alias("template_words"))
    return split.withColumn("whole", F.col("phrase") | (F.size("template_words") < SHORT))


def _places(known: DataFrame, size: int, sizes: list[int]) -> DataFrame:
    """Where each window of ``size`` words stands in the templates that are looked up by that size."""
    length = F.size("template_words")
    own = known.where(F.greatest(F.lit(sizes[0]), F.least(F.lit(sizes[-1]), length)) == size)
    return own.select("template", "whole", length.alias("length"), F.posexplode(windows(F.col("template_words"), size)).alias("place", "window")).where(
        F.col("place") + size <= F.col("length"))


def license_spans(documents: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
                  window: int = WINDOW, slack: int = SLACK, coverage: float = COVERAGE) -> DataFrame:
    """Every place in the texts where a phrase or a copied notice stands.

    Returns ``doc_id``, ``text_hash``, ``template``, ``label``, ``phrase`` (true for a phrase),
    ``start`` (index of its first word, from 0) and ``score``, the share of the template's words
    found in order: at least ``coverage``, and 1 for phrases and short notices. A copy may have up to
    ``slack`` words more or fewer between two matching passages.

    Null and empty texts have no spans. Repeated rows, equal in id and text, give their spans
    once; join them back by ``doc_id`` and ``text_hash``. Only ``doc_id`` and ``text`` are read.
    Templates shorter than ``window`` words are looked up by all their words, with two at least.
    """
    known = templates(documents.sparkSession, phrases, notices)
    sizes = sorted({max(2, min(window, len(x[0]))) for x in known.select("template_words").collect()})
    # Every window of a template starts with two of its words, which few places of a text have.
    pairs = [x[0] for x in known.select(F.explode(windows(F.col("template_words"), 2))).distinct().collect()]
    starts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(likely_windows(words(F.col("text")), sizes, pairs)).alias("start"))
    rows = starts.select("doc_id", "text_hash", "start.at", F.explode("start.windows").alias("_window"))
    places = None
    for size in sizes:
        part = _places(known, size, sizes)
        places = part if places is None else places.unionAll(part)
    # As a written table the places have a known size, so Spark sends them to the windows and shuffles only what matches.
    hits = rows.join(stored(places, "license-places"), F.col("_window") == F.col("window"))
    keys = ["doc_id", "text_hash", "template", "whole", "length"]
    votes = hits.groupBy(*keys, (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"))

    def lossless(length: Column) -> Column:
        """Windows that must be left when as many words as allowed differ."""
        return F.greatest(F.lit(1), F.ceil(length - window + 1 - window * F.floor(length * (1 - coverage) + 1e-9)))

    size_of = F.greatest(F.lit(2), F.least(F.lit(window), F.col("length")))
    complete = F.size("places") == F.col("length") - size_of + 1
    order = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    near = votes.where(~F.col("whole") | complete).withColumn(
        "_first", F.col("whole") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > slack, F.lit(True)))
    merged = near.withColumn("_copy", F.sum(F.col("_first").cast("long")).over(order)).groupBy(*keys, "_copy").agg(
        F.sort_array(F.collect_list("diagonal")).alias("diagonals"), F.sum(F.size("places")).alias("votes"))
    # As a written table the spans have a known size, so Spark can send them to the texts while they are few.
    spans = stored(merged.where(F.col("whole") | (F.col("votes") >= lossless(F.col("length")))).drop("_copy", "votes", "length", "whole"), "license-spans")
    return verified(spans, documents, known, coverage)


def verified(spans: DataFrame, documents: DataFrame, known: DataFrame, coverage: float) -> DataFrame:
    """Read the text of each span again and keep those that have enough of the template's words on their diagonals."""
    wanted = spans.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    texts = texts.join(wanted, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), words(F.col("text")).alias("text_words"))
    found = spans.join(texts, same).join(known, "template")
    places = F.filter(F.transform("template_words", lambda word, place: F.when(F.exists(
        "diagonals", lambda diagonal: F.get("text_words", diagonal + place) == word), place)), lambda place: place.isNotNull())
    score = F.size("_places") / F.size("template_words")
    start = F.array_min(F.transform("diagonals", lambda diagonal: F.greatest(F.lit(0), diagonal + F.col("_places")[0])))
    matched = found.withColumn("_places", places).where(score >= F.when(F.col("whole"), 1.0).otherwise(coverage))
    return matched.select("doc_id", "text_hash", "template", "label", "phrase", start.cast("long").alias("start"), score.alias("score"))


def license_labels(documents: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (where the first and the last of them start), ``base_labels`` (of phrases), ``labels``
    (of notices too) and ``score``, the best share of any template's words.

    Labels are distinct, sorted and joined by commas. A document without any has zero places, null
    starts, empty labels and score 0. Options are those of ``license_spans``.
    """
    spans = license_spans(documents, **options)
    base = F.col("phrase")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = stored(spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("score").alias("score")), "license-labels")
    counted = documents.select("doc_id", F.xxhash64("text").alias("_text"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    whole = counted.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")), "left")
    return whole.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
                        *[F.coalesce(x, F.lit("")).alias(x) for x in ("base_labels", "labels")], F.coalesce("score", F.lit(0.0)).alias("score"))
