"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: case, letters of other scripts that look like Latin ones, and digits
or signs that stand for letters inside a word. Lexicon entries are whole words or beginnings of
words. One Aho-Corasick automaton finds all of them in one pass over a text; matches inside an
exception phrase do not count. The summed weights are set against the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored
from budgetlens.llm.tokens import release_encoders

SAMPLE_ROWS = 20_000
LEXICON_ENTRIES = 20_000
COUNTED_AT_ONCE = 200_000
PREFIXES = range(4, 11)
THRESHOLD = 0.3

#: Cyrillic and Greek letters beside the Latin letters that they look like.
HOMOGLYPHS = {"а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "м": "m", "о": "o",
              "р": "p", "ѕ": "s", "т": "t", "ѵ": "v", "х": "x", "у": "y", "α": "a", "ε": "e", "ι": "i", "κ": "k",
              "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
#: Digits and signs beside the letters that they stand for inside a word.
SUBSTITUTES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

_INSIDE = re.compile(r"(?<=[a-z])[013457]+|[013457]+(?=[a-z])|(?<=[a-z])[@$!](?=[a-z])")
_LOOKALIKE = re.compile("[\u0370-\u052f\uff01-\uff5e\u00ad\u200b-\u200d]")
_FOLD = {ord(a): b for a, b in HOMOGLYPHS.items()} | {x + 0xFEE0: chr(x).lower() for x in range(0x21, 0x7F)} | dict.fromkeys(
    (0xAD, 0x200B, 0x200C, 0x200D))
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    """A text in lower case and plain spelling, without invisible characters."""
    text = (text or "").lower()
    if not text.isascii() and _LOOKALIKE.search(text):
        text = text.translate(_FOLD)
    return _INSIDE.sub(lambda found: found[0].translate(SUBSTITUTES), text)


def candidates(text: str) -> set[str]:
    """What a folded text could add to a lexicon: its words, and beginnings of words as "beg*"."""
    found = set(_WORD.findall(text))
    return found | {f"{word[:n]}*" for word in found for n in PREFIXES if n < len(word)}


@dataclass
class Lexicon:
    """Weighted entries, exception phrases and how a score becomes a probability."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    slope: float = 1.0
    intercept: float = -3.0

    def __post_init__(self) -> None:
        import ahocorasick
        self.automaton = ahocorasick.Automaton()
        meanings: dict[str, dict[str, float]] = {}
        for entry, weight in self.weights.items():
            meanings.setdefault(entry.rstrip("*"), {})["begins" if entry.endswith("*") else "is"] = weight
        for phrase in self.exceptions:
            meanings.setdefault(phrase, {})["excused"] = 0.0
        for letters, meaning in meanings.items():
            self.automaton.add_word(letters, (len(letters), meaning.get("is", 0.0), meaning.get("begins", 0.0), "excused" in meaning))
        self.automaton.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions, self.slope, self.intercept)

    def rate(self, text: str | None) -> float:
        """The weights of all matched words, the heaviest match of each, by the root of the text's words."""
        folded = fold(text)
        best: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, alone, begins, excuse) in self.automaton.iter(folded) if len(self.automaton) else ():
            start = end - length + 1
            if start and folded[start - 1].isalpha():
                continue
            whole = end + 1 == len(folded) or not folded[end + 1].isalpha()
            if excuse and whole:
                excused.append((start, end))
            if weight := alone if whole else begins:
                best[start] = max(weight, best.get(start, 0.0))
        for start, end in excused:
            for at in [x for x in best if start <= x <= end]:
                del best[at]
        return sum(best.values()) / math.sqrt(1 + folded.count(" ")) if best else 0.0

    def score(self, text: str | None) -> float:
        """The probability that the text is toxic."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * self.rate(text)))))


def log_odds(bad, good, toxic: int, clean: int):
    """How much likelier a candidate is in toxic than in clean documents (columns or numbers)."""
    log = F.log if isinstance(bad, Column) else math.log
    return log((bad + 0.5) / (toxic + 1)) - log((good + 0.5) / (clean + 1))


def choose_entries(weights: dict[str, float]) -> dict[str, float]:
    """Leave out beginnings and words where a shorter beginning weighs as much."""
    chosen: dict[str, float] = {}
    for entry in sorted(weights, key=lambda x: (len(x.rstrip("*")), x)):
        shorter = max((chosen.get(f"{entry[:n]}*", 0.0) for n in PREFIXES if n < len(entry.rstrip("*"))), default=0.0)
        if weights[entry] > shorter + 0.1:
            chosen[entry] = weights[entry]
    return chosen


def calibrate(rates: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic regression of the label on the rate."""
    design = np.column_stack([rates, np.ones(len(rates))])
    fitted = np.array([1.0, -3.0])
    ridge = np.diag([0.01, 0.01])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ fitted, -30, 30)))
        gradient = design.T @ (p - labels) + ridge @ (fitted - [1.0, -3.0])
        fitted = fitted - np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge, gradient)
        fitted[0] = max(fitted[0], 0.01)
    return float(fitted[0]), float(fitted[1])


def learn_lexicon(documents: DataFrame, labels: DataFrame, exceptions: Iterable[str] = (), sample_rows: int = SAMPLE_ROWS,
                  entries: int = LEXICON_ENTRIES, least_weight: float = 2.0) -> Lexicon:
    """Learn entries, exceptions and calibration from ``labels`` (``doc_id``, ``toxic``).

    At most ``sample_rows`` labelled documents are used, chosen by a hash of doc_id; rows with
    a null id or label are passed over. An entry must occur in three toxic documents of the
    sample and in one of 300. A clean word that starts like an entry becomes an exception, beside
    the given ``exceptions`` (folded phrases such as "trash can"). Without any toxic label the
    lexicon is empty and every text gets the same low score.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(F.col("doc_id").alias("_id"), (F.col("toxic") > 0).alias("bad"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "bad"),
                    "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        found: tuple[Counter, Counter] = Counter(), Counter()

        def told() -> pa.RecordBatch:
            names = list(found[0].keys() | found[1].keys())
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([side[x] for x in names], pa.int64()) for side in found)],
                                              ["entry", "good", "bad"])
        for batch in batches:
            for text, bad in zip(batch.column(0), batch.column(1)):
                found[bad.as_py()].update(candidates(fold(text.as_py())))
                if len(found[0]) + len(found[1]) > COUNTED_AT_ONCE:
                    yield told()
                    found[0].clear()
                    found[1].clear()
        yield told()

    toxic, clean = (sample.where(F.col("bad") == side).count() for side in (True, False))
    least = max(3, toxic // 300)
    counts = stored(sample.mapInArrow(count, "entry string, good long, bad long").groupBy("entry").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")), "toxicity-counts")
    weight = log_odds(F.col("bad"), F.col("good"), toxic, clean)
    heavy = counts.where((F.col("bad") >= least) & (weight >= least_weight)).select("entry", weight.alias("weight"), "bad")
    kept = choose_entries({x["entry"]: x["weight"] for x in heavy.orderBy(F.desc(F.col("weight") * F.col("bad")), "entry").limit(entries).collect()})
    begins = documents.sparkSession.createDataFrame([(x[:-1],) for x in kept if x.endswith("*")], "start string")
    starts = F.explode(F.transform(F.sequence(F.lit(PREFIXES[0]), F.lit(PREFIXES[-1])), lambda n: F.substring("entry", F.lit(1), n))).alias("start")
    clean_words = counts.where((F.col("good") >= least) & (weight < 0) & ~F.col("entry").endswith("*")).select("entry", starts)
    excused = clean_words.join(F.broadcast(begins), "start").select("entry").distinct().limit(entries)
    lexicon = Lexicon(kept, {x["entry"] for x in excused.collect()} | {fold(x) for x in exceptions})

    def rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([lexicon.rate(x.as_py()) for x in batch.column(0)], pa.float64()), batch.column(1)], ["rate", "bad"])

    seen = sample.mapInArrow(rates, "rate double, bad boolean").toArrow()
    if toxic:
        lexicon.slope, lexicon.intercept = calibrate(seen["rate"].to_numpy(), seen["bad"].to_numpy().astype(float))
    return lexicon


def toxicity(lexicon: Lexicon) -> Column:
    """The score of the column ``text``, from 0 to 1.

    Whole texts are scored; a null text counts as empty and gets the score of one without matches.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.score).astype(float)

    return score(F.coalesce(F.col("text"), F.lit("")))
