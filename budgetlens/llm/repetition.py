"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from budgetlens.llm.words import Words, mix, runs, split_words

#: Largest share of a text's word characters that may lie inside repeated n-grams, by n-gram length.
NGRAM_LIMITS = {5: 0.35, 7: 0.33, 10: 0.30}
LINE_LIMIT = 0.30
LEAST_WORDS = 50
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _repeated(keys: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Which keys occur more than once in their text."""
    if len(keys) < 2:
        return np.zeros(len(keys), bool)
    keys = mix(keys + (text_of.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    maybe = np.zeros(1 << 16, bool)
    maybe[twice & np.uint64(0xFFFF)] = True
    found = maybe[keys & np.uint64(0xFFFF)]
    at = np.flatnonzero(found)
    near = np.minimum(np.searchsorted(twice, keys[at]), len(twice) - 1)
    found[at] = twice[near] == keys[at]
    return found


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def _covered(words: Words, text_of: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in an n-word window that occurs twice or more in their text."""
    keys, at = words.windows(n)
    at = at[_repeated(keys, text_of[at])]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + n, -1)
    return np.cumsum(edges[:-1]) > 0


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line with a word: hash of its whole content, its text, and its first word."""
    data, low, high = words.data, int(words.text_starts[0]), int(words.text_starts[-1])
    breaks = np.flatnonzero(data[low:high] == 10) + low
    edges = np.union1d(breaks + 1, words.text_starts)
    line_of = np.searchsorted(edges, words.starts, "right") - 1
    first = np.flatnonzero(np.r_[True, line_of[1:] != line_of[:-1]]) if len(line_of) else np.zeros(0, np.int64)
    start = edges[line_of[first]]
    stop = np.append(edges, high)[line_of[first] + 1]
    stop = stop - np.isin(stop - 1, breaks)
    keys = np.fromiter((hash(data[a:b].tobytes()) for a, b in zip(start.tolist(), stop.tolist())), np.int64, len(first)).view(np.uint64)
    return keys, np.searchsorted(words.text_starts, words.starts[first], "right") - 1, first


def measure(texts: pa.Array, lengths: tuple[int, ...] = tuple(NGRAM_LIMITS)) -> dict[str, np.ndarray]:
    """The counts in ``COUNTS`` and the repeated characters of every text.

    ``repeated_chars_N`` counts the characters of words inside repeated N-word windows, first
    occurrences included; ``repeated_line_chars`` those of lines equal to an earlier line.
    """
    words = split_words(texts)
    data, offsets = words.data, words.text_starts
    low, high = int(offsets[0]), int(offsets[-1])
    letters = np.zeros(high - low + 1, np.int64)
    np.cumsum((data[low:high] & 0xC0) != 0x80, out=letters[1:])
    chars = letters[words.ends - low] - letters[words.starts - low]
    text_of = words.text_of
    keys, line_text, first = _lines(words)
    order = np.lexsort((np.arange(len(keys)), keys, line_text))
    again = np.zeros(len(keys), bool)
    again[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (line_text[order[1:]] == line_text[order[:-1]])
    line_chars = np.add.reduceat(chars, first) if len(first) else np.zeros(0, np.int64)
    many = len(words.counts)
    result = {"n_words": words.counts, "word_chars": _per_text(chars, words.first),
              "n_symbols": _per_text(_IS_SYMBOL[data[low:high]], offsets - low),
              "n_dup_lines": np.bincount(line_text[again], minlength=many),
              "n_repeat_words": _per_text(_covered(words, text_of, 3), words.first),
              "repeated_line_chars": np.bincount(line_text[again], line_chars[again], many).astype(np.int64)}
    for n in lengths:
        result[f"repeated_chars_{n}"] = _per_text(chars * _covered(words, text_of, n), words.first)
    return result


def repetition_rules(documents: DataFrame, ngram_limits: dict[int, float] | None = None, line_limit: float = LINE_LIMIT,
                     least_words: int = LEAST_WORDS) -> DataFrame:
    """Measure the repetition in every whole text and say which documents to keep.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words``
    (words in 3-word windows that occur twice or more), the repeated characters by n-gram
    length and in lines, ``base_failed`` (fewer than ``least_words`` words, or more than half
    of the words repeated) and ``kept``: the base passed and no share of repeated characters
    exceeds its limit in ``ngram_limits`` or ``line_limit``.

    Words are runs of characters other than ASCII white space. A null or empty text has no
    words and fails the base. Repeated rows are measured each; an empty table gives an empty
    result. Only ``doc_id`` and ``text`` are read, and nothing is shuffled.
    """
    limits = NGRAM_LIMITS if ngram_limits is None else ngram_limits
    names = [*COUNTS, "repeated_line_chars", *(f"repeated_chars_{n}" for n in limits)]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                found = measure(batch.column(1)[run], tuple(limits))
                failed = (found["n_words"] < least_words) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
                chars = np.maximum(found["word_chars"], 1)
                kept = ~failed & (found["repeated_line_chars"] <= line_limit * chars)
                for n, limit in limits.items():
                    kept &= found[f"repeated_chars_{n}"] <= limit * chars
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[run], *(pa.array(found[x].astype(np.int64)) for x in names), pa.array(failed), pa.array(kept)],
                    ["doc_id", *names, "base_failed", "kept"])

    schema = f"doc_id long, {', '.join(f'{x} long' for x in names)}, base_failed boolean, kept boolean"
    return documents.select("doc_id", "text").mapInArrow(rate, schema)
