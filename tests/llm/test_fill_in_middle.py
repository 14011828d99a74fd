"""Rearranged documents against plain string slices, and back, on texts made up for the test."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from budgetlens.llm.fill_in_middle import PieceTable, fill_in_middle, with_originals

TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc", "a\nb\nc\n", "ends <P\n> <\n<", "has <M> itself\nb", "é ü\n\U0001f600x\r\n\x0b ß",
         "".join(f"line {i} ü\n" for i in range(30_000)), "x" * 2_000_000]


def plain_version(doc_id, text, rate=100, spm=50, seed=7):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    name = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(name[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    spm = h[3] % 100 < spm
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i + len(TEXTS) * turn, text, "x", 0) for turn in range(6) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "a\nb", "x", 0)], "doc_id long, text string, form string, n int").repartition(3)


@pytest.mark.parametrize("rate", [100, 40])
def test_rearranged_texts_equal_plain_slices_and_come_back(documents, rate):
    expected = sorted(((x.doc_id, *plain_version(x.doc_id, x.text, rate)) for x in documents.collect()), key=str)
    changed = fill_in_middle(documents, rate=rate)
    assert sorted((tuple(x)[:6] for x in changed.collect()), key=str) == expected
    back = with_originals(changed).join(documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("own")).distinct(), "doc_id")
    assert back.where("restored_sha256 != own").count() == 0 and back.count() == documents.where("doc_id IS NOT NULL").count()
    assert {x.output_sha256 for x in back.collect()} <= {hashlib.sha256(x[5].encode()).hexdigest() for x in expected}


def test_an_empty_table_gives_no_rows(documents):
    assert with_originals(fill_in_middle(documents.limit(0))).count() == 0


def test_cuts_in_ascending_order_may_fall_together_or_on_borders():
    table = PieceTable([b"abcdef"]).cut([0, 2, 2]).cut([2, 4])
    assert b"".join(table.parts()) == b"abcdef"
    assert [bytes(x) for x in PieceTable([b"abcdef"]).cut([0, 2, 2, 6]).parts()] == [b"", b"ab", b"", b"cdef", b""]
