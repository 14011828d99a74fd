"""License phrases and notices against a plain search, on texts made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from budgetlens.llm.license_scan import license_labels, license_spans, likely_windows, windows, words
from budgetlens.llm.license_texts import NOTICES, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOTICE = dict((label, text) for label, text in NOTICES if len(text) > 100)
CHANGED = NOTICE["mit"].replace("free of charge", "entirely free of any charge").replace("publish, distribute", "publish")
TEXTS = [None, "", " . ", "mit", "MIT License", "the mit\nlicense, CC-BY, cc by and MIT-License", "cc é by", "Licensed under CC BY-NC 4.0.",
         "gnu gnu general public license general public license", "GNU Affero General Public License", "x " * 40_000 + NOTICE["apache"],
         "intro words " + NOTICE["bsd"] + " outro", NOTICE["mit"] + " and " + CHANGED, " ".join(NOTICE["bsd"].split()[:20]),
         "ÀMIT License", "MIT License", "mit license " * 500]


def words_of(text):
    return WORD.findall("".join(x.lower() if "A" <= x <= "Z" else x for x in text or ""))


def plain_search(text):
    words, found = words_of(text), []
    for label, phrase in PHRASES:
        parts = phrase.split()
        found += [(at, label) for at in range(len(words)) if words[at:at + len(parts)] == parts]
    starts = [at for at, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "x", 0) for i, text in enumerate(TEXTS)] + [(5, TEXTS[5], "x", 0), (None, "MIT License", "x", 0), (5, "CC BY", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, _id int").repartition(3)


def test_phrases_equal_a_plain_search(documents):
    texts = sorted(((x.doc_id, x.text) for x in documents.collect()), key=str)
    found = license_labels(documents)
    rows = [(x.doc_id, x.n_words, x.n_base, x.first_word, x.last_word, x.base_labels) for x in found.collect()]
    assert sorted(rows, key=str) == sorted(((i, *plain_search(text)) for i, text in texts), key=str)


def test_only_places_that_start_like_a_template_are_hashed_further(spark):
    pair = spark.range(1).select(windows(words(F.lit("mit license")), 2)[0]).first()[0]
    found = spark.range(1).select(F.explode(likely_windows(words(F.lit("x " * 500 + "MIT License y")), [2, 4], [pair])).alias("start")).collect()
    assert [(x.start.at, len(x.start.windows)) for x in found] == [(500, 2)]


def test_notices_are_found_though_words_changed(documents):
    labels = {x.doc_id: (x.labels, x.score) for x in license_labels(documents.where("doc_id != 5")).collect()}
    assert labels[7][0] == "cc-by,cc-by-nc"
    assert labels[9] == ("agpl", 1.0)
    assert labels[10] == ("apache", 1.0) and labels[11] == ("bsd", 1.0)
    assert labels[0] == labels[1] == labels[3] == labels[13] == ("", 0.0)
    notices = license_spans(documents.where("doc_id = 12")).where("label = 'mit'").orderBy("start").collect()
    assert len(notices) == 2 and notices[0].score == 1.0 and 0.9 < notices[1].score < 1.0
    assert notices[1].start == len(words_of(NOTICE["mit"])) + 1


def test_an_empty_table_gives_no_rows(documents):
    assert license_labels(documents.limit(0)).count() == 0
