"""Key normalisation against a plain statement of the rule on generated labels."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from budgetlens.functions.keys import normalize_key, squeeze

EDGE = regex.compile(r"^\p{White_Space}+|\p{White_Space}+$")
LETTERS = "abcçãáâéêíóôõúAÇÃÉÕZz0 .,-()" + "\t 　 \n" + "ç"
labels = st.lists(st.text(alphabet=LETTERS, max_size=12) | st.none(), min_size=1, max_size=40)


def expected_key(x):
    return None if x is None else EDGE.sub("", x).upper()


@settings(max_examples=5, deadline=None)
@given(labels)
def test_normalize_key_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [tuple(r) for r in df.select(normalize_key("x"), normalize_key(normalize_key("x")),
                                       squeeze(normalize_key("x"))).collect()]
    for v, (k, kk, sq) in zip(values, got):
        assert k == expected_key(v) and kk == k
        assert sq == (None if k is None else regex.sub(r"[\p{White_Space}().,\-]", "", k))
