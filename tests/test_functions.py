"""Column helpers on hand-built values, including odd ones."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetlens.functions import (final_value, format_compact, format_currency, month_label_to_number,
                                  month_number_to_label, normalize_key, result_sign, squeeze,
                                  validate_month_end, whole_number)


def one_col(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))


def apply(spark, fn, values, dtype=T.StringType()):
    return [r[0] for r in one_col(spark, values, dtype).select(fn(F.col("x"))).collect()]


def test_normalize_key(spark):
    values = ["\tação ", "a  b ", "　Custos ", "café", None, "", "  "]
    assert apply(spark, normalize_key, values) == ["AÇÃO", "A  B", "CUSTOS", "CAFÉ", None, "", ""]
    once = apply(spark, normalize_key, values)
    assert apply(spark, normalize_key, once) == once


def test_squeeze(spark):
    assert apply(spark, squeeze, ["NACIONAL (CSN)", "A.B,C-D", "X Y"]) == ["NACIONALCSN", "ABCD", "XY"]


def test_month_labels(spark):
    assert apply(spark, month_label_to_number, ["jan", "FEV", "Mar", "feb", " jan", "03", None, "dez"]) == [
        1, 2, 3, None, None, None, None, 12]
    assert apply(spark, month_number_to_label, [1, 12, 13, 0, -1, None], T.IntegerType()) == [
        "jan", "dez", None, None, None, None]


def test_whole_number(spark):
    assert apply(spark, whole_number, ["1", "01", "1.0", " 7 ", "1.5", "x", "Desconhecido", None, "1e1",
                                       "NaN", "Infinity", "99999999999"]) == [
        1, 1, 1, 7, None, None, None, None, 10, None, None, None]


def test_validate_month_end():
    assert validate_month_end(1) == 1 and validate_month_end(12) == 12
    for bad in (0, 13, -1, 2.0, True, "3"):
        with pytest.raises(ValueError):
            validate_month_end(bad)


def test_format_compact_examples(spark):
    values = [None, 0.0, -0.4, 999.5, 1150.0, 1250.0, 999999.0, -1500000.0, 2.5e9, 12.5, 13.5, -999.4]
    assert apply(spark, format_compact, values, T.DoubleType()) == [
        "-", "-", "-0", "1000", "1,1k", "1,2k", "1000,0k", "-1,5M", "2500,0M", "12", "14", "-999"]


def python_compact(v):
    # Brute-force statement of the compact format with Python's exact float formatting.
    if v is None or v == 0:
        return "-"
    if abs(v) >= 1e6:
        return f"{v / 1e6:.1f}".replace(".", ",") + "M"
    if abs(v) >= 1e3:
        return f"{v / 1e3:.1f}".replace(".", ",") + "k"
    return f"{v:.0f}".replace(".", ",")


def test_format_compact_matches_python_formatting(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-3e9, 3e9), 2) for _ in range(1500)]
    values += [float(x * 50 + 25) for x in range(-400, 400)]  # many exact ties at the rounding digit
    values += [x / 100 for x in range(-200000, 200000, 997)]
    got = apply(spark, format_compact, values, T.DoubleType())
    assert got == [python_compact(v) for v in values]


def test_format_currency(spark):
    dec = T.DecimalType(18, 2)
    from decimal import Decimal
    values = [Decimal("0"), Decimal("1234.5"), Decimal("-1234567.5"), Decimal("0.05"), Decimal("-0.01")]
    assert apply(spark, format_currency, values, dec) == [
        "R$ 0,00", "R$ 1.234,50", "R$ -1.234.567,50", "R$ 0,05", "R$ -0,01"]


def test_result_sign(spark):
    assert apply(spark, result_sign, [0.0, 1.0, -0.01], T.DoubleType()) == ["positive", "positive", "negative"]


@pytest.mark.parametrize("planned,actual,forecast,expected", [
    (80, 0, 0, 80),        # postings netting to zero fall back to plan
    (10, 5, 7, 7),         # a larger forecast wins
    (10, 9, 7, 9),         # a larger actual beats the forecast
    (10, 5, 0, 5),         # no forecast: the actual
    (10, 5, -3, 10),       # a negative forecast hides the actual
    (10, -5, 0, -5),       # a negative actual still counts
])
def test_final_value_rule(spark, planned, actual, forecast, expected):
    row = spark.createDataFrame([(planned, actual, forecast)], "p int, a int, f int")
    got = row.select(final_value(F.col("p"), F.col("a"), F.col("f"))).collect()[0][0]
    assert math.isclose(float(got), expected)


def test_text_that_is_no_plain_number_has_no_month(spark):
    from budgetlens.functions.months import whole_number
    rows = spark.createDataFrame([(x,) for x in ("3d", "5f", "0x1p2", "1.5", "01", "1.0", " 7 ", "1e1")], "t string")
    assert [r.n for r in rows.select(whole_number("t").alias("n")).collect()] == [None, None, None, None, 1, 1, 7, 10]


def test_cutoffs_count_months_below_one(spark):
    from budgetlens.operators.summary import kpi_by_cutoff
    cells = spark.createDataFrame([("revenue", 0, 5), ("revenue", 1, 7), ("expense", 13, 9)], "flow string, month_num int, final_value int")
    found = {r.month_end: float(r.revenue_total) for r in kpi_by_cutoff(spark, cells).collect()}
    assert found == dict.fromkeys(range(1, 13), 12.0)


def test_missing_groups_get_the_most_frequent_group_of_their_account(spark):
    import datetime as dt
    from decimal import Decimal

    from budgetlens.operators.analysis import missing_group_suggestions
    from budgetlens.schemas import LEDGER
    # made up for this test
    day, load = dt.date(2025, 3, 1), dt.datetime(2025, 3, 2)
    rows = [(i, 1, day, "DESPESAS", None, grp, acc, 5, None, load) for i, (grp, acc) in enumerate(
        [("b", "x"), ("B ", "X"), ("a", "x"), ("a", "y"), ("b", "y"), (None, "x "), (None, "y"), (None, "z")])]
    ledger = spark.createDataFrame([dict(zip(LEDGER.names, (*r[:7], Decimal(5), *r[8:]))) for r in rows + rows[:1]], LEDGER)
    found = {r.posting_id: (r.suggested_grp, r.votes) for r in missing_group_suggestions(ledger, 2025).collect()}
    assert found == {5: ("B", 2), 6: ("A", 1), 7: (None, 0)}
