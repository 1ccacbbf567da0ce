"""Gigabytes, translation units, sorted lists and text folding on hand-picked values."""

from decimal import Decimal

from pyspark.sql import functions as F

from caseledger.functions.lists import sorted_join
from caseledger.functions.measures import gigabytes, translation_units
from caseledger.functions.text import has_text, text_differs


def test_gigabytes_round_half_up(spark):
    values = [5368709, 5368710, 134217727, 134217728, 1610612736, None, 0, 2**55]
    df = spark.createDataFrame([(v,) for v in values], "b bigint")
    got = [r.gb for r in df.select(gigabytes("b").alias("gb")).collect()]
    assert got[:6] == [Decimal("0.00"), Decimal("0.01"), Decimal("0.12"), Decimal("0.13"), Decimal("1.50"), None]
    assert got[6] == Decimal("0.00")
    assert got[7] == Decimal("33554432.00")


def test_gigabytes_sum_then_round(spark):
    df = spark.createDataFrame([(5368709,), (5368709,)], "b bigint")
    assert df.agg(gigabytes(F.sum("b")).alias("gb")).first().gb == Decimal("0.01")


def test_translation_units_boundaries(spark):
    texts = ["", "a" * 124, "a" * 25000, "a" * 25124, "a" * 25125, "a" * 50124, "a" * 50125, None,
             "a" * 25124 + " ", "a" * 25123 + "\U0001F600"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.u for r in df.select(translation_units("t").alias("u")).collect()]
    assert got == [1, 1, 1, 1, 2, 2, 3, None, 1, 2]


def test_translation_units_brute_force(spark):
    # Every remainder around the unit boundary, against ceil(round(n / 25000, 2)) done exactly.
    lengths = list(range(0, 400)) + list(range(24800, 25300)) + list(range(74800, 75300))
    df = spark.createDataFrame([("x" * n,) for n in lengths], "t string")
    got = [r.u for r in df.select(translation_units("t").alias("u")).collect()]

    def expected(n):
        hundredths = (n * 100 + 12500) // 25000
        return max(1, -(-hundredths // 100))

    assert got == [expected(n) for n in lengths]


def test_sorted_join_orders_ignoring_case_then_exact(spark):
    rows = [(1, "b"), (1, "B"), (1, "a"), (1, None), (1, "a"), (2, None), (3, "Kim, Bo"), (3, "Lee, Ann")]
    df = spark.createDataFrame(rows, "g int, v string")
    got = {r.g: r.s for r in df.groupBy("g").agg(sorted_join("v", "; ").alias("s")).collect()}
    assert got == {1: "a; a; B; b", 2: None, 3: "Kim, Bo; Lee, Ann"}


def test_sync_rules_on_text(spark):
    # (record, catalog) pairs of the attribute-sync examples.
    pairs = [("a", "b"), ("a", "A "), ("a", None), ("a", ""), (None, "b"), (None, "  ")]
    df = spark.createDataFrame(pairs, "rec string, src string")
    got = df.select(
        text_differs("rec", "src").alias("d"), has_text("src").alias("h")
    ).collect()
    assert [r.d for r in got] == [True, False, False, True, False, False]
    assert [r.h for r in got] == [True, True, False, False, True, False]
