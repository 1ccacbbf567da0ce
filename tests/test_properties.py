"""Column helpers against plain-Python statements of their rules, on generated values."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caseledger.functions.lists import sorted_join
from caseledger.functions.measures import gigabytes, translation_units
from caseledger.functions.text import text_differs

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Up to ~93 PB: the largest size a decimal(10,2) gigabyte column holds.
BYTES = st.integers(min_value=0, max_value=10**17)
TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ ßéÉ\U0001F600")), max_size=40)
NAMES = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aAbB Éé")), max_size=4))


def _gb(b):
    return (Decimal(b) / Decimal(2**30)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _units(text):
    if text is None:
        return None
    stripped = text.rstrip(" ")
    n = len(stripped.encode("utf-16-le")) // 2
    hundredths = (Decimal(n) / Decimal(25000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return max(1, int(hundredths.to_integral_value(rounding="ROUND_CEILING")))


@SETTINGS
@given(st.lists(BYTES, min_size=1, max_size=30))
def test_gigabytes_match_exact_decimal_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "b bigint")
    got = [r.gb for r in df.select(gigabytes("b").alias("gb")).collect()]
    assert got == [_gb(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT, st.integers(0, 3).map(lambda k: "x" * (25000 * k + 120) + " " * k)),
                min_size=1, max_size=20))
def test_translation_units_match_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.u for r in df.select(translation_units("t").alias("u")).collect()]
    assert got == [_units(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), NAMES), min_size=1, max_size=30))
def test_sorted_join_matches_python_sort(spark, rows):
    df = spark.createDataFrame(rows, "g int, v string")
    got = {r.g: r.s for r in df.groupBy("g").agg(sorted_join("v", "; ").alias("s")).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        values = sorted((v for h, v in rows if h == g and v is not None), key=lambda v: (v.lower(), v))
        expected[g] = "; ".join(values) if values else None
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(NAMES, NAMES), min_size=1, max_size=30))
def test_text_differs_ignores_case_and_trailing_blanks(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.d for r in df.select(text_differs("a", "b").alias("d")).collect()]
    expected = [a is not None and b is not None and a.rstrip(" ").lower() != b.rstrip(" ").lower()
                for a, b in pairs]
    assert got == expected
