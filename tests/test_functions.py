"""Column expressions against plain-Python versions of the same rules, odd inputs included."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelkpi.functions.dates import financial_year, month_label, parse_period, short_month_label
from panelkpi.functions.numbers import half_away_ratio, millions_2dp, parse_whole_number, rate_tenths_even
from panelkpi.functions.text import normalise_label, null_if_token, trim_white_space


def one_col(spark, values, type_=StringType()):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("v", type_)]))


def test_whole_numbers(spark):
    cases = {
        "12": 12, " 12 ": 12, "+12": 12, "-6": -6, "12.0": 12, "12.000": 12, "\t7 ": 7,
        "1,234": None, "-": None, "12.5": None, "NaN": None, "1e3": None, "": None, "12.": None,
        "99999999999999999999": None, "0x10": None, "١٢": None,
    }
    df = one_col(spark, list(cases)).select("v", parse_whole_number(F.col("v")).alias("n"))
    got = {r.v: r.n for r in df.collect()}
    assert got == cases


def test_trim_and_labels(spark):
    df = one_col(spark, ["  aaa\t", " Old name　", "x y", None, "   "]).select(
        trim_white_space(F.col("v")).alias("t"), normalise_label(F.col("v")).alias("u")
    )
    assert [(r.t, r.u) for r in df.collect()] == [
        ("aaa", "AAA"), ("Old name", "OLD NAME"), ("x y", "X Y"), (None, None), ("", "")
    ]


def test_null_tokens(spark):
    df = one_col(spark, ["", "NA", "N/A", "NULL", " NA", "na", "0", None]).select(null_if_token(F.col("v")).alias("t"))
    assert [r.t for r in df.collect()] == [None, None, None, None, " NA", "na", "0", None]


def test_periods(spark):
    import datetime as dt

    cases = {
        "MSitAE-APRIL-2023": dt.date(2023, 4, 1),
        "EDSUB-May-2024-REVISED": dt.date(2024, 5, 1),
        "  EDSUB-june-2023 ": dt.date(2023, 6, 1),
        "X-APRIL-2023x": dt.date(2023, 4, 1),
        "X-APR-2023": None,
        "unknown": None,
        "": None,
        "TOTAL": None,
        "X-APRIL-23": None,
        "X-APRIL-0000": None,
        "APRIL-2023": None,
    }
    df = one_col(spark, list(cases)).select("v", parse_period(F.col("v")).alias("d"))
    assert {r.v: r.d for r in df.collect()} == cases
    assert one_col(spark, [None]).select(parse_period(F.col("v"))).first()[0] is None


def test_month_labels_and_years(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2023, 4, 1),), (dt.date(2024, 3, 1),), (dt.date(2024, 4, 1),)], "d date")
    rows = df.select(month_label(F.col("d")), short_month_label(F.col("d")), financial_year(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [
        ("Apr 2023", "Apr-23", "2023-24"), ("Mar 2024", "Mar-24", "2023-24"), ("Apr 2024", "Apr-24", "2024-25")
    ]


def python_rate(a, b):
    if a is None or b is None or a <= 0:
        return None
    x = (float(a) - float(b)) / float(a) * 100.0
    return float(Decimal(x * 10.0).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)) / 10.0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-50, 3000), st.one_of(st.none(), st.integers(-100, 3000))), min_size=1, max_size=40))
def test_rate_matches_python(spark, pairs):
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])
    rows = spark.createDataFrame(pairs, schema).select(rate_tenths_even(F.col("a"), F.col("b")).alias("r")).collect()
    assert [r.r for r in rows] == [python_rate(a, b) for a, b in pairs]


def test_rate_ties_go_to_even(spark):
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])
    # 56.25 and 0.25 sit exactly on a tie of the tenths.
    rows = spark.createDataFrame([(800, 350), (400, 399)], schema).select(rate_tenths_even(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in rows] == [56.2, 0.2]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=30))
def test_half_away_ratio_is_exact(spark, pairs):
    schema = StructType([StructField("s", LongType()), StructField("n", LongType())])
    got = [r[0] for r in spark.createDataFrame(pairs, schema).select(half_away_ratio(F.col("s"), F.col("n"))).collect()]
    want = [int((Decimal(s) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for s, n in pairs]
    assert got == want


def test_millions(spark):
    df = one_col(spark, [1_955_000, 1_965_000, 5_000, 4_999, -15_000, 0], LongType())
    assert [r[0] for r in df.select(millions_2dp(F.col("v"))).collect()] == [1.96, 1.97, 0.01, 0.0, -0.02, 0.0]


def test_financial_year_follows_the_cutover(spark):
    import datetime as dt

    from panelkpi.functions.dates import fy_labels

    assert fy_labels(dt.date(2025, 4, 1)) == ("2024-25", "2025-26")
    assert fy_labels(dt.date(2000, 4, 1)) == ("1999-00", "2000-01")
    df = spark.createDataFrame([(dt.date(2025, 3, 1),), (dt.date(2025, 4, 1),), (None,)], "d date")
    got = [r[0] for r in df.select(financial_year(F.col("d"), dt.date(2025, 4, 1))).collect()]
    assert got == ["2024-25", "2025-26", None]


def test_gap_to_target_step(spark):
    from panelkpi.operators.steps import gap_to_target

    df = spark.createDataFrame([(58.5,), (97.0,), (None,)], "rate double")
    assert [r.gap for r in gap_to_target(df, "rate", 95, "gap").collect()] == [36.5, -2.0, None]
