"""Column expressions against straightforward Python versions of the rules."""

from __future__ import annotations

import re
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeprofile.functions import expressions as X


def half_even_tenths(a: int, n: int) -> float:
    q, r = divmod(a * 1000, n)
    if 2 * r > n or (2 * r == n and q % 2 == 1):
        q += 1
    return q / 10


def half_up_text(a: int, n: int) -> str:
    v = Fraction(a * 100, n)
    h = int((v * 100 + Fraction(1, 2)) // 1)
    return f"{h // 100}.{h % 100:02d} %"


def test_percentages_round_exactly(spark):
    pairs = [(0, 5), (1, 8), (3, 2000), (15, 20), (1, 3), (2, 3), (49, 400), (1, 800), (3, 20000), (5, 5), (7, 0)]
    df = spark.createDataFrame(pairs, "a long, n long")
    got = df.select(
        "a", "n", X.percent_one_decimal(F.col("a"), F.col("n")).alias("p"), X.percent_text(F.col("a"), F.col("n")).alias("t")
    ).collect()
    for r in got:
        if r.n == 0:
            assert r.p is None and r.t is None
        else:
            assert r.p == half_even_tenths(r.a, r.n), r
            assert r.t == half_up_text(r.a, r.n), r


def test_tie_rounds_to_even_and_half_up():
    # 0.15 exactly: tenths tie goes to the even 0.2; 0.015 % goes up to 0.02 %.
    assert half_even_tenths(3, 2000) == 0.2
    assert half_up_text(3, 20000) == "0.02 %"


FLOAT_RE = re.compile(
    r"[\x00-\x20]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[\x00-\x20]*"
)


def py_digits(v):
    return v is not None and v != "" and all(c.isdecimal() for c in v)


def py_blank(v):
    return v is not None and all(ord(c) <= 0x20 for c in v)


def py_float(v):
    return v is not None and FLOAT_RE.fullmatch(v) is not None


SAMPLES = [
    None, "", " ", "  ", "\t\n", " ", "　", "12", "-4.00", "+3", "1.2E3", "1e", ".5", "5.", "NaN", "nan",
    "-Infinity", "inf", "Inf ", " 12 ", "$19.99", "1,299.00", "12,50", "N/A", "١٢٣", "12a", "0x1p3", "1d",
    "123\n", "\x00", "０１",
]


def test_predicates_on_odd_values(spark):
    df = spark.createDataFrame([(v,) for v in SAMPLES], "v string")
    got = df.select(
        "v",
        X.digits_only(F.col("v")).alias("d"),
        X.blank_text(F.col("v")).alias("b"),
        X.float_text(F.col("v")).alias("f"),
    ).collect()
    for r in got:
        assert r.d == py_digits(r.v), r
        assert r.b == py_blank(r.v), r
        assert r.f == py_float(r.v), r


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=4))
def test_payload_bytes_matches_python(spark, values):
    cols = [f"c{i}" for i in range(len(values))]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"{c} string" for c in cols))
    got = df.select(X.payload_bytes(cols).alias("b")).first().b
    expected = len(",".join("null" if v is None else v for v in values).encode("utf-8"))
    assert got == expected


def test_text_length_counts_code_points(spark):
    df = spark.createDataFrame([("a😀é",), (None,)], "v string")
    assert [r.n for r in df.select(X.text_length(F.col("v")).alias("n")).collect()] == [3, 0]


def test_number_from_text(spark):
    vals = [" 12 ", "-4.00", "1.2E3", "NaN", "-infinity", "+Infinity", "$5", "", None, "inf"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.x for r in df.select(X.number_from_text(F.col("v")).alias("x")).collect()]
    assert got[:3] == [12.0, -4.0, 1200.0]
    assert got[3] != got[3]
    assert got[4] == float("-inf") and got[5] == float("inf")
    assert got[6:] == [None, None, None, None]
