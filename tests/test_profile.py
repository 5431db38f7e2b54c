"""Column profiles, blank and float counts, and column summaries."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lakeprofile.operators import profile
from lakeprofile.plans import profiling

# Made-up stock rows: padded text, Arabic digits, an empty and a repeated value, nulls.
STOCK = [
    (" A-1 ", "12", "pens", None),
    ("A-2", "007", "pens", "red"),
    ("B-1", "\u0663\u0664", "paper clips", None),
    ("B-1", "", "ink", "red"),
]
STOCK_SCHEMA = "code string, amount string, item string, colour string"


def test_profile_of_stock_table(spark):
    df = spark.createDataFrame(STOCK, STOCK_SCHEMA)
    got = {r.ColumnName: r for r in profile.column_profile(df).collect()}
    assert list(got) == ["code", "amount", "item", "colour"]
    assert tuple(got["code"])[1:] == (4, 3, 0, 0, 100.0, 0.0, 0.0, 5)
    assert tuple(got["item"])[1:] == (4, 3, 0, 0, 100.0, 0.0, 0.0, 11)
    assert tuple(got["colour"])[1:] == (4, 2, 0, 2, 50.0, 0.0, 50.0, 3)
    assert tuple(got["amount"])[1:5] == (4, 4, 1, 0) and got["amount"].PercentFill == 75.0


def test_estimates_count_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), ("",)], "v string")
    assert profile.column_profile(df, exact=False).first().UniqueValues == 3


def test_nested_timestamps_differ_by_microseconds(spark):
    df = spark.sql("SELECT struct(timestamp'2026-01-01 00:00:00.000001') AS s UNION ALL SELECT struct(timestamp'2026-01-01 00:00:00.000002')")
    assert profile.column_profile(df).first().UniqueValues == 2


def test_digit_count_tests_every_row(spark):
    # The first row being a number must not decide for the others.
    df = spark.createDataFrame([("1",), ("x",), (None,), ("",), ("22",)], "v string")
    r = profile.column_profile(df).first()
    assert r.PercentNumeric == 40.0 and r.NullValues == 1 and r.EmptyStrings == 1 and r.UniqueValues == 5


def test_profile_with_odd_column_names_and_types(spark):
    df = spark.createDataFrame(
        [(1, "a", [1, 2], {"k": "v"}, None), (1, None, [], None, 2.5), (2, "a", [1, 2], {"k": "v"}, float("nan"))],
        "`we.ird` int, `count` string, `b``q` array<int>, `sp ace` map<string,string>, x double",
    )
    got = {r.ColumnName: r for r in profile.column_profile(df).collect()}
    assert set(got) == {"we.ird", "count", "b`q", "sp ace", "x"}
    assert got["we.ird"].UniqueValues == 2
    assert got["b`q"].UniqueValues == 2
    assert got["sp ace"].UniqueValues == 2 and got["sp ace"].NullValues == 1
    assert got["x"].UniqueValues == 3


def test_profile_of_empty_table_keeps_columns(spark):
    df = spark.createDataFrame([], "a string, b string")
    rows = profile.column_profile(df).collect()
    assert [r.ColumnName for r in rows] == ["a", "b"]
    assert all(r.RecordCount == 0 and r.UniqueValues == 0 and r.PercentFill is None for r in rows)


def test_profile_ignores_order_and_partitioning(spark):
    df = spark.createDataFrame(STOCK * 7, STOCK_SCHEMA)
    a = sorted(map(tuple, profile.column_profile(df).collect()))
    b = sorted(map(tuple, profile.column_profile(df.repartition(5).orderBy(F.rand(3))).collect()))
    assert a == b


def test_fill_and_missing_add_up(spark, sf001):
    for r in profiling.profile_approx_columns(spark, sf001).collect():
        assert abs(r.PercentFill + r.PercentMissing - 100.0) <= 0.11


def test_approximate_profile_is_close(spark, sf001):
    df = spark.read.parquet(f"{sf001}/purchases.parquet")
    exact = {r.ColumnName: r for r in profile.column_profile(df).collect()}
    approx = {r.ColumnName: r for r in profile.column_profile(df, exact=False).collect()}
    for name, e in exact.items():
        a = approx[name]
        assert abs(a.UniqueValues - e.UniqueValues) <= 0.05 * e.UniqueValues
        assert (a.RecordCount, a.EmptyStrings, a.NullValues, a.PercentNumeric, a.MaxLength) == (
            e.RecordCount,
            e.EmptyStrings,
            e.NullValues,
            e.PercentNumeric,
            e.MaxLength,
        )


def test_profile_sources_feed_tags_each_source(spark, odd):
    feed = profiling.profile_sources_feed(spark, odd)
    got = {(r.SourceName, r.ColumnName): r for r in feed.collect()}
    shoppers = spark.read.parquet(f"{odd}/shoppers.parquet")
    assert {k[0] for k in got} == {"purchases", "shoppers", "audit_history"}
    for f in shoppers.schema.fields:
        r = got[("shoppers", f.name)]
        assert r.RecordCount == shoppers.count()
        assert r.NullValues == shoppers.where(F.col(f.name).isNull()).count()
        # Distinct values with null as one value, whatever the type.
        assert r.UniqueValues == shoppers.select(F.col(f.name)).distinct().count()
        assert r.locationFile.endswith("shoppers.parquet")


def test_blank_and_float_counts_match_python(spark, odd):
    df = spark.read.parquet(f"{odd}/purchases.parquet")
    rows = df.collect()
    blank = {r.ColumnName: r.BlankValues for r in profile.blank_counts(df).collect()}
    from tests.test_expressions import py_blank, py_float

    floats = {r.ColumnName: r.FloatValues for r in profile.float_counts(df).collect()}
    for c in df.columns:
        assert blank[c] == sum(py_blank(r[c]) for r in rows)
        assert floats[c] == sum(py_float(r[c]) for r in rows)


def test_describe_of_text_numbers(spark):
    df = spark.createDataFrame([("1",), (" 2 ",), ("x",), (None,), ("3e0",)], "v string")
    r = profile.describe_columns(df).first()
    assert r["count"] == 4 and r.mean == pytest.approx(2.0) and r.stddev == pytest.approx(1.0)
    assert r["min"] == " 2 " and r["max"] == "x"
    nan = profile.describe_columns(spark.createDataFrame([("NaN",), ("1",)], "v string")).first()
    assert math.isnan(nan.mean)
    one = profile.describe_columns(spark.createDataFrame([(5,)], "v bigint")).first()
    assert one.stddev is None and one["min"] == "5"


def test_describe_by_column_matches_the_feed_and_names_its_file(spark, sf001):
    from tests.helpers import spark_rows

    cols = ["ColumnName", "count", "mean", "stddev", "min", "max"]
    one = profiling.profile_describe_by_column(spark, sf001)
    feed = profiling.describe_sources_feed(spark, sf001).where("SrcName = 'purchases'")
    assert spark_rows(one, cols) == spark_rows(feed, cols)
    assert {r["SrcName"] for r in one.collect()} == {spark.read.parquet(f"{sf001}/purchases.parquet").inputFiles()[0]}
