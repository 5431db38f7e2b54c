"""Table quality: missing cells and duplicated rows."""

from __future__ import annotations

from lakeprofile.operators import quality
from tests.test_profile import STOCK, STOCK_SCHEMA


def test_stock_quality(spark):
    df = spark.createDataFrame(STOCK, STOCK_SCHEMA)
    r = quality.quality_report(df, "stock", "mem").first()
    assert (r["count"], r.MissingValuesNumber, r.missingValuesPercent) == (4, 3, "18.75 %")
    assert (r.replicationValuesNb, r.replicationValuesPercent) == (0, "0.00 %")


def test_three_equal_rows_count_two_and_nulls_compare_equal(spark):
    rows = [("a", None), ("a", None), ("a", None), ("b", "x")]
    r = quality.quality_report(spark.createDataFrame(rows, "k string, v string"), "t", None).first()
    assert r.replicationValuesNb == 2 and r.replicationValuesPercent == "50.00 %"
    assert r.MissingValuesNumber == 3


def test_missing_depends_on_type(spark):
    rows = [(float("nan"), "", [], {"a": 1}, None), (1.0, "NaN", None, None, 3)]
    df = spark.createDataFrame(rows, "d double, s string, l array<int>, m map<string,int>, i int")
    r = quality.quality_report(df, "t", None).first()
    # NaN double, "" text, null list, null map, null int; "NaN" text and [] are values.
    assert r.MissingValuesNumber == 5
    assert quality.quality_report(df, "t", None, nan_text=True).first().MissingValuesNumber == 6


def test_empty_table_has_zero_counts_and_null_percentages(spark):
    r = quality.quality_report(spark.createDataFrame([], "a string"), "t", None).first()
    assert r["count"] == 0 and r.missingValuesPercent is None and r.replicationValuesPercent is None
