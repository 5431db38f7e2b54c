"""Runtime-partition audit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeprofile.operators import runtime
from lakeprofile.plans.runtime import customer_partition, placed_sales

# Text of two and three bytes a letter, null (written as four letters), "" and a partition without rows.
PLACED = {0: ["é", None, ""], 1: [], 2: ["日本", "twelve bytes"]}


def placed(spark):
    df = spark.createDataFrame([(p, v) for p, values in PLACED.items() for v in values], "p int, value string")
    return df.repartitionById(len(PLACED), "p").select("value")


def test_partition_sizes_are_payload_bytes(spark):
    stats = {r.pid: (r.rows, r.bytes) for r in runtime.partition_stats(placed(spark), 3).collect()}
    assert stats == {0: (3, 6), 1: (0, 0), 2: (2, 18)}


@pytest.mark.parametrize("threshold,stable", [(0, False), (17, False), (18, False), (19, True)])
def test_skew_advice_looks_at_growth_from_one_partition_to_the_next(spark, threshold, stable):
    r = runtime.skew_advice(placed(spark), threshold, 3).first()
    assert r.Stable is stable
    assert (r.Recommendation == "stable") is stable


def test_empty_partition_is_reported(spark):
    df = spark.range(10).repartitionById(4, (F.col("id") % 3).cast("int"))
    stats = {r.pid: r for r in runtime.partition_stats(df, 4).collect()}
    assert stats[3].rows == 0 and stats[3].bytes == 0 and stats[3].avgRecord is None
    assert sum(r.rows for r in stats.values()) == 10


@pytest.mark.parametrize("cores,state", [(2, "Slow Processing Speed"), (3, "Normal"), (4, "Wasteful Resources")])
def test_parallelism_state(spark, cores, state):
    r = runtime.partition_report(placed(spark), 3, cores, threshold=900).first()
    assert r.STATE == state
    assert (r.PartStateRecommendation == "") == (state == "Normal")
    assert r.PartitionSize == [6, 0, 18] and r.TotalSize == 24 and r.AvgPartitionsSize == 8
    assert r.RecordsSize == [12, 6, 4, 2, 0]
    assert r.RecordsNumberPerPartition == [3, 0, 2]


def test_customer_partition(spark):
    vals = [" 1758 ", "00", "12a", None, "", "123456789012345678901234567", "7"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = [r.p for r in df.select(customer_partition(F.col("c"), 8).alias("p")).collect()]
    assert got == [1758 % 8, 0, 0, 0, 0, 123456789012345678901234567 % 8, 7]
    got = [r.p for r in df.select(customer_partition(F.col("c"), 6).alias("p")).collect()]
    assert got == [1758 % 6, 0, 0, 0, 0, 123456789012345678901234567 % 6, 1]


@pytest.mark.parametrize("partitions", [1, 6, 7, 8])
def test_customer_numbers_around_the_limit_of_a_decimal(spark, partitions):
    vals = ["9" * 37, "9" * 38, "9" * 39, "0" * 40 + "5", "1" + "0" * 80]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = [r.p for r in df.select(customer_partition(F.col("c"), partitions).alias("p")).collect()]
    assert got == [int(v) % partitions for v in vals]


def test_placed_sales_reconcile(spark, sf001):
    placed = placed_sales(spark, sf001)
    stats = runtime.partition_stats(placed, 8).collect()
    sizes = runtime.record_sizes(spark.read.parquet(f"{sf001}/purchases.parquet"))
    total = sizes.agg(F.sum("RecordSize").alias("b"), F.count(F.lit(1)).alias("n")).first()
    assert sum(r.rows for r in stats) == total.n and sum(r.bytes for r in stats) == total.b
    assert sorted(r.pid for r in stats) == list(range(8))


@pytest.mark.parametrize("threshold,small", [(7, False), (8, False), (9, True)])
def test_size_advice_on_both_sides_of_the_threshold(spark, threshold, small):
    stats = runtime.partition_size_stats(runtime.partition_stats(placed(spark), 3))
    r = stats.select("*", runtime.size_advice(F.col("AvgPartitionsSize"), threshold).alias("advice")).first()
    assert (r.PartitionsNumber, r.MaxPartitionsSize, r.MinPartitionsSize, r.AvgPartitionsSize) == (3, 18, 0, 8)
    assert r.EstimatedTotalSize == 24.0
    assert ("too small" in r.advice) == small
