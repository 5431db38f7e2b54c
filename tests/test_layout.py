"""Disk-partition audits over listings and stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeprofile.operators import layout

ROOT = "hdfs://nn/warehouse"


def listing(spark, entries):
    return spark.createDataFrame(
        [(p, n) for p, n in entries], "path string, length long"
    ).withColumn("modificationTime", F.current_timestamp())


def test_listing_rules(spark):
    entries = [
        (f"{ROOT}/db.db/t/k=1/part-0.parquet", 100),
        (f"{ROOT}/db.db/t/k=1/part-0.parquet", 100),  # listed twice
        (f"{ROOT}/db.db/t/k=10/part-0.parquet", 700),
        (f"{ROOT}/db.db/t/k=1/.part-0.parquet.crc", 8),
        (f"{ROOT}/db.db/t/_SUCCESS", 0),
        (f"{ROOT}/db.db/t/_temporary/0/part-9.parquet", 5),
        (f"{ROOT}/db.db/t/k=__HIVE_DEFAULT_PARTITION__/part-1.parquet", 500),
        (f"{ROOT}/db.db/u/part-0.csv", 499),
        (f"{ROOT}/other/file.parquet", 1),
    ]
    files = layout.listing_files(listing(spark, entries))
    got = {(r.TableName, r.partitionKey, r.bytes) for r in files.collect()}
    assert got == {
        ("db.t", "k=1", 100),
        ("db.t", "k=10", 700),
        ("db.t", "k=__HIVE_DEFAULT_PARTITION__", 500),
        ("db.u", "", 499),
    }
    detail = {(r.TableName, r.partitionKey): r for r in layout.partition_detail(files, 500).collect()}
    assert detail[("db.t", "k=1")].files == 1
    # A file of exactly the threshold is not small.
    assert detail[("db.t", "k=__HIVE_DEFAULT_PARTITION__")].smallFiles == 0
    advice = {(r.TableName, r.partitionKey) for r in layout.small_file_advice(files, 500).collect()}
    assert advice == {("db.t", "k=1"), ("db.u", "")}


@pytest.mark.parametrize("small,status", [(2, "Normal"), (3, "Over-Partitioned")])
def test_over_partitioned_needs_more_than_two_small_partitions(spark, small, status):
    entries = [(f"{ROOT}/db.db/t/a=x/b={i}/f.parquet", 10) for i in range(small)]
    entries += [(f"{ROOT}/db.db/t/a=y/b=9/f{i}.parquet", 400) for i in range(3)]
    report = layout.partition_report(layout.partition_stats(layout.listing_files(listing(spark, entries))), 500)
    r = report.first()
    assert r.Status == status
    assert (r.PartitionRecommendation == "") == (status == "Normal")
    assert r.PartitionsKey == ["a", "b"]
    assert r.PartitionNumber == small + 1
    assert r.PartitionsSize == [10] * small + [1200]
    assert r.FilesSizePerPartition[-1] == [400, 400, 400]
    assert r.AvgPartitionSize == (10 * small + 1200) // (small + 1)


def test_history_totals(spark):
    hist = spark.createDataFrame(
        [("a", "Over-Partitioned", "Column x is bad"), ("a", "Over-Partitioned", ""), ("b", None, None), ("c", "Normal", "12345")],
        "TableName string, Status string, KeyChoiceRecommendation string",
    )
    share = layout.overpartitioned_share(hist).first()
    assert share.OverPartitionedTablesNb == 2 and share.OVPercent == pytest.approx(50.0)
    assert layout.key_problem_count(hist).first().KeyProbNb == 1
    enriched = layout.enrich_history(hist).collect()
    assert len(enriched) == 4 and {(r.OverPartitionedTablesNb, r.KeyProbNb) for r in enriched} == {(2, 1)}
    empty = layout.overpartitioned_share(hist.limit(0)).first()
    assert empty.OverPartitionedTablesNb == 0 and empty.OVPercent is None


def test_highest_cardinality_column(spark, sf001):
    df = spark.read.parquet(f"{sf001}/purchases.parquet")
    r = layout.highest_cardinality_column(df).first()
    exact = {c: df.select(c).where(F.col(c).isNotNull()).distinct().count() for c in df.columns}
    assert exact[r.ColumnName] >= 0.95 * max(exact.values())
    assert abs(r.Estimate - exact[r.ColumnName]) <= 0.05 * exact[r.ColumnName]
    tie = spark.createDataFrame([(1, 1), (2, 2)], "a int, b int")
    assert layout.highest_cardinality_column(tie, exact=True).first().ColumnName == "b"
