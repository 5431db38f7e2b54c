"""Catalog dictionaries, dashboard, file dictionary, exports and Hive text."""

from __future__ import annotations

import os
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeprofile.operators import catalog, ordering
from lakeprofile.plans import files as file_jobs
from lakeprofile.sources import tables
from lakeprofile.sources.tables import ensure_database, write_hive_text_table


def test_file_dictionary(spark, sf0001):
    rows = {r.FileName: r for r in file_jobs.file_dictionary(spark, sf0001).collect()}
    assert set(rows) == {"purchases", "shoppers", "topic_records", "file_listing", "audit_history"}
    for name, r in rows.items():
        meta = pq.ParquetFile(f"{sf0001}/{name}.parquet").metadata
        top_level = len(pq.read_schema(f"{sf0001}/{name}.parquet").names)
        assert r.FileType == "parquet" and r.LinesNumber == meta.num_rows and r.ColumnNumber == top_level


def test_file_dictionary_lists_files_without_rows(spark, tmp_path):
    for name, rows in (("two rows.v1", [1, 2]), ("none", [])):
        pq.write_table(pa.table({"a": pa.array(rows, pa.int64())}), tmp_path / f"{name}.parquet")
    found = catalog.file_dictionary(spark, [("both", spark.read.parquet(str(tmp_path)))]).collect()
    assert sorted((r.FileName, r.LinesNumber) for r in found) == [("none", 0), ("two%20rows", 2)]


def test_numbered_export_follows_stored_order(spark, sf0001):
    numbered = file_jobs.numbered_csv_export(spark, sf0001).orderBy("n").collect()
    stored = pq.read_table(f"{sf0001}/purchases.parquet").to_pylist()
    assert [r.n for r in numbered] == list(range(1, len(stored) + 1))
    assert [r.transactionId for r in numbered] == [r["transactionId"] for r in stored]


def test_numbering_across_files(spark, tmp_path):
    for i in range(3):
        spark.range(i * 10, i * 10 + 5 + i).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
    df = spark.read.parquet(str(tmp_path / "part*"))
    got = ordering.number_in_stored_order(df).orderBy("n").collect()
    assert [r.id for r in got] == [0, 1, 2, 3, 4, 10, 11, 12, 13, 14, 15, 20, 21, 22, 23, 24, 25, 26]
    assert [r.n for r in got] == list(range(1, 19))
    assert [r.id for r in ordering.preview(df, 7).orderBy("pos").collect()] == [0, 1, 2, 3, 4, 10, 11]


def test_table_preview(spark, sf0001):
    got = file_jobs.table_preview(spark, sf0001).orderBy("pos").collect()
    stored = pq.read_table(f"{sf0001}/purchases.parquet").to_pylist()[:20]
    assert [r.pos for r in got] == list(range(1, 21))
    assert [r.asDict() | {} for r in got] == [{"pos": i + 1, **row} for i, row in enumerate(stored)]


def test_a_preview_opens_only_the_files_it_needs(spark, tmp_path):
    for name, first, rows in (("a b", 0, 3), ("c", 10, 2), ("d", 20, 9), ("e", 30, 9)):
        spark.range(first, first + rows).coalesce(1).write.parquet(f"{tmp_path}/{name}")
    df = spark.read.parquet(*[f"{tmp_path}/{name}" for name in ("e", "a b", "d", "c")])
    chosen = ordering.first_files(df, 5)
    assert [os.path.basename(os.path.dirname(f)) for f in chosen] == ["a%20b", "c"]
    assert [r.id for r in ordering.preview(df, 5).orderBy("pos").collect()] == [0, 1, 2, 10, 11]
    assert ordering.preview(df, 100).count() == 23


def test_text_tables_have_a_column_for_each_of_the_input(spark, tmp_path):
    # Made-up values that collide with the layout's own separators and marks.
    texts = [None, "", "\\N", "\\\\N", "a\u0001b", "line\nbreak", "\r\n", "back\\slash\\", '"', 'a "b" c', '""', " sp ", "é😀", "\t"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "n int, a string, `b c.d` string")
    ensure_database(spark, "text_tables", f"{tmp_path}/text_tables.db")
    for run in ("one", "two"):  # the second replaces the first
        back = write_hive_text_table(df, "text_tables", "odd", f"{tmp_path}/{run}")
    assert sorted(((int(r[0]), r[1], r[2]) for r in back.collect())) == [(i, t, t) for i, t in enumerate(texts)]
    stored = spark.sql("SELECT * FROM text_tables.odd")
    assert stored.columns == df.columns
    assert spark.sql("SELECT n FROM text_tables.odd WHERE a IS NULL").first().n == "0"
    assert spark.sql("SELECT n FROM text_tables.odd WHERE a = ''").first().n == "1"


def test_hive_table_roundtrip(spark, odd):
    got = file_jobs.hive_table_roundtrip(spark, odd)
    src = spark.read.parquet(f"{odd}/purchases.parquet")
    assert got.columns == src.columns == spark.table("sales_db.purchases_text").columns
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_csv_append_keeps_a_history(spark, sf001, tmp_path):
    out = str(tmp_path / "detail")
    once = file_jobs.sink_csv_append(spark, sf001, folder=out).count()
    assert file_jobs.sink_csv_append(spark, sf001, folder=out).count() == 2 * once


def test_file_listing_finds_every_table_file(spark, sf001):
    import glob
    import os

    listed = file_jobs.source_file_listing(spark, sf001).where("path LIKE '%.parquet%'").collect()
    stored = {os.path.basename(p) for p in glob.glob(os.path.join(sf001, "*.parquet"))}
    assert {os.path.basename(r["path"].rstrip("/")) for r in listed} >= stored
    assert all(r["length"] >= 0 for r in listed)


def test_table_stats_keep_empty_tables(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS stats_test LOCATION '{tmp_path}/stats_test.db'")
    spark.range(0).selectExpr("id", "string(id) AS s").write.mode("overwrite").saveAsTable("stats_test.empty")
    spark.range(7).write.mode("overwrite").saveAsTable("stats_test.seven")
    got = {r.name: (r.rowCount, r.columnCount) for r in catalog.table_stats(spark, ["stats_test"]).collect()}
    assert got == {"empty": (0, 2), "seven": (7, 1)}


def test_declared_table_takes_odd_names_and_nested_types(spark, tmp_path):
    from lakeprofile.sources.tables import create_table_and_insert

    spark.sql(f"CREATE DATABASE IF NOT EXISTS ddl_test LOCATION '{tmp_path}/ddl_test.db'")
    schema = "`id x` bigint, `a.b` struct<`f g`: string, n: array<int>>, m map<string, double>, `k-ey` string"
    rows = [(1, ("v", [1, 2]), {"x": 1.5}, "p"), (2, None, None, None), (3, ("w", []), {}, "")]
    df = spark.createDataFrame(rows, schema)
    name = create_table_and_insert(df, "ddl_test", "odd", str(tmp_path / "odd"), keys=["k-ey"], comment="it's odd")
    back = spark.table(name)
    assert back.columns == ["id x", "a.b", "m", "k-ey"]
    got = {r["id x"]: r for r in back.collect()}
    assert got[1]["a.b"]["f g"] == "v" and got[1]["m"] == {"x": 1.5} and got[1]["k-ey"] == "p"
    # Null and "" partition values share the default partition and read back as null.
    assert got[2]["k-ey"] is None and got[3]["k-ey"] is None


def test_text_table_files_are_bounded(spark, tmp_path, monkeypatch):
    """Each file is read by one task, so a large one is cut; line breaks in values stay."""
    monkeypatch.setattr(tables, "FILE_ROWS", 100)
    ensure_database(spark, "text_tables", f"{tmp_path}/text_tables.db")
    rows = spark.range(1000).select(F.concat(F.lit("a\nb"), "id").alias("v")).coalesce(1)
    back = write_hive_text_table(rows, "text_tables", "bounded", f"{tmp_path}/bounded")
    assert len(back.inputFiles()) == 10
    assert sorted(back.collect()) == sorted(rows.collect())
