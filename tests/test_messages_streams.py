"""Message encoding and decoding, and the streaming jobs."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from lakeprofile.sources.messages import MessageSink, decode_json, encode_json
from lakeprofile.sources.readers import SALES_SCHEMA
from lakeprofile.streaming import ingest
from lakeprofile.plans import streams


def test_encode_then_decode_restores_rows(spark, odd):
    shoppers = spark.read.parquet(f"{odd}/shoppers.parquet")
    messages = encode_json(shoppers, "shopper_id")
    rows = {r.key: json.loads(r.value) for r in messages.collect()}
    src = {str(r.shopper_id): r.asDict(recursive=True) for r in shoppers.collect()}
    assert set(rows) == set(src)
    for key, obj in rows.items():
        # Null fields are left out; every other field is present.
        present = {k for k, v in src[key].items() if v is not None}
        assert set(obj) == present
        assert obj["shopper_id"] == int(key)
    back = messages.select(F.from_json("value", shoppers.schema).alias("r")).select("r.*")
    cols = [c for c in shoppers.columns if c != "balance"]
    assert sorted(map(tuple, back.select(cols).collect())) == sorted(map(tuple, shoppers.select(cols).collect()))


def test_decode_handles_bad_json_and_timestamp_clash(spark):
    # Made-up broker records, including broken payloads.
    values = ['{"timestamp": "t1", "itemId": "A", "extra": 1}', "not json", '{"transactionId": null}', "", '{"amountPaid": "1.0"']
    recs = spark.createDataFrame([(v.encode(), None) for v in values], "value binary, timestamp timestamp_ntz")
    out = decode_json(recs, SALES_SCHEMA)
    assert out.columns == SALES_SCHEMA.fieldNames() + ["record_timestamp"]
    rows = out.collect()
    assert rows[0]["timestamp"] == "t1" and rows[0].itemId == "A"
    assert all(all(r[c] is None for c in SALES_SCHEMA.fieldNames()) for r in rows[1:])


def test_file_sink_round_trip(spark, tmp_path):
    sink = MessageSink(root=str(tmp_path))
    msgs = encode_json(spark.createDataFrame([(1, "a")], "k int, v string"), "k")
    sink.publish(msgs, "t")
    sink.publish(msgs, "t")
    assert sink.read(spark, "t").count() == 2


def test_sales_stream_keeps_every_delivery(spark, sf001):
    got = streams.sales_stream_ingest(spark, sf001)
    recs = spark.read.parquet(f"{sf001}/topic_records.parquet").where(F.col("topic") == "sales-json")
    assert got.count() == recs.count()
    assert spark.sql("SELECT count(*) AS n FROM sales_stream").first().n == recs.count()
    assert dict(got.dtypes)["record_timestamp"] == "timestamp_ntz"


def test_stream_restart_neither_loses_nor_repeats(spark, tmp_path, sf0001):
    src = tmp_path / "landing"
    src.mkdir()
    table = pq.read_table(f"{sf0001}/topic_records.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), str(src / "a.parquet"))
    recs = spark.read.parquet(f"{sf0001}/topic_records.parquet")
    stream = ingest.read_broker_stream(spark, "sales-json", landed_path=str(src), landed_glob="*.parquet")
    folder = str(tmp_path / "out")
    ingest.ingest_sales_stream(spark, stream, view="restart_test", folder=folder)
    pq.write_table(table.slice(half), str(src / "b.parquet"))
    stream = ingest.read_broker_stream(spark, "sales-json", landed_path=str(src), landed_glob="*.parquet")
    again = ingest.ingest_sales_stream(spark, stream, view="restart_test", folder=folder)
    assert again.count() == recs.where(F.col("topic") == "sales-json").count()


def test_click_totals_match_python(spark, odd):
    got = {r.curr: r.total for r in streams.click_totals_stream(spark, odd).collect()}
    expected = {}
    for r in spark.read.parquet(f"{odd}/topic_records.parquet").where(F.col("topic") == "page-hops").collect():
        if r.value is None:
            continue
        parts = bytes(r.value).decode("utf-8").split("\t")
        if len(parts) != 4:
            continue
        n = parts[3]
        body = n[1:] if n[:1] in "+-" else n
        if not body or not body.isascii() or not body.isdigit() or not -(2**63) <= int(n) < 2**63:
            continue
        expected[parts[1]] = expected.get(parts[1], 0) + int(n)
    assert got == expected


def test_click_totals_are_ordered_largest_first(spark, sf001):
    totals = [r.total for r in streams.click_totals_stream(spark, sf001).collect()]
    assert totals == sorted(totals, reverse=True)


def test_csv_stream_reads_each_file_once(spark, tmp_path):
    src = tmp_path / "drop"
    df = spark.createDataFrame([("a", "b, c", '"q"', "é", "")], SALES_SCHEMA)
    df.write.option("ignoreLeadingWhiteSpace", "false").csv(str(src / "1"))
    out = str(tmp_path / "out")
    first = ingest.ingest_csv_stream(spark, str(src / "*"), folder=out, view="csv_test")
    assert first.count() == 1
    df.write.csv(str(src / "2"))
    again = ingest.ingest_csv_stream(spark, str(src / "*"), folder=out, view="csv_test")
    rows = again.collect()
    assert len(rows) == 2
    assert rows[0].transactionId == "b, c" and rows[0].customerId == '"q"' and rows[0].amountPaid is None


def test_profile_and_quality_of_decoded_stream(spark, sf001):
    prof = {r.ColumnName: r for r in streams.profile_decoded_stream(spark, sf001).collect()}
    assert set(prof) == set(SALES_SCHEMA.fieldNames())
    n = spark.read.parquet(f"{sf001}/topic_records.parquet").where(F.col("topic") == "sales-json").count()
    assert all(r.RecordCount == n for r in prof.values())
    q = streams.stream_quality_report(spark, sf001).first()
    assert q["count"] == n and q.FileName == "sales-json"
    assert os.path.basename(q.FilePath) == "topic_records.parquet"
