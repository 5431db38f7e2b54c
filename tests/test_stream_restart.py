"""Streaming jobs that continue in the folder they were given."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeprofile.plans import streams
from lakeprofile.streaming.ingest import read_broker_stream


@pytest.mark.parametrize("job", [streams.sales_stream_ingest, streams.click_totals_stream, streams.profile_decoded_stream, streams.stream_quality_report])
def test_second_run_adds_only_new_records(spark, sf0001, tmp_path, job, monkeypatch):
    records = spark.read.parquet(f"{sf0001}/topic_records.parquet")
    table, folder = f"{tmp_path}/records", f"{tmp_path}/state"
    monkeypatch.setattr(streams, "records", lambda spark, path, topic, kafka: read_broker_stream(spark, topic, landed_path=path))
    records.where(F.col("offset") % 2 == 0).coalesce(1).write.parquet(table)
    assert job(spark, table, folder=folder).count() > 0
    records.where(F.col("offset") % 2 == 1).coalesce(1).write.mode("append").parquet(table)
    drop = {"Date"}
    rows = lambda df: sorted(str([r[c] for c in df.columns if c not in drop]) for r in df.collect())
    assert rows(job(spark, table, folder=folder)) == rows(job(spark, table))
