"""Streaming jobs read a record table stored as a folder of files like one stored as a single file."""

from __future__ import annotations

import pytest

from lakeprofile.plans import streams
from tests.helpers import spark_rows


@pytest.mark.parametrize(
    "job",
    [
        streams.click_totals_pairs,
        streams.click_totals_stream,
        streams.profile_decoded_stream,
        streams.sales_stream_ingest,
        streams.stream_quality_report,
        streams.topic_delivery_audit,
        streams.topic_text_view,
    ],
)
def test_a_folder_of_records_gives_the_rows_of_one_file(spark, sf0001, tmp_path, job):
    spark.read.parquet(f"{sf0001}/topic_records.parquet").repartition(3).write.parquet(f"{tmp_path}/topic_records.parquet")
    stored, single = job(spark, str(tmp_path)), job(spark, sf0001)
    columns = [c for c in single.columns if c != "FilePath"]
    assert spark_rows(stored, columns) == spark_rows(single, columns) != {}
