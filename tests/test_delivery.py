"""The delivery audit in any order of arrival and across restarts, and datasets replaced as a whole."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from lakeprofile.plans import streams
from lakeprofile.sources.versions import current_version, replace_version
from lakeprofile.streaming.delivery import audit_deliveries
from lakeprofile.streaming.ingest import click_totals, page_totals, pair_records
from tests.helpers import duck, duck_rows, spark_rows, sql_file

SCHEMA = "value binary, topic string, partition int, offset long, timestamp timestamp_ntz"
START = datetime(2026, 1, 1)


def deliveries() -> list[tuple]:
    """Made-up records: gaps, copies, empty and null values, blocks far apart, topics that differ by case."""
    rows = [(b"x" if o % 4 else (b"" if o % 8 else None), t, p, o, START + timedelta(seconds=o * 7 % 100)) for t in ("a", "A") for p in (0, 1) for o in range(p, 300, p + 1)]
    rows += [(b"far", "a", 1, o, START - timedelta(days=o % 5)) for o in (32_767, 32_768, 32_769, 65_536, 10**12)]
    return rows + rows[::9] + rows[:20]


def plain(rows) -> dict:
    found = {}
    for key in {r[1:3] for r in rows}:
        own = [r for r in rows if r[1:3] == key]
        offsets, empty = {r[3] for r in own}, {r[3] for r in own if not r[0]}
        times = [r[4] for r in own]
        missing = max(offsets) - min(offsets) + 1 - len(offsets)
        found[key] = (len(own), len(offsets), len(own) - len(offsets), min(offsets), max(offsets), missing, len(empty), min(times), max(times))
    return found


def result(df) -> dict:
    return {(r.topic, r.partition): tuple(r)[2:] for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_restarts_change_nothing(spark, tmp_path, seed):
    rows = deliveries()
    random.Random(seed).shuffle(rows)
    landed, state = f"{tmp_path}/landed", f"{tmp_path}/state"
    for a in range(0, len(rows), 400):
        spark.createDataFrame(rows[a : a + 400], SCHEMA).coalesce(2).write.mode("append").parquet(landed)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landed)
        assert result(audit_deliveries(spark, stream, state)) == plain(rows[: a + 400])
    # Started again with nothing new, it finds what it had.
    assert result(audit_deliveries(spark, stream, state)) == plain(rows)


def test_a_stream_without_records_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none")
    assert result(audit_deliveries(spark, spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/none"), f"{tmp_path}/state")) == {}


def test_stored_records_agree_with_sql(spark, sf0001):
    got = streams.topic_delivery_audit(spark, sf0001)
    assert spark_rows(got) == duck_rows(duck(sf0001), sql_file(streams.__file__, "topic_deliveries"), got.columns)


def test_readers_see_the_newest_complete_version(spark, tmp_path):
    root = f"{tmp_path}/totals"
    assert current_version(spark, root) is None
    replace_version(spark.range(3), root, 0)
    first = current_version(spark, root)

    def fail(df, path):
        df.write.parquet(path)
        raise OSError("stopped")

    with pytest.raises(OSError):
        replace_version(spark.range(9), root, 1, fail)
    assert current_version(spark, root) == first and spark.read.parquet(first).count() == 3
    replace_version(spark.range(5), root, 1)
    replace_version(spark.range(5), root, 1)
    assert spark.read.parquet(current_version(spark, root)).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_totals_beyond_64_bits_do_not_stop_the_stream(spark, tmp_path):
    """Also after a restart; a total that does not fit is null, and its record has it in full."""
    most, landed = 2**63 - 1, f"{tmp_path}/landed"
    hops = lambda rows: spark.createDataFrame([(f"a\t{page}\tl\t{n}".encode(), "page-hops") for page, n in rows], "value binary, topic string")
    stream = lambda: spark.readStream.schema("value binary, topic string").parquet(landed)
    hops([("big", most), ("big", most), ("small", 2)]).write.parquet(landed)
    assert [tuple(r) for r in click_totals(spark, stream(), f"{tmp_path}/state").collect()] == [("big", None), ("small", 2)]
    hops([("small", 3), ("big", 1)]).write.mode("append").parquet(landed)
    totals = page_totals(spark, stream(), f"{tmp_path}/state")
    assert {r.value for r in pair_records(totals).collect()} == {f"big:{2 * most + 1}", "small:5"}


def test_a_topic_without_records_has_no_totals(spark, tmp_path):
    spark.createDataFrame([], "value binary, topic string").write.parquet(f"{tmp_path}/none")
    stream = spark.readStream.schema("value binary, topic string").parquet(f"{tmp_path}/none")
    assert click_totals(spark, stream, f"{tmp_path}/state").collect() == []
