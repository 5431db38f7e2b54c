"""Audit trends and monthly drift on rows made up for each case."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeprofile.operators.drift import missing_drift, monthly_profile
from lakeprofile.operators.trend import report_time, table_trend
from lakeprofile.plans import profiling
from lakeprofile.sources.messages import MessageSink

OVER, SOUND = "Over-Partitioned", "Normal"


def trend(spark, rows) -> dict:
    history = spark.createDataFrame(rows, "TableName string, Date string, Status string, PartitionsTotalSize long")
    return {r.TableName: tuple(r)[1:] for r in table_trend(history).collect()}


def at(month: str, day: int, hour: int = 0) -> str:
    return f"Mon {month} {day:02} {hour:02}:00:00 UTC 2026"


def test_states_are_followed_within_and_across_months(spark):
    rows = [
        ("t", at("Jan", 5), SOUND, 10),
        ("t", at("Jan", 9), OVER, 20),
        ("t", at("Feb", 1), SOUND, 30),  # repaired between two months
        ("t", at("Feb", 2), OVER, 25),
        ("t", at("Apr", 1), f"was {OVER}", 5),  # March has no audit
        ("one", at("Mar", 3), SOUND, 7),
        ("lower", at("Mar", 3), "over-partitioned", 7),
    ]
    want = {
        "t": (5, datetime(2026, 1, 5), datetime(2026, 4, 1), True, datetime(2026, 2, 2), 2, 1, -5),
        "one": (1, datetime(2026, 3, 3), datetime(2026, 3, 3), False, datetime(2026, 3, 3), 0, 0, 0),
        "lower": (1, datetime(2026, 3, 3), datetime(2026, 3, 3), False, datetime(2026, 3, 3), 0, 0, 0),
    }
    assert trend(spark, rows) == want
    assert trend(spark, rows[::-1] + rows) == want


def test_reports_of_one_time_are_one_audit(spark):
    rows = [("t", at("Jan", 1), SOUND, 1), ("t", at("Jan", 2), SOUND, 50), ("t", at("Jan", 2), OVER, 9), ("t", at("Jan", 3), SOUND, 60)]
    assert trend(spark, rows) == {"t": (3, datetime(2026, 1, 1), datetime(2026, 1, 3), False, datetime(2026, 1, 3), 1, 1, 59)}


def test_rows_without_table_state_or_real_time_are_left_out(spark):
    odd = ["Mon Feb 30 10:00:00 UTC 2026", "2026-01-01", "", None, "Mon Mar 2 14:05:11 UTC 2026", "Mon Mar 02 24:05:11 UTC 2026", "Mon Mar 02 14:05:11 CET 2026", " " + at("Jan", 1)]
    rows = [("t", text, SOUND, 1) for text in odd] + [(None, at("Jan", 1), SOUND, 1), ("t", at("Jan", 1), None, 1)]
    assert trend(spark, rows) == {}


def test_report_times_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        text = spark.createDataFrame([("Sun Mar 29 02:30:00 UTC 2026",)], "d string")
        assert text.select(report_time(F.col("d"))).first()[0] == datetime(2026, 3, 29, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def drifts(spark, months: dict[str | None, tuple[int, int]]) -> dict:
    """Months with (rows, missing ones among them)."""
    rows = [(day, None if i % 2 else "") if i < missing else (day, f"v{i}") for day, (n, missing) in months.items() for i in range(n)]
    df = spark.createDataFrame(rows, "day string, v string")
    report = missing_drift(monthly_profile(df, F.col("day").cast("date"), ["v"]))
    return {r.month: (r.RecordCount, r.MissingNb, r.PreviousPercentMissing, r.Drifted) for r in report.collect()}


def test_only_more_than_a_tenth_of_the_previous_share_is_drift(spark):
    got = drifts(spark, {"2025-12-01": (100, 50), "2026-01-31": (100, 55), "2026-02-01": (200, 100), "2026-03-01": (1000, 449), "2026-05-01": (10, 0), "2026-06-01": (10, 0), "2026-07-09": (1000, 1)})
    assert got == {
        "2025-12": (100, 50, None, None),
        "2026-01": (100, 55, 50.0, False),  # exactly a tenth more, over the turn of the year
        "2026-02": (200, 100, pytest.approx(55.0), False),
        "2026-03": (1000, 449, 50.0, True),
        "2026-05": (10, 0, None, None),  # April has no rows
        "2026-06": (10, 0, 0.0, False),
        "2026-07": (1000, 1, 0.0, True),  # from zero, any rise counts
    }


def test_unknown_months_are_not_compared(spark):
    assert drifts(spark, {None: (4, 2), "2026-01-01": (2, 2)}) == {"unknown": (4, 2, None, None), "2026-01": (2, 2, None, None)}


def test_alerts_are_published_by_column(spark, sf0001, tmp_path):
    sink = MessageSink(root=str(tmp_path))
    report = profiling.profile_month_drift(spark, sf0001, sink)
    drifted = {(r.month, r.ColumnName) for r in report.collect() if r.Drifted}
    sent = sink.read(spark, "columnDrift").collect()
    assert drifted and {(json.loads(m.value)["month"], m.key) for m in sent} == drifted and len(sent) == len(drifted)
