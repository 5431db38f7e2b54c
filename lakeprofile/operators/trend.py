"""How the partitioning of each audited table changed over its audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
#: Report times, as ``Mon Mar 02 14:05:11 UTC 2026``.
REPORT_TIME = rf"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ({'|'.join(MONTHS)}) ([0-9]{{2}}) ([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) UTC ([0-9]{{4}})\z"


def report_time(text: Column) -> Column:
    """The UTC time of a report's date text; null if it reads otherwise or names no real time."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(text, 5, 3))
    plain = F.concat(F.regexp_replace(text, REPORT_TIME, "$4-"), F.lpad(month.cast("string"), 2, "0"), F.regexp_replace(text, REPORT_TIME, "-$2 $3"))
    return F.when(text.rlike(REPORT_TIME), plain.try_cast("timestamp_ntz"))


def audits(history: DataFrame) -> DataFrame:
    """One row an audit: ``TableName, at, broken, size``; reports of one table and time are one audit."""
    rows = history.select("TableName", report_time(F.col("Date")).alias("at"), F.col("Status").contains("Over-Partitioned").alias("broken"), F.col("PartitionsTotalSize").alias("size"))
    return rows.where("TableName IS NOT NULL AND at IS NOT NULL AND broken IS NOT NULL").groupBy("TableName", "at").agg(F.bool_or("broken").alias("broken"), F.max("size").alias("size"))


def table_trend(history: DataFrame) -> DataFrame:
    """Per table: its audits, its state now and since when, how often it broke and was repaired, its growth.

    Audits are first followed within each month and the months then joined
    end to end, so a table with most of the history is the work of many tasks.
    """
    month = Window.partitionBy("TableName", "month").orderBy("at")
    followed = audits(history).withColumn("month", F.date_trunc("month", "at")).withColumn("before", F.lag("broken").over(month))
    turned = F.col("broken") != F.col("before")
    months = followed.groupBy("TableName", "month").agg(
        F.count(F.lit(1)).alias("audits"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.min_by("broken", "at").alias("opened"),
        F.max_by("broken", "at").alias("closed"),
        F.min_by("size", "at").alias("size_first"),
        F.max_by("size", "at").alias("size_last"),
        F.max(F.when(turned, F.col("at"))).alias("turn"),
        F.count_if(turned & F.col("broken")).alias("broke"),
        F.count_if(turned & ~F.col("broken")).alias("repaired"),
    )
    joined = months.withColumn("before", F.lag("closed").over(Window.partitionBy("TableName").orderBy("month")))
    # A change between the last audit of one month and the first of the next.
    between = F.coalesce(F.col("opened") != F.col("before"), F.lit(False))
    return joined.groupBy("TableName").agg(
        F.sum("audits").alias("AuditsNb"),
        F.min("first").alias("FirstAudit"),
        F.max("last").alias("LastAudit"),
        F.max_by("closed", "month").alias("OverPartitioned"),
        F.coalesce(F.max(F.coalesce("turn", F.when(between, F.col("first")))), F.min("first")).alias("StateSince"),
        F.sum(F.col("broke") + (between & F.col("opened")).cast("long")).alias("BrokenNb"),
        F.sum(F.col("repaired") + (between & ~F.col("opened")).cast("long")).alias("RepairedNb"),
        (F.max_by("size_last", "month") - F.min_by("size_first", "month")).alias("SizeGrowth"),
    )
