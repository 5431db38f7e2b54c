"""Profiling and quality jobs over stored tables.

Each job reads whole tables, computes its report in one plan, publishes it
where the job calls for it, and returns the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.operators import profile, quality
from lakeprofile.operators.drift import missing_drift, monthly_profile
from lakeprofile.plans.common import default_sink, load, settle
from lakeprofile.plans.files import sale_day
from lakeprofile.sources.messages import MessageSink, publish_json
from lakeprofile.sources.readers import SALES_SCHEMA, input_location, read_csv
from lakeprofile.sources.sinks import write_csv
from lakeprofile.work import report_folder, table_path


def profile_csv_and_publish(
    spark: SparkSession,
    csv_path: str,
    sink: MessageSink | None = None,
    report_dir: str | None = None,
    topic: str = "filesDatasProfiler",
    **csv_options: str,
) -> DataFrame:
    """Profile a header-less sales CSV and publish one message per column.

    The CSV is read with the declared five-column text schema.  The profile
    is appended to a CSV report folder with a header and published as JSON
    keyed by ``ColumnName``.
    """
    sales = read_csv(spark, csv_path, SALES_SCHEMA, **csv_options)
    report = settle(profile.column_profile(sales))
    sink = default_sink(spark, "profile_table_publish", sink)
    write_csv(report, f"{report_dir or report_folder(spark, 'profile_table_publish')}/column_profiles")
    publish_json(report, sink, topic, "ColumnName")
    return report


def profile_approx_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass column profile of the sales rows with estimated distinct counts."""
    return profile.column_profile(load(spark, data_dir, "purchases"), exact=False)


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's five-row summary (count, mean, stddev, min, max) of the sales rows."""
    return profile.table_describe(load(spark, data_dir, "purchases"))


def profile_describe_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of each sales column, one row per column.

    ``SrcName`` is the first input file of the table in sorted order, so
    the summary says which stored file it describes.
    """
    sales = load(spark, data_dir, "purchases")
    return profile.describe_columns(sales).withColumn("SrcName", F.lit(input_location(sales)))


def profile_blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the sales rows: values blank after trimming controls."""
    return profile.blank_counts(load(spark, data_dir, "purchases"))


def profile_float_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the sales rows: values that read as a floating-point number."""
    return profile.float_counts(load(spark, data_dir, "purchases"))


def profile_sources_feed(
    spark: SparkSession,
    data_dir: str,
    sources: tuple[str, ...] = ("purchases", "shoppers", "audit_history"),
    sink: MessageSink | None = None,
    topic: str = "filesDatasProfiler",
) -> DataFrame:
    """Profile every column of several tables into one feed keyed by source."""
    frames = [(name, load(spark, data_dir, name), table_path(data_dir, name)) for name in sources]
    feed = settle(profile.profile_sources(frames))
    publish_json(feed, default_sink(spark, "profile_sources_feed", sink), topic, "SourceName")
    return feed


def describe_sources_feed(
    spark: SparkSession,
    data_dir: str,
    sources: tuple[str, ...] = ("purchases", "audit_history"),
    sink: MessageSink | None = None,
    topic: str = "fileDataProfilerTopic",
) -> DataFrame:
    """Count, mean, stddev, min and max per column of several tables."""
    frames = [(name, load(spark, data_dir, name)) for name in sources]
    feed = settle(profile.describe_sources(frames))
    publish_json(feed, default_sink(spark, "describe_sources_feed", sink), topic, "ColumnName")
    return feed


def quality_report(
    spark: SparkSession,
    data_dir: str,
    sources: tuple[str, ...] = ("purchases", "shoppers", "audit_history", "file_listing"),
    sink: MessageSink | None = None,
    topic: str = "dataQuality",
) -> DataFrame:
    """One quality row per table (missing cells, duplicated rows), published."""
    frames = [(name, load(spark, data_dir, name), table_path(data_dir, name)) for name in sources]
    report = settle(quality.quality_reports(frames))
    publish_json(report, default_sink(spark, "quality_report", sink), topic, "FileName")
    return report


def profile_month_drift(spark: SparkSession, data_dir: str, sink: MessageSink | None = None, topic: str = "columnDrift") -> DataFrame:
    """Profile the sales columns by month; publish those whose missing share shifted since the month before."""
    sales = load(spark, data_dir, "purchases")
    report = settle(missing_drift(monthly_profile(sales, sale_day(F.col("timestamp")), [c for c in sales.columns if c != "timestamp"])))
    publish_json(report.where("Drifted"), default_sink(spark, "profile_month_drift", sink), topic, "ColumnName")
    return report
