"""Streaming jobs over broker records.

In these jobs the records are the ``topic_records`` table of a data folder,
streamed as files; pass ``kafka_options`` to subscribe to a broker instead.
Each job runs its stream until everything available is processed and
returns the final result.

A job that is given a ``folder`` keeps its rows and checkpoint there, and the
next run with the same folder continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprofile.operators import profile, quality
from lakeprofile.plans.common import default_sink, settle
from lakeprofile.sources.messages import MessageSink, publish_json
from lakeprofile.streaming import ingest
from lakeprofile.streaming.delivery import audit_deliveries
from lakeprofile.work import run_folder, table_path

RECORDS_TABLE = "topic_records"
SALES_TOPIC = "sales-json"
HOPS_TOPIC = "page-hops"


def records(
    spark: SparkSession, data_dir: str, topic: str | None, kafka_options: dict[str, str] | None = None
) -> DataFrame:
    """The broker records of ``topic`` (all topics for None) as a stream."""
    if kafka_options is not None:
        return ingest.read_broker_stream(spark, topic, kafka_options=kafka_options)
    # A file stream takes a single file only as a pattern; this one fits the table as a file and as a folder.
    return ingest.read_broker_stream(spark, topic, landed_path=table_path(data_dir, f"{{{RECORDS_TABLE}}}"))


def sales_stream_ingest(
    spark: SparkSession, data_dir: str, kafka_options: dict[str, str] | None = None, folder: str | None = None
) -> DataFrame:
    """Decode every sales message of the topic and serve the rows as ``sales_stream``."""
    return ingest.ingest_sales_stream(spark, records(spark, data_dir, SALES_TOPIC, kafka_options), folder=folder)


def topic_text_view(
    spark: SparkSession, data_dir: str, kafka_options: dict[str, str] | None = None, folder: str | None = None
) -> DataFrame:
    """Every record of every topic with key and value as text, served as ``topic_text``."""
    return ingest.ingest_topic_text(spark, records(spark, data_dir, None, kafka_options), folder=folder)


def click_totals_stream(
    spark: SparkSession, data_dir: str, kafka_options: dict[str, str] | None = None, folder: str | None = None
) -> DataFrame:
    """Running hop totals per destination page, largest first."""
    return ingest.click_totals(spark, records(spark, data_dir, HOPS_TOPIC, kafka_options), folder=folder)


def click_totals_pairs(
    spark: SparkSession,
    data_dir: str,
    sink: MessageSink | None = None,
    topic: str = "pageTotals",
    kafka_options: dict[str, str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish the final per-page totals as keyless ``page:total`` records."""
    totals = ingest.page_totals(spark, records(spark, data_dir, HOPS_TOPIC, kafka_options), folder)
    pairs = settle(ingest.pair_records(totals))
    default_sink(spark, "click_totals_pairs", sink).publish(pairs, topic)
    return pairs


def landed_sales(
    spark: SparkSession, data_dir: str, kafka_options: dict[str, str] | None = None, folder: str | None = None
) -> DataFrame:
    """Decoded sales messages landed exactly once into ``folder``, or a fresh one."""
    base = folder or run_folder(spark, "sales_landing")
    stream = ingest.decode_sales(records(spark, data_dir, SALES_TOPIC, kafka_options))
    ingest.land(stream, f"{base}/rows", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/rows")


def profile_decoded_stream(
    spark: SparkSession,
    data_dir: str,
    sink: MessageSink | None = None,
    topic: str = "streamProfiler",
    kafka_options: dict[str, str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Column profile of the five decoded sales fields over the whole topic.

    The exact distinct counts of a profile are not a streaming aggregate, so
    the stream lands the decoded rows (exactly once, from a checkpoint) and
    the profile is computed over everything landed.
    """
    landed = landed_sales(spark, data_dir, kafka_options, folder).drop("record_timestamp")
    report = settle(profile.column_profile(landed))
    publish_json(report, default_sink(spark, "profile_decoded_stream", sink), topic, "ColumnName")
    return report


def stream_quality_report(
    spark: SparkSession, data_dir: str, kafka_options: dict[str, str] | None = None, folder: str | None = None
) -> DataFrame:
    """Quality row of the decoded sales stream (repeats from redelivery included)."""
    landed = landed_sales(spark, data_dir, kafka_options, folder)
    location = SALES_TOPIC if kafka_options is not None else table_path(data_dir, RECORDS_TABLE)
    return settle(quality.quality_report(landed, SALES_TOPIC, location))


def topic_delivery_audit(
    spark: SparkSession, data_dir: str, kafka_options: dict[str, str] | None = None, folder: str | None = None
) -> DataFrame:
    """Repeated deliveries, missing offsets and empty messages of every topic partition."""
    return audit_deliveries(spark, records(spark, data_dir, None, kafka_options), folder)
