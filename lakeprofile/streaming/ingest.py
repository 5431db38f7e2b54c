"""Structured Streaming ingestion of broker records and dropped files.

Streams are read from a broker (Spark's Kafka source, from the earliest
offset) or, where records have already landed as files, from a file stream
over them; both give the broker's record columns.

Every query keeps a checkpoint folder, so a restart after a stop neither
loses nor repeats input.  Rows land in a Parquet file sink (exactly-once
through its commit log) and are served to SQL as a named view over that
folder.  The in-memory sink is not used: it gathers every row on the
driver, which does not scale.  Running aggregates keep their totals in the
checkpointed state store and store each batch's totals as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.sources.messages import decode_json
from lakeprofile.sources.readers import SALES_SCHEMA
from lakeprofile.sources.versions import current_version, replace_version
from lakeprofile.work import run_folder

# Exactly four tab-separated fields with an integer count last.
COUNT_PATTERN = r"\A[+-]?[0-9]+\z"


def read_broker_stream(
    spark: SparkSession,
    topic: str | None = None,
    kafka_options: dict[str, str] | None = None,
    landed_path: str | None = None,
    landed_glob: str | None = None,
) -> DataFrame:
    """Broker records as a stream: ``key, value, topic, partition, offset, timestamp, timestampType``.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and so on) the topic
    is subscribed from the earliest offset, or every topic without one.  Otherwise records that landed
    as Parquet under ``landed_path`` are streamed, optionally narrowed by a
    file-name glob, and filtered to ``topic`` when one is given.
    """
    if kafka_options is not None:
        stream = (
            spark.readStream.format("kafka")
            .options(**kafka_options)
            .option(*(("subscribe", topic) if topic else ("subscribePattern", ".*")))
            .option("startingOffsets", "earliest")
            .load()
            .withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
        )
        return stream
    if landed_path is None:
        raise ValueError("either kafka_options or landed_path is required")
    batch_reader = spark.read
    stream_reader = spark.readStream
    if landed_glob:
        batch_reader = batch_reader.option("pathGlobFilter", landed_glob)
        stream_reader = stream_reader.option("pathGlobFilter", landed_glob)
    schema = batch_reader.parquet(landed_path).schema
    stream = stream_reader.schema(schema).parquet(landed_path)
    if topic is not None:
        stream = stream.where(F.col("topic") == F.lit(topic))
    return stream


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land(stream: DataFrame, folder: str, checkpoint: str) -> str:
    """Append a stream's rows to a Parquet folder, exactly once; return the folder."""
    run_available(stream.writeStream.format("parquet").option("path", folder).outputMode("append"), checkpoint)
    return folder


def serve(spark: SparkSession, folder: str, view: str) -> DataFrame:
    """Register the landed rows of ``folder`` as temporary view ``view``."""
    df = spark.read.parquet(folder)
    df.createOrReplaceTempView(view)
    return spark.table(view)


def decode_sales(records: DataFrame) -> DataFrame:
    """Sales messages: the five JSON text fields plus ``record_timestamp``."""
    return decode_json(records, SALES_SCHEMA)


def ingest_sales_stream(
    spark: SparkSession,
    records: DataFrame,
    view: str = "sales_stream",
    folder: str | None = None,
) -> DataFrame:
    """Decode sales messages from a record stream and serve them to SQL.

    Every delivery is kept (repeats and late events included), one row per
    record.  Returns the served view.
    """
    base = folder or run_folder(spark, "sales_stream")
    land(decode_sales(records), f"{base}/rows", f"{base}/checkpoint")
    return serve(spark, f"{base}/rows", view)


def ingest_topic_text(
    spark: SparkSession,
    records: DataFrame,
    view: str = "topic_text",
    folder: str | None = None,
) -> DataFrame:
    """Every record with key and value as UTF-8 text and its broker time."""
    text = records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp"),
    )
    base = folder or run_folder(spark, "topic_text")
    land(text, f"{base}/rows", f"{base}/checkpoint")
    return serve(spark, f"{base}/rows", view)


def ingest_csv_stream(
    spark: SparkSession,
    source_folder: str,
    schema: T.StructType = SALES_SCHEMA,
    folder: str | None = None,
    view: str = "sales_csv_stream",
    **csv_options: str,
) -> DataFrame:
    """Ingest CSV files dropped into ``source_folder`` with a declared schema.

    The file stream's checkpoint remembers which files were read, so each
    file is ingested once across restarts.  A default CSV round trip reads
    "" back as null.
    """
    stream = spark.readStream.schema(schema).options(**csv_options).csv(source_folder)
    base = folder or run_folder(spark, "csv_stream")
    land(stream, f"{base}/rows", f"{base}/checkpoint")
    return serve(spark, f"{base}/rows", view)


def hop_counts(records: DataFrame) -> DataFrame:
    """Page-hop records parsed into ``prev, curr, link, n``.

    The value is split at tab characters; a record is kept only with exactly
    four fields and an integer ``n`` (optional sign) that fits 64 bits.
    """
    parts = F.split(F.col("value").cast("string"), "\t", -1)
    parsed = records.select(parts.alias("p")).where(F.size("p") == 4)
    return parsed.select(
        F.col("p").getItem(0).alias("prev"),
        F.col("p").getItem(1).alias("curr"),
        F.col("p").getItem(2).alias("link"),
        F.when(F.col("p").getItem(3).rlike(COUNT_PATTERN), F.col("p").getItem(3).try_cast("long")).alias("n"),
    ).where(F.col("n").isNotNull())


def running_totals(hops: DataFrame) -> DataFrame:
    """Total of ``n`` per destination page ``curr`` (exact text), as a decimal that holds any sum."""
    return hops.groupBy("curr").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("total"))


def page_totals(spark: SparkSession, records: DataFrame, folder: str | None = None) -> DataFrame:
    """Hop totals per destination page over everything the stream has had so far.

    The totals live in the query's checkpointed state store below ``folder``, so
    a restart resumes them.  Each batch stores them as a new version, and
    readers always find a complete one.
    """
    base = folder or run_folder(spark, "click_totals")
    totals = running_totals(hop_counts(records))
    stream = totals.writeStream.outputMode("complete")
    run_available(stream.foreachBatch(lambda batch, number: replace_version(batch, f"{base}/totals", number)), f"{base}/checkpoint")
    stored = current_version(spark, f"{base}/totals")
    return spark.read.parquet(stored) if stored else spark.createDataFrame([], totals.schema)


def click_totals(spark: SparkSession, records: DataFrame, folder: str | None = None) -> DataFrame:
    """Hop totals per destination page, largest first; null if one does not fit 64 bits."""
    totals = page_totals(spark, records, folder).orderBy(F.col("total").desc(), F.col("curr"))
    return totals.select("curr", F.col("total").try_cast("long").alias("total"))


def pair_records(totals: DataFrame) -> DataFrame:
    """Keyless records whose value is ``curr:total`` (a null part as ``null``)."""
    value = F.concat(
        F.coalesce(F.col("curr"), F.lit("null")), F.lit(":"), F.coalesce(F.col("total").cast("string"), F.lit("null"))
    )
    return totals.select(F.lit(None).cast("string").alias("key"), value.alias("value"))
