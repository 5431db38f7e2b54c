"""What a broker delivered: repeated records, gaps in the offsets, empty messages.

The stream keeps exact state in little room: for each block of 32,768 offsets
of a topic partition, one bit an offset that was seen and one that was seen
empty.  Setting a bit twice changes nothing, so copies of a record count once
whenever they arrive, and records may come in any order and any delay.  Blocks
also spread a large partition over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.sources.versions import current_version, replace_version
from lakeprofile.streaming.ingest import run_available
from lakeprofile.work import run_folder


def offset_blocks(records: DataFrame) -> DataFrame:
    """Per block of offsets: deliveries, the offsets seen and seen empty as bits, and the extremes."""
    place = F.bitmap_bit_position("offset")
    empty = F.coalesce(F.length("value"), F.lit(0)) == 0
    return records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.bitmap_construct_agg(place).alias("seen"),
        F.bitmap_construct_agg(F.when(empty, place)).alias("empty"),
        F.min("offset").alias("first"),
        F.max("offset").alias("last"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
    )


def delivery_report(blocks: DataFrame) -> DataFrame:
    """One row a topic partition from its blocks of offsets."""
    records, first, last = F.sum(F.bitmap_count("seen")), F.min("first"), F.max("last")
    return blocks.groupBy("topic", "partition").agg(
        F.sum("deliveries").alias("DeliveriesNb"),
        records.alias("RecordsNb"),
        (F.sum("deliveries") - records).alias("RepeatedNb"),
        first.alias("FirstOffset"),
        last.alias("LastOffset"),
        (last - first + 1 - records).alias("MissingOffsetsNb"),
        F.sum(F.bitmap_count("empty")).alias("EmptyNb"),
        F.min("earliest").alias("FirstTimestamp"),
        F.max("latest").alias("LastTimestamp"),
    )


def audit_deliveries(spark: SparkSession, records: DataFrame, folder: str | None = None) -> DataFrame:
    """Audit everything the stream ``records`` has available.

    State and results stay below ``folder``; a later run with the same folder
    adds what arrived since, and a run stopped midway is taken up without
    losing records or counting them twice.
    """
    base = folder or run_folder(spark, "topic_delivery_audit")
    stream = offset_blocks(records).writeStream.outputMode("complete")
    run_available(stream.foreachBatch(lambda blocks, batch: replace_version(blocks, f"{base}/blocks", batch)), f"{base}/checkpoint")
    stored = current_version(spark, f"{base}/blocks")
    if stored is None:  # no record so far
        static = spark.createDataFrame([], records.schema)
        return delivery_report(offset_blocks(static))
    return delivery_report(spark.read.parquet(stored))
