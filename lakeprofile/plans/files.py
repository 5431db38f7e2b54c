"""File jobs: previews, numbered exports, Hive text tables, file dictionary,
and row-to-message encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.operators import catalog, layout, ordering
from lakeprofile.plans.common import default_sink, load, settle
from lakeprofile.sources.messages import MessageSink, encode_json
from lakeprofile.sources.readers import list_files, read_csv
from lakeprofile.sources.sinks import write_csv
from lakeprofile.sources.tables import create_table_and_insert, ensure_database, write_hive_text_table
from lakeprofile.work import run_folder

SALES_DATABASE = "sales_db"
# Written for null in CSV reports read back by the library, so that null
# and the empty string stay apart through the file.
TIMESTAMP_FORMS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss'Z'", "dd/MM/yyyy HH:mm")
CSV_NULL = "\\N"
FILE_TABLES = ("purchases", "shoppers", "topic_records", "file_listing", "audit_history")


def table_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """The first twenty sales rows in stored order, with their place from 1."""
    return ordering.preview(load(spark, data_dir, "purchases"), rows)


def numbered_csv_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export the sales rows as fully quoted CSV, each with its serial number.

    Numbers follow the stored order (files by name, then rows).  Returns the
    numbered rows that were written.
    """
    numbered = ordering.number_in_stored_order(load(spark, data_dir, "purchases"))
    out = folder or f"{run_folder(spark, 'numbered_csv_export')}/sales"
    write_csv(numbered, out, mode="errorifexists", quoteAll="true")
    return numbered


def hive_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sales rows as a Hive text table and scan it back."""
    folder = run_folder(spark, "hive_table_roundtrip")
    ensure_database(spark, SALES_DATABASE, location=f"{folder}/{SALES_DATABASE}.db")
    return write_hive_text_table(load(spark, data_dir, "purchases"), SALES_DATABASE, "purchases_text", f"{folder}/text")


def message_encode_json(
    spark: SparkSession, data_dir: str, sink: MessageSink | None = None, topic: str = "shoppers"
) -> DataFrame:
    """Each customer row as a message keyed by its id, published in one batch."""
    messages = encode_json(load(spark, data_dir, "shoppers"), "shopper_id")
    default_sink(spark, "message_encode_json", sink).publish(messages, topic)
    return messages


def file_dictionary(
    spark: SparkSession, data_dir: str, sink: MessageSink | None = None, topic: str = "fileDictionary"
) -> DataFrame:
    """Catalogue each stored table file: name, type, columns, rows, location."""
    sources = [(name, load(spark, data_dir, name)) for name in FILE_TABLES]
    dictionary = settle(catalog.file_dictionary(spark, sources))
    default_sink(spark, "file_dictionary", sink).publish(encode_json(dictionary, "FileName"), topic)
    return dictionary


def source_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file under the data folder with its time and length; no contents are read."""
    return list_files(spark, data_dir)


def _listing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.partition_detail(layout.listing_files(load(spark, data_dir, "file_listing")))


def sink_csv_append(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append the listing's partition detail to a CSV report folder and read the folder back.

    The report is written as UTF-8, comma-separated CSV with a header; each
    run appends one more set of files, so the folder is the report history.
    Without ``folder`` a new folder is taken, so the result is this run's rows.
    """
    report = _listing_partitions(spark, data_dir)
    out = folder or f"{run_folder(spark, 'sink_csv_append')}/partition_detail"
    write_csv(report, out, mode="append", nullValue=CSV_NULL)
    return read_csv(spark, out, report.schema, header="true", nullValue=CSV_NULL)


def sink_csv_overwrite(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export the listing's partition list as a CSV snapshot, replacing the previous one.

    Returns the snapshot read back.  Only point ``folder`` at a snapshot
    this job owns: overwriting replaces everything in it.
    """
    partitions = _listing_partitions(spark, data_dir).select("TableName", "partitionKey")
    out = folder or f"{run_folder(spark, 'sink_csv_overwrite')}/partitions"
    write_csv(partitions, out, mode="overwrite", nullValue=CSV_NULL)
    return read_csv(spark, out, partitions.schema, header="true", nullValue=CSV_NULL)


def sale_day(timestamp: Column) -> Column:
    """The date of a sale's timestamp text; null if it has none of the known forms."""
    return F.coalesce(*[F.try_to_timestamp(timestamp, F.lit(form)) for form in TIMESTAMP_FORMS]).cast("date")


def catalog_create_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare a partitioned sales table by DDL, insert the sales rows, serve it as a view.

    The table gets a comment, properties and ``saleDay`` (the date of the
    timestamp, in any of the forms sales carry) as partition column, so a
    day's sales share one folder.  The rows are
    inserted by position and the table is exposed to SQL as the temporary
    view ``sales_by_day``.  Text that is no timestamp has
    a null day, which lands in the default partition.
    """
    folder = run_folder(spark, "catalog_create_insert")
    ensure_database(spark, SALES_DATABASE, location=f"{folder}/{SALES_DATABASE}.db")
    sales = load(spark, data_dir, "purchases")
    name = create_table_and_insert(
        sales.withColumn("saleDay", sale_day(F.col("timestamp"))),
        SALES_DATABASE,
        "purchases_declared",
        location=f"{folder}/purchases_declared",
        keys=["saleDay"],
        comment="sales rows, one folder per day",
        properties={"source": "purchases", "steward": "data-platform"},
    )
    table = spark.table(name)
    table.createOrReplaceTempView("sales_by_day")
    return table
