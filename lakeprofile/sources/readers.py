"""Readers: tables in any file format, CSV with a declared schema, listings.

A reader never infers CSV types: a header-less CSV with a declared schema
keeps every field as text, which is what the profilers expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five text fields of a sales record, in file order.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("transactionId", T.StringType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("itemId", T.StringType()),
        T.StructField("amountPaid", T.StringType()),
    ]
)

_FORMATS = {"parquet": "parquet", "csv": "csv", "json": "json", "orc": "orc", "txt": "text", "avro": "avro"}


def format_of(path: str) -> str:
    """The file format named by a path's extension (parquet by default)."""
    ext = path.rstrip("/").rsplit(".", 1)[-1].lower() if "." in path.rsplit("/", 1)[-1] else ""
    return _FORMATS.get(ext, "parquet")


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a file or folder in its real format.

    CSV is read with a header unless a schema is declared; every CSV column
    is text unless the schema says otherwise.
    """
    fmt = fmt or format_of(path)
    reader = spark.read.format(fmt)
    if fmt == "csv" and schema is None:
        options.setdefault("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).load(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, **options: str) -> DataFrame:
    """Read CSV: with a declared schema and no header, or with a header as text."""
    return read_table(spark, path, "csv", schema, **options)


def list_files(spark: SparkSession, root: str | list[str], glob: str | None = None) -> DataFrame:
    """Every file under ``root``, one folder or file or several, recursively: ``path, modificationTime, length``.

    Uses the binary-file source with only metadata columns selected, so file
    contents are never read; the listing itself is distributed by Spark.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", "modificationTime", "length")


def input_location(df: DataFrame) -> str | None:
    """The first input file of a DataFrame in sorted order, if it has files."""
    files = sorted(df.inputFiles())
    return files[0] if files else None


def stored_order(df: DataFrame) -> DataFrame:
    """Add ``__file`` and ``__row``: a row's file and its place in that file.

    Files sort by name and rows by their index within the file, which is
    the stored order of a file source.  No shuffle is needed to compute it.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
