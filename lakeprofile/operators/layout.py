"""Disk-partition audit: is a stored table over-partitioned or badly keyed?

Everything is derived from one per-file table, ``file_stats``:

    TableName, partitionKey, path, bytes

built either from a file listing (bytes = file length; no file is read) or
from a scan of a stored table (bytes = payload bytes of its rows, see
:func:`lakeprofile.functions.expressions.payload_bytes`).  Partition rows
aggregate the files, and table rows aggregate the partitions, so each level
is a small aggregate of the one below and no job runs per file, per
partition or per table.

Report arrays follow partition order (``partitionKey`` by code point, the
default partition last) and grow with the number of partitions; the
per-partition detail table is the scalable form for very large tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.functions.expressions import (
    SKETCH_LG_K,
    attach_totals,
    col,
    distinct_estimate,
    int_div,
    payload_bytes,
)
from lakeprofile.operators.profile import value_text

# A listed path: <root>/<db>.db/<table>/<k1=v1>/.../<file>.
LISTING_PATTERN = r"\A(.*?)/([^/]+)\.db/([^/]+)/(.+)\z"

STATUS_OVER = "Over-Partitioned"
STATUS_NORMAL = "Normal"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("TableName", T.StringType()),
        T.StructField("PartitionsTotalSize", T.LongType()),
        T.StructField("PartitionNumber", T.LongType()),
        T.StructField("PartitionsSize", T.ArrayType(T.LongType())),
        T.StructField("PartitionsKey", T.ArrayType(T.StringType())),
        T.StructField("MaxPartitionSize", T.LongType()),
        T.StructField("MinPartitionSize", T.LongType()),
        T.StructField("AvgPartitionSize", T.LongType()),
        T.StructField("FilesNumberPerPartition", T.ArrayType(T.LongType())),
        T.StructField("FilesSizePerPartition", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("PartitionRecommendation", T.StringType()),
        T.StructField("KeyChoiceRecommendation", T.StringType()),
        T.StructField("Status", T.StringType()),
        T.StructField("Date", T.TimestampType()),
    ]
)

# The report as a CSV history keeps it: lists as text, the date as text.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.ArrayType, T.TimestampType)) else f.dataType)
        for f in REPORT_SCHEMA.fields
    ]
)

# How report dates are written into the history, e.g. Mon Mar 02 14:05:11 UTC 2026.
HISTORY_DATE_FORMAT = "EEE MMM dd HH:mm:ss zzz yyyy"


def listing_files(listing: DataFrame) -> DataFrame:
    """Data files of a listing: ``TableName, partitionKey, path, bytes``.

    ``TableName`` is ``db.table``.  Files whose name or any folder below the
    table folder starts with ``_`` or ``.`` are not data (markers, checksums,
    unfinished attempts).  ``partitionKey`` joins the ``k=v`` folders with
    ``/`` as listed (not decoded); a table without them has key "".  A path
    listed twice counts once.
    """
    path = F.col("path")
    rest = F.regexp_extract(path, LISTING_PATTERN, 4)
    parts = F.split(rest, "/", -1)
    hidden = F.exists(parts, lambda p: p.startswith("_") | p.startswith("."))
    folders = F.slice(parts, 1, F.size(parts) - 1)
    keys = F.filter(folders, lambda p: p.contains("="))
    files = listing.where(path.rlike(LISTING_PATTERN)).select(
        F.concat_ws(".", F.regexp_extract(path, LISTING_PATTERN, 2), F.regexp_extract(path, LISTING_PATTERN, 3)).alias(
            "TableName"
        ),
        F.array_join(keys, "/").alias("partitionKey"),
        path,
        F.col("length").cast("long").alias("bytes"),
        hidden.alias("hidden"),
    )
    return files.where(~F.col("hidden")).drop("hidden").dropDuplicates(["path"])


def _named_files(per_file: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """``TableName, partitionKey, sortKey, path, bytes`` from per-file sums."""
    key_text = F.concat_ws(
        "/",
        *[F.concat(F.lit(k + "="), F.coalesce(col(k).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))) for k in keys],
    )
    order = F.struct(*[F.struct(col(k).isNull().alias("d"), col(k).alias("v")) for k in keys])
    return per_file.select(
        F.lit(table_name).alias("TableName"),
        key_text.alias("partitionKey"),
        order.alias("sortKey"),
        "path",
        F.col("bytes").cast("long").alias("bytes"),
    )


def table_files(table: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Per-file payload bytes of a stored, partitioned table.

    One scan: rows are measured (their non-partition values joined by
    commas) and summed per file.  ``partitionKey`` is ``k1=v1/...`` with the
    default partition for null; ``sortKey`` orders partitions by key values
    with the default partition last.
    """
    data_cols = [c for c in table.columns if c not in keys]
    sized = table.select(
        *[col(k).alias(k) for k in keys],
        F.col("_metadata.file_path").alias("path"),
        payload_bytes(data_cols).alias("__b"),
    )
    per_file = sized.groupBy(*[col(k) for k in keys], "path").agg(F.sum("__b").alias("bytes"))
    return _named_files(per_file, table_name, keys)


def partition_stats(files: DataFrame, threshold: int = 500) -> DataFrame:
    """One row per partition holding a file.

    ``files, bytes, smallFiles`` (files strictly below ``threshold``),
    ``minFile, maxFile`` and ``sizes`` (file sizes, ascending).
    """
    sort_key = F.col("sortKey") if "sortKey" in files.columns else F.col("partitionKey")
    b = F.col("bytes")
    return files.withColumn("sortKey", sort_key).groupBy("TableName", "partitionKey", "sortKey").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(b).alias("bytes"),
        F.count_if(b < threshold).alias("smallFiles"),
        F.min(b).alias("minFile"),
        F.max(b).alias("maxFile"),
        F.sort_array(F.collect_list(b)).alias("sizes"),
    )


def partition_detail(files: DataFrame, threshold: int = 500) -> DataFrame:
    """Per (TableName, partitionKey): files, bytes, small files, smallest, largest."""
    return partition_stats(files, threshold).select(
        "TableName", "partitionKey", "files", "bytes", "smallFiles", "minFile", "maxFile"
    )


def small_file_advice(files: DataFrame, threshold: int = 500) -> DataFrame:
    """Partitions holding a file strictly below ``threshold``, with advice.

    Each partition is judged on its own; a file of exactly ``threshold``
    bytes is not small.
    """
    stats = partition_stats(files, threshold).where(F.col("smallFiles") > 0)
    advice = F.concat(
        F.lit("Partition "),
        F.when(F.col("partitionKey") == "", F.lit("(unpartitioned)")).otherwise(F.col("partitionKey")),
        F.lit(" of "),
        F.col("TableName"),
        F.lit(" holds "),
        F.col("smallFiles").cast("string"),
        F.lit(f" file(s) under {threshold} bytes: repartition it to compact them into fewer, larger files"),
    )
    return stats.select("TableName", "partitionKey", F.col("smallFiles").alias("SmallFiles"), advice.alias("Advice"))


def key_names(partition_key: Column) -> Column:
    """Key names of ``k1=v1/k2=v2``, in folder order."""
    return F.filter(
        F.transform(F.split(partition_key, "/", -1), lambda p: F.substring_index(p, "=", 1)),
        lambda k: k != "",
    )


def over_partition_advice(key_list: Column) -> Column:
    return F.concat(
        F.lit("Too many small partitions: filter or coarsen the partition key ("),
        F.array_join(key_list, ", "),
        F.lit(") so each partition holds more data"),
    )


def partition_report(
    stats: DataFrame,
    threshold: int = 500,
    key_advice: Column | None = None,
    keys: Column | None = None,
    as_of: Column | None = None,
) -> DataFrame:
    """One 14-column report row per table, from :func:`partition_stats` rows.

    Status is ``Over-Partitioned`` when more than two partitions are
    strictly below ``threshold`` bytes, else ``Normal``; only then is
    ``PartitionRecommendation`` filled.  The mean partition size is
    truncated to an integer.
    """
    p = F.sort_array(
        F.collect_list(F.struct("sortKey", "partitionKey", "bytes", "files", "sizes"))
    )
    tables = stats.groupBy("TableName").agg(
        p.alias("p"),
        F.sum("bytes").alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.max("bytes").alias("maxp"),
        F.min("bytes").alias("minp"),
        F.count_if(F.col("bytes") < threshold).alias("small"),
    )
    # A file in the table's root has no keys; any other partition names them.
    keyed = F.filter("p", lambda x: x.getField("partitionKey") != "")
    key_list = keys if keys is not None else key_names(F.coalesce(F.get(keyed, F.lit(0)), F.get("p", F.lit(0))).getField("partitionKey"))
    over = F.col("small") > 2
    return tables.select(
        "TableName",
        F.col("total").cast("long").alias("PartitionsTotalSize"),
        F.col("n").cast("long").alias("PartitionNumber"),
        F.transform("p", lambda x: x.getField("bytes").cast("long")).alias("PartitionsSize"),
        key_list.alias("PartitionsKey"),
        F.col("maxp").cast("long").alias("MaxPartitionSize"),
        F.col("minp").cast("long").alias("MinPartitionSize"),
        int_div(F.col("total").cast("long"), F.col("n").cast("long")).alias("AvgPartitionSize"),
        F.transform("p", lambda x: x.getField("files").cast("long")).alias("FilesNumberPerPartition"),
        F.transform("p", lambda x: x.getField("sizes")).alias("FilesSizePerPartition"),
        F.when(over, over_partition_advice(key_list)).otherwise(F.lit("")).alias("PartitionRecommendation"),
        (key_advice if key_advice is not None else F.lit("")).alias("KeyChoiceRecommendation"),
        F.when(over, F.lit(STATUS_OVER)).otherwise(F.lit(STATUS_NORMAL)).alias("Status"),
        (as_of if as_of is not None else F.current_timestamp()).alias("Date"),
    )


def highest_cardinality_column(df: DataFrame, exact: bool = False, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """The column with the most distinct values: ``ColumnName, Estimate``.

    Distinct counts are HyperLogLog estimates (or exact with ``exact``),
    nulls not counted; among equal counts the greatest name wins.  One wide
    aggregate over the table.
    """
    fields = df.schema.fields
    counts = [
        (
            F.count_distinct(col(f.name))
            if exact
            else distinct_estimate(value_text(f.name, f.dataType), lg_k)
        ).alias(f"c{i}")
        for i, f in enumerate(fields)
    ]
    wide = df.agg(*counts)
    best = F.array_max(
        F.array(*[F.struct(F.col(f"c{i}").cast("long").alias("n"), F.lit(f.name).alias("name")) for i, f in enumerate(fields)])
    )
    return wide.select(best.getField("name").alias("ColumnName"), best.getField("n").alias("Estimate"))


def key_choice_advice(best: DataFrame, keys: list[str]) -> DataFrame:
    """Warn when the highest-cardinality column is a partition key, else ""."""
    is_key = F.col("ColumnName").isin(*keys) if keys else F.lit(False)
    text = F.concat(
        F.lit("Column "),
        F.col("ColumnName"),
        F.lit(" has the most distinct values; partitioning by it makes one tiny partition per value"),
    )
    return best.select(F.when(is_key, text).otherwise(F.lit("")).alias("advice"))


def history_rows(report: DataFrame) -> DataFrame:
    """Report rows as the CSV history keeps them (lists and date as text)."""
    out = []
    for f in REPORT_SCHEMA.fields:
        c = col(f.name)
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.ArrayType):
            c = F.array_join(F.transform(c, lambda x: F.array_join(x.cast("array<string>"), ", ")), "/ ")
        elif isinstance(f.dataType, T.ArrayType):
            c = F.array_join(c.cast("array<string>"), ", " if f.name != "PartitionsKey" else "/ ")
        elif isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, HISTORY_DATE_FORMAT)
        out.append(c.alias(f.name))
    return report.select(*out)


def overpartitioned_share(history: DataFrame) -> DataFrame:
    """History rows whose Status contains ``Over-Partitioned``, and their share.

    A table audited twice counts twice; ``OVPercent`` is unrounded and null
    for an empty history.
    """
    rows = F.count(F.lit(1))
    over = F.count_if(F.coalesce(F.col("Status").contains(STATUS_OVER), F.lit(False)))
    return history.agg(
        over.alias("OverPartitionedTablesNb"),
        F.try_divide(over.cast("double"), rows.cast("double")) * F.lit(100.0),
    ).toDF("OverPartitionedTablesNb", "OVPercent")


def key_problem_count(history: DataFrame) -> DataFrame:
    """History rows whose key advice is longer than 5 code points (null is none)."""
    return history.agg(
        F.count_if(F.coalesce(F.char_length(F.col("KeyChoiceRecommendation")) > 5, F.lit(False))).alias("KeyProbNb")
    )


def enrich_history(history: DataFrame) -> DataFrame:
    """Every history row with the history-wide totals appended.

    The three totals come from one aggregate attached as a scalar value;
    no row is dropped or repeated.
    """
    rows = F.count(F.lit(1))
    over = F.count_if(F.coalesce(F.col("Status").contains(STATUS_OVER), F.lit(False)))
    problems = F.count_if(F.coalesce(F.char_length(F.col("KeyChoiceRecommendation")) > 5, F.lit(False)))
    totals = history.agg(
        over.alias("OverPartitionedTablesNb"),
        (F.try_divide(over.cast("double"), rows.cast("double")) * F.lit(100.0)).alias("OVPercent"),
        problems.alias("KeyProbNb"),
    )
    return attach_totals(history, totals)
