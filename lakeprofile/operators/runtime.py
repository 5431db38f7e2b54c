"""Runtime-partition audit: how rows and bytes spread over execution partitions.

A row's size is its payload bytes (values joined by commas, null as
``null``).  The partition of each row is read with ``spark_partition_id()``
in the frame's own partitioning, before any shuffle of ours, and folded by
one aggregate with map-side combining, so a partition's rows never meet in
one place.  Zero-weight rows for every partition id keep empty partitions
visible without a join.

The heuristics are deliberately simple and their thresholds are
parameters: more partitions than cores is reported as slow, fewer as
wasteful; a mean partition size below the threshold is "too small", any
other is advised to be split; sizes are "stable" unless one partition
exceeds the previous one by the threshold or more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprofile.functions.expressions import int_div, payload_bytes

DEFAULT_PARTITIONER = "Default Spark Partitioner"
STATE_SLOW = "Slow Processing Speed"
STATE_WASTEFUL = "Wasteful Resources"
STATE_NORMAL = "Normal"
STABLE = "stable"
TOP_RECORDS = 100
# Column with the partition a row is meant for, in frames that plan a layout.
PLANNED = "__planned_partition"


def record_sizes(df: DataFrame, name: str = "RecordSize") -> DataFrame:
    """Every row with its payload size in bytes, kept distributed."""
    return df.withColumn(name, payload_bytes(df.columns))


def sized_rows(df: DataFrame) -> DataFrame:
    """``pid, b``: each row's execution partition and payload size.

    A frame with the column ``PLANNED`` is measured as that column would lay
    it out, without moving its rows.
    """
    pid = F.col(PLANNED) if PLANNED in df.columns else F.spark_partition_id()
    return df.select(pid.alias("pid"), payload_bytes([c for c in df.columns if c != PLANNED]).alias("b"))


def partition_stats(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per execution partition, empty ones included.

    ``pid, rows, bytes, minRecord, maxRecord, avgRecord``; the record
    statistics are null for an empty partition and ``avgRecord`` is
    truncated.  ``partitions`` defaults to the frame's partition count.
    """
    n = partitions if partitions is not None else df.rdd.getNumPartitions()
    spark = df.sparkSession
    zero = spark.range(n).select(F.col("id").cast("int").alias("pid"), F.lit(None).cast("long").alias("b"))
    b = F.col("b")
    stats = (
        sized_rows(df)
        .unionByName(zero)
        .groupBy("pid")
        .agg(
            F.count(b).alias("rows"),
            F.coalesce(F.sum(b), F.lit(0)).cast("long").alias("bytes"),
            F.min(b).alias("minRecord"),
            F.max(b).alias("maxRecord"),
        )
    )
    return stats.withColumn("avgRecord", F.when(F.col("rows") > 0, int_div(F.col("bytes"), F.col("rows"))))


def parallelism_state(partitions, cores):
    """``STATE`` for a partition count against a core count (columns or ints)."""
    p, c = F.lit(partitions) if isinstance(partitions, int) else partitions, F.lit(cores)
    return F.when(c < p, F.lit(STATE_SLOW)).when(c > p, F.lit(STATE_WASTEFUL)).otherwise(F.lit(STATE_NORMAL))


def parallelism_advice(partitions, cores):
    p, c = F.lit(partitions) if isinstance(partitions, int) else partitions, F.lit(cores)
    return (
        F.when(
            c < p,
            F.concat(
                F.lit("Partitions outnumber the "),
                c.cast("string"),
                F.lit(" cores, so tasks queue for them: add cores or use fewer partitions"),
            ),
        )
        .when(
            c > p,
            F.concat(
                F.lit("Only "),
                p.cast("string"),
                F.lit(" partitions for the cores, so some cores stay idle: repartition to at least the core count"),
            ),
        )
        .otherwise(F.lit(""))
    )


def size_advice(avg_size, threshold: int):
    return F.when(
        avg_size < F.lit(threshold),
        F.lit(f"Partitions average under {threshold} bytes and are too small: use fewer, larger partitions"),
    ).otherwise(F.lit(f"Partitions average {threshold} bytes or more: split them up to spread the work"))


def skew_advice(df: DataFrame, threshold: int, partitions: int | None = None) -> DataFrame:
    """``Stable, Recommendation``: do sizes grow by ``threshold`` or more?

    Sizes are taken in partition order and only growth from one partition
    to the next counts; a threshold of 0 or less is never stable.
    """
    stats = partition_stats(df, partitions)
    growth = F.col("bytes") - F.lag("bytes").over(Window.orderBy("pid"))
    # One row per partition: the window over them is small by construction.
    steps = stats.select(growth.alias("g"))
    stable = (F.lit(threshold) > 0) & (F.coalesce(F.max("g"), F.lit(0)) < F.lit(threshold))
    advice = F.lit(
        f"Partition sizes grow by {threshold} bytes or more from one partition to the next: add cores"
        " or repartition to even them out"
    )
    return steps.agg(stable.alias("Stable")).select(
        "Stable", F.when(F.col("Stable"), F.lit(STABLE)).otherwise(advice).alias("Recommendation")
    )


def partition_report(
    df: DataFrame,
    partitions: int | None = None,
    cores: int | None = None,
    threshold: int = 900,
    report_id: int = 0,
    top: int = TOP_RECORDS,
) -> DataFrame:
    """One 17-column report row on the frame's execution partitions.

    Arrays are in partition order; ``RecordsSize`` holds the ``top``
    largest row sizes, descending (the detail table has them all).
    """
    n = partitions if partitions is not None else df.rdd.getNumPartitions()
    c = cores if cores is not None else df.sparkSession.sparkContext.defaultParallelism
    stats = partition_stats(df, n).select(
        F.lit(0).alias("tag"),
        F.struct("pid", "rows", "bytes", "avgRecord").alias("p"),
        "minRecord",
        "maxRecord",
        F.lit(None).cast("long").alias("b"),
    )
    largest = sized_rows(df).select("b").orderBy(F.col("b").desc()).limit(top)
    largest = largest.select(
        F.lit(1).alias("tag"),
        F.lit(None).cast("struct<pid:int,rows:bigint,bytes:bigint,avgRecord:bigint>").alias("p"),
        F.lit(None).cast("long").alias("minRecord"),
        F.lit(None).cast("long").alias("maxRecord"),
        "b",
    )
    both = stats.unionByName(largest)
    agg = both.agg(
        F.sort_array(F.collect_list("p")).alias("parts"),
        F.sort_array(F.collect_list("b"), asc=False).alias("top"),
        F.min("minRecord").alias("minr"),
        F.max("maxRecord").alias("maxr"),
    )
    sizes = F.transform("parts", lambda x: x.getField("bytes"))
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda acc, x: acc + x)
    avg_size = int_div(total, F.lit(n).cast("long"))
    return agg.select(
        F.lit(report_id).cast("long").alias("id"),
        total.alias("TotalSize"),
        F.lit(n).cast("long").alias("PartitionsNumber"),
        sizes.alias("PartitionSize"),
        F.array_max(sizes).alias("MaxPartitionsSize"),
        F.array_min(sizes).alias("MinPartitionsSize"),
        avg_size.alias("AvgPartitionsSize"),
        F.transform("parts", lambda x: x.getField("rows")).alias("RecordsNumberPerPartition"),
        F.col("top").alias("RecordsSize"),
        F.col("maxr").alias("MaxRecordsSize"),
        F.col("minr").alias("MinRecordsSize"),
        F.transform("parts", lambda x: x.getField("avgRecord")).alias("AvgRecordsSize"),
        F.lit(DEFAULT_PARTITIONER).alias("Partitioner"),
        F.current_timestamp().alias("Date"),
        parallelism_state(n, c).alias("STATE"),
        size_advice(avg_size, threshold).alias("PartSizeRecommendation"),
        parallelism_advice(n, c).alias("PartStateRecommendation"),
    )


def partition_size_stats(stats: DataFrame) -> DataFrame:
    """One row from :func:`partition_stats`: partition count and size summary.

    ``PartitionsNumber``, ``MaxPartitionsSize``, ``MinPartitionsSize``,
    ``AvgPartitionsSize`` (truncated mean, empty partitions included) and
    ``EstimatedTotalSize``, the mean times the partition count as a double:
    the size a job would plan for if every partition had the mean size.
    """
    b = F.col("bytes")
    summary = stats.agg(
        F.count(F.lit(1)).cast("long").alias("PartitionsNumber"),
        F.max(b).alias("MaxPartitionsSize"),
        F.min(b).alias("MinPartitionsSize"),
        F.coalesce(F.sum(b), F.lit(0)).cast("long").alias("total"),
    )
    avg = int_div(F.col("total"), F.nullif(F.col("PartitionsNumber"), F.lit(0)))
    return summary.select(
        "PartitionsNumber",
        "MaxPartitionsSize",
        "MinPartitionsSize",
        avg.alias("AvgPartitionsSize"),
        (avg.cast("double") * F.col("PartitionsNumber").cast("double")).alias("EstimatedTotalSize"),
    )


def parallelism_report(stats: DataFrame, cores: int) -> DataFrame:
    """One row from :func:`partition_stats`: partitions against ``cores``."""
    n = F.count(F.lit(1)).cast("long")
    counted = stats.agg(n.alias("PartitionsNumber"))
    p = F.col("PartitionsNumber")
    return counted.select(
        p,
        F.lit(cores).cast("long").alias("Cores"),
        parallelism_state(p, cores).alias("STATE"),
        parallelism_advice(p, cores).alias("PartStateRecommendation"),
    )

