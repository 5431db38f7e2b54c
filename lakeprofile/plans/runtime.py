"""Runtime-partition audit jobs over the sales rows.

The sales rows get a known layout: partition id
is the customer number (white space trimmed, ASCII digits only) modulo the
partition count, and 0 for anything else.  The audit measures that
layout as it would measure any DataFrame's partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.operators import runtime
from lakeprofile.plans.common import default_sink, load, settle
from lakeprofile.sources.messages import MessageSink, publish_json
from lakeprofile.sources.sinks import write_csv
from lakeprofile.work import report_folder

PARTITIONS = 8
CORES = 4
SIZE_THRESHOLD = 900
SKEW_THRESHOLD = 1_000_000
#: The most digits a decimal holds.
DECIMAL_DIGITS = 38


def customer_partition(customer: Column, partitions: int) -> Column:
    """Partition id from a customer number held as text.

    Numbers of any length work: those too long for a decimal are divided digit by digit.
    """
    trimmed = F.regexp_replace(customer, r"\A\s+|\s+\z", "")
    digits = trimmed.rlike(r"\A[0-9]+\z")
    short = F.length(trimmed) <= DECIMAL_DIGITS
    whole = (trimmed.try_cast(f"decimal({DECIMAL_DIGITS},0)") % partitions).cast("int")
    by_digit = F.aggregate(F.split(trimmed, ""), F.lit(0), lambda r, d: (r * 10 + F.coalesce(d.try_cast("int"), F.lit(0))) % partitions)
    return F.when(F.coalesce(digits, F.lit(False)), F.when(short, whole).otherwise(by_digit)).otherwise(F.lit(0))


def placed_sales(spark: SparkSession, data_dir: str, partitions: int = PARTITIONS) -> DataFrame:
    """The sales rows with their place in ``partitions`` partitions keyed by customer.

    The place is a column, so measuring the layout moves only sums.
    """
    sales = load(spark, data_dir, "purchases")
    return sales.withColumn(runtime.PLANNED, customer_partition(F.col("customerId"), partitions))


def runtime_record_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with its payload size in bytes."""
    return runtime.record_sizes(load(spark, data_dir, "purchases"))


def runtime_partition_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per execution partition of the placed sales rows."""
    return runtime.partition_stats(placed_sales(spark, data_dir), PARTITIONS).orderBy("pid")


def runtime_skew_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether partition sizes of the placed sales rows grow by 1,000,000 bytes or more."""
    return runtime.skew_advice(placed_sales(spark, data_dir), SKEW_THRESHOLD, PARTITIONS)


def runtime_partition_audit(
    spark: SparkSession,
    data_dir: str,
    sink: MessageSink | None = None,
    report_dir: str | None = None,
    topic: str = "processingDataPartitioningReport",
) -> DataFrame:
    """One report row on the placed sales rows, appended to CSV and published."""
    report = settle(
        runtime.partition_report(placed_sales(spark, data_dir), PARTITIONS, CORES, SIZE_THRESHOLD)
    )
    write_csv(report, f"{report_dir or report_folder(spark, 'runtime_partition_audit')}/reports")
    publish_json(report, default_sink(spark, "runtime_partition_audit", sink), topic, "TotalSize")
    return report
