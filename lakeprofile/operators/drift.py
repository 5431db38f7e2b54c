"""Column profiles by month, compared with the month before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprofile.functions.expressions import col

#: Rows without a readable time.
UNKNOWN = "unknown"


def monthly_profile(df: DataFrame, day: Column, columns: list[str]) -> DataFrame:
    """Rows, missing and distinct values of text ``columns`` in each month of ``day``.

    A null day belongs to the month ``unknown``.  Null and "" are missing;
    null counts as one distinct value.  Equal values are counted within each
    task before they are shuffled, so a frequent value costs one row a task.
    """
    month = F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(UNKNOWN)).alias("month")
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("ColumnName"), col(c).alias("value")) for c in columns]))
    values = df.select(month, *[col(c) for c in columns]).select("month", cells).groupBy("month", "ColumnName", "value").agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("value").isNull() | (F.col("value") == "")
    return values.groupBy("month", "ColumnName").agg(
        F.sum("n").alias("RecordCount"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("MissingNb"),
        F.count(F.lit(1)).alias("UniqueValues"),
    )


def missing_drift(profile: DataFrame, tolerance: int = 10) -> DataFrame:
    """Add each column's missing share, that of the calendar month before, and whether it drifted.

    A share has drifted if it differs by more than one part in ``tolerance`` of
    the previous one, compared as exact fractions; from zero, any rise counts.
    Without rows in the month before, and for unknown months, both are null.
    """
    first = F.try_to_timestamp("month", F.lit("yyyy-MM"))
    number = F.year(first) * 12 + F.month(first)
    before = Window.partitionBy("ColumnName").orderBy("number").rangeBetween(-1, -1)
    earlier = F.when(F.col("number").isNotNull(), F.first(F.struct("RecordCount", "MissingNb")).over(before))
    compared = profile.withColumn("number", number).withColumn("earlier", earlier)
    # Shares m/r and n/s compared as m*s and n*r, in decimals that hold any product of counts.
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    now, then = exact("MissingNb") * exact("earlier.RecordCount"), exact("earlier.MissingNb") * exact("RecordCount")
    return compared.select(
        "month",
        "ColumnName",
        "RecordCount",
        "MissingNb",
        "UniqueValues",
        (F.col("MissingNb") / F.col("RecordCount") * 100).alias("PercentMissing"),
        (F.col("earlier.MissingNb") / F.col("earlier.RecordCount") * 100).alias("PreviousPercentMissing"),
        (F.abs(now - then) > then / tolerance).alias("Drifted"),
    )
