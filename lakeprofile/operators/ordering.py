"""Row numbers and previews in a table's stored order.

The stored order of a file source is: files in name order, then rows in
their order within the file.  A row's serial number is therefore

    n = (rows in all files whose name sorts before its own) + row_index + 1

Only the per-file row counts (one small row per file) go through a window;
the data itself is never sorted or gathered into one task.  The per-file
offsets are broadcast: one row a file of about 200 bytes, which is about
160 MB for the 780,000 files of 128 MB that make up 100 TB.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprofile.sources.readers import stored_order


def _file_offsets(located: DataFrame) -> DataFrame:
    counts = located.groupBy("__file").agg(F.count(F.lit(1)).alias("__rows"))
    w = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("__file", F.coalesce(F.sum("__rows").over(w), F.lit(0)).alias("__offset"))


def number_in_stored_order(df: DataFrame, name: str = "n") -> DataFrame:
    """Prefix ``df`` with its serial number ``name`` (1, 2, ...) in stored order.

    ``df`` must be a file-source scan (it needs the ``_metadata`` column).
    """
    located = stored_order(df)
    joined = located.join(F.broadcast(_file_offsets(located)), "__file")
    return joined.select(
        (F.col("__offset") + F.col("__row") + F.lit(1)).cast("long").alias(name),
        *[F.col("`" + c.replace("`", "``") + "`") for c in df.columns],
    )


def first_files(df: DataFrame, rows: int) -> list[str]:
    """The files that hold the first ``rows`` rows, by name; counting rows reads footers alone."""
    # Local files are listed with three slashes, but have one in their metadata.
    files, taken = sorted(re.sub(r"\Afile:/+", "file:/", f) for f in df.inputFiles()), 1
    while taken < len(files) and df.where(F.col("_metadata.file_path").isin(files[:taken])).count() < rows:
        taken *= 2
    return files[:taken]


def preview(df: DataFrame, rows: int = 20, name: str = "pos") -> DataFrame:
    """The first ``rows`` rows in stored order, with their place from 1.

    Only the first files are opened, as many as hold that many rows.
    """
    chosen = (F.col("_metadata.file_path").isin(first_files(df, rows))) & (F.col("_metadata.row_index") < rows)
    first = stored_order(df.where(chosen)).orderBy("__file", "__row").limit(rows)
    w = Window.orderBy("__file", "__row")
    return first.select(
        F.row_number().over(w).cast("int").alias(name),
        *[F.col("`" + c.replace("`", "``") + "`") for c in df.columns],
    )
