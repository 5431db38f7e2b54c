"""Table quality: how much of a table is missing or duplicated.

Both measures come from one whole-row aggregation.  The table is grouped
by all of its columns (nulls compare equal, NaN is one value); Spark
combines repeated rows map-side, so a row repeated a million times costs
one row per task in the shuffle.  Each group carries its count ``n``:

* rows                = sum(n)
* duplicated rows     = sum(n - 1)        (three equal rows count 2)
* missing cells       = sum(n * missing cells of the group's row)

Maps cannot be grouped, so they are grouped by their sorted entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.functions.expressions import col, missing_cell, percent_text

QUALITY_COLUMNS = [
    "FileName",
    "count",
    "MissingValuesNumber",
    "missingValuesPercent",
    "replicationValuesNb",
    "replicationValuesPercent",
    "FilePath",
]


def _groupable(name: str, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.MapType):
        return F.array_sort(F.map_entries(col(name))).alias(name)
    return col(name)


def row_groups(df: DataFrame) -> DataFrame:
    """Whole-row groups of ``df`` with their multiplicity ``__n``.

    Group columns are renamed by position, so odd column names are safe.
    """
    fields = df.schema.fields
    keyed = df.select(*[_groupable(f.name, f.dataType).alias(f"c{i}") for i, f in enumerate(fields)])
    if not fields:
        return df.agg(F.count(F.lit(1)).alias("__n"))
    return keyed.groupBy(*[f"c{i}" for i in range(len(fields))]).agg(F.count(F.lit(1)).alias("__n"))


def quality_counts(df: DataFrame, nan_text: bool = False) -> DataFrame:
    """One row: ``rows``, ``missing`` cells, ``duplicates`` and ``cells``."""
    fields = df.schema.fields
    groups = row_groups(df)
    missing_in_row = F.lit(0)
    for i, f in enumerate(fields):
        dt = f.dataType if not isinstance(f.dataType, T.MapType) else T.ArrayType(T.StringType())
        missing_in_row = missing_in_row + missing_cell(f"c{i}", dt, nan_text).cast("long")
    n = F.col("__n")
    return groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(n * missing_in_row), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias("duplicates"),
    ).withColumn("cells", F.col("rows") * F.lit(len(fields)))


def quality_report(df: DataFrame, file_name: str, file_path: str | None, nan_text: bool = False) -> DataFrame:
    """One quality row for ``df``.

    ``count`` rows; ``MissingValuesNumber`` cells that are null, "" in a
    string column or NaN in a floating column (and the text ``NaN`` when
    ``nan_text`` is set); ``replicationValuesNb`` rows minus distinct rows.
    Percentages are text rounded half-up to two decimals, as ``15.00 %``,
    and null for an empty table.
    """
    q = quality_counts(df, nan_text)
    return q.select(
        F.lit(file_name).alias("FileName"),
        F.col("rows").alias("count"),
        F.col("missing").alias("MissingValuesNumber"),
        percent_text(F.col("missing"), F.col("cells")).alias("missingValuesPercent"),
        F.col("duplicates").alias("replicationValuesNb"),
        percent_text(F.col("duplicates"), F.col("rows")).alias("replicationValuesPercent"),
        F.lit(file_path).cast("string").alias("FilePath"),
    )


def quality_reports(sources: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """quality_report for several ``(name, frame, path)`` sources, as one plan."""
    parts = [quality_report(df, name, path) for name, df, path in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_identity(df: DataFrame) -> DataFrame:
    """Base name of the last input file and location of the first.

    Read from the ``_metadata`` column of file sources, in sorted path order
    so the answer does not depend on listing order.
    """
    path = F.col("_metadata.file_path")
    name = F.col("_metadata.file_name")
    return df.select(path.alias("p"), name.alias("f")).agg(
        F.max_by("f", "p").alias("FileName"), F.min("p").alias("FilePath")
    )


def missing_cells(df: DataFrame, nan_text: bool = False) -> DataFrame:
    """One row: ``rows``, ``missing`` cells and ``cells``, in one pass.

    The same missing-cell rule as :func:`quality_counts`, summed row by row
    with partial aggregation; no whole-row grouping is needed for it.
    """
    fields = df.schema.fields
    per_row = F.lit(0).cast("long")
    for f in fields:
        per_row = per_row + missing_cell(f.name, f.dataType, nan_text).cast("long")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(per_row), F.lit(0)).cast("long").alias("missing"),
    ).withColumn("cells", F.col("rows") * F.lit(len(fields)))
