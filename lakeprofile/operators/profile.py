"""Column profiling: what is in each column of a table.

The exact profile turns the table into a long form ``(pos, v)`` (column
position, value as text) and groups it by ``(pos, v)``.  Spark combines
repeated values map-side before the shuffle, so a hot value costs one row
per task, and every per-value test (empty, digits, length) is evaluated
once per distinct value instead of once per row.  A second, tiny aggregate
folds the distinct values into one report row per column.

The approximate profile is a single wide aggregate with a HyperLogLog
distinct estimate per column; it never shuffles distinct values, which is
what tables too wide or too long for exact distinct counting need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.functions.expressions import (
    SKETCH_LG_K,
    blank_text,
    col,
    digits_only,
    distinct_estimate,
    float_text,
    number_from_text,
    percent_one_decimal,
    text_length,
)
from lakeprofile.sources.messages import JSON_OPTIONS

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("ColumnName", T.StringType()),
        T.StructField("RecordCount", T.LongType()),
        T.StructField("UniqueValues", T.LongType()),
        T.StructField("EmptyStrings", T.LongType()),
        T.StructField("NullValues", T.LongType()),
        T.StructField("PercentFill", T.DoubleType()),
        T.StructField("PercentNumeric", T.DoubleType()),
        T.StructField("PercentMissing", T.DoubleType()),
        T.StructField("MaxLength", T.IntegerType()),
    ]
)

PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]


def value_text(name: str, data_type: T.DataType) -> Column:
    """Render a column as text for profiling.

    Strings are kept as they are.  Nested values become JSON and binary
    becomes hex, so that distinct values keep distinct texts; other types
    use Spark's cast.  Null stays null and NaN is one value.
    """
    c = col(name)
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c, JSON_OPTIONS)
    if isinstance(data_type, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def long_form(df: DataFrame) -> DataFrame:
    """One row ``(pos, v)`` per cell: column position and value as text."""
    fields = df.schema.fields
    if not fields:
        return df.sparkSession.createDataFrame([], "pos int, v string")
    texts = [value_text(f.name, f.dataType).alias(str(i)) for i, f in enumerate(fields)]
    wide = df.select(*texts)
    return wide.unpivot([], [F.col(f"`{i}`") for i in range(len(fields))], "pos", "v").select(
        F.col("pos").cast("int").alias("pos"), F.col("v")
    )


def _column_names(df: DataFrame) -> DataFrame:
    """Position and name of each column, as a small local table."""
    rows = [(i, f.name) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "pos int, ColumnName string")


def value_counts(df: DataFrame) -> DataFrame:
    """``(pos, v, n)``: how often each distinct value occurs in each column.

    Null is a value of its own.  This is the single large shuffle of the
    exact profile; partial aggregation collapses repeats before it.
    """
    return long_form(df).groupBy("pos", "v").agg(F.count(F.lit(1)).alias("n"))


def _exact_stats(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Fold ``(keys..., v, n)`` value counts into one stats row per key."""
    v, n = F.col("v"), F.col("n")
    return counts.groupBy(*keys).agg(
        F.sum(n).alias("RecordCount"),
        F.count_if(n > 0).alias("UniqueValues"),
        F.sum(F.when(v == "", n).otherwise(0)).alias("EmptyStrings"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("NullValues"),
        F.sum(F.when(digits_only(v), n).otherwise(0)).alias("Digits"),
        F.max(F.when(n > 0, text_length(v)).otherwise(0)).alias("MaxLength"),
    )


def _finish(stats: DataFrame, lead: tuple[str, ...] = ("pos",), tail: tuple[str, ...] = ()) -> DataFrame:
    """Derive the percentages and put the report columns in order."""
    n = F.col("RecordCount")
    return stats.select(
        *lead,
        "ColumnName",
        "RecordCount",
        "UniqueValues",
        "EmptyStrings",
        "NullValues",
        percent_one_decimal(n - F.col("NullValues") - F.col("EmptyStrings"), n).alias("PercentFill"),
        percent_one_decimal(F.col("Digits"), n).alias("PercentNumeric"),
        percent_one_decimal(F.col("NullValues") + F.col("EmptyStrings"), n).alias("PercentMissing"),
        F.col("MaxLength").cast("int").alias("MaxLength"),
        *tail,
    )


def _in_column_order(report: DataFrame, *keys: str) -> DataFrame:
    """Sort a report of one row per column by ``keys`` and drop them.

    The report is bounded by the number of columns, so it is sorted in one
    task: no range exchange and no sampling job for a handful of rows.
    ``coalesce`` narrows only the stage after the last shuffle; the value
    aggregation before it keeps all its tasks.
    """
    return report.coalesce(1).sortWithinPartitions(*keys).drop(*keys)


def column_profile(df: DataFrame, exact: bool = True, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Profile every column of ``df``: one report row per column.

    Columns: ColumnName, RecordCount (rows, nulls included), UniqueValues
    (distinct values, null counting as one when present), EmptyStrings,
    NullValues, PercentFill, PercentNumeric (values made only of decimal
    digits), PercentMissing (null or ""), each a percentage of RecordCount
    rounded to one decimal, and MaxLength (code points; null counts 0).

    With ``exact=False`` the distinct count is a HyperLogLog estimate
    (``2^lg_k`` registers; about 0.8 % error at the default) and the table
    is read in one pass with no value shuffle; every other column stays
    exact.
    """
    if not exact:
        return approx_column_profile(df, lg_k)
    names = _column_names(df)
    counts = value_counts(df)
    # One zero-weight row per column keeps columns of an empty table visible.
    zero = names.select("pos", F.lit(None).cast("string").alias("v"), F.lit(0).cast("long").alias("n"))
    stats = _exact_stats(counts.unionByName(zero), ["pos"])
    # ``names`` holds one row per column, so broadcasting it is bounded.
    return _in_column_order(_finish(stats.join(F.broadcast(names), "pos")), "pos")


def approx_column_profile(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One-pass profile with estimated distinct counts (see column_profile)."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        v = value_text(f.name, f.dataType)
        aggs += [
            (distinct_estimate(v, lg_k) + F.coalesce(F.max(v.isNull().cast("int")), F.lit(0))).alias(f"u{i}"),
            F.count_if(v == "").alias(f"e{i}"),
            F.count_if(v.isNull()).alias(f"z{i}"),
            F.count_if(digits_only(v)).alias(f"d{i}"),
            F.max(text_length(v)).alias(f"m{i}"),
        ]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(f.name).alias("ColumnName"),
                F.col("rows").alias("RecordCount"),
                F.coalesce(F.col(f"u{i}"), F.lit(0)).cast("long").alias("UniqueValues"),
                F.col(f"e{i}").alias("EmptyStrings"),
                F.col(f"z{i}").alias("NullValues"),
                F.col(f"d{i}").alias("Digits"),
                F.coalesce(F.col(f"m{i}"), F.lit(0)).alias("MaxLength"),
            )
            for i, f in enumerate(fields)
        ]
    )
    if not fields:
        return _empty(df)
    return _in_column_order(_finish(wide.select(F.inline(rows))), "pos")


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], PROFILE_SCHEMA)


def profile_sources(sources: list[tuple[str, DataFrame, str | None]]) -> DataFrame:
    """Profile several sources into one feed tagged by source.

    ``sources`` holds ``(name, frame, location)`` triples.  The long forms
    of all sources, tagged with the source's place in the list, are unioned
    and grouped together, so one value shuffle serves every source.  Rows
    follow the sources' order, then column order; ``SourceName`` goes first
    and ``locationFile`` (the file or folder read) last when any source
    has a location.
    """
    spark = sources[0][1].sparkSession
    longs, names = [], []
    for src, (name, df, location) in enumerate(sources):
        longs.append(long_form(df).select(F.lit(src).alias("src"), "pos", "v"))
        names += [(src, i, f.name, name, location) for i, f in enumerate(df.schema.fields)]
    tagged = longs[0]
    for part in longs[1:]:
        tagged = tagged.unionByName(part)
    catalog = spark.createDataFrame(
        names, "src int, pos int, ColumnName string, SourceName string, locationFile string"
    )
    counts = tagged.groupBy("src", "pos", "v").agg(F.count(F.lit(1)).alias("n"))
    # One zero-weight row per column keeps columns of empty sources visible.
    zero = catalog.select("src", "pos", F.lit(None).cast("string").alias("v"), F.lit(0).cast("long").alias("n"))
    stats = _exact_stats(counts.unionByName(zero), ["src", "pos"])
    tail = ("locationFile",) if any(location is not None for _, _, location in sources) else ()
    # ``catalog`` holds one row per column of each source: its broadcast is bounded.
    report = _finish(stats.join(F.broadcast(catalog), ["src", "pos"]), lead=("src", "pos", "SourceName"), tail=tail)
    return _in_column_order(report, "src", "pos")


def column_measures(df: DataFrame, measures: dict) -> DataFrame:
    """Per column: RecordCount and one value per named measure.

    ``measures`` maps an output column name to a function from the value as
    text to an aggregate (``F.count_if(...)``, ``F.max(...)``).  All of
    them run in one wide aggregate over the table, with partial aggregation
    before the single-row exchange, and the result is reshaped into one row
    per column.  No value is shuffled.
    """
    fields = df.schema.fields
    labels = list(measures)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        v = value_text(f.name, f.dataType)
        aggs += [measures[label](v).alias(f"c{i}_{j}") for j, label in enumerate(labels)]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("ColumnName"),
                F.col("rows").alias("RecordCount"),
                *[F.col(f"c{i}_{j}").alias(label) for j, label in enumerate(labels)],
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.inline(rows))


def count_matching(df: DataFrame, predicate, label: str) -> DataFrame:
    """Per column: RecordCount and how many values satisfy ``predicate``."""
    return column_measures(df, {label: lambda v: F.count_if(predicate(v))})


def blank_counts(df: DataFrame) -> DataFrame:
    """Per column: values that are empty once U+0000..U+0020 are trimmed.

    Null is not blank; a no-break or ideographic space is not trimmed.
    """
    return count_matching(df, blank_text, "BlankValues")


def float_counts(df: DataFrame) -> DataFrame:
    """Per column: values whose trimmed text reads as a floating-point number."""
    return count_matching(df, float_text, "FloatValues")


def describe_columns(df: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, one row each.

    ``count`` counts non-null values.  The mean and standard deviation are
    taken over the values that are numbers: numeric columns as they are,
    text when it reads as a decimal or scientific literal, NaN or Infinity
    (other text is skipped).  ``min`` and ``max`` follow the column's own
    order (code points for text, numeric for numbers) and are returned as
    text.  Everything is computed in one wide aggregate.
    """
    fields = df.schema.fields
    # Each value is parsed as a number once, before the aggregate.
    projected = []
    for i, f in enumerate(fields):
        c = col(f.name)
        if isinstance(f.dataType, T.NumericType):
            num = c.cast("double")
        elif isinstance(f.dataType, T.StringType):
            num = number_from_text(c)
        else:
            num = F.lit(None).cast("double")
        projected += [c.alias(f"v{i}"), num.alias(f"x{i}")]
    aggs = []
    for i, f in enumerate(fields):
        v, x = F.col(f"v{i}"), F.col(f"x{i}")
        orderable = not isinstance(f.dataType, T.MapType)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(x).alias(f"a{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            (F.min(v) if orderable else F.lit(None)).alias(f"lo{i}"),
            (F.max(v) if orderable else F.lit(None)).alias(f"hi{i}"),
        ]
    wide = df.select(*projected).agg(*aggs)

    def text(c: Column, dt: T.DataType) -> Column:
        if isinstance(dt, (T.ArrayType, T.StructType)):
            return F.to_json(c, JSON_OPTIONS)
        return c.cast("string")

    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("ColumnName"),
                F.col(f"n{i}").alias("count"),
                F.col(f"a{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                text(F.col(f"lo{i}"), f.dataType).alias("min"),
                text(F.col(f"hi{i}"), f.dataType).alias("max"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.inline(rows))


def describe_sources(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """describe_columns over several sources, tagged with ``SrcName``."""
    parts = [describe_columns(df).withColumn("SrcName", F.lit(name)) for name, df in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_describe(df: DataFrame) -> DataFrame:
    """Spark's own five-row summary (count, mean, stddev, min, max)."""
    return df.describe()


def null_empty_counts(df: DataFrame) -> DataFrame:
    """Per column: nulls and values equal to "" (nothing trimmed), in one pass."""
    return column_measures(
        df,
        {
            "NullValues": lambda v: F.count_if(v.isNull()),
            "EmptyStrings": lambda v: F.count_if(v == F.lit("")),
        },
    )


def digit_counts(df: DataFrame) -> DataFrame:
    """Per column: values made only of decimal digits (a sign or point disqualifies)."""
    return count_matching(df, digits_only, "DigitValues")


def max_lengths(df: DataFrame) -> DataFrame:
    """Per column: length of the longest value in code points (null counts 0)."""
    return column_measures(
        df, {"MaxLength": lambda v: F.coalesce(F.max(text_length(v)), F.lit(0)).cast("int")}
    ).drop("RecordCount")


def fill_percentages(df: DataFrame) -> DataFrame:
    """Per column: PercentFill, PercentNumeric and PercentMissing, in one pass.

    The same percentages as :func:`column_profile` (rounded to one decimal,
    ties to even), without the distinct-value shuffle the profile needs.
    """
    counts = column_measures(
        df,
        {
            "NullValues": lambda v: F.count_if(v.isNull()),
            "EmptyStrings": lambda v: F.count_if(v == F.lit("")),
            "Digits": lambda v: F.count_if(digits_only(v)),
        },
    )
    n, z, e = F.col("RecordCount"), F.col("NullValues"), F.col("EmptyStrings")
    return counts.select(
        "ColumnName",
        percent_one_decimal(n - z - e, n).alias("PercentFill"),
        percent_one_decimal(F.col("Digits"), n).alias("PercentNumeric"),
        percent_one_decimal(z + e, n).alias("PercentMissing"),
    )
