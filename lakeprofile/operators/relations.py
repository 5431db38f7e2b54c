"""Undeclared relationships between tables, found by comparing column values.

All columns share one inverted index: each distinct value with the set of
columns that hold it, kept as bits.  Values with equal sets are counted
together, so however large the tables are, only a few sets remain to be
compared, and no pair of columns is ever joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.functions.expressions import col

COMPARED = (T.StringType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)
#: Columns whose bits share one number.
WORD = 62


def compared_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """The integer and string columns of the tables; a column's place here is its bit."""
    return [(name, f.name) for name, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, COMPARED)]


def _column_sets(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """Each set of columns that share values (``m0, m1, ...``) with its number of distinct values."""
    words = [f"m{i}" for i in range(len(columns) // WORD + 1)]

    def cells(name: str, df: DataFrame) -> DataFrame:
        own = [
            F.struct(
                F.trim(col(column).cast("string")).alias("value"),
                *[F.lit(1 << i % WORD if i // WORD == w else 0).cast("long").alias(m) for w, m in enumerate(words)],
            )
            for i, (table, column) in enumerate(columns)
            if table == name
        ]
        return df.select(F.inline(F.array(*own)))

    used = [name for name in tables if any(table == name for table, _ in columns)]
    values = reduce(DataFrame.union, [cells(name, tables[name]) for name in used]).where("value <> ''")
    held = values.groupBy("value").agg(*[F.bit_or(m).alias(m) for m in words])
    return held.groupBy(*words).agg(F.count(F.lit(1)).alias("n"))


def join_candidates(tables: dict[str, DataFrame], covered: int = 90, used: int = 50) -> DataFrame:
    """Pairs of a column and another table's key column that it seems to refer to.

    Integer and string columns are compared as text without outer spaces;
    null and "" are no values.  A key column has a value in every row and none
    twice.  A pair is reported if ``covered`` percent of the column's distinct
    values occur in the key and ``used`` percent of the key's values occur in
    the column, both counted exactly.  Every table is read once for its values
    and once for its row count, which a Parquet footer gives.
    """
    columns = compared_columns(tables)
    schema = "TableName string, ColumnName string, KeyTable string, KeyColumn string, DistinctValues long, MatchedValues long, MatchedPercent double, UsedPercent double"
    spark = next(iter(tables.values())).sparkSession
    if not columns:
        return spark.createDataFrame([], schema)

    def held(place: Column) -> Column:
        word = F.element_at(F.array(*[f"m{i}" for i in range(len(columns) // WORD + 1)]), (F.floor(place / WORD) + 1).cast("int"))
        return F.call_function("getbit", word, (place % WORD).cast("int")) == 1

    places = F.filter(F.sequence(F.lit(0), F.lit(len(columns) - 1)), held)
    pairs = (
        _column_sets(tables, columns)
        .select("n", places.alias("places"))
        .select("n", "places", F.explode("places").alias("i"))
        .select("n", "i", F.explode("places").alias("j"))
        .groupBy("i", "j")
        .agg(F.sum("n").alias("matched"))
    )
    # A column's match with itself counts its own values.
    own = F.max(F.when(F.col("i") == F.col("j"), F.col("matched")))
    pairs = pairs.withColumns({"distinct": own.over(Window.partitionBy("i")), "keys": own.over(Window.partitionBy("j"))})
    rows = reduce(DataFrame.union, [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("t"), "rows") for t, df in tables.items()])
    names = spark.createDataFrame([(i, t, c) for i, (t, c) in enumerate(columns)], "j int, t string, c string")
    keys = names.join(rows, "t").select("j", F.col("t").alias("KeyTable"), F.col("c").alias("KeyColumn"), "rows")
    named = names.select(F.col("j").alias("i"), F.col("t").alias("TableName"), F.col("c").alias("ColumnName"))
    found = pairs.join(keys, "j").join(named, "i").where("keys = rows AND TableName <> KeyTable")
    return found.where((F.col("matched") * 100 >= F.col("distinct") * covered) & (F.col("matched") * 100 >= F.col("keys") * used)).select(
        "TableName",
        "ColumnName",
        "KeyTable",
        "KeyColumn",
        F.col("distinct").alias("DistinctValues"),
        F.col("matched").alias("MatchedValues"),
        (F.col("matched") / F.col("distinct") * 100).alias("MatchedPercent"),
        (F.col("matched") / F.col("keys") * 100).alias("UsedPercent"),
    )
