"""Catalog table management: databases, managed tables, Hive text tables.

Databases that jobs create get an explicit location inside the job's run
folder, so managed tables never land on the leftovers of an earlier run and
the catalog stays the only owner of their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.functions.expressions import col, quote


def ensure_database(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Create database ``name`` unless it exists, with comment and properties."""
    if spark.catalog.databaseExists(name):
        return
    parts = [f"CREATE DATABASE IF NOT EXISTS {quote(name)}"]
    if comment is not None:
        parts.append("COMMENT " + _string_literal(comment))
    if location is not None:
        parts.append("LOCATION " + _string_literal(location))
    if properties:
        props = ", ".join(f"{_string_literal(k)} = {_string_literal(v)}" for k, v in properties.items())
        parts.append(f"WITH DBPROPERTIES ({props})")
    spark.sql(" ".join(parts))


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def save_managed_table(
    df: DataFrame,
    database: str,
    table: str,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Store ``df`` as managed table ``database.table``, replacing an earlier one."""
    name = qualified(database, table)
    df.write.format(fmt).mode("overwrite").saveAsTable(name)
    spark = df.sparkSession
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {name} IS {_string_literal(comment)}")
    if properties:
        props = ", ".join(f"{_string_literal(k)} = {_string_literal(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
    return name


def ddl_type(data_type: T.DataType) -> str:
    """A type as DDL text, with nested struct field names quoted."""
    if isinstance(data_type, T.StructType):
        return "struct<" + ", ".join(f"{quote(f.name)}: {ddl_type(f.dataType)}" for f in data_type.fields) + ">"
    if isinstance(data_type, T.ArrayType):
        return f"array<{ddl_type(data_type.elementType)}>"
    if isinstance(data_type, T.MapType):
        return f"map<{ddl_type(data_type.keyType)}, {ddl_type(data_type.valueType)}>"
    return data_type.simpleString()


def create_table_and_insert(
    df: DataFrame,
    database: str,
    table: str,
    location: str,
    keys: list[str] | None = None,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Declare a table by DDL at ``location`` and insert the rows of ``df``.

    The DDL names every column with its type, the format, the partition
    columns (stored last), a comment and properties; the rows are then
    inserted by position with ``insertInto``, each landing in its partition.
    The table is external: its files live at ``location``, and an earlier
    external table of the same name is unregistered first (its files are
    left where they are).  A managed table of that name is never replaced.
    """
    keys = keys or []
    spark = df.sparkSession
    name = qualified(database, table)
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} exists as a {kind} table; choose another name")
        spark.sql(f"DROP TABLE {name}")
    ordered = [f for f in df.schema.fields if f.name not in keys] + [df.schema[k] for k in keys]
    parts = [
        f"CREATE TABLE {name} (" + ", ".join(f"{quote(f.name)} {ddl_type(f.dataType)}" for f in ordered) + ")",
        f"USING {fmt}",
    ]
    if keys:
        parts.append("PARTITIONED BY (" + ", ".join(quote(k) for k in keys) + ")")
    parts.append("LOCATION " + _string_literal(location))
    if comment is not None:
        parts.append("COMMENT " + _string_literal(comment))
    if properties:
        props = ", ".join(f"{_string_literal(k)} = {_string_literal(v)}" for k, v in properties.items())
        parts.append(f"TBLPROPERTIES ({props})")
    spark.sql(" ".join(parts))
    rows = df.select(*[col(f.name) for f in ordered])
    # Each partition value's rows meet in one writer (a hot value is split),
    # so a folder gets few, large files instead of one per scan task.
    rows = rows.hint("rebalance", *[col(k) for k in keys]) if keys else rows
    rows.write.insertInto(name)
    return name


def hive_enabled(spark: SparkSession) -> bool:
    """Whether the session's catalog is a Hive metastore."""
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


# Hive's default text layout: fields separated by \x01, null written as \N.
FIELD_SEPARATOR = "\u0001"
NULL_TEXT = "\\N"
# Files whose quotes hold line breaks are read whole, each by one task: this bounds them.
FILE_ROWS = 1_000_000


def mark_null_text(c: Column) -> Column:
    """Text that reads like the null mark, with one backslash more."""
    return F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c)


def unmark_null_text(c: Column) -> Column:
    """Undo :func:`mark_null_text`."""
    return F.when(c.rlike(r"\A\\\\+N\z"), F.substr(c, F.lit(2))).otherwise(c)


def write_hive_text_table(df: DataFrame, database: str, table: str, location: str) -> DataFrame:
    """Store ``df`` as a text table with a column of text for each of its own, and return it scanned back.

    With a Hive catalog this is a real ``STORED AS TEXTFILE`` table.  Without
    one, the table is declared over files with the same separator and null
    mark, where quotes keep "" apart from null and hold line breaks.  SQL finds
    the values themselves; only text that is itself a null mark (``\\N``) has one
    backslash more there.  An earlier table of that name leaves the catalog, and
    its files stay.
    """
    spark = df.sparkSession
    name = qualified(database, table)
    text = [col(c).cast("string").alias(c) for c in df.columns]
    columns = ", ".join(f"{quote(c)} STRING" for c in df.columns)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if hive_enabled(spark):
        spark.sql(
            f"CREATE TABLE {name} ({columns}) ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\001' "
            "ESCAPED BY '\\\\' STORED AS TEXTFILE"
        )
        df.select(*text).write.mode("overwrite").insertInto(name)
        return spark.table(name)
    options = {"sep": FIELD_SEPARATOR, "nullValue": NULL_TEXT, "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxRecordsPerFile": str(FILE_ROWS)}
    listed = ", ".join(f"{_string_literal(k)} {_string_literal(v)}" for k, v in options.items())
    spark.sql(f"CREATE TABLE {name} ({columns}) USING csv OPTIONS ({listed}) LOCATION {_string_literal(location)}")
    df.select(*[mark_null_text(c) for c in text]).write.insertInto(name)
    return spark.table(name).select(*[unmark_null_text(col(c)).alias(c) for c in df.columns])
