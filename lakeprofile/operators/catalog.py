"""Catalog dictionary: which databases, tables and columns exist.

Catalog listings are metadata held by the session catalog; they are turned
into DataFrames with explicit schemas (their size follows the number of
catalog objects, not the data).  Row counts of tables are the only data
work: one union of per-table counts, run as one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.functions.expressions import quote

DATABASE_SCHEMA = "name string, description string, locationUri string"
TABLE_SCHEMA = "name string, database string, description string, tableType string, isTemporary boolean"
COLUMN_SCHEMA = (
    "colName string, Coldescription string, dataType string, nullable boolean, isPartition boolean, "
    "isBucket boolean, ColdatabaseName string, ColTableName string, Colimportance bigint"
)
TABLE_COLUMN_SCHEMA = (
    "name string, description string, dataType string, nullable boolean, isPartition boolean, isBucket boolean"
)
DESCRIBE_LABELS = {
    "Namespace Name": "databaseName",
    "Comment": "description",
    "Location": "location",
    "Properties": "Properties",
}


def database_names(spark: SparkSession, only: list[str] | None = None) -> list[str]:
    names = [d.name for d in spark.catalog.listDatabases()]
    return [n for n in names if only is None or n in only]


def databases(spark: SparkSession, only: list[str] | None = None) -> DataFrame:
    """``name, description, locationUri`` of each database."""
    rows = [
        (d.name, d.description, d.locationUri)
        for d in spark.catalog.listDatabases()
        if only is None or d.name in only
    ]
    return spark.createDataFrame(rows, DATABASE_SCHEMA)


def describe_database(spark: SparkSession, name: str) -> DataFrame:
    """``DESCRIBE DATABASE EXTENDED`` as one wide row, picked by label."""
    info = spark.sql(f"DESCRIBE DATABASE EXTENDED {quote(name)}")
    labels = list(DESCRIBE_LABELS)
    wide = info.where(F.col("info_name").isin(*labels)).groupBy().pivot("info_name", labels).agg(F.first("info_value"))
    return wide.select(*[F.col(quote(k)).alias(v) for k, v in DESCRIBE_LABELS.items()])


def _table_rows(spark: SparkSession, only: list[str] | None, temporary: bool) -> list[tuple]:
    rows = {}
    for db in database_names(spark, only):
        for t in spark.catalog.listTables(db):
            if t.isTemporary and not temporary:
                continue
            database = None if t.isTemporary else (t.namespace[0] if t.namespace else db)
            # Temporary views are listed under every database; keep each once.
            rows[(database, t.name)] = (t.name, database, t.description, t.tableType, t.isTemporary)
    return list(rows.values())


def tables(spark: SparkSession, only: list[str] | None = None, temporary: bool = False) -> DataFrame:
    """Tables of the databases (temporary views too with ``temporary``), each once."""
    return spark.createDataFrame(_table_rows(spark, only, temporary), TABLE_SCHEMA)


def databases_extended(spark: SparkSession, only: list[str] | None = None) -> DataFrame:
    """Each database with description, location, properties, table count, importance.

    Temporary views do not count towards ``TablesNb``.
    """
    names = database_names(spark, only)
    if not names:
        return spark.createDataFrame(
            [], "databaseName string, description string, location string, Properties string, TablesNb bigint, importance bigint"
        )
    described = describe_database(spark, names[0])
    for n in names[1:]:
        described = described.unionByName(describe_database(spark, n))
    counts = spark.createDataFrame(
        [
            (db, sum(1 for t in spark.catalog.listTables(db) if not t.isTemporary))
            for db in names
        ],
        "databaseName string, TablesNb bigint",
    )
    return described.join(counts, "databaseName", "left").select(
        "databaseName",
        "description",
        "location",
        "Properties",
        F.coalesce(F.col("TablesNb"), F.lit(0)).cast("long").alias("TablesNb"),
        F.lit(1).cast("long").alias("importance"),
    )


def table_stats(spark: SparkSession, only: list[str] | None = None) -> DataFrame:
    """Each table once, with exact row count, column count and importance.

    All row counts run as one plan: every table's rows are tagged with the
    table's name (no column is read), the tagged scans are unioned and
    grouped once, so partial counts per task are the only rows shuffled.
    A table without rows keeps its listing row with a count of 0.
    """
    rows = _table_rows(spark, only, temporary=False)
    listing = spark.createDataFrame(
        [r + (len(spark.table(f"{quote(r[1])}.{quote(r[0])}").columns),) for r in rows],
        TABLE_SCHEMA + ", columnCount bigint",
    )
    out = ["name", "database", "description", "tableType", "isTemporary"]
    if not rows:
        return listing.select(*out, F.lit(None).cast("long").alias("rowCount"), "columnCount", F.lit(1).cast("long").alias("importance"))
    tagged = None
    for name, db, *_ in rows:
        one = spark.table(f"{quote(db)}.{quote(name)}").select(F.lit(db).alias("database"), F.lit(name).alias("name"))
        tagged = one if tagged is None else tagged.unionByName(one)
    counts = tagged.groupBy("database", "name").agg(F.count(F.lit(1)).alias("rowCount"))
    # One listing row per catalog table: the broadcast is bounded by the catalog's size.
    return counts.join(F.broadcast(listing), ["database", "name"], "right").select(
        *out,
        F.coalesce(F.col("rowCount"), F.lit(0)).cast("long").alias("rowCount"),
        "columnCount",
        F.lit(1).cast("long").alias("importance"),
    )


def all_columns(spark: SparkSession, only: list[str] | None = None) -> DataFrame:
    """Every column of every table, tagged with database, table and importance."""
    rows = []
    for db in database_names(spark, only):
        for t in spark.catalog.listTables(db):
            if t.isTemporary:
                continue
            for c in spark.catalog.listColumns(f"{quote(db)}.{quote(t.name)}"):
                rows.append(
                    (c.name, c.description, c.dataType, c.nullable, c.isPartition, c.isBucket, db, t.name, 1)
                )
    return spark.createDataFrame(rows, COLUMN_SCHEMA).dropDuplicates(["ColdatabaseName", "ColTableName", "colName"])


def columns(spark: SparkSession, table: str) -> DataFrame:
    """``name, description, dataType, nullable, isPartition, isBucket`` of one table or view."""
    rows = [
        (c.name, c.description, c.dataType, c.nullable, c.isPartition, c.isBucket)
        for c in spark.catalog.listColumns(table)
    ]
    return spark.createDataFrame(rows, TABLE_COLUMN_SCHEMA)


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Extended table metadata as ``col_name, data_type, comment`` rows."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}")


def catalog_counts(spark: SparkSession) -> DataFrame:
    """``DBNB, TablesNB``: databases, and tables over all of them (no temporary views)."""
    dbs = database_names(spark)
    n_tables = sum(1 for db in dbs for t in spark.catalog.listTables(db) if not t.isTemporary)
    return spark.createDataFrame([(len(dbs), n_tables)], "DBNB bigint, TablesNB bigint")


def file_dictionary(spark: SparkSession, sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per data file of the given sources.

    ``FileName`` (base name before its first dot), ``FileType`` (after its
    last dot), ``ColumnNumber``, ``LinesNumber`` (rows), ``URI`` and
    ``creation_date`` (the day of cataloguing).  Every source's rows are
    tagged with their file (no data column is read), the tagged scans are
    unioned and grouped once, so partial counts per task are all that is
    shuffled.  The files that Spark lists for a source are added with no rows
    each, so that a file without rows has its line too.
    """
    # The listing writes local files as file:///path, the scans as file:/path.
    listed = [(uri.replace(":///", ":/", 1), uri.rpartition("/")[2], len(df.columns), 0) for _, df in sources for uri in df.inputFiles()]
    tagged = spark.createDataFrame(listed, "URI string, f string, ColumnNumber int, line int")
    for _, df in sources:
        one = df.select(
            F.col("_metadata.file_path").alias("URI"),
            F.col("_metadata.file_name").alias("f"),
            F.lit(len(df.columns)).alias("ColumnNumber"),
            F.lit(1).alias("line"),
        )
        tagged = tagged.unionByName(one)
    out = tagged.groupBy("URI", "f", "ColumnNumber").agg(F.sum("line").alias("LinesNumber"))
    return out.select(
        F.substring_index("f", ".", 1).alias("FileName"),
        F.substring_index("f", ".", -1).alias("FileType"),
        F.col("ColumnNumber").cast(T.IntegerType()).alias("ColumnNumber"),
        F.col("LinesNumber").cast("long").alias("LinesNumber"),
        "URI",
        F.current_date().alias("creation_date"),
    )
