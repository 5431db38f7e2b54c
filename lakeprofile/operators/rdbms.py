"""Relational dictionary: what a relational database holds.

Each dictionary is a projection, filter or join of the database's
``information_schema`` views.  The views come from a :class:`Views`
provider: over JDBC in production (each view is a JDBC scan, so simple
filters are pushed into the database), or from tables that hold copies of
the views.  Names are compared as values with column predicates, never
spliced into SQL text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# System schemas of a MySQL-like server.
SYSTEM_SCHEMAS = ("information_schema", "mysql", "performance_schema", "sys")
# The same, plus the administration tool's own schema.
SYSTEM_SCHEMAS_AND_TOOLS = SYSTEM_SCHEMAS + ("phpmyadmin",)

Views = Callable[[str], DataFrame]


def jdbc_views(
    spark: SparkSession,
    url: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    **options: str,
) -> Views:
    """``information_schema`` views read over a JDBC connection."""

    def view(name: str) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"information_schema.{name}")
        if user is not None:
            reader = reader.option("user", user)
        if password is not None:
            reader = reader.option("password", password)
        if driver is not None:
            reader = reader.option("driver", driver)
        return reader.options(**options).load()

    return view


def run_query(
    spark: SparkSession,
    url: str,
    query: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    **options: str,
) -> DataFrame:
    """Run the caller's SQL inside the database and return its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    return reader.options(**options).load()


# Copies of the views kept as tables, by view name.
TABLE_COPIES = {
    "SCHEMATA": "is_schemata",
    "FILES": "is_files",
    "USER_PRIVILEGES": "is_user_privileges",
    "COLUMN_PRIVILEGES": "is_column_privileges",
    "TRIGGERS": "is_triggers",
    "TABLES": "is_tables",
    "COLUMNS": "is_columns",
    "TABLE_CONSTRAINTS": "is_constraints",
    "KEY_COLUMN_USAGE": "is_key_usage",
    "STATISTICS": "is_statistics",
    "PROCESSLIST": "is_processlist",
}


def table_views(read: Callable[[str], DataFrame]) -> Views:
    """Views served from stored copies: ``read(table_name)`` gives a copy."""

    def view(name: str) -> DataFrame:
        if name not in TABLE_COPIES:
            raise KeyError(f"no stored copy of information_schema.{name}")
        return read(TABLE_COPIES[name])

    return view


def user_schema(schema: Column, system: tuple[str, ...] = SYSTEM_SCHEMAS_AND_TOOLS) -> Column:
    """True for a non-null schema outside ``system`` (a NOT IN: null is dropped)."""
    return schema.isNotNull() & ~schema.isin(*system)


def _limit(df: DataFrame, limit: int | None, order: list[str]) -> DataFrame:
    return df.orderBy(*order).limit(limit) if limit is not None else df


def databases(views: Views) -> DataFrame:
    """User databases with their catalog and default character set."""
    s = views("SCHEMATA")
    return s.where(user_schema(F.col("SCHEMA_NAME"))).select(
        F.col("CATALOG_NAME").alias("catalogName"),
        F.col("SCHEMA_NAME").alias("databaseName"),
        F.col("DEFAULT_CHARACTER_SET_NAME").alias("caracterStyle"),
    )


def tables(views: Views) -> DataFrame:
    """Every user table and view with all attributes of TABLES."""
    return views("TABLES").where(user_schema(F.col("TABLE_SCHEMA")))


def columns(views: Views, limit: int | None = None) -> DataFrame:
    """Column dictionary of all user tables (optionally the first ``limit`` in order)."""
    c = views("COLUMNS").where(user_schema(F.col("TABLE_SCHEMA")))
    out = c.select(
        F.col("TABLE_SCHEMA").alias("databaseName"),
        F.col("TABLE_NAME").alias("tableName"),
        F.col("COLUMN_NAME").alias("columnName"),
        F.col("ORDINAL_POSITION").alias("ordinalPosition"),
        F.col("COLUMN_DEFAULT").alias("defaultColumn"),
        F.col("IS_NULLABLE").alias("nullable"),
        F.col("DATA_TYPE").alias("dataType"),
        F.col("CHARACTER_MAXIMUM_LENGTH").alias("maxLength"),
        F.col("COLUMN_TYPE").alias("columnType"),
        F.col("COLUMN_KEY").alias("columnKey"),
        F.col("COLUMN_COMMENT").alias("comment"),
        F.col("IS_GENERATED").alias("AutoGenerated"),
    )
    return _limit(out, limit, ["databaseName", "tableName", "ordinalPosition"])


def constraints(views: Views) -> DataFrame:
    """Each user-table constraint with the columns it covers.

    TABLE_CONSTRAINTS is left-joined to KEY_COLUMN_USAGE on schema, table and
    constraint name, so a CHECK constraint keeps one row with null column;
    repeated rows are kept once.
    """
    tc = views("TABLE_CONSTRAINTS").where(user_schema(F.col("TABLE_SCHEMA")))
    kcu = views("KEY_COLUMN_USAGE").select(
        F.col("TABLE_SCHEMA").alias("k_schema"),
        F.col("TABLE_NAME").alias("k_table"),
        F.col("CONSTRAINT_NAME").alias("k_name"),
        "COLUMN_NAME",
        "ORDINAL_POSITION",
    )
    on = (
        (tc["TABLE_SCHEMA"] == kcu["k_schema"])
        & (tc["TABLE_NAME"] == kcu["k_table"])
        & (tc["CONSTRAINT_NAME"] == kcu["k_name"])
    )
    return (
        tc.join(kcu, on, "left")
        .select(
            F.col("CONSTRAINT_SCHEMA").alias("constrainDB"),
            F.col("CONSTRAINT_NAME").alias("constraintName"),
            F.col("TABLE_SCHEMA").alias("databaseName"),
            F.col("TABLE_NAME").alias("tableName"),
            F.col("CONSTRAINT_TYPE").alias("constraintType"),
            F.col("COLUMN_NAME").alias("columnName"),
            F.col("ORDINAL_POSITION").alias("ordinalPosition"),
        )
        .distinct()
    )


def key_columns(views: Views) -> DataFrame:
    """Every key column of the user tables and, for foreign keys, its target."""
    k = views("KEY_COLUMN_USAGE").where(user_schema(F.col("TABLE_SCHEMA")))
    return k.select(
        F.col("CONSTRAINT_CATALOG").alias("constraintCatalog"),
        F.col("CONSTRAINT_SCHEMA").alias("databaseName"),
        F.col("CONSTRAINT_NAME").alias("constraintName"),
        F.col("TABLE_NAME").alias("tableName"),
        F.col("COLUMN_NAME").alias("columnName"),
        F.col("ORDINAL_POSITION").alias("ordinalPosition"),
        "POSITION_IN_UNIQUE_CONSTRAINT",
        "REFERENCED_TABLE_SCHEMA",
        "REFERENCED_TABLE_NAME",
        "REFERENCED_COLUMN_NAME",
    )


def tables_of_database(views: Views, database: str) -> DataFrame:
    """TABLES rows of one user schema; a system schema gives no rows."""
    t = views("TABLES")
    return t.where((F.col("TABLE_SCHEMA") == F.lit(database)) & user_schema(F.col("TABLE_SCHEMA")))


def columns_of_table(views: Views, database: str, table: str) -> DataFrame:
    """COLUMNS rows of one table (system schemas allowed)."""
    c = views("COLUMNS")
    return c.where((F.col("TABLE_SCHEMA") == F.lit(database)) & (F.col("TABLE_NAME") == F.lit(table)))


def constraints_of_database(views: Views, database: str) -> DataFrame:
    """TABLE_CONSTRAINTS rows of one schema."""
    return views("TABLE_CONSTRAINTS").where(F.col("TABLE_SCHEMA") == F.lit(database))


def constraints_of_table(views: Views, database: str, table: str) -> DataFrame:
    """TABLE_CONSTRAINTS rows of one table."""
    tc = views("TABLE_CONSTRAINTS")
    return tc.where((F.col("TABLE_SCHEMA") == F.lit(database)) & (F.col("TABLE_NAME") == F.lit(table)))


def index_statistics(views: Views) -> DataFrame:
    """Indexed columns of non-system tables: uniqueness, position, cardinality, type."""
    s = views("STATISTICS").where(user_schema(F.col("TABLE_SCHEMA"), SYSTEM_SCHEMAS))
    return s.select(
        F.col("TABLE_SCHEMA").alias("databaseName"),
        "TABLE_NAME",
        "COLUMN_NAME",
        "NON_UNIQUE",
        "INDEX_NAME",
        F.col("SEQ_IN_INDEX").alias("sequenceIndex"),
        "COLLATION",
        "CARDINALITY",
        "SUB_PART",
        "PACKED",
        "NULLABLE",
        "INDEX_TYPE",
    )


def table_storage(views: Views) -> DataFrame:
    """Storage profile of each user table: format, rows, lengths, free space."""
    t = views("TABLES").where(user_schema(F.col("TABLE_SCHEMA")))
    return t.select(
        F.col("TABLE_SCHEMA").alias("databaseName"),
        F.col("TABLE_NAME").alias("tableName"),
        F.col("ROW_FORMAT").alias("rowFormat"),
        F.col("TABLE_ROWS").alias("rowsNumber"),
        "AVG_ROW_LENGTH",
        "MAX_DATA_LENGTH",
        "INDEX_LENGTH",
        "DATA_FREE",
        F.col("TABLE_COLLATION").alias("collationType"),
        "CHECKSUM",
        "MAX_INDEX_LENGTH",
    )


def column_precision(views: Views) -> DataFrame:
    """Precision profile of every column, system schemas included."""
    c = views("COLUMNS")
    return c.select(
        F.col("TABLE_SCHEMA").alias("databaseName"),
        F.col("TABLE_NAME").alias("tableName"),
        F.col("COLUMN_NAME").alias("columnName"),
        F.col("ORDINAL_POSITION").alias("ordinalPosition"),
        F.col("CHARACTER_OCTET_LENGTH").alias("characterLength"),
        F.col("NUMERIC_PRECISION").alias("numericPrecision"),
        F.col("NUMERIC_SCALE").alias("numericScale"),
        F.col("DATETIME_PRECISION").alias("datetimePrecision"),
        F.col("CHARACTER_SET_NAME").alias("characterType"),
        F.col("COLLATION_NAME").alias("collactionType"),
        F.col("CHARACTER_MAXIMUM_LENGTH").alias("maxLength"),
    )


def sessions(views: Views) -> DataFrame:
    """Server threads working in a user database (null database dropped)."""
    return views("PROCESSLIST").where(user_schema(F.col("DB"), SYSTEM_SCHEMAS))


def foreign_keys(views: Views) -> DataFrame:
    """Foreign keys with the unique constraint they reference.

    Read from REFERENTIAL_CONSTRAINTS when the database provides it.
    Otherwise derived from TABLE_CONSTRAINTS and KEY_COLUMN_USAGE: the
    referenced constraint is the primary key (else a unique key) of the
    referenced table that covers the referenced column; the match option and
    the update and delete rules are then unknown (null).
    """
    try:
        rc = views("REFERENTIAL_CONSTRAINTS")
    except KeyError:
        rc = None
    if rc is not None:
        return (
            rc.where(user_schema(F.col("CONSTRAINT_SCHEMA")))
            .select(
                "CONSTRAINT_CATALOG",
                "CONSTRAINT_SCHEMA",
                "CONSTRAINT_NAME",
                "UNIQUE_CONSTRAINT_CATALOG",
                "UNIQUE_CONSTRAINT_SCHEMA",
                "UNIQUE_CONSTRAINT_NAME",
                "MATCH_OPTION",
                "UPDATE_RULE",
                "DELETE_RULE",
                "TABLE_NAME",
                "REFERENCED_TABLE_NAME",
            )
            .distinct()
        )
    tc = views("TABLE_CONSTRAINTS")
    kcu = views("KEY_COLUMN_USAGE")
    fk = kcu.join(
        tc.where(F.col("CONSTRAINT_TYPE") == "FOREIGN KEY").select(
            "CONSTRAINT_SCHEMA", "CONSTRAINT_NAME", "TABLE_SCHEMA", "TABLE_NAME"
        ),
        ["CONSTRAINT_SCHEMA", "CONSTRAINT_NAME", "TABLE_SCHEMA", "TABLE_NAME"],
    ).where(user_schema(F.col("CONSTRAINT_SCHEMA")))
    # A foreign key refers to the unique key over the same columns in the same order.
    columns = lambda name: F.transform(F.array_sort(F.collect_list(F.struct("ORDINAL_POSITION", name))), lambda x: x.getField(name))
    own = ["CONSTRAINT_CATALOG", "CONSTRAINT_SCHEMA", "CONSTRAINT_NAME", "TABLE_NAME", "REFERENCED_TABLE_NAME"]
    referring = fk.groupBy(*own, "REFERENCED_TABLE_SCHEMA").agg(columns("REFERENCED_COLUMN_NAME").alias("columns"))
    keyed = ["CONSTRAINT_SCHEMA", "CONSTRAINT_NAME", "TABLE_SCHEMA", "TABLE_NAME"]
    unique = tc.where(F.col("CONSTRAINT_TYPE").isin("PRIMARY KEY", "UNIQUE")).select(*keyed, "CONSTRAINT_TYPE")
    unique_keys = (
        kcu.join(unique, keyed)
        .groupBy("CONSTRAINT_CATALOG", *keyed, "CONSTRAINT_TYPE")
        .agg(columns("COLUMN_NAME").alias("columns"))
        .select(
            F.col("TABLE_SCHEMA").alias("REFERENCED_TABLE_SCHEMA"),
            F.col("TABLE_NAME").alias("REFERENCED_TABLE_NAME"),
            "columns",
            F.col("CONSTRAINT_CATALOG").alias("u_catalog"),
            F.col("CONSTRAINT_SCHEMA").alias("u_schema"),
            F.col("CONSTRAINT_NAME").alias("u_name"),
            (F.col("CONSTRAINT_TYPE") == "PRIMARY KEY").alias("u_primary"),
        )
    )
    best = F.max_by(
        F.struct("u_catalog", "u_schema", "u_name"),
        F.struct(F.col("u_primary").cast("int"), F.col("u_name")),
    )
    matched = referring.join(unique_keys, ["REFERENCED_TABLE_SCHEMA", "REFERENCED_TABLE_NAME", "columns"], "left")
    grouped = matched.groupBy(*own).agg(best.alias("u"))
    return grouped.select(
        "CONSTRAINT_CATALOG",
        "CONSTRAINT_SCHEMA",
        "CONSTRAINT_NAME",
        F.col("u.u_catalog").alias("UNIQUE_CONSTRAINT_CATALOG"),
        F.col("u.u_schema").alias("UNIQUE_CONSTRAINT_SCHEMA"),
        F.col("u.u_name").alias("UNIQUE_CONSTRAINT_NAME"),
        F.lit(None).cast("string").alias("MATCH_OPTION"),
        F.lit(None).cast("string").alias("UPDATE_RULE"),
        F.lit(None).cast("string").alias("DELETE_RULE"),
        "TABLE_NAME",
        "REFERENCED_TABLE_NAME",
    )


def user_privileges(views: Views) -> DataFrame:
    """Each user's privileges and whether they can grant them."""
    up = views("USER_PRIVILEGES")
    return up.select(
        F.col("GRANTEE").alias("user"),
        F.col("TABLE_CATALOG").alias("tableCatalog"),
        F.col("PRIVILEGE_TYPE").alias("previlegeType"),
        F.col("IS_GRANTABLE").alias("grantable"),
    )


def object_privileges(views: Views) -> DataFrame:
    """User privileges joined to the column grants of the same catalog and grantee."""
    up = views("USER_PRIVILEGES")
    cp = views("COLUMN_PRIVILEGES").select(
        F.col("GRANTEE").alias("c_grantee"),
        F.col("TABLE_CATALOG").alias("c_catalog"),
        "TABLE_SCHEMA",
        "TABLE_NAME",
        "COLUMN_NAME",
    )
    on = (up["GRANTEE"] == cp["c_grantee"]) & (up["TABLE_CATALOG"] == cp["c_catalog"])
    return up.join(cp, on, "left").select(
        F.col("GRANTEE").alias("User"),
        F.col("PRIVILEGE_TYPE").alias("privilege"),
        F.col("IS_GRANTABLE").alias("grantable"),
        F.col("TABLE_CATALOG").alias("TableCatalog"),
        "TABLE_SCHEMA",
        F.col("TABLE_NAME").alias("tableName"),
        F.col("COLUMN_NAME").alias("ObjectName"),
    )


def triggers(views: Views, limit: int | None = None) -> DataFrame:
    """Triggers with event, action and collation attributes."""
    t = views("TRIGGERS")
    cols = [
        "TRIGGER_CATALOG", "TRIGGER_SCHEMA", "TRIGGER_NAME", "EVENT_MANIPULATION", "EVENT_OBJECT_CATALOG",
        "EVENT_OBJECT_SCHEMA", "EVENT_OBJECT_TABLE", "ACTION_ORDER", "ACTION_CONDITION", "ACTION_STATEMENT",
        "ACTION_ORIENTATION", "ACTION_TIMING", "ACTION_REFERENCE_OLD_TABLE", "ACTION_REFERENCE_NEW_TABLE",
        "ACTION_REFERENCE_OLD_ROW", "ACTION_REFERENCE_NEW_ROW", "CREATED", "SQL_MODE", "DEFINER",
        "CHARACTER_SET_CLIENT", "COLLATION_CONNECTION",
    ]
    return _limit(t.select(*cols), limit, ["TRIGGER_SCHEMA", "TRIGGER_NAME"])


def trigger_actions(views: Views) -> DataFrame:
    """Trigger actions: order, condition, statement, timing and definer."""
    t = views("TRIGGERS")
    return t.select(
        "TRIGGER_SCHEMA", "TRIGGER_NAME", "EVENT_MANIPULATION", "EVENT_OBJECT_SCHEMA", "EVENT_OBJECT_TABLE",
        "ACTION_ORDER", "ACTION_CONDITION", "ACTION_STATEMENT", "ACTION_ORIENTATION", "ACTION_TIMING",
        "ACTION_REFERENCE_OLD_ROW", "ACTION_REFERENCE_NEW_ROW", "CREATED", "DEFINER",
    )


def files(views: Views) -> DataFrame:
    """Tablespace data files outside the system schemas: identity, size, time."""
    f = views("FILES").where(user_schema(F.col("TABLE_SCHEMA"), SYSTEM_SCHEMAS))
    return f.select(
        "FILE_ID", "FILE_NAME", "FILE_TYPE", "TABLESPACE_NAME", "TABLE_CATALOG", "TABLE_SCHEMA", "TABLE_NAME",
        "LOGFILE_GROUP_NAME", "LOGFILE_GROUP_NUMBER", "ENGINE", "FULLTEXT_KEYS", "DELETED_ROWS", "UPDATE_COUNT",
        "FREE_EXTENTS", "TOTAL_EXTENTS", "EXTENT_SIZE", "INITIAL_SIZE", "MAXIMUM_SIZE", "AUTOEXTEND_SIZE",
        "CREATION_TIME", "LAST_UPDATE_TIME", "LAST_ACCESS_TIME", "RECOVER_TIME", "TRANSACTION_COUNTER",
        "VERSION", "ROW_FORMAT", "TABLE_ROWS", "AVG_ROW_LENGTH", "DATA_LENGTH",
    )


def file_extents(views: Views) -> DataFrame:
    """Tablespace files by extents, growth and status."""
    f = views("FILES").where(user_schema(F.col("TABLE_SCHEMA"), SYSTEM_SCHEMAS))
    return f.select(
        "FILE_ID", "FILE_NAME", "FILE_TYPE", "TABLESPACE_NAME", "TABLE_SCHEMA", "TABLE_NAME", "ENGINE",
        "FREE_EXTENTS", "TOTAL_EXTENTS", "EXTENT_SIZE", "INITIAL_SIZE", "MAXIMUM_SIZE", "AUTOEXTEND_SIZE",
        "DATA_FREE", "STATUS", "EXTRA", "CREATION_TIME", "LAST_UPDATE_TIME", "CHECKSUM", "CREATE_TIME",
        "UPDATE_TIME", "CHECK_TIME", "MAX_DATA_LENGTH", "INDEX_LENGTH", "DATA_LENGTH",
    )
