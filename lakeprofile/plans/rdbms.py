"""Relational dictionary jobs.

Each job takes the ``information_schema`` views from a provider.  Given a
data folder, the views are the stored copies ``is_schemata``, ``is_tables``
and so on; pass ``views=jdbc_views(spark, url, user, password)`` to read a
live database instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprofile.operators import rdbms
from lakeprofile.plans.common import default_sink, load, settle
from lakeprofile.sources.messages import MessageSink, encode_json, publish_json

DEFAULT_DATABASE = "Archive 2019"
DEFAULT_CONSTRAINT_DATABASE = "ledger"
DEFAULT_TABLE = ("warehouse_ops", "shift_000000")


def stored_views(spark: SparkSession, data_dir: str) -> rdbms.Views:
    """Views served from the copies stored in ``data_dir``."""
    return rdbms.table_views(lambda name: load(spark, data_dir, name))


def _views(spark: SparkSession, data_dir: str, views: rdbms.Views | None) -> rdbms.Views:
    return views if views is not None else stored_views(spark, data_dir)


def rdbms_databases(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """User databases with catalog and default character set."""
    return rdbms.databases(_views(spark, data_dir, views))


def rdbms_tables(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Every user table and view with all TABLES attributes."""
    return rdbms.tables(_views(spark, data_dir, views))


def rdbms_columns(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Column dictionary of all user tables."""
    return rdbms.columns(_views(spark, data_dir, views))


def rdbms_constraints(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Constraint dictionary of the user tables."""
    return rdbms.constraints(_views(spark, data_dir, views))


def rdbms_key_columns(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Key columns of the user tables with their foreign-key targets."""
    return rdbms.key_columns(_views(spark, data_dir, views))


def rdbms_tables_of_database(
    spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, views: rdbms.Views | None = None
) -> DataFrame:
    """Tables of one named database."""
    return rdbms.tables_of_database(_views(spark, data_dir, views), database)


def rdbms_columns_of_table(
    spark: SparkSession,
    data_dir: str,
    database: str = DEFAULT_TABLE[0],
    table: str = DEFAULT_TABLE[1],
    views: rdbms.Views | None = None,
) -> DataFrame:
    """Columns of one named table."""
    return rdbms.columns_of_table(_views(spark, data_dir, views), database, table)


def rdbms_constraints_of_database(
    spark: SparkSession,
    data_dir: str,
    database: str = DEFAULT_CONSTRAINT_DATABASE,
    views: rdbms.Views | None = None,
) -> DataFrame:
    """Constraints of one named database."""
    return rdbms.constraints_of_database(_views(spark, data_dir, views), database)


def rdbms_constraints_of_table(
    spark: SparkSession,
    data_dir: str,
    database: str = DEFAULT_TABLE[0],
    table: str = DEFAULT_TABLE[1],
    views: rdbms.Views | None = None,
) -> DataFrame:
    """Constraints of one named table."""
    return rdbms.constraints_of_table(_views(spark, data_dir, views), database, table)


def rdbms_index_statistics(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Indexed columns of the non-system tables."""
    return rdbms.index_statistics(_views(spark, data_dir, views))


def rdbms_table_storage(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Storage profile of each user table."""
    return rdbms.table_storage(_views(spark, data_dir, views))


def rdbms_column_precision(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Precision profile of every column."""
    return rdbms.column_precision(_views(spark, data_dir, views))


def rdbms_sessions(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Threads working in a user database."""
    return rdbms.sessions(_views(spark, data_dir, views))


def rdbms_foreign_keys(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Foreign keys with the unique constraint they reference."""
    return rdbms.foreign_keys(_views(spark, data_dir, views))


def rdbms_dictionary_harvest(
    spark: SparkSession,
    data_dir: str,
    views: rdbms.Views | None = None,
    sink: MessageSink | None = None,
) -> DataFrame:
    """Publish the constraint, database, table and column dictionaries.

    Returns the constraint messages (``key`` = table name, ``value`` = the
    row as JSON).
    """
    v = _views(spark, data_dir, views)
    sink = default_sink(spark, "rdbms_dictionary_harvest", sink)
    messages = settle(encode_json(rdbms.constraints(v), "tableName"))
    sink.publish(messages, "datadictionarySQLAllConstraints")
    publish_json(rdbms.databases(v), sink, "datadictionarySQLDatabases", "databaseName")
    publish_json(rdbms.tables(v), sink, "datadictionarySQLTables", "TABLE_NAME")
    publish_json(rdbms.columns(v), sink, "datadictionarySQLColumns", "tableName")
    return messages


def rdbms_files(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Tablespace data files with identity, size and time attributes."""
    return rdbms.files(_views(spark, data_dir, views))


def rdbms_file_extents(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Tablespace files by extents, growth and status."""
    return rdbms.file_extents(_views(spark, data_dir, views))


def rdbms_user_privileges(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Each user's privileges and whether they can grant them."""
    return rdbms.user_privileges(_views(spark, data_dir, views))


def rdbms_object_privileges(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Each user's privileges with the column grants of the same catalog."""
    return rdbms.object_privileges(_views(spark, data_dir, views))


def rdbms_triggers(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Triggers with event, action and collation attributes."""
    return rdbms.triggers(_views(spark, data_dir, views))


def rdbms_trigger_actions(spark: SparkSession, data_dir: str, views: rdbms.Views | None = None) -> DataFrame:
    """Order, condition, statement, timing and definer of each trigger's action."""
    return rdbms.trigger_actions(_views(spark, data_dir, views))
