"""Merge the small files of a stored table's partitions.

The merged files of a partition are written to a new folder, checked, and then
the catalog is told that the partition lies there.  That switch is one step for
each partition: whenever the job stops, a partition is wholly old or wholly
new, and no row is lost or repeated.  The files that were merged stay where
they are, as readers may still have them open; their owner may remove them.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeprofile.functions.expressions import col, quote
from lakeprofile.work import fresh_name

MEGABYTE = 1 << 20


def stored_files(table: DataFrame, key: str) -> DataFrame:
    """Each data file of a partitioned table: its partition, ``path``, ``bytes`` and ``rows``.

    Only file footers are read, as no data column is asked for.
    """
    located = table.select(col(key).alias(key), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
    return located.groupBy(col(key), "path", "bytes").agg(F.count(F.lit(1)).alias("rows"))


def partition_files(table: DataFrame, key: str, limit: int) -> DataFrame:
    """Per partition: ``files``, ``rows``, the number and bytes of files below ``limit``, and its folder."""
    small = F.col("bytes") < limit
    return stored_files(table, key).groupBy(col(key)).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").alias("rows"),
        F.count_if(small).alias("small"),
        F.coalesce(F.sum(F.when(small, F.col("bytes"))), F.lit(0)).alias("small_bytes"),
        F.regexp_replace(F.min("path"), "/[^/]*$", "").alias("folder"),
    )


def _uri(path: str) -> str:
    """A file's address as Arrow takes it; Spark writes local ones with one slash."""
    return f"file://{path[5:]}" if path.startswith("file:/") and not path.startswith("file://") else path


def copy_files(pairs: DataFrame) -> int:
    """Copy each file ``source`` to ``target`` byte for byte; the number copied.

    A copy gets its name when it is complete, so a task may run again.
    """

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, target in zip(*[c.to_pylist() for c in batch.columns]):
                held, found = fs.FileSystem.from_uri(_uri(source))
                store, place = fs.FileSystem.from_uri(_uri(target))
                folder = place.rpartition("/")[0]
                partial = f"{folder}/_{uuid.uuid4().hex}"
                store.create_dir(folder, recursive=True)
                with held.open_input_stream(found, compression=None) as read, store.open_output_stream(partial, compression=None) as out:
                    shutil.copyfileobj(read, out, 8 * MEGABYTE)
                store.move(partial, place)
                yield pa.record_batch({"n": [1]})

    return pairs.select("source", "target").mapInArrow(copy, "n long").count()


def _merge(table: DataFrame, key: str, chosen: DataFrame, limit: int, folder: str) -> None:
    """Write the small files of the chosen partitions as few larger ones below ``folder``.

    A partition gets one file for each 1.25 ``limit`` bytes, or a single one.
    """
    files = F.greatest(F.floor(F.col("small_bytes") / (1.25 * limit)), F.lit(1))
    wanted = chosen.select(col(key).alias("__key"), files.alias("__files"))
    # Rows are dealt by where they are stored: evenly, and alike if a task runs again.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    small = table.select("*", place.alias("__place"), F.col("_metadata.file_size").alias("__bytes")).where(F.col("__bytes") < limit)
    dealt = small.join(wanted, col(key).eqNullSafe(F.col("__key"))).withColumn("__file", F.pmod("__place", "__files"))
    dealt.repartition(col(key), "__file").select(*[col(c) for c in table.columns]).write.partitionBy(key).parquet(folder)


def compact_partitions(spark: SparkSession, name: str, key: str, folder: str, limit: int = 128 * MEGABYTE) -> None:
    """Merge the files below ``limit`` bytes of each partition of table ``name`` that has two or more.

    ``key`` is the table's partition column, and new files go below ``folder``.
    At most one small file stays in a partition.  Larger files keep their bytes
    and names; those of a partition that is merged are copied along to its new
    folder.  Other partitions are not touched, so a second run does nothing.
    """
    while True:
        table = spark.table(name)
        state = partition_files(table, key, limit)
        # One row for each partition to merge: the catalog is told of each by name.
        before = {r[key]: r for r in state.where("small > 1").collect()}
        if not before:
            return
        chosen = spark.createDataFrame([*before.values()], state.schema)
        merged = f"{folder}/{fresh_name()}"
        _merge(table, key, chosen, limit, merged)
        written = spark.read.schema(table.schema).option("basePath", merged).parquet(merged)
        places = {r[key]: r.folder for r in partition_files(written, key, limit).collect()}
        large = stored_files(table, key).where(F.col("bytes") >= limit)
        homes = spark.createDataFrame([Row(home_key=k, home=v) for k, v in places.items()], f"home_key {table.schema[key].dataType.simpleString()}, home string")
        moved = large.join(homes, col(key).eqNullSafe(F.col("home_key")))
        copy_files(moved.select(F.col("path").alias("source"), F.concat("home", F.regexp_extract("path", "/[^/]*$", 0)).alias("target")))
        after = {r[key]: r for r in partition_files(spark.read.schema(table.schema).option("basePath", merged).parquet(merged), key, limit).collect()}
        if {k: r.rows for k, r in before.items()} != {k: r.rows for k, r in after.items()}:
            raise RuntimeError(f"the merged files of {name} below {merged} do not hold its rows; the table is unchanged")
        for value, partition in after.items():
            spark.sql(f"ALTER TABLE {name} PARTITION ({quote(key)} = :value) SET LOCATION '{unquote(partition.folder)}'", {"value": value})
        spark.catalog.refreshTable(name)
