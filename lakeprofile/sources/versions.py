"""Datasets that are replaced as a whole while others read them.

Every version is written to a folder of its own.  Only when it is complete, a
one-line file naming it is added to the dataset's list of versions; that file
appears at once, so a reader finds the version before or the new one, never a
part.  Files are only ever added, which also keeps earlier versions readable.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.work import fresh_name

VERSION = "version long, folder string"


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version below ``root``, or None before the first."""
    try:
        newest = spark.read.schema(VERSION).json(f"{root}/versions").agg(F.max(F.struct("version", "folder")).alias("newest")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return newest.newest and f"{root}/data/{newest.newest.folder}"


def replace_version(df: DataFrame, root: str, version: int | None = None, write: Callable[[DataFrame, str], None] | None = None) -> str:
    """Store ``df`` as version ``version`` of the dataset and make it the current one if it is the newest.

    Without a number the version is that of the present time.  ``write`` stores a frame in a new folder, as Parquet by default.  Writing a
    version again, as after a failure, adds a copy of which readers take one.
    """
    folder = fresh_name()
    path = f"{root}/data/{folder}"
    if write:
        write(df, path)
    else:
        df.write.parquet(path)
    df.sparkSession.createDataFrame([(time.time_ns() if version is None else version, folder)], VERSION).coalesce(1).write.mode("append").json(f"{root}/versions")
    return path
