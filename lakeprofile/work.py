"""Where jobs put what they write: reports, exports, checkpoints, tables.

Every run of a job gets a fresh folder under the shared folder the cluster
names in ``spark.checkpoint.dir``, so runs never overwrite each other and
nothing is written to a machine-local temporary folder.  Only when the
session has no checkpoint folder at all (a local session, as in tests) is
one created and set.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            # Executors on other machines could not read a folder of this one.
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="lakeprofile-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    path = f"{checkpoint_root(spark)}/lakeprofile/runs/{job}/{fresh_name()}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file://", "").replace("file:", ""), exist_ok=True)
    return path


def report_root(spark: SparkSession) -> str:
    """Folder under which every job keeps its CSV reports and histories."""
    return f"{checkpoint_root(spark)}/lakeprofile/reports"


def report_folder(spark: SparkSession, job: str) -> str:
    """The stable report folder of ``job``; histories in it only grow."""
    path = f"{report_root(spark)}/{job}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file://", "").replace("file:", ""), exist_ok=True)
    return path


def fresh_name() -> str:
    """A name no earlier run has used: UTC time and a random suffix."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Location of a named table file inside a data folder."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"
