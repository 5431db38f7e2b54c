"""Helpers shared by the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprofile.sources.messages import MessageSink
from lakeprofile.sources.readers import read_table
from lakeprofile.work import checkpoint_root, run_folder, table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored in ``data_dir`` in its real format."""
    return read_table(spark, table_path(data_dir, name))


def settle(df: DataFrame) -> DataFrame:
    """Compute a small report once and cut its lineage.

    The report is written to the session's checkpoint folder, so later
    sinks and the caller read the stored result instead of re-running the
    scans behind it, and a lost executor does not force a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def default_sink(spark: SparkSession, job: str, sink: MessageSink | None) -> MessageSink:
    """The caller's sink, or a folder-per-topic sink in a fresh run folder."""
    if sink is not None:
        return sink
    return MessageSink(fmt="parquet", root=f"{run_folder(spark, job)}/topics")
