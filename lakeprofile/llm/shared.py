"""Files and tables that tasks write to and read from storage every executor reaches."""

from __future__ import annotations

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.work import run_folder


def create(path: str) -> NativeFile:
    """A new file for writing, with its folder."""
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def open_file(path: str) -> NativeFile:
    """A file for reading at any place."""
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back."""
    path = f"{run_folder(df.sparkSession, job)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that a job needs only for a while: stored like others, removed when the job leaves the context."""

    def __init__(self, job: str):
        self.job, self.folders = job, []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        for folder in self.folders:
            store, inner = fs.FileSystem.from_uri(folder)
            store.delete_dir(inner)

    def stored(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        folder = run_folder(spark, self.job)
        df.write.parquet(f"{folder}/data")
        self.folders.append(folder)
        return spark.read.schema(df.schema).parquet(f"{folder}/data")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Column names like the wanted ones that ``df`` does not have, in any case of letters."""
    taken = {c.lower() for c in df.columns}
    longest = max(map(len, taken), default=0)
    return [name if name.lower() not in taken else name + "_" * (longest + 1 - len(name)) for name in names]


def groups_for(df: DataFrame, column: str, group_bytes: int) -> int:
    """Into how many groups to deal what ``column`` holds, so that one stays near ``group_bytes`` however large the input."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // group_bytes))
