"""Vector columns as matrices, and blocks of vectors to search against each other.

Searches here compare a set of queries with all rows.  Both sides travel as
packed blocks: rows are dealt into chunks of a bounded number of vectors, each
block of queries is sent to the chunks it has to see, every pair of block and
chunk is searched in one task, and only the best of each chunk are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A block: its rows' ids (int64) and vectors (float64), packed.
BLOCK = "part long, is_query boolean, ids binary, vectors binary"
FOUND = "query_id long, vec_id long, score double"


def dimension(vectors: DataFrame, column: str) -> int:
    """The most common length of the vectors, the longer one in a tie; 0 if there are none."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("n")).count()
    found = sizes.orderBy(F.desc("count"), F.desc("n")).first()
    return found.n if found else 0


def matrix(ids: pa.Array, vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in double precision of the rows that hold ``dim`` finite components."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    whole = pa.array((lengths == dim) & ids.is_valid().to_numpy(zero_copy_only=False))
    flat = vectors.filter(whole).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dim)
    finite = np.isfinite(flat).all(axis=1)
    return ids.filter(whole).to_numpy()[finite], flat[finite]


def block(part: int, is_query: bool, ids: np.ndarray, vectors: np.ndarray) -> tuple[int, bool, bytes, bytes]:
    return part, is_query, ids.astype(np.int64).tobytes(), np.ascontiguousarray(vectors, dtype=np.float64).tobytes()


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    part, is_query, ids, vectors = zip(*rows) if rows else ((), (), (), ())
    return pa.record_batch([pa.array(part, pa.int64()), pa.array(is_query, pa.bool_()), pa.array(ids, pa.binary()), pa.array(vectors, pa.binary())], names=["part", "is_query", "ids", "vectors"])


def gather(table: pa.Table, is_query: bool, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """All queries, or all other rows, of one part in the order of their ids."""
    rows = table.filter(table["is_query"] if is_query else pa.compute.invert(table["is_query"]))
    ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), dtype=np.int64)
    vectors = np.frombuffer(b"".join(rows["vectors"].to_pylist()), dtype=np.float64).reshape(-1, dim)
    order = np.argsort(ids, kind="stable")
    return ids[order], vectors[order]


def found_table(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    return pa.table({"query_id": pa.array(queries, pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())})


def best_of_parts(found: DataFrame, k: int, largest: bool) -> DataFrame:
    """Merge what the parts found: the ``k`` best rows of each query with their rank from 1."""
    score = F.desc("score") if largest else F.asc("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
