"""Numbers found elsewhere, brought back to the documents they belong to.

Tasks that compare documents by hash find marks (places, keys) of many
documents at once.  They leave as a few packed blocks and meet again as one
row a document, however many tasks found something in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MARKS = "deal int, ids binary, marks binary"


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes, each as the difference to the one before, like bytes together.

    Sorted or slowly growing numbers become mostly zero bytes, which the
    compression of the shuffle removes.
    """
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The integers that ``pack`` stored."""
    width = np.dtype(kind).itemsize
    steps = np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


def unpack_all(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=kind), *[unpack(x, kind) for x in column.to_pylist()]])


def deal_marks(ids: np.ndarray, marks: np.ndarray, groups: int) -> pa.Table:
    """Blocks of marks by group of documents."""
    deal = (ids // 7 % groups).astype(np.int32)
    order = np.lexsort((marks, ids, deal))
    ids, marks, deal = ids[order], marks[order], deal[order]
    cuts = np.flatnonzero(np.r_[True, deal[1:] != deal[:-1]][: len(deal)])
    parts = list(zip(np.split(ids, cuts[1:]), np.split(marks, cuts[1:]))) if len(ids) else []
    return pa.table({"deal": deal[cuts], "ids": pa.array([pack(i) for i, _ in parts], pa.binary()), "marks": pa.array([pack(m) for _, m in parts], pa.binary())})


def gather_marks(dealt: DataFrame, kind: type) -> DataFrame:
    """One row (id, marks) for each document, the marks as the bytes of ``kind``."""

    def gather(table: pa.Table) -> pa.Table:
        ids, marks = unpack_all(table["ids"], np.int64), unpack_all(table["marks"], kind)
        order = np.argsort(ids, kind="stable")
        ids, marks = ids[order], marks[order]
        cuts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]][: len(ids)])
        return pa.table({"id": pa.array(ids[cuts], pa.int64()), "marks": pa.array([x.tobytes() for x in np.split(marks, cuts[1:])][: len(cuts)], pa.binary())})

    return dealt.groupBy("deal").applyInArrow(gather, "id long, marks binary")
