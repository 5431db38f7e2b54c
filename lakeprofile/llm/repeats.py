"""Remove passages that repeat earlier text, down to single words.

Every window of a fixed number of words gets a Rabin-Karp hash.  A word goes
if it lies in a window whose words also start at an earlier place: in a
document with a smaller id, or further up in the same one.  Overlapping
windows merge, so the longest possible interval is removed at once.

How it scales: a task first settles repeats within its own batch and sends
only the earliest place of each window on, so a passage that millions of
documents share costs one entry a batch.  Entries travel in packed blocks of
a few bytes each, dealt out by hash, and only places to remove travel back to
their documents.  A window is told apart by 64 bits besides the bits that
choose its block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.llm.marks import MARKS, deal_marks, gather_marks, pack, unpack_all
from lakeprofile.llm.shared import free_names, groups_for
from lakeprofile.llm.wordhash import WINDOW_BASES, small_batches, text_bytes, window_hashes, word_hashes, word_spans

#: The windows of about this much text are compared in one group.
GROUP_BYTES = 64 << 20


def earlier_copies(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark, by position, the first place of every key and the places after it.

    Rows that share an id and a start are the same place.
    """
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    grouped = np.r_[False, same] | np.r_[same, False]
    first, later = np.ones(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    some = order[grouped]
    some = some[np.lexsort((starts[some], ids[some], keys[some]))]
    head = np.r_[True, keys[some][1:] != keys[some][:-1]][: len(some)]
    lead = some[np.maximum.accumulate(np.where(head, np.arange(len(some)), 0))] if len(some) else some
    first[some[~head]] = False
    later[some] = (ids[some] != ids[lead]) | (starts[some] != starts[lead])
    return first, later


def find_repeats(documents: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """Starts of the windows to remove, as (id, marks) with one row a document and 32-bit marks."""
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    buckets = groups_for(texts, "text", GROUP_BYTES)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, bounds = word_hashes(batch.column("text"))
            keys, at = window_hashes(words, bounds, window)
            if not len(keys):
                continue
            deal = (window_hashes(words, bounds, window, WINDOW_BASES[1])[0] % np.uint64(buckets)).astype(np.uint32)
            row = np.searchsorted(bounds, at, side="right") - 1
            ids = batch.column("id").to_numpy()[row]
            starts = (at - bounds[row]).astype(np.int32)
            first, later = earlier_copies(keys, ids, starts)
            # Places settled within the batch travel in one row without keys.
            yield pa.record_batch({"bucket": pa.array([int(deal[0])], pa.int32()), "ids": [pack(ids[later])], "starts": [pack(starts[later])], "keys": pa.nulls(1, pa.binary())})
            keep = np.flatnonzero(first)
            keep = keep[np.argsort(deal[keep], kind="stable")]
            cuts = np.flatnonzero(np.r_[True, np.diff(deal[keep]) > 0])
            parts = np.split(keep, cuts[1:])
            yield pa.record_batch(
                {
                    "bucket": pa.array(deal[keep[cuts]], pa.int32()),
                    "ids": pa.array([pack(ids[x]) for x in parts], pa.binary()),
                    "starts": pa.array([pack(starts[x]) for x in parts], pa.binary()),
                    "keys": pa.array([keys[x].tobytes() for x in parts], pa.binary()),
                }
            )

    def settle(table: pa.Table) -> pa.Table:
        known, entries = table.filter(table["keys"].is_null()), table.filter(table["keys"].is_valid())
        keys = np.frombuffer(b"".join(entries["keys"].to_pylist()), dtype=np.uint64)
        ids, starts = unpack_all(entries["ids"], np.int64), unpack_all(entries["starts"], np.int32)
        _, later = earlier_copies(keys, ids, starts)
        return deal_marks(np.r_[unpack_all(known["ids"], np.int64), ids[later]], np.r_[unpack_all(known["starts"], np.int32), starts[later]], buckets)

    dealt = texts.mapInArrow(blocks, "bucket int, ids binary, starts binary, keys binary")
    return gather_marks(dealt.groupBy("bucket").applyInArrow(settle, MARKS), np.int32)


def remove_repeats(documents: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without the words of windows that also start earlier.

    Returns every row and column, ``text_column`` with the repeated intervals
    cut out, and two columns more: ``n_words`` before and ``n_removed``.  What
    is left keeps its own white space; a removed interval goes with the white
    space after it.  A null text stays null with no words, a text shorter than
    a window stays whole, rows without an id are never compared, and rows that
    share an id are judged alike.  Columns of these two names are replaced.
    """
    found = find_repeats(documents, window, id_column, text_column)
    kept = documents.drop("n_words", "n_removed")
    key, starts = free_names(kept, "marked_id", "marked_starts")
    found = found.select(F.col("id").alias(key), F.col("marks").alias(starts))
    joined = kept.join(found, F.col(id_column).cast("long") == F.col(key), "left").drop(key)
    schema = kept.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            data, bounds = text_bytes(batch.column(text_column))
            firsts, ends = word_spans(data, bounds)
            rows = np.searchsorted(firsts, bounds)
            texts, removed = batch.column(text_column).to_pylist(), np.zeros(batch.num_rows, dtype=np.int64)
            for i, packed in enumerate(batch.column(starts).to_pylist()):
                if not packed:
                    continue
                a, b = rows[i], rows[i + 1]
                change = np.zeros(b - a + 1, dtype=np.int32)
                at = np.frombuffer(packed, dtype=np.int32)
                at = at[at + window <= b - a]
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed[i] = gone.sum()
                # A kept word takes the white space up to the next word along.
                edge = np.flatnonzero(np.diff(np.r_[True, gone, True].astype(np.int8)))
                nexts = np.r_[firsts[a:b], bounds[i + 1]]
                pieces = [data[nexts[p] : nexts[q]].tobytes() for p, q in zip(edge[::2], edge[1::2])]
                texts[i] = b"".join(pieces).decode()
            columns = {name: batch.column(name) for name in batch.schema.names if name != starts}
            columns[text_column] = pa.array(texts, batch.schema.field(text_column).type)
            columns["n_words"] = pa.array(np.diff(rows), pa.int64())
            columns["n_removed"] = pa.array(removed)
            yield pa.record_batch(columns)

    return joined.mapInArrow(cut, schema)
