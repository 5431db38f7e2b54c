"""Store token ids in compressed files that open at any document.

A part file holds one zstandard frame for each document, in ascending order
of ids, then an index of (document, place of its frame, number of ids) and a
footer with the index's place and the SHA-256 of the dictionary.  All frames
share one dictionary trained on serialized ids, which is what lets short
documents compress well on their own.

Layout, little-endian: frames | index of int64 doc_id, frame offset, frame
bytes, ids | int64 index offset, int64 documents, 32-byte dictionary hash.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.llm.encode import encoder
from lakeprofile.llm.shared import create, open_file
from lakeprofile.llm.wordhash import small_batches

FOOTER = 48


def train_dictionary(documents: DataFrame, tokenizer: str, sample_rows: int = 500, size: int = 64 << 10) -> bytes:
    """A dictionary from the ids of ``sample_rows`` documents, chosen by a hash of their id.

    Only the first 4,096 ids of each are used for training.  Too little text
    to train on gives the ids themselves as dictionary content.
    """
    chosen = documents.select("id").orderBy(F.xxhash64("id")).limit(sample_rows).collect()
    texts = documents.where(F.col("id").isin([r.id for r in chosen])).select(F.substring("text", 1, 1 << 16).alias("text")).limit(sample_rows)
    with encoder(tokenizer) as words:
        samples = [words.encode(r.text)[: 4 * 4096] for r in texts.collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def write_ids(documents: DataFrame, tokenizer: str, end_id: int, folder: str, id_column: str = "doc_id", text_column: str = "text") -> list[tuple[str, int, int]]:
    """Write every text's ids and ``end_id`` below ``folder``; null text has the end id alone.

    Returns (path, documents, ids) of each part file in the order of document
    ids.  A task that runs again writes a file of another name, and only the
    files of successful tasks are listed.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    dictionary = train_dictionary(texts, tokenizer)
    with create(f"{folder}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        path, index, at, out = f"{folder}/{uuid.uuid4().hex}.ids", [], 0, None
        words = encoder(tokenizer)  # remembers words for the process's next task
        for batch in small_batches(batches, "text"):
            out = out or create(path)
            for doc, ids in zip(batch.column("id").to_pylist(), words.encode_many(t.as_py() for t in batch.column("text"))):
                ids += end
                frame = pack(ids)
                out.write(frame)
                index.append((doc, at, len(frame), len(ids) // 4))
                at += len(frame)
        if out:
            table = np.array(index, dtype="<i8")
            out.write(table.tobytes() + np.array([at, len(index)], dtype="<i8").tobytes() + hashlib.sha256(dictionary).digest())
            out.close()
            yield pa.record_batch({"first": [index[0][0]], "path": [path], "documents": [len(index)], "ids": [int(table[:, 3].sum())]})

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, "id").sortWithinPartitions("id")
    files = ordered.mapInArrow(write, "first long, path string, documents long, ids long").collect()
    return [(f.path, f.documents, f.ids) for f in sorted(files)]


class IdFile:
    """One part file: its index, and the ids of any document in it."""

    def __init__(self, path: str):
        self.file = open_file(path)
        size = self.file.size()
        self.file.seek(size - FOOTER)
        footer = self.file.read(FOOTER)
        at, count = np.frombuffer(footer[:16], dtype="<i8")
        self.file.seek(int(at))
        self.index = np.frombuffer(self.file.read(int(count) * 32), dtype="<i8").reshape(-1, 4)
        with open_file(f"{path.rpartition('/')[0]}/dictionary") as held:
            dictionary = held.read()
        if hashlib.sha256(dictionary).digest() != footer[16:]:
            raise ValueError(f"{path} was written with another dictionary")
        self.unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def at(self, row: int) -> bytes:
        """The ids in one row of the index, as little-endian unsigned 32-bit integers."""
        self.file.seek(int(self.index[row, 1]))
        return self.unpack(self.file.read(int(self.index[row, 2])))

    def ids(self, doc_id: int) -> np.ndarray:
        """The ids of one document, found by its id."""
        row = int(np.searchsorted(self.index[:, 0], doc_id))
        if row == len(self.index) or self.index[row, 0] != doc_id:
            raise KeyError(doc_id)
        return np.frombuffer(self.at(row), dtype="<u4")


def read_ids(like: DataFrame, files: list[tuple[str, int, int]]) -> DataFrame:
    """Read part files back: per document its place in the whole corpus, length and CRC-32.

    ``files`` comes from ``write_ids``; ``like`` is any DataFrame of the session.
    """
    spark = like.sparkSession
    before = np.r_[0, np.cumsum([ids for _, _, ids in files], dtype=np.int64)].tolist()
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*[c.to_pylist() for c in batch.columns]):
                part = IdFile(path)
                sizes = part.index[:, 3]
                for a in range(0, len(sizes), 10_000):
                    rows = range(a, min(a + 10_000, len(sizes)))
                    yield pa.record_batch(
                        {
                            "doc_id": part.index[rows, 0],
                            "start": base + np.cumsum(sizes)[rows] - sizes[rows],
                            "n_tokens": sizes[rows],
                            "ids_crc32": pa.array([zlib.crc32(part.at(i)) for i in rows], pa.int64()),
                        }
                    )

    if not files:
        return spark.createDataFrame([], schema)
    listed = spark.createDataFrame([(p, b) for (p, _, _), b in zip(files, before)], "path string, base long")
    return listed.repartition(len(files), "path").mapInArrow(read, schema)
