"""Pack tokenized documents into training sequences of a fixed length.

Documents are cut only where they exceed a sequence.  The pieces of a group
are placed largest first, each into the sequence it fills best (best-fit
decreasing); a segment tree over the remaining capacities finds that sequence
in logarithmic time.  Groups are large and random, so packing them apart costs
at most one part-filled sequence each, and no task holds more than one group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.llm.encode import encoder
from lakeprofile.llm.wordhash import small_batches

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``capacity`` ids.

    ``end_id`` ends every document; null or empty text is that id alone.  The
    first piece takes the remainder, the others are full.  Each piece has its
    place in the document, its length and the CRC-32 of its ids, and ``copy``,
    the number of the document's copy from an integer column of that name, 1
    without one.  Rows that share an id are cut and packed like any others.
    """

    def cut_batch(batch: pa.RecordBatch, encoded: Iterator[bytes]) -> pa.RecordBatch:
        rows = []
        for doc, copy, ids in zip(batch.column("id").to_pylist(), batch.column("copy").to_pylist(), encoded):
            ids += end_id.to_bytes(4, "little")
            n = len(ids) // 4
            edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
            rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), copy) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
        kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "copy": pa.int32()}
        return pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())], names=[*kinds])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(tokenizer) as words:
            for batch in small_batches(batches, "text"):
                yield cut_batch(batch, words.encode_many(t.as_py() for t in batch.column("text")))

    numbered = dict(documents.dtypes).get("copy") in ("int", "bigint")
    copy = F.col("copy") if numbered else F.lit(1)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), copy.cast("int").alias("copy"))
    return texts.mapInArrow(cut, f"{PIECES}, copy int")


class OpenSequences:
    """Sequences by the room left in them, under a segment tree of which rooms exist."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = bytearray(2 * self.size)
        self.by_room: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        held = self.by_room.setdefault(room, [])
        held.append(sequence)
        if len(held) == 1:
            node = room + self.size
            while node and not self.tree[node]:
                self.tree[node] = 1
                node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """The sequence with the least room that still fits ``need``."""
        node = need + self.size
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.size
        held = self.by_room[room]
        sequence = held.pop()
        if not held:
            self.tree[node] = 0
            while node > 1 and not self.tree[node ^ 1]:
                node >>= 1
                self.tree[node] = 0
        return room, sequence


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Sequence and offset of each length, which must come in falling order."""
    spaces, places, count = OpenSequences(capacity), [], 0
    for n in lengths:
        room, sequence = spaces.take(n) or (capacity, count)
        count += sequence == count
        places.append((sequence, capacity - room))
        if room > n:
            spaces.add(room - n, sequence)
    return places


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = 2048) -> DataFrame:
    """Give each piece of ``token_pieces`` a ``sequence_id`` and its ``offset`` there.

    ``groups`` is the number of groups packed apart.  Offsets are gapless from
    0; equal lengths are placed in the order of their documents.  The copies of
    a piece are spread over all groups, so a document repeated many times does
    not fill one.
    """

    def place(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns(["deal", "copy"]).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        places = best_fit_decreasing(table["length"].to_pylist(), capacity)
        base = key[0].as_py() << 40
        return table.append_column("sequence_id", pa.array([base + s for s, _ in places], pa.int64())).append_column("offset", pa.array([o for _, o in places], pa.int64()))

    deal = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "copy"), F.lit(groups))
    return pieces.withColumn("deal", deal).groupBy("deal").applyInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, group_rows: int = 50_000) -> DataFrame:
    """Tokenize, cut and pack whole documents; a group packs about ``group_rows`` of them."""
    groups = -(-documents.count() // group_rows) or 1
    return pack_pieces(token_pieces(documents, tokenizer, capacity, end_id), groups, capacity)
