"""Join documents whose sets of word shingles have a high Jaccard similarity.

The method is prefix filtering with token combinations.  Tokens are ordered
rare ones first, so that two similar sets must meet in a short prefix.  A rare
token is an index entry by itself.  A set with too few rare tokens extends its
prefix and indexes pairs of neighbouring frequent tokens instead.  Why a pair
is enough: if two sets have only frequent tokens in common, each token of one
set alone separates at most one pair of common neighbours, so among the first
pairs one more than there can be such tokens, one is whole in both sets.

Steps: equal sets collapse to one; packed blocks count how many documents hold
each token; sets that share a rare token are compared one by one, first by the
parity of their tokens in small cells, which can only understate how much two
sets differ, then exactly.  Sets that share frequent pairs form families,
compared block by block; of each block only the links that connect it are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.llm.components import components
from lakeprofile.llm.marks import MARKS, deal_marks, gather_marks, pack, unpack_all
from lakeprofile.llm.shared import Scratch, groups_for, stored
from lakeprofile.llm.wordhash import mix, small_batches, window_hashes, word_hashes

#: Tokens in this many documents or more are frequent.
FREQUENT = 48
#: Families are compared in blocks of about this many sets.
BLOCK = 500
#: The tokens of about this much text are counted in one group.
GROUP_BYTES = 64 << 20
#: Fewest and most bits of the filter that picks the documents worth reading again.
FILTER_BITS = 1 << 23, 1 << 28


def token_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles in rising order, and the rows' bounds among them.

    A text with fewer words than a shingle has all of them as one.
    """
    words, bounds = word_hashes(column, lower=True)
    tokens, at = window_hashes(words, bounds, size)
    rows = np.searchsorted(bounds, at, side="right") - 1
    lengths = np.diff(bounds)
    for n in range(1, size):
        short = np.flatnonzero(lengths == n)
        if len(short):
            places = bounds[short][:, None] + np.arange(n)
            edges = np.arange(len(short) + 1) * n
            tokens = np.r_[tokens, mix(window_hashes(words[places.ravel()], edges, n)[0] + np.uint64(n))]
            rows = np.r_[rows, short]
    order = np.lexsort((tokens, rows))
    tokens, rows = tokens[order], rows[order]
    fresh = np.r_[True, (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])][: len(tokens)]
    return tokens[fresh], np.searchsorted(rows[fresh], np.arange(len(column) + 1))


def token_keys(tokens: np.ndarray, buckets: int) -> np.ndarray:
    """A token's bucket in the high half and 32 more of its bits in the low half."""
    return ((tokens >> np.uint64(33)) % np.uint64(buckets)) << np.uint64(32) | tokens & np.uint64(0xFFFFFFFF)


def frequent_tokens(texts: DataFrame, size: int, buckets: int) -> DataFrame:
    """Keys of the frequent tokens of each document, as (id, marks) with 64-bit marks.

    A batch sends a token's first FREQUENT places at most; if it has that many
    itself, its documents are told at once.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            tokens, bounds = token_sets(batch.column("text"), size)
            if not len(tokens):
                continue
            keys, ids = token_keys(tokens, buckets), np.repeat(batch.column("id").to_numpy(), np.diff(bounds))
            order = np.argsort(keys, kind="stable")
            keys, ids = keys[order], ids[order]
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            counts = np.diff(np.r_[starts, len(keys)])
            nth = np.arange(len(keys)) - np.repeat(starts, counts)
            many = np.repeat(counts >= FREQUENT, counts)
            yield pa.record_batch({"bucket": pa.array([int(keys[0]) >> 32], pa.int32()), "ids": [pack(ids[many])], "keys": [keys[many].tobytes()], "settled": [True]})
            sent = nth < FREQUENT
            keys, ids = keys[sent], ids[sent]
            deal = (keys >> np.uint64(32)).astype(np.int32)
            # Within a block the order of documents is kept, which packs well.
            order = np.lexsort((ids, deal))
            keys, ids, deal = keys[order].astype(np.uint32), ids[order], deal[order]
            cuts = np.flatnonzero(np.r_[True, deal[1:] != deal[:-1]])
            yield pa.record_batch({"bucket": deal[cuts], "ids": pa.array([pack(x) for x in np.split(ids, cuts[1:])], pa.binary()), "keys": pa.array([x.tobytes() for x in np.split(keys, cuts[1:])], pa.binary()), "settled": pa.array([False] * len(cuts))})

    def count(key: tuple, table: pa.Table) -> pa.Table:
        known, open_ = table.filter(table["settled"]), table.filter(pa.compute.invert(table["settled"]))
        keys = np.frombuffer(b"".join(open_["keys"].to_pylist()), dtype=np.uint32)
        places = unpack_all(open_["ids"], np.int64)
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        many = counts[which] >= FREQUENT
        found = keys[many].astype(np.uint64) | np.uint64(key[0].as_py() << 32)
        told = np.frombuffer(b"".join(known["keys"].to_pylist()), dtype=np.uint64)
        return deal_marks(np.r_[unpack_all(known["ids"], np.int64), places[many]], np.r_[told, found], buckets)

    dealt = texts.mapInArrow(blocks, "bucket int, ids binary, keys binary, settled boolean")
    return gather_marks(dealt.groupBy("bucket").applyInArrow(count, MARKS), np.uint64)


def index_entries(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries of one set: single rare tokens, and pairs of neighbouring frequent ones."""
    n = len(tokens)
    rare, common = tokens[~frequent], tokens[frequent]
    alone = n - -(-percent * n // 100)  # tokens that no similar set needs to have
    if len(rare) > alone:
        return rare[: alone + 1], common[:0]
    apart = n * (100 - percent) // percent  # tokens in one of two similar sets only
    pairs = max(apart - len(rare), 0) + alone - len(rare) + 1
    return rare, mix(common[:-1] * np.uint64(0x9E3779B97F4A7C15) + common[1:])[:pairs]


def parity(tokens: np.ndarray) -> bytes:
    """Whether each of about four cells a token holds an odd number of tokens."""
    cells = max(64, 1 << int(4 * len(tokens) - 1).bit_length())
    return np.packbits(np.bincount((tokens & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1 > 0, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Tokens that are surely in one of the two sets only."""
    x, y = np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)
    if len(x) < len(y):
        x, y = y, x
    x = np.bitwise_xor.reduce(x.reshape(-1, len(y)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def describe_sets(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Of each document: the size and digest of its set, its index entries and parities."""
    buckets = groups_for(texts, "text", GROUP_BYTES)
    frequent = frequent_tokens(texts, size, buckets).withColumnRenamed("marks", "keys")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            tokens, bounds = token_sets(batch.column("text"), size)
            keys, out = token_keys(tokens, buckets), []
            for i, known in enumerate(batch.column("keys").to_pylist()):
                own = tokens[bounds[i] : bounds[i + 1]]
                if not len(own):
                    out.append((0, None, None, None, None))
                    continue
                many = np.isin(keys[bounds[i] : bounds[i + 1]], np.frombuffer(known, dtype=np.uint64)) if known else np.zeros(len(own), dtype=bool)
                rare, pairs = index_entries(own, many, percent)
                digest = np.array([np.bitwise_xor.reduce(own), mix(own).sum()], dtype=np.uint64).tobytes()
                out.append((len(own), digest, rare.tobytes(), pairs.tobytes(), parity(own)))
            n, *rest = zip(*out)
            yield pa.record_batch([batch.column("id"), pa.array(n, pa.int64()), *[pa.array(x, pa.binary()) for x in rest]], names=["id", "n", "digest", "rare", "pairs", "parity"])

    return texts.join(frequent, "id", "left").mapInArrow(describe, "id long, n long, digest binary, rare binary, pairs binary, parity binary")


def meetings(sets: DataFrame, entries: str, percent: int, every: bool) -> DataFrame:
    """Pairs (a, b) of sets that share an entry of the column ``entries``.

    With ``every``, all pairs whose sizes allow the similarity: entries are
    rare tokens, which fewer than FREQUENT documents hold.  Otherwise each set
    only meets the smallest id of every entry, enough to find families.
    """
    some = sets.where(F.length(entries) > 0).select("id", "n", entries)
    buckets = groups_for(some, entries, GROUP_BYTES // 4)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x, dtype=np.uint64) for x in batch.column(entries).to_pylist()]
            keys, which = np.concatenate(held), np.repeat(np.arange(len(held)), [len(x) for x in held])
            place = ((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(place, kind="stable")
            cuts = np.flatnonzero(np.r_[True, np.diff(place[order]) > 0][: len(order)])
            ids, sizes = batch.column("id").to_numpy(), batch.column("n").to_numpy()
            parts = np.split(order, cuts[1:]) if len(order) else []
            yield pa.record_batch([pa.array(place[order][cuts]), *[pa.array([x[p].tobytes() for p in parts], pa.binary()) for x in (keys, ids[which], sizes[which])]], names=["bucket", "keys", "ids", "sizes"])

    def meet(table: pa.Table) -> pa.Table:
        keys, ids, sizes = (np.frombuffer(b"".join(table[c].to_pylist()), dtype=t) for c, t in (("keys", np.uint64), ("ids", np.int64), ("sizes", np.int64)))
        order = np.lexsort((ids, keys))
        keys, ids, sizes = keys[order], ids[order], sizes[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        nth = np.arange(len(keys)) - np.repeat(starts, np.diff(np.r_[starts, len(keys)]))
        found = []
        for step in range(1, int(nth.max(initial=0)) + 1) if every else [0]:
            later = np.flatnonzero(nth >= step) if every else np.flatnonzero(nth > 0)
            if not len(later):
                continue
            first = later - step if every else later - nth[later]
            near = 100 * np.minimum(sizes[first], sizes[later]) >= percent * np.maximum(sizes[first], sizes[later])
            near |= not every
            found.append(np.unique(np.c_[ids[first], ids[later]][near], axis=0))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), dtype=np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return some.mapInArrow(deal, "bucket int, keys binary, ids binary, sizes binary").groupBy("bucket").applyInArrow(meet, "a long, b long").distinct()


def sets_of(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The whole token sets of some documents, as (id, tokens).

    A filter of eight bits a document, up to 32 MB, passes over most others
    before anything is sent; the join settles which ones are meant.
    """
    size_bits = min(max(1 << (8 * ids.count()).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    bit = F.pmod(F.xxhash64("id"), F.lit(size_bits))
    rows = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    # Bit positions count from 0 in parts of 32,768 that are numbered from 1; 0 is in part 0.
    held = {r.part: bytes(r.bits) for r in rows}
    empty = bytes(4096)
    bits = np.frombuffer(b"".join(held.get(i, empty) for i in range(size_bits // 32768 + 1)), dtype=np.uint8)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            part, place = batch.column("part").to_numpy(), batch.column("place").to_numpy()
            wanted = batch.filter(pa.array(bits[part * 4096 + place // 8] >> (place % 8).astype(np.uint8) & 1 > 0))
            tokens, bounds = token_sets(wanted.column("text"), size)
            yield pa.record_batch({"id": wanted.column("id"), "tokens": pa.array([x.tobytes() for x in np.split(tokens, bounds[1:-1])][: wanted.num_rows], pa.binary())})

    marked = texts.select("id", "text", F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("place"))
    return marked.mapInArrow(read, "id long, tokens binary").join(ids.select("id").distinct(), "id")


def exact_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    first = sets.select(F.col("id").alias("a"), F.col("tokens").alias("x"))
    second = sets.select(F.col("id").alias("b"), F.col("tokens").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect the similar sets of each family: members are (family, id, tokens).

    Each pair of blocks of a family is one task's work.  Only links that join
    two groups not yet joined within the task are returned.
    """
    counts = members.groupBy("family").agg(F.ceil(F.count("id") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(counts, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = placed.select("family", "id", "tokens", "block", other).select("family", "id", "tokens", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table["tokens"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        group, found = np.arange(len(sets)), []
        within = (block == block[0]).all()
        for i, own in enumerate(sets):
            low, high = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
            span = high - low
            places = np.repeat(low - np.r_[0, np.cumsum(span)[:-1]], span) + np.arange(span.sum())
            both = np.bincount(owner[places], minlength=len(sets))
            similar = 100 * both >= percent * (sizes + sizes[i] - both)
            similar[: i + 1] = False
            if not within:
                similar &= block != block[i]
            for j in np.flatnonzero(similar):
                if group[i] != group[j]:
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("family", "i", "j").applyInArrow(link, "a long, b long")


def near_copies(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of similar documents that each document belongs to.

    Two documents are linked when ``100 * |A and B| >= percent * |A or B|`` for
    their sets of distinct shingles of ``words`` words, with A-Z as a-z.
    Returns the id, n_shingles and component_id, the smallest id that links
    reach.  A text without words, or null, has no shingle and no link; rows
    without an id are left out, and rows that share an id share a group.
    """
    if not 75 <= percent <= 100:
        raise ValueError("the similarity must be from 75 to 100 percent")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    described = stored(describe_sets(texts, words, percent), "near_copies")
    # The groups are stored by themselves, so what leads to them may go.
    with Scratch("near_copies") as scratch:
        firsts = described.where("n > 0").groupBy("digest", "n").agg(F.min(F.struct("id", "rare", "pairs", "parity")).alias("first"))
        sets = scratch.stored(firsts.select("n", "first.*"))

        pairs = meetings(sets, "rare", percent, every=True)
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}")), side)

        def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                apart = np.array([least_difference(x, y) for x, y in zip(batch.column("parity_a").to_pylist(), batch.column("parity_b").to_pylist())], dtype=np.int64)
                most = (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()) * (100 - percent)
                yield batch.filter(pa.array(apart * (100 + percent) <= most)).select(["a", "b"])

        likely = scratch.stored(pairs.mapInArrow(sift, "a long, b long"))
        families = components(meetings(sets, "pairs", percent, every=False)).withColumnRenamed("component", "family")
        wanted = likely.select(F.col("a").alias("id")).union(likely.select("b")).union(families.select("id")).distinct()
        whole = scratch.stored(sets_of(texts, scratch.stored(wanted), words))
        links = exact_links(likely, whole, percent).union(family_links(families.join(whole, "id"), percent))

        groups = components(links)

    first = described.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("first"))
    # Dealt anew, the firsts let adaptive execution split the copies of one very frequent text.
    copies = described.where("n > 0").select("id", "digest", "n").join(first.repartition("digest", "n"), ["digest", "n"])
    grouped = copies.join(groups.withColumnRenamed("id", "first"), "first", "left").select("id", F.coalesce("component", "first").alias("component_id"))
    alone = described.where("n = 0").select("id", F.col("id").alias("component_id"))
    result = described.select("id", F.col("n").alias("n_shingles")).join(grouped.union(alone).groupBy("id").agg(F.min("component_id").alias("component_id")), "id")
    return result.withColumnRenamed("id", id_column)
