"""Score texts by how well a model of word pairs learned from the corpus predicts them.

The model is a bigram model with interpolated modified Kneser-Ney smoothing:
the count of a pair less a discount, and for the rest the number of different
words that the second word follows.  Spark counts; the results are kept as
sorted arrays in files that every worker maps into memory:

* words: sorted 64-bit hashes with counts, cut into files at equal shares;
  a word's number is its place over all files;
* pairs: sorted pairs of such numbers with counts, dealt to files by hash, so
  that the pairs of a very frequent word spread over all of them;
* context: per word, how often and before how many words it occurs.

Tasks count their own batch first, so a pair that a third of the corpus repeats
travels once a batch.  The number of groups follows the corpus, and with it the
memory of a task stays level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.llm.marks import pack, unpack
from lakeprofile.llm.shared import create, open_file
from lakeprofile.llm.wordhash import mix, small_batches, word_hashes

#: Stands for the end of a text; no word has this hash but by a chance of 2**-64.
END = 1
#: Words in one file of context counts.
SPAN = 1 << 19
#: Discounts where a corpus is too small to estimate them.
USUAL_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Signed hashes of the words of each row, A-Z as a-z, each row closed by END."""
    words, bounds = word_hashes(column, lower=True)
    ends = bounds[1:] + np.arange(len(bounds) - 1)
    out = np.empty(len(words) + len(ends), dtype=np.int64)
    inside = np.ones(len(out), dtype=bool)
    inside[ends] = False
    out[inside], out[ends] = words.view(np.int64), END
    return out, bounds + np.arange(len(bounds))


class Maps:
    """Arrays of stored files, mapped into memory where the storage is mounted and read otherwise."""

    def __init__(self) -> None:
        self.known: dict[str, np.ndarray] = {}

    def __getitem__(self, path: str) -> np.ndarray:
        if path not in self.known:
            store, inner = fs.FileSystem.from_uri(path)
            if isinstance(store, fs.LocalFileSystem):
                self.known[path] = np.memmap(inner, dtype=np.uint8, mode="r")
            else:
                with open_file(path) as held:
                    return np.frombuffer(held.read(), dtype=np.uint8)
        return self.known[path]


def write_arrays(folder: str, *arrays: np.ndarray) -> str:
    """A new file of arrays, one after the other; a task that runs again writes another file."""
    path = f"{folder}/{uuid.uuid4().hex}"
    with create(path) as out:
        for array in arrays:
            out.write(array.tobytes())
    return path


def find(keys: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``held`` has each key, and whether it has it."""
    at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
    return at, held[at] == keys


@dataclass(frozen=True)
class WordFile:
    first: int
    path: str
    rows: int
    tokens: int


@dataclass(frozen=True)
class Vocabulary:
    """The words of the training texts; a word's number is its place among all hashes."""

    files: tuple[WordFile, ...]

    @property
    def size(self) -> int:
        return sum(f.rows for f in self.files)

    @property
    def tokens(self) -> int:
        return sum(f.tokens for f in self.files)

    def look_up(self, hashes: np.ndarray, maps: Maps) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1: unknown) and count of each of the sorted hashes."""
        numbers, counts, base = np.full(len(hashes), -1), np.zeros(len(hashes), dtype=np.int64), 0
        edges = [*np.searchsorted(hashes, [f.first for f in self.files]).tolist(), len(hashes)]
        for f, a, b in zip(self.files, edges, edges[1:]):
            if a < b:
                stored = maps[f.path].view(np.int64)
                at, known = find(hashes[a:b], stored[: f.rows])
                numbers[a:b] = np.where(known, base + at, -1)
                counts[a:b] = np.where(known, stored[f.rows :][at], 0)
            base += f.rows
        return numbers, counts


def count_words(texts: DataFrame, folder: str) -> Vocabulary:
    """Count every word of the column ``text`` and store the words in order of their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, counts = np.unique(tokens(batch.column("text"))[0], return_counts=True)
            yield pa.record_batch({"word": words, "n": counts})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column("word").to_numpy(), b.column("n").to_numpy()) for b in batches if b.num_rows]
        if held:
            words, counts = map(np.concatenate, zip(*held))
            yield pa.record_batch({"first": words[:1], "path": [write_arrays(folder, words, counts)], "rows": [len(words)], "tokens": [int(counts.sum())]})

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    ordered = counted.repartitionByRange(parts, "word").sortWithinPartitions("word")
    files = ordered.mapInArrow(write, "first long, path string, rows long, tokens long").collect()
    return Vocabulary(tuple(WordFile(*f) for f in sorted(files)))


def discounts(times: np.ndarray) -> tuple[float, ...]:
    """Discounts of counts 0, 1, 2 and more, from how many entries occur 1, 2, 3 and 4 times."""
    if not times.all():
        return USUAL_DISCOUNTS
    share = times[0] / (times[0] + 2 * times[1])
    found = (0.0, *(k - (k + 1) * share * times[k] / times[k - 1] for k in (1, 2, 3)))
    return tuple(map(float, found)) if all(0 <= d <= k for k, d in enumerate(found)) else USUAL_DISCOUNTS


@dataclass(frozen=True)
class PairModel:
    """A vocabulary, pairs by group, context counts by span of words, and the discounts of both orders."""

    vocabulary: Vocabulary
    pairs: dict[int, str]
    groups: int
    contexts: dict[int, str]
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    #: Different pairs, and the discounts taken from the words' shares of them.
    kinds: int
    freed: float

    def pair_counts(self, keys: np.ndarray, maps: Maps) -> np.ndarray:
        """How often each of the sorted, different keys occurs in training."""
        out, group = np.zeros(len(keys)), deal(keys, self.groups)
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(self.groups + 1))
        for g in np.flatnonzero(np.diff(edges)).tolist():
            if g in self.pairs:
                stored, asked = maps[self.pairs[g]], order[edges[g] : edges[g + 1]]
                rows = len(stored) // 12
                at, known = find(keys[asked], stored[: 8 * rows].view(np.int64))
                out[asked] = np.where(known, stored[8 * rows :].view(np.float32)[at], 0)
        return out

    def context_counts(self, numbers: np.ndarray, maps: Maps) -> np.ndarray:
        """Five lines for sorted word numbers: times, followers seen 1, 2 and more times, different words before."""
        out = np.zeros((5, len(numbers)))
        spans = numbers // SPAN
        for span in np.unique(spans).tolist():
            if span in self.contexts:
                a, b = np.searchsorted(spans, (span, span + 1))
                out[:, a:b] = maps[self.contexts[span]].view(np.float32).reshape(5, -1)[:, numbers[a:b] - span * SPAN]
        return out

    def log_probabilities(self, numbers: np.ndarray, bounds: np.ndarray, maps: Maps) -> np.ndarray:
        """The log10 probability of each token after the one before it."""
        start = self.vocabulary.size  # what stands before the first word
        before = np.r_[start, numbers[:-1]]
        before[bounds[:-1]] = start
        distinct, place = np.unique(np.r_[numbers, before], return_inverse=True)
        context = self.context_counts(distinct, maps)
        of, after = place[: len(numbers)], place[len(numbers) :]
        # Words: the share of different pairs they end, with the discounts spread evenly over all words and the unknown one.
        preceding = context[4]
        less = np.array(self.word_discounts)[np.minimum(preceding, 3).astype(int)]
        lower = (preceding - less) / max(self.kinds, 1) + (self.freed if self.kinds else 1.0) / (start + 1)
        # Pairs: the share of the first word's followers, with the discounts spread as above.
        keys, pair = np.unique(pair_keys(before, numbers, start), return_inverse=True)
        counts = self.pair_counts(keys, maps)
        counts = (counts - np.array(self.pair_discounts)[np.minimum(counts, 3).astype(int)])[pair]
        times = np.maximum(context[0], 1)
        rest = np.where(context[0] > 0, np.array(self.pair_discounts[1:]) @ context[1:4] / times, 1.0)
        return np.log10(counts / times[after] + rest[after] * lower[of])


def pair_keys(before: np.ndarray, numbers: np.ndarray, start: int) -> np.ndarray:
    """One number for each pair of words; -1 if either is unknown."""
    return np.where((before >= 0) & (numbers >= 0), before * (start + 1) + numbers, -1)


def deal(keys: np.ndarray, groups: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) % np.uint64(groups)).astype(np.int64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts with like bytes together; most are small, and their zero bytes vanish when compressed."""
    return counts.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_counts(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def blocks(group: np.ndarray, keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Sorted keys and their counts, cut into packed blocks by group."""
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
    parts = [(pack, keys), *((pack_counts, c) for c in counts)]
    return group[order][cuts], [pa.array([packed(x) for x in np.split(array[order], cuts[1:])], pa.binary()) for packed, array in parts]


def learn_pairs(texts: DataFrame, folder: str, group_tokens: int = 2_000_000, text_column: str = "text") -> PairModel:
    """Learn a model from whole texts and store it below ``folder``, which all executors reach.

    Null and empty texts teach that a text may end at once; repeated rows count
    each time.  ``group_tokens`` is the number of words whose pairs one task
    merges.  No rows at all give a model to which every word is unknown.
    """
    texts = texts.select(F.col(text_column).alias("text"))
    vocabulary = count_words(texts, f"{folder}/words")
    start, groups = vocabulary.size, vocabulary.tokens // group_tokens + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = Maps()
        for batch in small_batches(batches, "text"):
            words, bounds = tokens(batch.column("text"))
            distinct, place = np.unique(words, return_inverse=True)
            numbers = vocabulary.look_up(distinct, maps)[0][place]
            before = np.r_[start, numbers[:-1]]
            before[bounds[:-1]] = start
            keys, counts = np.unique(pair_keys(before, numbers, start), return_counts=True)
            group, (keys, counts) = blocks(deal(keys, groups), keys, counts)
            yield pa.record_batch({"part": group, "keys": keys, "counts": counts})

    def settle(part: tuple, table: pa.Table) -> pa.Table:
        """Store the pairs of one group; send on what they add to the counts of their words."""
        keys = np.concatenate([unpack(x, np.int64) for x in table["keys"].to_pylist()])
        counts = np.concatenate([unpack_counts(x) for x in table["counts"].to_pylist()])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        heads = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, counts = keys[heads], np.add.reduceat(counts, heads)
        # Four bytes hold any count to seven digits.
        path = write_arrays(f"{folder}/pairs", keys, counts.astype(np.float32))
        before, after = keys // (start + 1), keys % (start + 1)
        first = np.flatnonzero(np.diff(before, prepend=-1))
        added = np.stack([np.add.reduceat(x.astype(np.int64), first) for x in (counts, counts == 1, counts == 2, counts > 2)])
        ends, preceding = np.unique(after, return_counts=True)
        numbers = np.union1d(before[first], ends)
        sums = np.zeros((5, len(numbers)), dtype=np.int64)
        sums[:4, np.searchsorted(numbers, before[first])] = added
        sums[4, np.searchsorted(numbers, ends)] = preceding
        span, packed = blocks(numbers // SPAN, numbers, *sums)
        times = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        sent = pa.table({"span": span, "numbers": packed[0], "sums": pa.array([[x[i].as_py() for x in packed[1:]] for i in range(len(span))], pa.list_(pa.binary()))})
        # The file travels with the counts, so one run of this task settles both.
        return pa.concat_tables([sent, pa.table({"span": [-1 - part[0].as_py()], "path": [path], "times": [times]})], promote_options="default").select(["span", "numbers", "sums", "path", "times"])

    def gather(span: tuple, table: pa.Table) -> pa.Table:
        """Store the counts of one span of words, or hand a file of pairs on."""
        number = span[0].as_py()
        if number < 0:
            return table.select(["span", "path", "times"])
        sums = np.zeros((5, min(SPAN, start + 1 - number * SPAN)), dtype=np.int64)
        for numbers, packed in zip(table["numbers"].to_pylist(), table["sums"].to_pylist()):
            sums[:, unpack(numbers, np.int64) - number * SPAN] += np.stack([unpack_counts(x) for x in packed])
        times = [int((sums[4] == k).sum()) for k in (1, 2, 3, 4)] + [int((sums[4] > 2).sum()), int(sums[4].sum())]
        return pa.table({"span": [number], "path": [write_arrays(f"{folder}/contexts", sums.astype(np.float32))], "times": [times]})

    counted = texts.mapInArrow(count, "part long, keys binary, counts binary")
    settled = counted.groupBy("part").applyInArrow(settle, "span long, numbers binary, sums array<binary>, path string, times array<long>")
    files = settled.groupBy("span").applyInArrow(gather, "span long, path string, times array<long>").collect()
    pairs = {-1 - f.span: f for f in files if f.span < 0}
    contexts = {f.span: f for f in files if f.span >= 0}
    of_pairs = np.sum([f.times for f in pairs.values()] or [[0] * 4], axis=0)
    of_words = np.sum([f.times for f in contexts.values()] or [[0] * 6], axis=0)
    lower, kinds = discounts(of_words[:4]), int(of_words[5])
    return PairModel(
        vocabulary,
        {k: f.path for k, f in pairs.items()},
        groups,
        {k: f.path for k, f in contexts.items()},
        discounts(of_pairs),
        lower,
        kinds,
        float(np.dot(lower[1:], of_words[[0, 1, 4]])) / max(kinds, 1),
    )


def score_texts(documents: DataFrame, model: PairModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely the model finds each text: one row for each input row, with its id.

    ``n_tokens`` counts the words and the end, ``n_known`` those of them seen in
    training.  ``score`` is the log10 probability of the whole text, and
    ``base_score`` that of its words by their counts alone, each raised by 0.1.
    A null text is empty.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps, vocabulary = Maps(), model.vocabulary
        total = vocabulary.tokens + 0.1 * (vocabulary.size + 1)
        for batch in small_batches(batches, text_column):
            words, bounds = tokens(batch.column(text_column))
            distinct, place = np.unique(words, return_inverse=True)
            numbers, counts = vocabulary.look_up(distinct, maps)
            base = np.log10((counts + 0.1) / total)
            numbers = numbers[place]
            add = lambda values: np.add.reduceat(values, bounds[:-1])
            yield pa.record_batch(
                {
                    id_column: batch.column(id_column),
                    "n_tokens": np.diff(bounds),
                    "n_known": add((numbers >= 0).astype(np.int64)),
                    "base_score": add(base[place]),
                    "score": add(model.log_probabilities(numbers, bounds, maps)),
                }
            )

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(work, f"`{id_column}` {kind}, n_tokens long, n_known long, base_score double, score double")
