"""Find runs: stretches of a text where the same words come again and again.

Suffixes of a text are sorted, and neighbours in that order are united by
falling length of their longest common prefix (LCP), as Kruskal's algorithm
takes edges.  A class holds the ordered places whose suffixes share at least
the current length.  Two places that become neighbours in a class, at a
distance the shared length covers, begin a run with that distance as period;
any smaller period would have put another place between them.

Words that cannot lie in a run are left out first: a run repeats each of its
short windows, so only windows that recur within the text are sorted.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeprofile.llm.wordhash import small_batches, text_bytes, window_hashes, word_hashes, word_spans


def recurring(words: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """First words of the windows of ``size`` words that occur more than once in their row."""
    keys, at = window_hashes(words, bounds, size)
    rows = np.searchsorted(bounds, at, side="right")
    order = np.lexsort((keys, rows))
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    return np.sort(at[order[np.r_[False, same] | np.r_[same, False]]]) if len(at) else at


def sorted_suffixes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places where recurring windows start in the order of their suffixes, and the LCP of each with the next.

    Ranks of prefixes of 1, 2, 4 ... words refine each other until no class
    splits.  Suffixes of different rows never share a prefix.
    """
    starts = recurring(words, bounds, size)
    if not len(starts):
        return starts, starts
    # Two suffixes with recurring windows differ at the latest one word after the last such window.
    near = np.zeros(len(words) + 1, dtype=bool)
    for i in range(size + 1):
        near[np.minimum(starts + i, len(words))] = True
    near[-1] = False
    places = np.flatnonzero(near)
    rows = np.searchsorted(bounds, places, side="right")
    slot = np.full(len(words) + 1, -1, dtype=np.int32)
    slot[places] = np.arange(len(places))
    _, rank = np.unique(words[places], return_inverse=True)
    _, rank = np.unique(rows * (len(places) + 1) + rank, return_inverse=True)
    levels = [rank.astype(np.int32)]

    def later(level: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks at places of the text, -1 past its end or where nothing recurs."""
        found = slot[np.minimum(at, len(words))]
        return np.where(found >= 0, level[found], -1)

    while True:
        rank = levels[-1].astype(np.int64)
        _, finer = np.unique(rank * (len(places) + 1) + later(levels[-1], places + 2 ** (len(levels) - 1)) + 1, return_inverse=True)
        if finer.max() == rank.max():
            break
        levels.append(finer.astype(np.int32))
    order = starts[np.argsort(levels[-1][slot[starts]], kind="stable")]
    a, b = order[:-1].copy(), order[1:].copy()
    for i in range(len(levels) - 1, -1, -1):
        left, right = later(levels[i], a), later(levels[i], b)
        step = np.where((left == right) & (left >= 0), 2**i, 0)
        a, b = a + step, b + step
    return order, a - order[:-1]


def new_neighbours(one: np.ndarray, two: np.ndarray, shared: np.ndarray, times: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of places that become neighbours in a class, with the length they share.

    ``one`` and ``two`` are neighbours in suffix order.  Only pairs whose
    distance fits ``times`` into the shared length are given.  The smaller class
    moves into the larger one, so a place moves a logarithmic number of times.
    """
    classes = {place: [place] for place in np.union1d(one, two).tolist()}
    falling = np.argsort(-shared, kind="stable")
    for a, b, length in zip(one[falling].tolist(), two[falling].tolist(), shared[falling].tolist()):
        large, small = classes[a], classes[b]
        if len(large) < len(small):
            large, small = small, large
        for place in small:
            insort(large, place)
            classes[place] = large
        for i, place in enumerate(small):
            at = bisect_left(large, place)
            # Places of the smaller class that were neighbours before share more than this.
            if at and (place - large[at - 1]) * times <= length and not (i and large[at - 1] == small[i - 1]):
                yield large[at - 1], place, length
            if at + 1 < len(large) and (large[at + 1] - place) * times <= length and small[i + 1 : i + 2] != [large[at + 1]]:
                yield place, large[at + 1], length


def find_runs(words: np.ndarray, bounds: np.ndarray, exponent: int = 4, least: int = 6) -> np.ndarray:
    """All runs of a batch of rows as lines (start, length, period), by start and then period.

    ``words`` are hashes and ``bounds`` the first word of each row; starts count
    over all rows.
    """
    # What two places of a run that are one period apart share at least.
    size = min(max(least, exponent * q) - q for q in range(1, least + 1))
    order, shared = sorted_suffixes(words, bounds, size)
    near = np.flatnonzero(shared >= size)
    pairs = new_neighbours(order[near], order[near + 1], shared[near], exponent - 1)
    first, second, length = np.array([*pairs], dtype=np.int64).reshape(-1, 3).T
    period = second - first
    # Elsewhere the run began at an earlier word.
    begins = np.isin(first, bounds) | (words[first - 1] != words[second - 1]) if len(first) else first > 0
    found = np.stack([first, length + period, period], axis=1)[begins & (length + period >= least)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(data: np.ndarray, bounds: np.ndarray, dropped: np.ndarray) -> pa.Array:
    """The texts of a column without the dropped words, each two words joined by one space."""
    firsts, ends = word_spans(data, bounds)
    row = np.searchsorted(bounds, firsts, side="right")
    kept = np.flatnonzero(~dropped)
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[firsts[kept]] += 1
    change[ends[kept]] -= 1
    inside = np.cumsum(change, dtype=np.int8)[:-1].astype(bool)
    # A kept word that another one of its row follows takes one white space along.
    joints = ends[kept[:-1][row[kept[:-1]] == row[kept[1:]]]]
    inside[joints] = True
    data = data.copy()
    data[joints] = 32
    sizes = np.r_[0, np.cumsum(inside, dtype=np.int64)][bounds]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(sizes), pa.py_buffer(data[inside])])


def periodic_runs(documents: DataFrame, exponent: int = 4, least: int = 6, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The runs of every text and the text with each run cut down to its first period.

    A run is a stretch of consecutive words that keeps its smallest period, holds
    it ``exponent`` times (2 or more), has ``least`` words or more, and no
    neighbouring word extends it.  Returns one row for each input row: its id,
    ``n_words``, ``runs`` as (start, length, period) by start and period, with
    words numbered from 0, and ``text`` without the words that a run holds after
    its first period, joined by one space.  A null text has no words; repeated
    rows and rows without an id are treated like any other.
    """
    if exponent < 2:
        raise ValueError("a run holds its period at least twice")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            column = batch.column(text_column)
            words, bounds = word_hashes(column)
            found = find_runs(words, bounds, exponent, least)
            start, length, period = found.T
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            row = np.searchsorted(bounds, start, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(start - bounds[row]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            yield pa.record_batch(
                {
                    id_column: batch.column(id_column),
                    "n_words": pa.array(np.diff(bounds), pa.int64()),
                    "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(bounds))), pa.int32()), spans),
                    "text": collapse(*text_bytes(column), np.cumsum(change[:-1]) > 0).cast(pa.string()),
                }
            )

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(work, f"`{id_column}` {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
