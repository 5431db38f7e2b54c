"""Score documents for quality with a kernel model over text statistics.

Every document is described by shares of byte classes, repeated words and the
worst of its lines.  Random Fourier features approximate a Gaussian kernel on
these numbers; each task sums its part of the ridge regression's normal
equations, and only the sums travel.  An isotonic fit over a histogram of the
raw scores turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.llm.wordhash import small_batches, text_bytes, word_hashes

#: Byte classes whose shares describe a text.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#$%&*+=<>@^~_\\", b"|", b".,;:", b"(){}[]/\"'-", bytes(range(128, 256)))
STATISTICS = 2 * (len(CLASSES) + 1) + 3
BINS = 2000


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers between 0 and about 1 for each text; null and empty text is all zeros."""
    data, bounds = text_bytes(column)
    words, places = word_hashes(column)
    n, size = len(column), np.maximum(np.diff(bounds), 1)
    out = np.zeros((n, STATISTICS))
    # Lines: they start at each row and after each line feed.
    starts = np.unique(np.r_[bounds[:-1][np.diff(bounds) > 0], np.flatnonzero(data == 10) + 1])
    starts = starts[starts < len(data)]
    line_row = np.searchsorted(bounds, starts, side="right") - 1
    long_line = np.diff(np.r_[starts, len(data)]) >= 40

    def add(at: int, flags: np.ndarray, cuts: np.ndarray, rows: np.ndarray, long_enough: np.ndarray, total: np.ndarray) -> None:
        """The share of flagged items in the text, and in its worst line."""
        sums = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        out[:, at] = np.sqrt((sums[total[1:]] - sums[total[:-1]]) / np.maximum(np.diff(total), 1))
        ends = np.r_[cuts[1:], len(flags)]
        share = np.where(long_enough, (sums[ends] - sums[cuts]) / np.maximum(ends - cuts, 1), 0)
        np.maximum.at(out[:, at + 1], rows, np.sqrt(share))

    for i, letters in enumerate(CLASSES):
        table = np.zeros(256, dtype=bool)
        table[list(letters)] = True
        add(2 * i, table[data], starts, line_row, long_line, bounds)
    repeated = np.r_[False, words[1:] == words[:-1]][: len(words)]
    repeated[places[:-1][places[:-1] < len(words)]] = False
    blocks = np.unique(np.r_[places[:-1][np.diff(places) > 0], np.arange(0, len(words), 32)]).astype(np.int64)
    block_row = np.searchsorted(places, blocks, side="right") - 1
    add(2 * len(CLASSES), repeated, blocks, block_row, np.diff(np.r_[blocks, len(words)]) >= 8, places)
    order = np.lexsort((words, np.repeat(np.arange(n), np.diff(places))))
    row = np.repeat(np.arange(n), np.diff(places))
    fresh = np.r_[True, (words[order][1:] != words[order][:-1]) | (row[order][1:] != row[order][:-1])][: len(words)]
    counted = np.maximum(np.diff(places), 1)
    out[:, -3] = np.bincount(row[order][fresh], minlength=n) / counted
    out[:, -2] = np.log1p(np.diff(places)) / 12
    out[:, -1] = np.minimum(size / counted / 20, 2) * (np.diff(places) > 0)
    return out


class KernelModel(NamedTuple):
    """Random features, ridge weights and the calibration curve."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.sqrt(2 / len(self.phases)) * np.cos(x @ self.frequencies + self.phases), np.ones((len(x), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, self.raw, self.chance)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing values, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][1] + v * w) / (pools[-1][1] + w), pools[-1][1] + w, pools[-1][2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def to_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float32).reshape(len(column), STATISTICS).astype(np.float64)


def describe(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each document's id and packed statistics."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = statistics(batch.column("text")).astype(np.float32)
            yield pa.record_batch({"id": batch.column("id"), "statistics": pa.array([r.tobytes() for r in rows], pa.binary())})

    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(pack, "id long, statistics binary")


def train(described: DataFrame, labels: DataFrame, features: int = 400, bandwidth: float = 0.5, ridge: float = 1e-3, seed: int = 1) -> KernelModel:
    """Fit the model to ``labels`` (id, label from 0 to 1) on all labelled rows.

    Null labels are left out.  Without any labels every score is 0.5.
    """
    draw = np.random.default_rng(seed)
    model = KernelModel(draw.normal(0, 1 / bandwidth, (STATISTICS, features)), draw.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.array([0.0]), np.array([0.5]))
    known = described.join(labels.select("id", F.col("label").cast("double")).where("label IS NOT NULL"), "id")
    width = features + 1

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            x = model.features(to_matrix(batch.column("statistics")))
            total += x.T @ np.c_[x, batch.column("label").to_numpy()]
        if total.any():
            yield pa.record_batch({"row": pa.array(range(width), pa.int32()), "sums": pa.array([r.tobytes() for r in total], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        sums = np.sum([np.frombuffer(x) for x in table["sums"].to_pylist()], axis=0)
        return pa.table({"row": table["row"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    summed = known.mapInArrow(equations, "row int, sums binary").groupBy("row").applyInArrow(add, "row int, sums binary").collect()
    if not summed:
        return model
    both = np.stack([np.frombuffer(r.sums) for r in sorted(summed)])
    rows = both[-1, -2]
    model = model._replace(weights=np.linalg.solve(both[:, :-1] + ridge * rows / features * np.eye(width), both[:, -1]))

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.features(to_matrix(batch.column("statistics"))) @ model.weights
            place = np.clip((raw + 0.5) * BINS / 2, 0, BINS - 1).astype(np.int32)
            yield pa.record_batch({"place": place, "label": batch.column("label")})

    counts = known.mapInArrow(histogram, "place int, label double").groupBy("place").agg(F.avg("label"), F.count("label")).collect()
    place, mean, count = np.array(sorted(counts)).T
    return model._replace(raw=(place + 0.5) * 2 / BINS - 0.5, chance=np.clip(rising(mean, count), 0, 1))


def score_quality(described: DataFrame, model: KernelModel) -> DataFrame:
    """The score of each described document, from 0 to 1: the chance that its label is 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch.column("id"), "score": model.score(to_matrix(batch.column("statistics")))})

    return described.mapInArrow(score, "id long, score double")


def keep_quality(documents: DataFrame, model: KernelModel, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, that score at least ``least``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            yield batch.filter(pa.array(model.score(statistics(batch.column(text_column))) >= least))

    return documents.mapInArrow(keep, documents.schema)
