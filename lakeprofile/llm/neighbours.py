"""Approximate nearest neighbours with vantage-point trees, one for each shard.

A tree splits its rows by their distance to a vantage point, half and half.
A branch is skipped when the triangle inequality rules out that it holds
anything nearer than the k-th neighbour found so far.  ``factor`` relaxes that
test: at 1 the search is exact, and above 1 branches are skipped that could
only hold neighbours nearer by less than that factor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.llm.vectors import BLOCK, FOUND, as_batch, best_of_parts, block, dimension, found_table, gather, matrix


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances, from differences so that equal vectors are exactly 0 apart."""
    return np.sqrt(np.stack([((b - x) ** 2).sum(axis=1) for x in a])) if len(a) else np.zeros((0, len(b)))


class VantageTree:
    """A tree over the rows of a matrix, searched with many queries at once."""

    def __init__(self, vectors: np.ndarray, leaf: int = 64):
        self.vectors, self.leaf = vectors, leaf
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= self.leaf:
            return (rows,)
        vantage = self.vectors[rows[len(rows) // 2]]
        away = distances(vantage[None], self.vectors[rows])[0]
        order = np.argsort(away, kind="stable")
        halves = np.array_split(order, 2)
        return vantage, [(away[h[0]], away[h[-1]], self._build(rows[h])) for h in halves]

    def search(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the k nearest rows found; missing ones are infinitely far."""
        self.best = np.full((len(queries), k), np.inf)
        self.best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(queries)), queries, query_ids, ids, factor)
        return self.best, self.best_ids

    def _visit(self, node: tuple, active: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, factor: float) -> None:
        if len(node) == 1:
            away = distances(queries[active], self.vectors[node[0]])
            away[query_ids[active][:, None] == ids[node[0]]] = np.inf
            away = np.hstack([self.best[active], away])
            names = np.hstack([self.best_ids[active], np.broadcast_to(ids[node[0]], (len(active), len(node[0])))])
            order = np.lexsort((names, away), axis=1)[:, : self.best.shape[1]]
            self.best[active] = np.take_along_axis(away, order, 1)
            self.best_ids[active] = np.take_along_axis(names, order, 1)
            return
        vantage, halves = node
        away = distances(vantage[None], queries[active])[0]
        inner_first = away <= (halves[0][1] + halves[1][0]) / 2
        # Queries look into their own side first, which tightens the test for the other.
        for side, which in ((0, inner_first), (1, ~inner_first), (1, inner_first), (0, ~inner_first)):
            low, high, child = halves[side]
            gap = np.maximum(np.maximum(low - away, away - high), 0)
            go = which & (gap * factor <= self.best[active, -1] * (1 + 1e-12))
            if go.any():
                self._visit(child, active[go], queries, query_ids, ids, factor)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: F.Column,
    k: int = 10,
    factor: float = 1.5,
    shard_rows: int = 10_000,
    query_rows: int = 1_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The k nearest rows found for every row where ``is_query`` holds, never itself.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller id.  Every row is indexed, in
    shards of about ``shard_rows``, and every query searches every shard.  Rows
    whose vector is null, all zero, of another length than most, or holds a
    null or non-finite component take no part, nor do null ids.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    dim = dimension(rows, "vector")
    if not dim:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = -(-total // shard_rows), -(-asked // query_rows) or 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for side, parts, copies in ((False, shards, blocks), (True, blocks, shards)):
                part = batch.filter(batch.column("is_query")) if side else batch
                ids, x = matrix(part.column("id"), part.column("vector"), dim)
                some = (x != 0).any(axis=1)
                ids, x = ids[some], x[some]
                # The quotient spreads ids that share a factor, as queries may.
                place = (ids // 101 + ids) % parts
                for p in np.unique(place).tolist():
                    mine = place == p
                    out += [block(p * blocks + c if not side else c * blocks + p, side, ids[mine], x[mine]) for c in range(copies)]
            yield as_batch(out)

    def solve(table: pa.Table) -> pa.Table:
        query_ids, queries = gather(table, True, dim)
        ids, x = gather(table, False, dim)
        best, names = VantageTree(x).search(queries, query_ids, ids, k, factor)
        kept = np.isfinite(best)
        return found_table(np.broadcast_to(query_ids[:, None], best.shape)[kept], names[kept], best[kept])

    found = rows.mapInArrow(deal, BLOCK).groupBy("part").applyInArrow(solve, FOUND)
    return best_of_parts(found, k, largest=False)
