"""Exact top-k search by inner product: a Voronoi join of queries and all rows.

Vectors are grouped by their nearest pivot.  Queries first meet only the rows
of their own cell.  The k-th best scores found there are real ones, so the
lowest of a cell is a limit that all its queries reach.  A row is then sent
only to the cells where its highest possible score reaches the limit, and
solved there.  Clustered vectors thus meet few rows; where all vectors lie
about equally far apart, no limit can spare any, and every cell sees all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprofile.llm.vectors import BLOCK, FOUND, as_batch, best_of_parts, block, dimension, found_table, gather, matrix

#: Cells beyond this number cost more to tell apart than they spare; their queries are split into blocks instead.
MOST_CELLS = 1024


def nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector and its distance to the cell's pivot."""
    squares = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(axis=1)
    cell = squares.argmin(axis=1)
    return cell, np.sqrt(((vectors - pivots[cell]) ** 2).sum(axis=1))


def best_products(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int, step: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest inner products of each query, ties to the smaller id, never with itself."""
    best = np.full((len(queries), 0), -np.inf)
    best_ids = np.zeros((len(queries), 0), dtype=np.int64)
    for a in range(0, len(vectors), step):
        scores = queries @ vectors[a : a + step].T
        scores[query_ids[:, None] == ids[a : a + step]] = -np.inf
        # Ids rise along the row and from step to step, so a stable sort settles ties.
        scores = np.hstack([best, scores])
        every = np.hstack([best_ids, np.broadcast_to(ids[a : a + step], (len(queries), len(ids[a : a + step])))])
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        best, best_ids = np.take_along_axis(scores, order, 1), np.take_along_axis(every, order, 1)
    kept = np.isfinite(best)
    return np.broadcast_to(query_ids[:, None], best.shape)[kept], best_ids[kept], best[kept]


@dataclass
class Cells:
    """What is known of each cell: its pivot, its rows and queries, and how far queries lie from the pivot."""

    pivots: np.ndarray
    rows: np.ndarray
    queries: np.ndarray
    radius: np.ndarray

    def reached(self, vectors: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """For each vector and cell, whether its product with a query there can reach the cell's limit."""
        highest = vectors @ self.pivots.T + np.sqrt((vectors**2).sum(axis=1))[:, None] * self.radius
        return highest >= limits - 1e-6 * (1 + np.abs(limits))

    def own(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector and cell, whether the vector belongs there."""
        return nearest_pivot(vectors, self.pivots)[0][:, None] == np.arange(len(self.pivots))


def survey(rows: DataFrame, pivots: np.ndarray, dim: int, scaled: Callable) -> Cells:
    """Count the rows and queries of each pivot's cell; one small row a cell and task is shuffled."""
    cells = len(pivots)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, radius = np.zeros((2, cells), dtype=np.int64), np.zeros(cells)
        for batch in batches:
            for side in (0, 1):
                part = batch.filter(batch.column("is_query")) if side else batch
                cell, away = nearest_pivot(scaled(matrix(part.column("id"), part.column("vector"), dim)[1]), pivots)
                count[side] += np.bincount(cell, minlength=cells)
                if side:
                    np.maximum.at(radius, cell, away)
        yield pa.record_batch({"cell": pa.array(range(cells), pa.int32()), "rows": count[0], "queries": count[1], "radius": radius})

    partial = rows.mapInArrow(summarise, "cell int, rows long, queries long, radius double")
    found = sorted(partial.groupBy("cell").agg(F.sum("rows"), F.sum("queries"), F.max("radius")).collect())
    _, count, asked, radius = (np.array(x) for x in zip(*found))
    return Cells(pivots, count, asked, radius)


def deal_rows(rows: DataFrame, cells: Cells, sent: Callable[[np.ndarray], np.ndarray], chunks: np.ndarray, query_rows: int, dim: int, scaled: Callable) -> DataFrame:
    """Blocks of queries, and of the rows ``sent`` to their cells, by cell, block of queries and chunk of rows.

    ``sent`` tells for each vector and cell whether the vector goes there;
    ``chunks`` is the number of parts that the rows sent to a cell are dealt into.
    """
    blocks = -(-cells.queries // query_rows)
    most, widest = int(blocks.max()), int(chunks.max())

    def part(cell: int, block_: int, chunk: int) -> int:
        return (int(cell) * most + int(block_)) * widest + int(chunk)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            ids, x = matrix(batch.column("id"), batch.column("vector"), dim)
            x = scaled(x)
            needed = sent(x)
            for i in np.flatnonzero((blocks > 0) & needed.any(axis=0)):
                chunk = ids // 7 % chunks[i]
                for c in np.unique(chunk[needed[:, i]]):
                    mine = needed[:, i] & (chunk == c)
                    out += [block(part(i, b, c), False, ids[mine], x[mine]) for b in range(blocks[i])]
            asking = batch.filter(batch.column("is_query"))
            ids, x = matrix(asking.column("id"), asking.column("vector"), dim)
            x = scaled(x)
            cell = nearest_pivot(x, cells.pivots)[0]
            place = ids // 7 % np.maximum(blocks[cell], 1)
            for i, b in sorted(set(zip(cell.tolist(), place.tolist()))):
                mine = (cell == i) & (place == b)
                out += [block(part(i, b, c), True, ids[mine], x[mine]) for c in range(chunks[i])]
            yield as_batch(out)

    return rows.mapInArrow(deal, BLOCK).withColumn("cell", F.expr(f"part div {most * widest}").cast("int"))


def solve_parts(dealt: DataFrame, k: int, dim: int) -> DataFrame:
    """The k best rows of each query within each part, with the query's cell."""

    def solve(key: tuple, table: pa.Table) -> pa.Table:
        query_ids, queries = gather(table, True, dim)
        ids, x = gather(table, False, dim)
        found = found_table(*best_products(queries, x, query_ids, ids, k))
        return found.append_column("cell", pa.array([key[0].as_py()] * len(found), pa.int32()))

    return dealt.groupBy("cell", "part").applyInArrow(solve, f"{FOUND}, cell int")


def cell_limits(found: DataFrame, cells: Cells, k: int) -> np.ndarray:
    """The lowest k-th best score among each cell's queries; none where a query has found fewer than k."""
    nth = F.row_number().over(Window.partitionBy("cell", "query_id").orderBy(F.desc("score")))
    reached = found.withColumn("nth", nth).where(F.col("nth") == k).groupBy("cell").agg(F.count("score"), F.min("score"))
    limits = np.full(len(cells.pivots), -np.inf)
    for cell, queries, lowest in reached.collect():
        if queries == cells.queries[cell]:
            limits[cell] = lowest
    return limits


def bounded_blocks(rows: DataFrame, pivots: np.ndarray, k: int, chunk_rows: int, query_rows: int, dim: int, scaled: Callable) -> DataFrame:
    """Queries with all the rows that can be among their k best, as blocks to solve."""
    cells = survey(rows, pivots, dim, scaled)
    if not cells.queries.any():
        return rows.sparkSession.createDataFrame([], f"{BLOCK}, cell int")
    alone = deal_rows(rows, cells, cells.own, np.maximum(-(-cells.rows // chunk_rows), 1), query_rows, dim, scaled)
    limits = cell_limits(solve_parts(alone, k, dim), cells, k)
    chunks = np.full(len(pivots), -(-cells.rows.sum() // chunk_rows))
    return deal_rows(rows, cells, lambda x: cells.reached(x, limits), chunks, query_rows, dim, scaled)


def exact_top_k(
    vectors: DataFrame,
    is_query: F.Column,
    k: int = 5,
    scale: int | None = None,
    pivots: int = 16,
    chunk_rows: int = 50_000,
    query_rows: int = 1_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The k best partners of every row where ``is_query`` holds, among all other rows.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller
    id.  With ``scale`` each component x counts as floor(scale * x), in double
    precision.  Rows whose vector is null, of another length than most, or
    holds a null or non-finite component take no part, nor do null ids; a
    query with fewer than k partners gets all of them.  Rows that share an id
    count one by one, but never meet each other, and the list of a repeated
    query is the best of all its rows' pairs.  There are at least ``pivots`` cells, and more
    when these would hold over ``query_rows`` queries each; a task solves
    about ``chunk_rows`` rows against ``query_rows`` queries.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    dim = dimension(rows, "vector")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = rows.select("id", "vector").where(F.col("id").isNotNull() & (F.size("vector") == dim) & finite)
    wanted = max(pivots, min(rows.where("is_query").count() // query_rows, MOST_CELLS))
    sample = matrix(*_columns(usable.orderBy(F.xxhash64("id")).limit(8 * wanted).toArrow()), dim)[1] if dim else []
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def scaled(x: np.ndarray) -> np.ndarray:
        return x if scale is None else np.floor(scale * x)

    centres = np.unique(scaled(sample), axis=0)
    centres = centres[:: max(1, len(centres) // wanted)][:wanted]
    dealt = bounded_blocks(rows, centres, k, chunk_rows, query_rows, dim, scaled)
    best = best_of_parts(solve_parts(dealt, k, dim), k, largest=True)
    return best if scale is None else best.withColumn("score", F.col("score").cast("long"))


def _columns(table: pa.Table) -> tuple[pa.Array, pa.Array]:
    return tuple(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in table.columns)
