"""Exact top-k search by inner product: branch and bound over columns of vector components.

Candidates lie in columns, one for each component. Scores grow block by block of
components. After each block, a candidate stays only if its score so far and the most that
the components left can add (by Cauchy and Schwarz, from the lengths of both vectors in each
block) can still reach the query's results. The columns of later blocks are read for those only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components in a block.
BLOCK = 16
#: Queries, and candidates, that meet in one cell of the search at most (on average).
CELL_QUERIES, CELL_ROWS = 16384, 16384
#: Candidates and queries whose scores are held at once.
ROWS, QUERIES = 4096, 256


def _matrix(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """floor(scale * x) of every component in rows of ``width``; shorter vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy())
    return out


class _Search:
    """The best ``k`` candidates of some queries among all candidates shown so far, in order of their ids."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)  # a later candidate must have more
        self.lengths = self._lengths(queries.T)

    def _lengths(self, columns: np.ndarray) -> np.ndarray:
        """Length of each vector in each block, rounded up."""
        return np.sqrt(np.add.reduceat(columns ** 2, np.arange(0, len(columns), BLOCK))) * (1 + 1e-9)

    def show(self, ids: np.ndarray, candidates: np.ndarray) -> None:
        for a in range(0, len(ids), ROWS):
            columns = np.ascontiguousarray(candidates[a: a + ROWS].T)
            lengths = self._lengths(columns)
            for b in range(0, len(self.ids), QUERIES):
                some = slice(b, b + QUERIES)
                score = self.queries[some, :BLOCK] @ columns[:BLOCK]
                most = score + self.lengths[1:, some].T @ lengths[1:]
                for i in range(len(score)):
                    left = np.flatnonzero(most[i] > self.least[b + i])
                    if len(left):
                        self._finish(b + i, ids[a: a + ROWS], columns, lengths, left, score[i, left])

    def _finish(self, q: int, ids: np.ndarray, columns: np.ndarray, lengths: np.ndarray, left: np.ndarray,
                score: np.ndarray) -> None:
        for n, start in enumerate(range(BLOCK, len(columns), BLOCK), 1):
            score = score + self.queries[q, start: start + BLOCK] @ columns[start: start + BLOCK, left]
            keep = score + self.lengths[n + 1:, q] @ lengths[n + 1:, left] > self.least[q]
            left, score = left[keep], score[keep]
        other = ids[left] != self.ids[q]
        ids, scores = (np.concatenate(x) for x in zip(self.found[q], (ids[left[other]], score[other]), strict=True))
        best = np.argsort(-scores, kind="stable")[: self.k]
        self.found[q] = ids[best], scores[best]
        if len(best) == self.k:
            self.least[q] = scores[best[-1]]

    def results(self) -> pa.RecordBatch:
        ids, scores = (np.concatenate(x) for x in zip(*self.found, strict=True))
        return pa.record_batch({"query_id": np.repeat(self.ids, [len(x) for x, _ in self.found]), "id": ids,
                                "score": scores.astype(np.int64)})


def _search_cells(k: int, scale: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (cell, candidate, id, vector), sorted by the first three: a cell's queries come before its candidates."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, search, ids, vectors = None, None, [], []
        for batch in batches:
            cells, kinds, numbers = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            matrix = _matrix(batch.column(3), scale, width)
            changes = np.flatnonzero((cells[1:] != cells[:-1]) | (kinds[1:] != kinds[:-1])) + 1
            for a, b in zip([0, *changes], [*changes, len(cells)], strict=True):
                if a == b:
                    continue
                if cells[a] != cell:
                    if search:
                        yield search.results()
                    cell, search, ids, vectors = cells[a], None, [], []
                if not kinds[a]:
                    ids.append(numbers[a:b])
                    vectors.append(matrix[a:b])
                elif ids:
                    search = search or _Search(np.concatenate(ids), np.concatenate(vectors), k)
                    search.show(numbers[a:b], matrix[a:b])
        if search:
            yield search.results()

    return work


def top_inner_products(df: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query: (query_id, rank, id_col, score).

    Each component x counts as floor(scale * x). ``is_query`` marks the rows of ``df`` that are
    queries; every other row is a candidate of theirs. Equal scores go by the smaller id.
    With fewer candidates, all are returned. Results are exact.

    Vectors that are null, or hold a null, NaN or infinite component, take no part, nor do
    rows without an id. Of rows that share an id, the one with the smallest vector counts.
    Shorter vectors count as filled up with zeros. Scores are exact up to 2**53; larger
    values stop the search with an error. Other columns are ignored.
    """
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                     F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & finite).groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    n, asking, width, largest = rows.agg(
        F.count("*"), F.count_if("asks"), F.max(F.size("vector")),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: F.greatest(s, F.abs(x))))).first()
    if width and width * (scale * largest + 1) ** 2 >= 2**53:
        raise ValueError(f"components of up to {largest} are too large for exact scores")
    query_cells = -(-asking // CELL_QUERIES) or 1
    row_cells = max(-(-n // CELL_ROWS), 4 * df.sparkSession.sparkContext.defaultParallelism)

    def in_cells(rows: DataFrame, candidate: bool) -> DataFrame:
        """Each row once for every cell of its block."""
        own, others = (row_cells, query_cells) if candidate else (query_cells, row_cells)
        mine, other = F.pmod(F.xxhash64("id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        rows = rows.select("id", "vector", mine.alias("mine"), other.alias("other"))
        cell = F.col("other") * row_cells + F.col("mine") if candidate else F.col("mine") * row_cells + F.col("other")
        return rows.select(cell.alias("cell"), F.lit(candidate).alias("candidate"), "id", "vector")

    cells = in_cells(rows.filter("asks"), False).union(in_cells(rows, True))
    found = cells.repartition("cell").sortWithinPartitions("cell", "candidate", "id").mapInArrow(
        _search_cells(k, scale, width or 1), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
