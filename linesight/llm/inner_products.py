"""Exact top-k search by inner product.

Candidates are cut into slices and queries into groups; each task meets one slice with one
group.  It reads candidates by falling length, so once the longest one left cannot reach a
query's k-th best score, no later one can.  Within reach, the first numbers of vectors
rotated to their main directions give most of a product, and the Cauchy-Schwarz bound on
the rest decides which products are worth computing in full.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesight.llm.vectors import EXACT, as_matrix, integer_vectors, moments
from linesight.session import cut_lineage
from linesight.sources.tables import read_table

SCALE = 64
BEST = 20
QUERY_EVERY = 20
HEAD_SHARE = 0.75
QUERIES_PER_GROUP = 1 << 16
LEAST_SLICE, LARGEST_SLICE = 1 << 12, 1 << 20
QUERY_BLOCK, CANDIDATE_BLOCK = 1 << 10, 1 << 11
NO_SCORE = -(2**63 - 1)


class RunningBest:
    """The best ``k`` candidates so far of each query in a group; ties go to the smaller identifier."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int, rotation: np.ndarray, head: int):
        self.own, self.x, self.k, self.rotation, self.head = ids, x, k, rotation, head
        self.scores = np.full((len(x), k), NO_SCORE)
        self.ids = np.zeros((len(x), k), np.int64)
        self.front, self.length, self.tail = self._rotated(x)
        self.finished = not len(x)

    def _rotated(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The main directions of vectors, their length, and the length of the remaining directions."""
        turned = x.astype(float) @ self.rotation
        rest = np.linalg.norm(turned[:, self.head :], axis=1)
        return turned[:, : self.head], np.linalg.norm(turned, axis=1), rest

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Take in candidates that are no longer than any before."""
        for start in range(0, len(x), CANDIDATE_BLOCK):
            if self.finished:
                return
            block = slice(start, start + CANDIDATE_BLOCK)
            front, length, tail = self._rotated(x[block])
            # Half a unit covers rounding, as scores are whole numbers.
            active = np.flatnonzero(self.length * length[0] * (1 + 1e-9) + 0.5 >= self.scores[:, -1])
            self.finished = not len(active)
            for first in range(0, len(active), QUERY_BLOCK):
                self._compare(active[first : first + QUERY_BLOCK], ids[block], x[block], front, length, tail)

    def _compare(self, who, ids, x, front, length, tail) -> None:
        exact = self.length[who].max() * length[0] < EXACT / 8
        least = self.scores[who, -1]
        bound = self.front[who] @ front.T + np.outer(self.tail[who], tail)
        near = bound * (1 + 1e-9) + 0.5 + 1e-9 * np.outer(self.length[who], length) >= least[:, None]
        if exact and near.sum() * 8 < near.size:
            q, c = np.nonzero(near)
            scores = np.einsum("ij,ij->i", self.x[who[q]], x[c])
        else:
            kind = float if exact else np.int64
            every = (self.x[who].astype(kind) @ x.astype(kind).T).astype(np.int64)
            every[self.own[who][:, None] == ids] = NO_SCORE
            if len(ids) > self.k:
                least = np.maximum(least, np.partition(every, -self.k, axis=1)[:, -self.k])
            q, c = np.nonzero(every >= least[:, None])
            scores = every[q, c]
        better = (scores > self.scores[who[q], -1]) | ((scores == self.scores[who[q], -1]) & (ids[c] < self.ids[who[q], -1]))
        better &= (self.own[who[q]] != ids[c]) & (scores > NO_SCORE)
        if better.any():
            self._merge(who[q[better]], ids[c[better]], scores[better])

    def _merge(self, who: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(who)
        who = np.concatenate([np.repeat(changed, self.k), who])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        order = np.lexsort((ids, -scores, who))
        first = np.searchsorted(who[order], changed)
        chosen = order[first[:, None] + np.arange(self.k)]
        self.ids[changed], self.scores[changed] = ids[chosen], scores[chosen]


def _main_directions(vectors: DataFrame) -> tuple[np.ndarray, int]:
    """Right singular vectors of all vectors, and how many of them hold ``HEAD_SHARE`` of the squared length."""
    found = moments(vectors)
    if not found.n:
        return np.zeros((0, 0)), 0
    _, strengths, rotation = np.linalg.svd((found.products / found.n).astype(float))
    share = np.cumsum(strengths) / max(strengths.sum(), 1e-300)
    return rotation.T, int(np.searchsorted(share, HEAD_SHARE)) + 1


def top_products(
    spark: SparkSession,
    rows: DataFrame,
    is_query: Callable[[Column], Column],
    k: int = BEST,
    scale: int = SCALE,
    row_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product for each query row.

    Components c count as ``floor(scale * c)``, so scores are exact.  ``is_query`` makes a
    condition from the identifier.  Candidates are all rows with another identifier than the
    query's; ties go to the smaller one, and with fewer than ``k`` candidates all are
    returned.  Rows take no part if the identifier is null, or the vector is null, of
    uncommon length, or holds a null or non-finite component.  A repeated row is a
    candidate each time, and a query once.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    squares = F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    vectors = integer_vectors(rows.where(F.col(row_id).isNotNull()), row_id, vector, scale).withColumn("squares", squares)
    vectors = cut_lineage(spark, vectors.withColumn("query", is_query(F.col("row_id"))), "search")
    queries = vectors.where("query").dropDuplicates(["row_id", "x"]).withColumn("query_row", F.monotonically_increasing_id())
    queries = cut_lineage(spark, queries, "search")
    rotation, head = _main_directions(vectors)

    wanted, total = queries.count(), vectors.count()
    groups = max(1, math.ceil(wanted / QUERIES_PER_GROUP))
    parallel = min(spark.sparkContext.defaultParallelism, math.ceil(total / LEAST_SLICE))
    slices = max(1, parallel, math.ceil(total / LARGEST_SLICE))

    every_slice, every_group = F.sequence(F.lit(0), F.lit(slices - 1)), F.sequence(F.lit(0), F.lit(groups - 1))
    asked = queries.withColumn("slice", F.explode(every_slice)).withColumn("group", F.pmod(F.xxhash64("query_row"), F.lit(groups)))
    offered = vectors.withColumn("group", F.explode(every_group)).withColumn("slice", F.pmod(F.xxhash64("row_id", "x"), F.lit(slices)))
    offered = offered.withColumn("query_row", F.lit(None).cast("long"))
    columns = [(F.col("group") * slices + F.col("slice")).cast("int").alias("cell"), "query_row", "row_id", "x", "squares"]
    met = asked.select(*columns).unionByName(offered.select(*columns))
    met = met.repartitionById(groups * slices, F.col("cell")).sortWithinPartitions(
        "cell", F.col("query_row").isNull(), F.desc("squares"), "row_id"
    )

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, asked, best = None, [], None

        def started() -> RunningBest:
            ids, x = np.concatenate([a[1] for a in asked]), np.concatenate([a[2] for a in asked])
            return RunningBest(ids, x, k, rotation, head)

        def result() -> Iterator[pa.RecordBatch]:
            if best is not None:
                q, place = np.nonzero(best.scores > NO_SCORE)
                numbers = np.concatenate([a[0] for a in asked])[q]
                found = [numbers, best.own[q], best.ids[q, place], best.scores[q, place]]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in found], ["query_row", "query_id", "vec_id", "score"])

        for batch in batches:
            for now, part in _runs(batch):
                if now != cell:
                    yield from result()
                    cell, asked, best = now, [], None
                n_asked = len(part) - part.column("query_row").null_count
                if n_asked:
                    ahead = part.slice(0, n_asked)
                    asked.append((ahead["query_row"].to_numpy(), ahead["row_id"].to_numpy(), as_matrix(ahead["x"])))
                if n_asked < len(part) and asked:
                    best = best or started()
                    behind = part.slice(n_asked)
                    best.add(behind["row_id"].to_numpy(), as_matrix(behind["x"]))
        yield from result()

    found = met.mapInArrow(searched, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each cell in a sorted batch."""
    cells = batch.column("cell").to_numpy()
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(cells)]):
        yield int(cells[start]), batch.slice(start, end - start)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest inner products of every twentieth embedding with all others."""
    return top_products(spark, read_table(spark, folder, "embeddings"), lambda vec_id: vec_id % QUERY_EVERY == 0)
