"""Synthetic minority oversampling (SMOTE) with exact nearest neighbours.

Neighbours are exact: each defective part's k nearest other defective
parts by Euclidean distance, ties to the smaller id.  Parts are dealt into
groups that a task can hold.  Every part is sent once to each group, and
the group's task keeps a running top k while they pass, so no vector
reaches the driver and no pair is ever materialised as a row.

Synthetic rows are drawn with ``spark.range``: each draw's base part,
neighbour rank and gap come from md5 of (seed, draw number), so the draws
are fixed by the seed and spread over the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesight.operators.sampling import ranked

GROUP_BYTES = 64 << 20
LEAST_GROUP = 64
MET_AT_ONCE = 1_024


def uniform(seed: int, salt: str, n: Column) -> Column:
    """A seed-fixed uniform draw in [0, 1) per draw number (52 bits of md5)."""
    h = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), n.cast("string")))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / float(1 << 52)


def exact_knn(points: DataFrame, key: str, vec: str, k: int = 5, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(base_id, rank, neighbour_id, dist)``: each point's k nearest other points."""
    spark = points.sparkSession
    size = points.agg(F.count("*").alias("n"), F.max(F.size(vec)).alias("width")).first()
    fitting = max(1, group_bytes // (8 * max(size["width"] or 0, 1)))
    # At least as many groups as cores, unless they would hold very few parts each.
    parallel = min(spark.sparkContext.defaultParallelism, math.ceil(size["n"] / LEAST_GROUP))
    groups = max(1, parallel, math.ceil(size["n"] / fitting))

    slim = points.select(F.col(key).cast("long").alias("point"), F.col(vec).cast("array<double>").alias("x"))
    bases = slim.withColumn("group", F.pmod(F.xxhash64("point"), F.lit(groups)).cast("int")).withColumn("passing", F.lit(False))
    passing = slim.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("passing", F.lit(True))
    met = bases.unionByName(passing).repartitionById(groups, F.col("group")).sortWithinPartitions("group", "passing")

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, None
        for batch in batches:
            numbers, is_passing = batch.column("group").to_numpy(), batch.column("passing").to_numpy(zero_copy_only=False)
            ids = batch.column("point").to_numpy()
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            for number in np.unique(numbers):
                if number != group:
                    if held is not None:
                        yield held.result()
                    group, held = number, Nearest(k, x.shape[1])
                here = numbers == number
                held.hold(ids[here & ~is_passing], x[here & ~is_passing])
                held.meet(ids[here & is_passing], x[here & is_passing])
        if held is not None:
            yield held.result()

    return met.mapInArrow(nearest, "base_id long, rank int, neighbour_id long, dist double")


class Nearest:
    """The k nearest parts so far of each part that a task holds."""

    def __init__(self, k: int, width: int):
        self.k, self.own, self.x = k, np.empty(0, np.int64), np.empty((0, width))
        self.ids, self.squares = np.empty((0, k), np.int64), np.empty((0, k))

    def hold(self, ids: np.ndarray, x: np.ndarray) -> None:
        self.own, self.x = np.concatenate([self.own, ids]), np.concatenate([self.x, x])
        self.ids = np.concatenate([self.ids, np.zeros((len(ids), self.k), np.int64)])
        self.squares = np.concatenate([self.squares, np.full((len(ids), self.k), np.inf)])

    def meet(self, ids: np.ndarray, x: np.ndarray) -> None:
        for start in range(0, len(ids), MET_AT_ONCE):
            other, their = ids[start : start + MET_AT_ONCE], x[start : start + MET_AT_ONCE]
            for first in range(0, len(self.own), MET_AT_ONCE):
                rows = slice(first, first + MET_AT_ONCE)
                mine = self.x[rows]
                squares = (mine**2).sum(axis=1)[:, None] + (their**2).sum(axis=1) - 2 * mine @ their.T
                squares = np.where(self.own[rows, None] == other, np.inf, np.maximum(squares, 0))
                squares = np.concatenate([self.squares[rows], squares], axis=1)
                both = np.concatenate([self.ids[rows], np.broadcast_to(other, (len(mine), len(other)))], axis=1)
                order = np.lexsort((both, squares), axis=1)[:, : self.k]
                self.squares[rows] = np.take_along_axis(squares, order, axis=1)
                self.ids[rows] = np.take_along_axis(both, order, axis=1)

    def result(self) -> pa.RecordBatch:
        row, place = np.nonzero(np.isfinite(self.squares))
        columns = [self.own[row], (place + 1).astype(np.int32), self.ids[row, place], np.sqrt(self.squares[row, place])]
        return pa.record_batch([pa.array(c) for c in columns], ["base_id", "rank", "neighbour_id", "dist"])


def smote_draws(minority: DataFrame, knn: DataFrame, count: int, seed: int = 42, k: int = 5, key: str = "id") -> DataFrame:
    """``(draw, base_id, neighbour_id, gap)`` for ``count`` synthetic rows."""
    spark = minority.sparkSession
    d = minority.count()
    index = ranked(minority.select(key), [], F.md5(F.col(key).cast("string")), key).select(
        (F.col("_rank") - 1).alias("_bi"), F.col(key).alias("base_id")
    )
    draws = spark.range(count).select(
        F.col("id").alias("draw"),
        F.floor(uniform(seed, "base", F.col("id")) * d).cast("long").alias("_bi"),
        (F.floor(uniform(seed, "neighbour", F.col("id")) * k) + 1).cast("int").alias("rank"),
        uniform(seed, "gap", F.col("id")).alias("gap"),
    )
    return (
        draws.join(index, "_bi")
        .join(knn.select("base_id", "rank", "neighbour_id"), ["base_id", "rank"])
        .select("draw", "base_id", "neighbour_id", "gap")
    )


def synthetic_rows(draws: DataFrame, minority: DataFrame, key: str, vec: str) -> DataFrame:
    """``(id, x)`` of synthetic parts: base + gap * (neighbour - base), ids -1, -2, ..."""
    b = minority.select(F.col(key).alias("base_id"), F.col(vec).alias("_b"))
    n = minority.select(F.col(key).alias("neighbour_id"), F.col(vec).alias("_n"))
    return (
        draws.join(b, "base_id")
        .join(n, "neighbour_id")
        .select(
            (-(F.col("draw") + 1)).alias(key),
            F.zip_with("_b", "_n", lambda a, c: a + F.col("gap") * (c - a)).alias(vec),
        )
    )
