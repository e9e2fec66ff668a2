"""Embedding whitening: project vectors on their main directions, with variance one and no correlation.

Spark sums products of whole numbers exactly, so the covariance has no rounding error.
A pivoted Cholesky factor of it is rotated by one-sided Jacobi until its columns are
orthogonal; their squared lengths are the variances and their directions the components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.llm.vectors import Moments, integer_vectors, moments
from linesight.session import cut_lineage
from linesight.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
MOST_SWEEPS = 60


def covariance(found: Moments) -> np.ndarray:
    """The covariance matrix (divisor n), each entry rounded once."""
    sums = np.array(found.sums, object)
    centred = found.n * found.products - np.outer(sums, sums)
    return (centred / found.n**2).astype(float) if found.n else np.zeros((0, 0))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``f`` with ``f @ f.T`` equal to a positive semidefinite matrix, and one column per dimension that it spans."""
    rest, size = matrix.copy(), len(matrix)
    order, factor = np.arange(size), np.zeros((size, size))
    least = size * np.finfo(float).eps * max(np.diag(rest), default=0.0)
    rank = 0
    while rank < size:
        pivot = rank + int(np.diag(rest)[rank:].argmax())
        if rest[pivot, pivot] <= least:
            break
        swap = [pivot, rank]
        rest[[rank, pivot]] = rest[swap]
        rest[:, [rank, pivot]] = rest[:, swap]
        factor[[rank, pivot]], order[[rank, pivot]] = factor[swap], order[swap]
        column = rest[rank:, rank] / np.sqrt(rest[rank, rank])
        factor[rank:, rank] = column
        rest[rank:, rank:] -= np.outer(column, column)
        rank += 1
    return factor[np.argsort(order), :rank]


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; ``f @ f.T`` stays the same.

    Columns meet as in a round-robin tournament, so half of them are rotated at once.
    """
    found, columns = factor.copy(), factor.shape[1]
    seats = np.arange(columns + columns % 2)
    for _ in range(MOST_SWEEPS):
        turned = False
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            playing = (a < columns) & (b < columns)
            a, b = a[playing], b[playing]
            left, right = found[:, a], found[:, b]
            across = (left * right).sum(axis=0)
            size_a, size_b = (left**2).sum(axis=0), (right**2).sum(axis=0)
            turn = np.abs(across) > 4 * np.finfo(float).eps * np.sqrt(size_a * size_b)
            if turn.any():
                turned = True
                half = (size_b - size_a)[turn] / (2 * across[turn])
                tangent = np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1, half))
                cosine = 1 / np.hypot(1, tangent)
                left, right = left[:, turn], right[:, turn]
                found[:, a[turn]] = cosine * (left - tangent * right)
                found[:, b[turn]] = cosine * (right + tangent * left)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if not turned:
            break
    return found


@dataclass
class Whitening:
    """The mean, components (one per column) and their variances, learned from ``n`` vectors."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: Column) -> Column:
        """``whitened`` (one number per component) and ``deviation`` of an array of longs.

        The deviation is the sum over dimensions of ``(n * x - sum) ** 2``, or null where
        that exceeds a long.
        """
        n, sums, scaled = self.n, self.sums, self.components / np.sqrt(self.variances)

        @F.pandas_udf("whitened array<double>, deviation long")
        def projected(vectors: pd.Series) -> pd.DataFrame:
            if not len(vectors):
                return pd.DataFrame({"whitened": [], "deviation": []})
            rows = np.stack(vectors.to_numpy())
            centred = rows - np.array([s / n for s in sums])
            # Long arithmetic wraps around, so a sum that fits in a long is exact whatever happened before.
            moved = rows * np.int64(n) - np.array([s % 2**64 for s in sums], np.uint64).view(np.int64)
            fits = (centred**2).sum(axis=1) * float(n) ** 2 < 2.0**63
            deviation = pd.Series((moved**2).sum(axis=1), dtype="Int64").where(fits)
            return pd.DataFrame({"whitened": list(centred @ scaled), "deviation": deviation})

        return projected(x)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn from the column ``x`` of ``vectors``; directions in which they do not vary give no component."""
    found = moments(vectors)
    spread = covariance(found)
    columns = orthogonal_columns(pivoted_cholesky(spread))
    variances = (columns**2).sum(axis=0)
    first = np.argsort(-variances, kind="stable")[:components]
    return Whitening(
        found.n, found.sums, columns[:, first] / np.sqrt(variances[first]), variances[first], float(np.trace(spread))
    )


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at most, in any entry."""
    pairs = [(i, j) for i in range(len(fitted.variances)) for j in range(i + 1)]
    if not pairs:
        return 0.0
    whitened = vectors.select(fitted.apply(F.col("x")).alias("found")).select("found.whitened")
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(
    spark: SparkSession, rows: DataFrame, row_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row per vector and component, from 1: the whitened value and how much variance the component explains.

    Vectors are rounded down to multiples of 1 / 256.  Each different vector counts once in
    the fit, so copies do not pull the components.  Vectors that are null or hold a null
    or non-finite component are left out, as are those of an uncommon length; repeated rows
    and a null ``row_id`` are kept.  Vectors that are all equal have no component, so they
    and an empty table give an empty result.  Other columns are ignored.
    """
    whole = integer_vectors(rows, row_id, vector, SCALE)
    different = cut_lineage(spark, whole.select("x").distinct(), "whitening")
    fitted = fit(different, components)
    error = identity_error(different, fitted)
    explained = F.array(*[F.lit(float(e / fitted.total_variance)) for e in fitted.variances]).cast("array<double>")
    found = whole.select("row_id", fitted.apply(F.col("x")).alias("found")) if len(fitted.variances) else whole.limit(0)
    if not len(fitted.variances):
        found = found.withColumn("found", F.lit(None).cast("struct<whitened: array<double>, deviation: long>"))
    return found.select("row_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")).select(
        F.col("row_id").alias(row_id),
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its four main components."""
    return whiten(spark, read_table(spark, folder, "embeddings"))
