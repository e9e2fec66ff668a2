"""Integer vectors, and their exact sums of products over a whole table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT = 2.0**53


def integer_vectors(rows: DataFrame, row_id: str, vector: str, scale: int) -> DataFrame:
    """``row_id, x``: each component c as ``floor(scale * c)``, an array of longs.

    Left out are vectors that are null or empty, hold a null or non-finite component, or
    have another length than most do (of equally common lengths the longest counts).
    """
    finite = F.forall(F.col(vector), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = rows.select(F.col(row_id).alias("row_id"), F.col(vector).alias("x")).where(finite & (F.size(vector) > 0))
    common = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("x") == (common.length if common else 0)).select(
        "row_id", F.transform("x", lambda c: F.floor(c.cast("double") * scale)).alias("x")
    )


def as_matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long arrays as one row each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


@dataclass
class Moments:
    """Number of vectors, their sum per dimension, and the sum of each product of two dimensions; all exact."""

    n: int
    sums: list[int]
    products: np.ndarray


def moments(vectors: DataFrame) -> Moments:
    """Exact ``Moments`` of the column ``x`` of ``vectors``; every task sends one row per pair of dimensions."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                # The leading column of ones turns the product into counts, sums and products at once.
                x = as_matrix(batch.column(0))
                x = np.column_stack([np.ones(len(x), np.int64), x])
                safe = float(np.abs(x).max()) ** 2 * len(x) < EXACT
                part = x.astype(float if safe else object)
                part = part.T @ part
                total = total + (part.astype(np.int64) if safe else part).astype(object)
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            sums = pa.array(total[i, j].tolist(), pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])

    parts = vectors.select("x").mapInArrow(added, "i int, j int, total decimal(38,0)")
    cells = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    size = max((c.j for c in cells), default=0) + 1
    table = np.zeros((size, size), object)
    for c in cells:
        table[c.i, c.j] = table[c.j, c.i] = int(c.total)
    return Moments(table[0, 0], table[0, 1:].tolist(), table[1:, 1:])
