"""Correlation of every pair of sensors over the parts where both are present."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesight.functions.columns import chunked_aggregate, finite_sql, q

SUMS = ["n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy"]
LOWEST, HIGHEST = ["low_x", "low_y"], ["high_x", "high_y"]


def pair_correlations(df: DataFrame, sensors: Sequence[str], min_parts: int = 30) -> DataFrame:
    """``(i, j, r)`` for positions ``i < j`` in ``sensors``: Pearson's r over the parts that have both.

    Null, NaN and infinite cells are absent.  ``r`` is null below ``min_parts`` common parts or
    if a sensor is constant over them.  Each task adds up its rows by matrix products and returns
    one row per pair, so what is shuffled depends on the sensors and tasks, not on the parts.
    """
    size = len(sensors)
    level = {"mean": "avg({0})", "spread": "stddev_pop({0})"}
    stats = chunked_aggregate(df, sensors, lambda c: {k: v.format(finite_sql(q(c))) for k, v in level.items()})
    # Values near 0 and 1 keep the sums exact enough, whatever unit a sensor has.
    scale = {r["column"]: (r["mean"] or 0.0, r["spread"] or 1.0) for r in stats.collect()}
    mean, spread = np.array([scale[c] for c in sensors]).reshape(size, 2).T

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total, squares, products = np.zeros((4, size, size))
        low, high = np.full((2, size, size), np.nan)  # [i, j]: of sensor i where j is present
        for batch in batches:
            if batch.empty:
                continue
            x = (np.stack(batch["x"]) - mean) / spread
            present = ~np.isnan(x)
            filled, there = np.where(present, x, 0.0), present.astype(float)
            n += there.T @ there
            total += filled.T @ there
            squares += (filled**2).T @ there
            products += filled.T @ filled
            for j in np.flatnonzero(present.any(0)):
                common = x[present[:, j]]
                low[:, j] = np.fmin(low[:, j], np.fmin.reduce(common))
                high[:, j] = np.fmax(high[:, j], np.fmax.reduce(common))
        i, j = np.nonzero(np.triu(n, 1))
        columns = [n[i, j], total[i, j], total[j, i], squares[i, j], squares[j, i], products[i, j]]
        columns += [low[i, j], low[j, i], high[i, j], high[j, i]]
        yield pd.DataFrame({"i": i, "j": j} | dict(zip([*SUMS, *LOWEST, *HIGHEST], columns)))

    cells = ", ".join(f"coalesce(CAST({finite_sql(q(c))} AS double), double('NaN'))" for c in sensors)
    schema = "i int, j int, " + ", ".join(f"{c} double" for c in [*SUMS, *LOWEST, *HIGHEST])
    pairs = df.selectExpr(f"array({cells}) AS x").mapInPandas(moments, schema).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in SUMS], *[F.min(c).alias(c) for c in LOWEST], *[F.max(c).alias(c) for c in HIGHEST]
    )
    r = "(n * sum_xy - sum_x * sum_y) / sqrt(n * sum_xx - sum_x * sum_x) / sqrt(n * sum_yy - sum_y * sum_y)"
    defined = f"n >= {min_parts} AND low_x < high_x AND low_y < high_y"
    return pairs.selectExpr("i", "j", f"CASE WHEN {defined} THEN {r} END AS r")


def keep_uncorrelated(pairs: pd.DataFrame, size: int, limit: float) -> tuple[list[float | None], list[bool]]:
    """In order, drop each sensor whose ``abs(r)`` with an earlier kept one exceeds ``limit``.

    Returns each sensor's largest ``abs(r)`` with an earlier kept sensor, and whether it is kept.
    """
    r = np.full((size, size), np.nan)
    r[pairs["j"], pairs["i"]] = pairs["r"].abs()
    kept, largest = np.zeros(size, bool), []
    for j in range(size):
        found = r[j, kept]
        found = found[~np.isnan(found)]
        largest.append(float(found.max()) if found.size else None)
        kept[j] = not (found > limit).any()
    return largest, kept.tolist()
