"""Turn scores into chances: the best rising step function from score to defect share, found in parallel.

Neighbouring scores are pooled while a lower one has the higher defect share.  Pooling may be
done in any order with the same result, so each range of scores is pooled by a task of its
own, and only the pools left over are pooled once more for the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesight.functions.ranges import in_ranges
from linesight.session import cut_lineage


def pooled(scores: list[float], pos: list[int], neg: list[int]) -> list[tuple[float, int, int]]:
    """Pools ``(lowest score, pos, neg)`` with rising shares of ``pos``, from counts in rising order of score.

    Shares are compared as whole numbers, so rounding can't decide.
    """
    pools: list[tuple[float, int, int]] = []
    for low, p, n in zip(scores, pos, neg):
        while pools and pools[-1][1] * n >= p * pools[-1][2]:
            low, p, n = pools[-1][0], p + pools[-1][1], n + pools[-1][2]
            pools.pop()
        pools.append((low, p, n))
    return pools


def rising_shares(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``calibrated``, the share of ``pos`` fitted by least squares so that it never falls as the score rises.

    ``histogram`` has one row per group and distinct ``score`` with ``pos`` and ``neg``.  There
    must be few groups.  With whole counts, N rows have at most about N^(2/3) different rising
    shares, which bounds the pools that meet in one task per group.
    """
    keys = list(keys)

    def pool(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("score")
        found = pd.DataFrame(pooled(*(rows[c].tolist() for c in ("score", "pos", "neg"))), columns=["score", "pos", "neg"])
        for k in keys:
            found[k] = rows[k].iloc[0]
        return found

    placed = cut_lineage(histogram.sparkSession, in_ranges(histogram, keys, "score"), "score_ranges")
    schema = placed.select(*keys, "score", "pos", "neg").schema
    pools = placed.groupBy(*keys, "_range").applyInPandas(pool, schema).groupBy(*keys).applyInPandas(pool, schema)
    starts = pools.select(*keys, "score", (F.col("pos") / (F.col("pos") + F.col("neg"))).alias("_share"))
    started = cut_lineage(histogram.sparkSession, placed.join(starts, [*keys, "score"], "left"), "score_pools")

    # Shares rise from pool to pool, so the highest one begun so far is the current one.
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begun = started.groupBy(*keys, "_range").agg(F.max("_share").alias("_share"))
    begun = begun.select(*keys, "_range", F.max("_share").over(earlier).alias("_before"))
    within = F.max("_share").over(Window.partitionBy(*keys, "_range").orderBy("score"))
    current = started.withColumn("_share", within).join(begun, [*keys, "_range"])
    return current.withColumn("calibrated", F.greatest("_share", "_before")).drop("_share", "_before", "_range")
