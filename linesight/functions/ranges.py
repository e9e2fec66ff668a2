"""Cut the values of each group into ranges that hold about equally many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 128


def in_ranges(rows: DataFrame, keys: Sequence[str], value: str, parts: int = PARTS) -> DataFrame:
    """Add ``_range``, which never falls as ``value`` rises, to rows with distinct values per group.

    The limits are quantiles of the values themselves, so crowded values spread as evenly as
    any.  There must be few groups: their limits are broadcast.
    """
    shares = F.array(*[F.lit(k / parts) for k in range(1, parts)])
    limits = rows.groupBy(*keys).agg(F.percentile_approx(value, shares, 10 * parts).alias("_limits"))
    below = F.size(F.filter("_limits", lambda limit: limit < F.col(value)))
    return rows.join(F.broadcast(limits), list(keys)).withColumn("_range", below).drop("_limits")
