"""Sampling with exact, seed-fixed and partition-independent results.

Random draws come from ``md5('<seed>:<salt>:<id>')``, so a part's draw is
a pure function of its id and the seed: reruns and repartitioning give the
same rows, and any SQL engine with md5 can reproduce them.

Exact per-class quotas need each part's rank within its class.  A window
partitioned by class would put the majority class in one task, so ranks
come from a distributed prefix sum instead: the hash's first three hex
digits (4096 order-preserving buckets) are counted per class, the small
bucket counts are accumulated, and a window over (class, bucket) finishes
the ranking.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesight.schema import ID_COL, LABEL_COL

SEED = 42
RANGE_BITS = 10


def draw_key(seed: int, salt: str = "", id_col: str = ID_COL) -> Column:
    """A uniform, seed-fixed sort key per part (32 hex digits)."""
    prefix = f"{seed}:{salt}:" if salt else f"{seed}:"
    return F.md5(F.concat(F.lit(prefix), F.col(id_col).cast("string")))


def nth_smallest(ids: DataFrame, n: int) -> tuple[int, int]:
    """The n-th smallest value of the column ``id`` (repeats counted) and the number of smaller rows.

    Counts rows by the leading bits of the identifier, then by further bits within the
    range that holds the n-th row, so no task ever gathers or sorts identifiers.  There
    must be at least n rows, none of them null.
    """
    low, high = ids.agg(F.min("id"), F.max("id")).first()
    shift, smaller = max((high - low).bit_length() - RANGE_BITS, 0), 0
    while True:
        # A range is all identifiers that agree down to bit ``shift``; there are at most 2^RANGE_BITS + 1.
        ranges = ids.where(F.col("id").between(low, high)).groupBy(F.shiftright("id", shift).alias("range")).count()
        for found, rows in sorted(ranges.collect()):
            if smaller + rows >= n:
                break
            smaller += rows
        if shift == 0:
            return found, smaller
        low, high = max(low, found << shift), min(high, ((found + 1) << shift) - 1)
        shift = max(shift - RANGE_BITS, 0)


def first_rows_by_id(df: DataFrame, n: int, id_col: str = ID_COL) -> DataFrame:
    """The n rows with the smallest integer id (repeated rows count each time), in no fixed order.

    Counts over the id column find the n-th id; the wide rows are then selected by a
    filter on it.  Rows without an id come last.
    """
    ids = df.select(F.col(id_col).cast("long").alias("id"))
    rows, named = ids.agg(F.count("*"), F.count("id")).first()
    if rows <= n:
        return df
    if n <= 0:
        return df.limit(0)
    if named <= n:
        return df.where(F.col(id_col).isNotNull()).unionByName(df.where(F.col(id_col).isNull()).limit(n - named))
    cut, smaller = nth_smallest(ids.where("id IS NOT NULL"), n)
    return df.where(F.col(id_col) < cut).unionByName(df.where(F.col(id_col) == cut).limit(n - smaller))


def ranked(
    df: DataFrame, group_cols: Sequence[str], key: Column, id_col: str = ID_COL, bucket: Column | None = None
) -> DataFrame:
    """Add ``_rank``: 1-based rank of each row by ``key`` (then id) within its group.

    ``bucket`` cuts the keys, in their order, into parts small enough for a task; by default
    ``key`` is a hexadecimal hash and its first three digits do so.
    """
    g = list(group_cols)
    by_hash = F.conv(F.substring("_key", 1, 3), 16, 10).cast("int")
    keyed = df.withColumn("_key", key).withColumn("_b", by_hash if bucket is None else bucket)
    counts = keyed.groupBy(*g, "_b").agg(F.count("*").alias("_c"))
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*g, "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*g, "_b").orderBy("_key", id_col)
    return (
        keyed.join(offsets, [*g, "_b"])
        .withColumn("_rank", F.col("_off") + F.row_number().over(within))
        .drop("_off", "_b")
    )


@dataclass(frozen=True)
class Quotas:
    n: int
    defective: int
    test_good: int
    test_defective: int

    @property
    def test(self) -> int:
        return self.test_good + self.test_defective

    @property
    def train(self) -> int:
        return self.n - self.test

    @property
    def train_good(self) -> int:
        return self.n - self.defective - self.test_good

    @property
    def train_defective(self) -> int:
        return self.defective - self.test_defective


def split_quotas(n: int, defective: int, test_size: float = 0.2) -> Quotas:
    """Test quotas per class: ceil(test_size n) shared by floor, leftover to the larger remainder.

    Goods win a tie of remainders.
    """
    if n == 0:
        return Quotas(0, 0, 0, 0)
    t = math.ceil(test_size * n)
    good = n - defective
    td, tg = (t * defective) // n, (t * good) // n
    rd, rg = (t * defective) % n, (t * good) % n
    left = t - td - tg
    while left > 0:
        if rg >= rd:
            tg, rg = tg + 1, -1
        else:
            td, rd = td + 1, -1
        left -= 1
    return Quotas(n, defective, tg, td)


def distinct_parts(df: DataFrame, id_col: str = ID_COL, label_col: str = LABEL_COL) -> DataFrame:
    """One (id, label) row per part."""
    return df.select(id_col, label_col).dropDuplicates([id_col])


def class_counts(parts: DataFrame, label_col: str = LABEL_COL) -> tuple[int, int]:
    row = parts.agg(F.count("*").alias("n"), F.count_if(F.col(label_col) == 1).alias("d")).first()
    return int(row["n"]), int(row["d"])


def stratified_split(
    parts: DataFrame, test_size: float = 0.2, seed: int = SEED, id_col: str = ID_COL, label_col: str = LABEL_COL
) -> tuple[DataFrame, Quotas]:
    """Add ``split`` ('train' / 'test') meeting the per-class test quotas exactly."""
    in_test, qt = split_rule(parts, test_size, seed, id_col, label_col)
    return parts.withColumn("split", F.when(in_test, F.lit("test")).otherwise(F.lit("train"))), qt


def split_rule(
    parts: DataFrame, test_size: float = 0.2, seed: int = SEED, id_col: str = ID_COL, label_col: str = LABEL_COL
) -> tuple[Column, Quotas]:
    """Whether a row belongs to the test split, as a condition on its id and label, and the quotas.

    A part is in the test split when its draw is at or below its class's cutoff.  Only ids and
    labels are ranked to find the cutoffs, so wide rows need a filter and no shuffle.
    """
    pairs = distinct_parts(parts, id_col, label_col)
    qt = split_quotas(*class_counts(pairs, label_col), test_size)
    quota = F.when(F.col(label_col) == 1, F.lit(qt.test_defective)).otherwise(F.lit(qt.test_good))
    key = draw_key(seed, id_col=id_col)
    last = ranked(pairs, [label_col], key, id_col).where(F.col("_rank") == quota)
    in_test = F.lit(False)
    for r in last.collect():
        drawn = (key < r["_key"]) | ((key == r["_key"]) & (F.col(id_col) <= r[id_col]))
        in_test = in_test | ((F.col(label_col) == r[label_col]) & drawn)
    return F.coalesce(in_test, F.lit(False)), qt


def stratified_folds(
    parts: DataFrame, k: int = 3, seed: int = SEED, id_col: str = ID_COL, label_col: str = LABEL_COL, salt: str = "fold"
) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    r = ranked(parts, [label_col], draw_key(seed, salt, id_col), id_col)
    return r.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank", "_key")


def seeded_sample(parts: DataFrame, n: int, seed: int, id_col: str = ID_COL) -> DataFrame:
    """n distinct parts chosen uniformly by the seed (all if fewer): the n smallest draws."""
    return parts.withColumn("_key", draw_key(seed, "sample", id_col)).orderBy("_key", id_col).limit(n).drop("_key")
