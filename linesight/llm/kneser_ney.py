"""Modified Kneser-Ney model of the characters in words, computed by Spark joins.

The n-gram tables stay in Spark, so n-grams have the same length however many there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesight.session import cut_lineage

START, END = "\x02", "\x03"


def hashes(grams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of code points."""
    out = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def windows(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every character of each word, and its end, after the ``order`` - 1 before it; and the word's position.

    Words are padded at the front, and no window reaches into a neighbouring word.
    """
    pad = START * (order - 1)
    text = "".join(pad + w.replace(START, " ") + END for w in words)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lengths = np.array([len(w) + 1 for w in words], np.int64)
    last = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(words) + 1) * (order - 1), lengths)
    return codes[last[:, None] + np.arange(1 - order, 1)], np.repeat(np.arange(len(words)), lengths)


def discounts(table: DataFrame) -> DataFrame:
    """``lang, taken``: what is taken from n-grams seen once, twice, and three or more times (at positions 1 to 3)."""
    found = table.groupBy("lang").agg(*[F.greatest(F.lit(1), F.count_if(F.col("n") == k)).alias(f"n{k}") for k in range(1, 5)])
    taken = [f"least(greatest({k} - {k + 1} * n1 / (n1 + 2 * n2) * n{k + 1} / n{k}, 0.1D), {0.9 * k}D)" for k in range(1, 4)]
    return found.selectExpr("lang", f"array(0D, {', '.join(taken)}) AS taken")


def probabilities(spark: SparkSession, grams: DataFrame) -> DataFrame:
    """``lang, c0, c1, ..., p``: interpolated probability of each n-gram's last character after the others.

    ``grams (lang, c0, c1, ..., n)`` holds distinct n-grams, one code point a column.  Shorter
    n-grams count how many different characters precede them.
    """
    names = [c for c in grams.columns if c not in ("lang", "n")]
    tables = [grams]
    for k in range(1, len(names)):
        shorter = tables[-1].groupBy("lang", *names[k:]).agg(F.count("*").alias("n"))
        tables.append(cut_lineage(spark, shorter, "grams"))
    lower = None
    for k in reversed(range(len(names))):
        # A context is followed by at most as many rows as there are characters.
        context = Window.partitionBy("lang", *names[k:-1])
        rows = tables[k].join(F.broadcast(discounts(tables[k])), "lang")
        rows = rows.withColumn("taken", F.expr("taken[int(least(n, 3))]")).select(
            "lang",
            *names[k:],
            ((F.col("n") - F.col("taken")) / F.sum("n").over(context)).alias("own"),
            (F.sum("taken").over(context) / F.sum("n").over(context)).alias("weight"),
            (1 / (F.count("*").over(context) + 1)).alias("even"),
        )
        below = F.col("even")
        if lower is not None:
            rows, below = rows.join(lower, ["lang", *names[k + 1 :]]), F.col("p")
        lower = rows.select("lang", *names[k:], (F.col("own") + F.col("weight") * below).alias("p"))
    return lower
