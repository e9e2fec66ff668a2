"""Draw documents that resemble a target: importance resampling on hashed word features.

Features fall into a fixed number of buckets.  How much commoner a bucket is in the target
than in the documents is its gain, and a document's weight is its mean gain.  Weights plus
Gumbel noise from the identifier, cut at the k-th highest, draw without replacement in
proportion to the exponentiated weight.  The k-th highest is found by counting around random pivots, so
only drawn documents are ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linesight.llm.text import word_blocks
from linesight.session import cut_lineage
from linesight.sources.tables import read_table

LONGEST_RUN = 1
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
PIVOTS = 16
HELD_FEATURES = 500_000
COUNTED_AT_ONCE = 1_000_000

# Lower-cases A-Z and blanks every ASCII character but letters and digits.
WORD_BYTES = bytes(c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256)).translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
)


class FeatureBuckets(dict):
    """The bucket of each feature; a bounded number of them is remembered."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        bucket = crc32(feature) % self.buckets
        if len(self) < HELD_FEATURES:
            self[feature] = bucket
        return bucket

    def of(self, text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of every run of 1 to ``longest`` consecutive words."""
        n_words, before, found = 0, [], []
        for words in word_blocks((text or b"").translate(WORD_BYTES)):
            n_words += len(words)
            found += map(self.__getitem__, words)
            if longest > 1:
                # Words before a block's start belong to runs that end in it.
                joined = before + words
                for k in range(2, longest + 1):
                    start = max(0, len(before) - k + 1)
                    found += [self[b" ".join(run)] for run in zip(*(joined[start + i :] for i in range(k)))]
                before = joined[1 - longest :]
        return n_words, np.array(found, np.int64)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Occurrences per bucket over the one column of ``texts``; each task sends at most one row per bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = FeatureBuckets(buckets), np.zeros(buckets, np.int64)
        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(known.of(text.as_py(), longest)[1])
                size += len(held[-1])
                if size > COUNTED_AT_ONCE:
                    counts += np.bincount(np.concatenate(held), minlength=buckets)
                    held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    parts = texts.select(F.col(texts.columns[0]).cast("string").cast("binary")).mapInArrow(counted, "bucket long, n long")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket the log of its share in the target over its share in the documents, in thousandths, rounded down.

    Every bucket counts one more than it holds, so empty ones have a share too.
    """
    source, wanted = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    pairs = zip(documents.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * source / ((s + 1) * wanted))) for s, t in pairs], np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """``docs (doc_id, text)`` as ``doc_id, n_words, n_features, weight``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FeatureBuckets(len(gain))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words, buckets = known.of(text.as_py(), longest)
                rows.append((n_words, len(buckets), int(gain[buckets].sum()) // max(1, len(buckets))))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    slim = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    return slim.mapInArrow(found, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths, rounded down: a pure function of the seed and the identifier (null counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def kth_key(rows: DataFrame, key: str, k: int) -> Row | None:
    """The ``k``-th smallest value of the struct column ``key``; None if there are fewer.

    Each pass counts exactly how many keys lie before and at some random ones, and goes on
    between the two that enclose the ``k``-th.
    """
    kind = rows.schema[key].dataType
    left = rows.select(key)
    while pivots := [r[0] for r in left.orderBy(F.rand()).limit(PIVOTS).orderBy(key).collect()]:
        at = [_literal(p, kind) for p in pivots]
        counts = left.agg(*[F.count_if(F.col(key) < p) for p in at], *[F.count_if(F.col(key) == p) for p in at]).first()
        low = high = None
        for place, pivot in enumerate(at):
            before, through = counts[place], counts[place] + counts[place + len(at)]
            if before < k <= through:
                return pivots[place]
            if through < k:
                low, passed = pivot, through
            elif high is None:
                high = pivot
        if low is not None:
            left, k = left.where(F.col(key) > low), k - passed
        if high is not None:
            left = left.where(F.col(key) < high)
    return None


def _literal(value: Row, kind) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(value, kind.fields)])


def resample(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight, score, and rank if it is drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded
    down: those with the highest scores, ties to the smaller doc_id.  ``docs`` has doc_id
    and text, ``target`` has text; other columns are ignored.  A null text has no word and
    weight 0.  Repeated rows each count and can each be drawn; among equal scores a null
    doc_id comes last.  An empty target only sets the gains, and an empty ``docs`` gives an
    empty result.
    """
    gain = gains(bucket_counts(docs.select("text"), buckets, longest), bucket_counts(target.select("text"), buckets, longest))
    scored = weighted(docs, gain, longest).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
    scored = cut_lineage(spark, scored.withColumn("row", F.monotonically_increasing_id()), "resample")

    key = F.struct((-F.col("score")).alias("score"), F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    scored = scored.withColumn("key", key)
    eligible = scored.where(F.col("n_words") >= least_words)
    wanted = percent * eligible.count() // 100
    last = kth_key(eligible, "key", wanted) if wanted else None
    result = ["doc_id", "n_words", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= least_words) & (F.col("key") <= _literal(last, scored.schema["key"].dataType))

    # A global sort numbers rows within each of its partitions; the partitions' sizes complete the rank.
    winners = scored.where(drawn).orderBy("key").select(*result, F.monotonically_increasing_id().alias("place"))
    winners = cut_lineage(spark, winners, "resample").withColumn("part", F.shiftright("place", 33))
    sizes = {r.part: r["count"] for r in winners.groupBy("part").count().collect()}
    before = np.cumsum([0, *[sizes[p] for p in sorted(sizes)]]).tolist()
    offsets = spark.createDataFrame(list(zip(sorted(sizes), before)), "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = winners.join(F.broadcast(offsets), "part").select(*result, rank.alias("rank"))
    return ranked.unionByName(scored.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, and every document's weight and score."""
    found = resample(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
