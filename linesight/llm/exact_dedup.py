"""Exact duplicates by content sort.

Documents are sorted by content across the cluster, so that equal texts become
neighbours, and neighbours are compared in full.  The range key is short (the first
characters and a hash of the text), so the splitters that Spark samples stay small
however long the texts are.  A text with very many copies is cut into slices that
sort into separate ranges; one row per slice then decides for the whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesight.llm.text import lower_ascii
from linesight.session import cut_lineage
from linesight.sources.tables import read_table

COPIES_PER_SLICE = 10_000
MOST_SLICED_TEXTS = 100_000
KEY_CHARACTERS = 16


def exact_duplicates(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  Of
    equal texts the ``keep`` ("smallest" or "largest") identifier stays.  Other columns
    of ``docs`` are ignored, and an empty table gives an empty result.  A row without an
    identifier stays only if no copy has one.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    bodies = docs.select(F.col(doc_id).alias("doc_id"), lower_ascii(F.col(text)).alias("body"))
    marked = bodies.withColumn("mark", F.xxhash64("body"))

    # At most MOST_SLICED_TEXTS texts can have so many copies, so the table of them is safe to broadcast.
    copies = max(COPIES_PER_SLICE, docs.count() // MOST_SLICED_TEXTS)
    frequent = marked.groupBy("mark").count().where(F.col("count") > copies)
    slices = frequent.select("mark", F.ceil(F.col("count") / copies).alias("slices"))
    spread = marked.join(F.broadcast(slices), "mark", "left").withColumn(
        "slice", F.when(F.col("slices").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), "slices") + 1)
    )

    key = [F.substring("body", 1, KEY_CHARACTERS).alias("head"), "mark", "slice"]
    placed = spread.select("doc_id", "body", *key).repartitionByRange("head", "mark", "slice")
    # The window compares each sorted row with its neighbour in full, without another shuffle.
    equal = Window.partitionBy("head", "mark", "slice", "body")
    found = placed.select(
        "doc_id",
        "slice",
        best("doc_id").over(equal).alias("near_id"),
        F.count("*").over(equal).alias("near_size"),
        F.unhex(F.sha2(F.col("body").cast("binary"), 256)).alias("digest"),
    )
    found = cut_lineage(spark, found, "exact_dedup")

    whole = (
        found.where("slice > 0")
        .groupBy("digest")
        .agg(best("near_id").alias("all_id"), F.count("*").alias("all_size"))
    )
    keep_id = F.coalesce("all_id", "near_id")
    # Only sliced texts are in ``whole``, and their number is bounded as above.
    return found.join(F.broadcast(whole), "digest", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("all_size", "near_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text; the newest (largest) identifier stays."""
    return exact_duplicates(spark, read_table(spark, folder, "documents"), keep="largest")


DUPLICATE_DOCUMENTS_SQL = """
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM d WINDOW w AS (PARTITION BY body)
"""
