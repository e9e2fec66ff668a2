"""Turn crawled documents into packed training sequences.

Each stage takes what its predecessor kept: language, quality, exact copies, near
copies, packing.  Stages are stored one by one, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.llm import bpe, exact_dedup, language, packing, quality, simhash
from linesight.session import cut_lineage
from linesight.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop null texts and those without a letter, nothing else; a missing ``lang`` becomes the predicted one.

    Without any labelled text no language can be learned, and ``lang`` stays null.
    """
    found = language.identify(docs, language.train(docs), into="_language").where("_language.letters")
    predicted = F.nullif(F.col("_language.lang"), F.lit(language.UNKNOWN))
    return found.withColumn("lang", F.coalesce(F.col("lang").cast("string"), predicted)).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and, for their language, improbable documents."""
    return quality.good_documents(spark, docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts keep the newest document, and of fully repeated rows one."""
    rows = _numbered(spark, docs)
    found = exact_dedup.exact_duplicates(spark, rows.withColumn("_id", F.struct("doc_id", "_row")), doc_id="_id", keep="largest")
    return _without(spark, rows, found.where("NOT kept").select("doc_id._row"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep the oldest document; one without an identifier counts as the newest."""
    rows = _numbered(spark, docs)
    found = simhash.near_duplicates(spark, rows, doc_id="_row", shingle=3, radius=3).select(F.col("doc_id").alias("_row"), "component_id")
    found = cut_lineage(spark, found, "pipeline_groups")
    age = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    oldest = rows.select("_row", "doc_id").join(found, "_row").groupBy("component_id").agg(F.min_by("_row", age).alias("_row"))
    return _without(spark, rows, found.join(oldest, "_row", "left_anti"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the remaining documents out in training sequences."""
    return packing.with_checksum(packing.pack(docs, bpe.rank_file()))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a stored number per row, which tells repeated rows apart."""
    return cut_lineage(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "pipeline_rows")


def _without(spark: SparkSession, rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row number is not among ``dropped``.

    Far fewer documents go than stay.  Stored, their numbers have a known size, so that Spark
    sends them to the texts while they are few and shuffles the texts only beyond that.
    """
    return rows.join(cut_lineage(spark, dropped.select("_row"), "pipeline_dropped"), "_row", "left_anti").drop("_row")


STAGES = [
    ("language", identified_language),
    ("quality", good_quality),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, folder), f"pipeline_{name}")
    return docs
