"""Remove boilerplate lines: those that appear on many different sites.

A HyperLogLog sketch per line estimates on how many sites the line appears.  Every task
sketches the lines it reads, and only these sketches move and merge, so a line in a third
of all documents costs one small row per task.  Only lines whose estimate is near the
threshold are read again and counted exactly, so sketch error never decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.session import cut_lineage
from linesight.sources.tables import read_table

SKETCH_BITS = 9
#: Six times the relative standard error of a sketch with 2^SKETCH_BITS registers.
SKETCH_ERROR = 6 * 1.04 / 2 ** (SKETCH_BITS / 2)
#: Into how many parts the occurrences of one line are spread when they are counted exactly.
PARTS = 16


def line_key(line: Column) -> Column:
    """Lines count as equal up to surrounding white space; blank lines have no key."""
    body = F.btrim(line, F.lit(" \t\n\v\f\r"))
    return F.when(body != "", F.xxhash64(body))


def spread_lines(spark: SparkSession, docs: DataFrame, sites: int, text: str = "text", site: str = "source") -> DataFrame:
    """``line``: the keys of lines that appear on at least ``sites`` different sites.

    Documents without a site count as one site together.
    """
    body = F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n"))
    part = F.pmod(F.xxhash64(text), F.lit(PARTS))
    lines = docs.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), part.alias("part"), body.alias("body"))
    keyed = lines.select("site", "part", line_key(F.col("body")).alias("line")).where("line IS NOT NULL")

    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    spread = keyed.groupBy("line").agg(estimate.alias("estimate")).where(F.col("estimate") >= sites * (1 - SKETCH_ERROR))
    spread = cut_lineage(spark, spread, "line_spread")

    is_near = F.col("estimate") <= sites * (1 + SKETCH_ERROR)
    near = spread.where(is_near).select("line", F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)")).alias("part"))
    exact = keyed.join(near, ["line", "part"], "left_semi").groupBy("line").agg(F.count_distinct("site").alias("exact"))
    return spread.where(~is_near).select("line").union(exact.where(F.col("exact") >= sites).select("line"))


def without_spread_lines(
    spark: SparkSession, docs: DataFrame, sites: int, doc_id: str = "doc_id", text: str = "text", site: str = "source"
) -> DataFrame:
    """One row per document: doc_id, text without boilerplate lines, n_lines, n_removed.

    The other lines keep their order and form.  A null text stays null.  Only documents
    that hold a boilerplate line are looked up; the texts are moved once.
    """
    removed = cut_lineage(spark, spread_lines(spark, docs, sites, text, site), "spread_lines")
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.split(F.col(text), "\n").alias("lines"))
    found = slim.select("doc_id", F.explode(F.array_distinct(F.transform("lines", line_key))).alias("line"))
    hits = found.join(removed, "line").groupBy("doc_id").agg(F.collect_set("line").alias("removed"))
    hits = hits.select(F.col("doc_id").alias("hit_id"), "removed")
    left = F.when(F.col("removed").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.coalesce(F.array_contains("removed", line_key(line)), F.lit(False)))
    )
    joined = slim.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").withColumn("left", left)
    return joined.select(
        "doc_id",
        F.array_join("left", "\n").alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).alias("n_removed"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that appear on five or more sites."""
    return without_spread_lines(spark, read_table(spark, folder, "documents"), sites=5)


DOCUMENTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH l AS (
  SELECT doc_id, coalesce(source, '') AS site, unnest(string_split(text, chr(10))) AS line,
         generate_subscripts(string_split(text, chr(10)), 1) AS k
  FROM documents
),
t AS (SELECT *, trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS body FROM l),
b AS (SELECT body FROM t WHERE body <> '' GROUP BY body HAVING count(DISTINCT site) >= 5),
g AS (
  SELECT doc_id, count(*) AS n_lines, count(b.body) AS n_removed,
         coalesce(string_agg(line, chr(10) ORDER BY k) FILTER (b.body IS NULL), '') AS text
  FROM t LEFT JOIN b ON t.body = b.body GROUP BY doc_id
)
SELECT d.doc_id, g.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents d LEFT JOIN g ON d.doc_id = g.doc_id
"""
