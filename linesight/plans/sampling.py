"""Split, fold and class-weight jobs over the labelled parts.

One example per distinct part id; the split is stratified with exact
quotas and fixed by the seed, independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.operators import sampling as smp
from linesight.schema import ID_COL, LABEL_COL
from linesight.sources.tables import MEASUREMENTS, read_table


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    return smp.distinct_parts(read_table(spark, folder, MEASUREMENTS))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each part in 'train' or 'test'; the test split holds ceil(0.2 N) parts by class quota."""
    split, _ = smp.stratified_split(_parts(spark, folder))
    return split.select(ID_COL, LABEL_COL, "split")


def stratified_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Each part in one of three stratified, shuffled folds."""
    return smp.stratified_folds(_parts(spark, folder), k=3).select(ID_COL, LABEL_COL, "fold")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, defects and defect rate of the training and test splits."""
    split, _ = smp.stratified_split(_parts(spark, folder))
    counts = split.groupBy("split").agg(F.count("*").alias("n"), F.count_if(F.col(LABEL_COL) == 1).alias("positives"))
    both = split.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return both.join(counts, "split", "left").select(
        "split",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.try_divide(F.col("positives").cast("double"), F.col("n").cast("double")).alias("rate"),
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Training-split class weights: good/defective ratio and balanced weights.

    The training counts follow from the split quotas alone.
    """
    parts = _parts(spark, folder)
    n, d = smp.class_counts(parts)
    qt = smp.split_quotas(n, d)
    n_train = qt.train_good + qt.train_defective
    present = parts.select(LABEL_COL).distinct()
    train_n = F.when(F.col(LABEL_COL) == 1, F.lit(qt.train_defective)).otherwise(F.lit(qt.train_good))
    ratio = F.lit(qt.train_good / qt.train_defective) if qt.train_defective else F.lit(None).cast("double")
    return present.select(
        F.col(LABEL_COL).alias("response"),
        train_n.cast("bigint").alias("n_train"),
        F.when(F.col(LABEL_COL) == 1, ratio).otherwise(F.lit(1.0)).alias("weight_ratio"),
        F.try_divide(F.lit(float(n_train)), F.lit(2.0) * train_n).alias("weight_balanced"),
    )


# ----------------------------------------------------------- reference SQL
# The same results in DuckDB SQL over views named after the tables.

_QUOTAS = """
p AS (SELECT DISTINCT ON (id) id, response FROM part_measurements),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE response = 1) AS d FROM p),
t AS (SELECT n, d, CAST(ceil(0.2::DOUBLE * n) AS BIGINT) AS t FROM c),
f AS (SELECT n, d, t, (t * d) // n AS td, (t * (n - d)) // n AS tg, (t * d) % n AS rd, (t * (n - d)) % n AS rg FROM t),
qt AS (SELECT n, d, tg + CASE WHEN t - td - tg > 0 AND rg >= rd THEN 1 ELSE 0 END AS qg,
              td + CASE WHEN t - td - tg > 0 AND rg < rd THEN 1 ELSE 0 END AS qd FROM f)
"""

STRATIFIED_SPLIT_SQL = f"""
WITH {_QUOTAS},
r AS (SELECT id, response, row_number() OVER (PARTITION BY response ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS rk
      FROM p)
SELECT id, response, CASE WHEN rk <= CASE WHEN response = 1 THEN qd ELSE qg END THEN 'test' ELSE 'train' END AS split
FROM r, qt
"""

STRATIFIED_KFOLD_SQL = """
WITH p AS (SELECT DISTINCT ON (id) id, response FROM part_measurements)
SELECT id, response,
  CAST((row_number() OVER (PARTITION BY response ORDER BY md5('42:fold:' || CAST(id AS VARCHAR)), id) - 1) % 3 AS INTEGER) AS fold
FROM p
"""

SPLIT_SUMMARY_SQL = f"""
WITH {_QUOTAS}
SELECT 'test' AS split, CAST(qg + qd AS BIGINT) AS n, CAST(qd AS BIGINT) AS positives,
  qd::DOUBLE / nullif(qg + qd, 0) AS rate FROM qt
UNION ALL
SELECT 'train', CAST(n - qg - qd AS BIGINT), CAST(d - qd AS BIGINT), (d - qd)::DOUBLE / nullif(n - qg - qd, 0) FROM qt
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_QUOTAS},
w AS (SELECT n - d - qg AS good, d - qd AS bad, n - qg - qd AS total FROM qt)
SELECT r.response, CAST(CASE WHEN r.response = 1 THEN bad ELSE good END AS BIGINT) AS n_train,
  CASE WHEN r.response = 1 THEN good::DOUBLE / nullif(bad, 0) ELSE 1.0 END AS weight_ratio,
  total::DOUBLE / nullif(2.0 * CASE WHEN r.response = 1 THEN bad ELSE good END, 0) AS weight_balanced
FROM (SELECT DISTINCT response FROM p) r, w
"""
