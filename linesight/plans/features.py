"""Feature jobs: row, line and station statistics of measurement tables.

Statistics are computed on the wide rows in one narrow stage; parts
delivered more than once are then de-duplicated on the small result (a
shuffle of ten columns instead of a thousand).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.functions import rowstats
from linesight.functions.columns import chunked_aggregate, missing_count_sql, missing_sql, q
from linesight.operators import features as feat
from linesight.operators.clean import sentinel_filled
from linesight.operators.sampling import first_rows_by_id
from linesight.schema import ID_COL, sensor_columns
from linesight.session import cut_lineage, run_folder
from linesight.sources.tables import MEASUREMENTS, NEW_MEASUREMENTS, read_table

def _new(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, NEW_MEASUREMENTS)


def row_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-part mean, spread, extremes, non-zero count and missing share across all sensors."""
    df = _new(spark, folder)
    return feat.row_statistics(df, sensor_columns(df), [ID_COL]).dropDuplicates([ID_COL])


def line_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-part statistics of each production line's sensors (lines with more than one sensor)."""
    df = _new(spark, folder)
    return feat.line_statistics_long(df, sensor_columns(df)).dropDuplicates([ID_COL, "line"])


def station_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per-part mean of each of the first ten stations' sensors."""
    df = _new(spark, folder)
    return feat.station_means_long(df, sensor_columns(df)).dropDuplicates([ID_COL, "line", "station"])


def row_statistics_chained(spark: SparkSession, folder: str) -> DataFrame:
    """Training-script statistics where each statistic also reads those before it."""
    df = read_table(spark, folder, MEASUREMENTS)
    return feat.row_statistics(df, sensor_columns(df), [ID_COL], mode="chained").dropDuplicates([ID_COL])


def prepare_scoring_input(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring recipe: row statistics over the sensors, then every missing cell becomes 0.

    Returns the statistics after the fill and how many cells of the row the
    fill changed (missing sensors plus statistics that were NULL).
    """
    df = _new(spark, folder)
    sensors = [c for c in sensor_columns(df) if not c.lower().startswith("row_")]
    n_missing = missing_count_sql(sensors)
    base = df.selectExpr(q(ID_COL), *[q(c) for c in sensors], f"CAST({n_missing} AS BIGINT) AS `_n_missing`")
    stats = feat.row_statistics(base, sensors, [ID_COL, "_n_missing"])
    null_stats = " + ".join(f"CAST({q(c)} IS NULL AS INT)" for c in feat.ROW_STATS)
    return stats.selectExpr(
        q(ID_COL),
        *[f"coalesce({q(c)}, 0D) AS {q(c)}" if c != "row_nonzero" else q(c) for c in feat.ROW_STATS],
        f"CAST(`_n_missing` + {null_stats} AS BIGINT) AS `n_zero_filled`",
    ).dropDuplicates([ID_COL])


def sparse_feature_set(spark: SparkSession, folder: str, out: str | None = None, n_rows: int = 100_000) -> DataFrame:
    """Row and line statistics of the first 100,000 parts, then the 90% missing rule.

    Writes the kept columns with -999 for missing and infinite cells and
    returns each kept column's missing ratio and whether it is derived.
    """
    df = first_rows_by_id(read_table(spark, folder, MEASUREMENTS), n_rows)
    sensors = sensor_columns(df)
    keep = [ID_COL, *sensors, "response"]
    stats = feat.apply_steps(df, rowstats.independent_stage(sensors, keep))
    stats = stats.withColumnRenamed("row_nonzero", "non_zero_count")
    line_exprs = []
    for line, cols in feat.line_groups(sensors).items():
        if len(cols) > 1:
            line_exprs += rowstats.group_stats_sql(cols, line)
    derived_row = ["row_mean", "row_std", "row_min", "row_max", "row_range", "missing_count", "missing_ratio", "non_zero_count"]
    full = stats.selectExpr("*", *line_exprs) if line_exprs else stats
    # Every column-rate chunk and the final write read the statistics: compute them once.
    full = cut_lineage(spark, full, "sparse_feature_set_stage")
    derived = derived_row + [c for c in full.columns if c not in keep and c not in derived_row and not c.startswith("_")]
    candidates = sensors + derived
    rates = chunked_aggregate(full, candidates, lambda c: {"n_missing": f"count_if({missing_sql(c)})"})
    rates = rates.select(
        "column", "position", (F.col("n_missing") / F.col("n_rows")).alias("missing_ratio")
    ).where(F.col("missing_ratio") <= 0.9)
    kept = [r.column for r in rates.orderBy("position").select("column").collect()]
    table = sentinel_filled(full.select(ID_COL, *kept, "response"), kept)
    table.write.parquet(out or run_folder(spark, "sparse_feature_set"))
    dset = set(derived)
    return rates.select(
        F.lower("column").alias("column"), "missing_ratio", F.col("column").isin(list(dset)).alias("derived")
    )


# ----------------------------------------------------------- reference SQL
# The same results in DuckDB SQL over views named after the tables.

_NEW_CELLS = """(SELECT * FROM (SELECT DISTINCT ON (id) * FROM new_part_measurements)
   UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('(?i)^l\\d+_s\\d+_f\\d+$'))))"""

ROW_STATISTICS_SQL = f"""
WITH c AS (SELECT id, value, isfinite(value) AS ok FROM {_NEW_CELLS}),
s AS (SELECT id, avg(value) FILTER (WHERE ok) AS row_mean, stddev_samp(value) FILTER (WHERE ok) AS row_std,
        min(value) FILTER (WHERE ok) AS row_min, max(value) FILTER (WHERE ok) AS row_max,
        count(*) FILTER (WHERE ok) AS n_ok, count(*) FILTER (WHERE value = 0) AS n_zero, count(*) AS n
      FROM c GROUP BY id)
SELECT id, row_mean, row_std, row_min, row_max, row_max - row_min AS row_range,
  CAST(n - n_zero AS BIGINT) AS row_nonzero, CAST(n - n_ok AS BIGINT) AS missing_count,
  (n - n_ok)::DOUBLE / n AS missing_ratio
FROM s
"""

LINE_STATISTICS_SQL = f"""
WITH c AS (SELECT id, CAST(regexp_extract(feature, '(?i)^l(\\d+)_', 1) AS INTEGER) AS line, value,
             isfinite(value) AS ok FROM {_NEW_CELLS}),
g AS (SELECT line FROM (SELECT DISTINCT feature, CAST(regexp_extract(feature, '(?i)^l(\\d+)_', 1) AS INTEGER) AS line
        FROM {_NEW_CELLS}) GROUP BY line HAVING count(*) > 1)
SELECT id, line, avg(value) FILTER (WHERE ok) AS mean, stddev_samp(value) FILTER (WHERE ok) AS std,
  CAST(count(*) FILTER (WHERE NOT coalesce(ok, false)) AS BIGINT) AS missing,
  CAST(count(*) - count(*) FILTER (WHERE value = 0) AS BIGINT) AS nonzero
FROM c WHERE line IN (SELECT line FROM g) GROUP BY id, line
"""

STATION_MEANS_SQL = f"""
WITH c AS (SELECT id, CAST(regexp_extract(feature, '(?i)^l(\\d+)_s(\\d+)_', 1) AS INTEGER) AS line,
             CAST(regexp_extract(feature, '(?i)^l(\\d+)_s(\\d+)_', 2) AS INTEGER) AS station, value,
             isfinite(value) AS ok FROM {_NEW_CELLS}),
st AS (SELECT DISTINCT line, station FROM c ORDER BY line, station LIMIT 10)
SELECT id, line, station, avg(value) FILTER (WHERE ok) AS mean
FROM c JOIN st USING (line, station) GROUP BY id, line, station
"""

ROW_STATISTICS_CHAINED_SQL = """
WITH c AS (SELECT id, value, isfinite(value) AS ok
           FROM (SELECT * FROM (SELECT DISTINCT ON (id) * FROM part_measurements)
                 UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('(?i)^l\\d+_s\\d+_f\\d+$'))))),
s AS (SELECT id, avg(value) FILTER (WHERE ok) AS m, count(*) FILTER (WHERE ok) AS n_ok,
        min(value) FILTER (WHERE ok) AS mn, max(value) FILTER (WHERE ok) AS mx,
        count(*) FILTER (WHERE value = 0) AS n_zero, count(*) AS n
      FROM c GROUP BY id),
d AS (SELECT c.id, sum((c.value - s.m) * (c.value - s.m)) FILTER (WHERE c.ok) AS ss FROM c JOIN s USING (id) GROUP BY c.id),
t AS (SELECT s.*, CASE WHEN n_ok >= 1 THEN sqrt(d.ss / n_ok) END AS sd FROM s JOIN d USING (id)),
u AS (SELECT *, least(mn, m, sd) AS cmin FROM t),
v AS (SELECT *, greatest(mx, m, sd, cmin) AS cmax FROM u)
SELECT id, m AS row_mean, sd AS row_std, cmin AS row_min, cmax AS row_max, cmax - cmin AS row_range,
  CAST(n + 5 - n_zero - (CAST(coalesce(m = 0, false) AS INT) + CAST(coalesce(sd = 0, false) AS INT)
       + CAST(coalesce(cmin = 0, false) AS INT) + CAST(coalesce(cmax = 0, false) AS INT)
       + CAST(coalesce(cmax - cmin = 0, false) AS INT)) AS BIGINT) AS row_nonzero
FROM v
"""

PREPARE_SCORING_INPUT_SQL = f"""
WITH r AS ({ROW_STATISTICS_SQL}),
m AS (SELECT id, count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing FROM {_NEW_CELLS} GROUP BY id)
SELECT r.id, coalesce(row_mean, 0) AS row_mean, coalesce(row_std, 0) AS row_std, coalesce(row_min, 0) AS row_min,
  coalesce(row_max, 0) AS row_max, coalesce(row_range, 0) AS row_range, row_nonzero,
  CAST(m.n_missing + CAST(row_mean IS NULL AS INT) + CAST(row_std IS NULL AS INT) + CAST(row_min IS NULL AS INT)
       + CAST(row_max IS NULL AS INT) + CAST(row_range IS NULL AS INT) AS BIGINT) AS n_zero_filled
FROM r JOIN m USING (id)
"""
