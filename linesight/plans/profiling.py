"""Profiling and cleaning jobs over the raw measurement tables.

All per-column figures come from one aggregate pass over the table;
decisions that depend on them (which sensors survive a sparsity rule) are
taken on the driver from those schema-sized results, and the data pass
that applies them is a narrow filter / projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.functions.columns import long_values
from linesight.operators import clean, correlate, profile
from linesight.operators.sampling import first_rows_by_id
from linesight.schema import ID_COL, LABEL_COL, sensor_columns
from linesight.session import cut_lineage, run_folder
from linesight.sources.tables import MEASUREMENTS, NEW_MEASUREMENTS, read_table

SENSOR_RE = r"(?i)^l\d+_s\d+_f\d+$"


def _measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MEASUREMENTS)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and sensor columns of the labelled table."""
    df = _measurements(spark, folder)
    return df.agg(F.count("*").alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).alias("n_columns"), F.lit(len(sensor_columns(df))).alias("n_sensors")
    )


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Good and defective rows, shares and the imbalance ratio."""
    return profile.class_balance(_measurements(spark, folder).select(LABEL_COL))


def missing_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and rate of every column (NULL, or NaN in floating columns)."""
    return profile.column_missing(_measurements(spark, folder)).select("column", "n_missing", "ratio")


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row missingness summary of the whole labelled table."""
    return profile.missing_summary(profile.column_missing(_measurements(spark, folder)))


def missing_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of column missing percentages in fifty equal-width bins."""
    return profile.missing_histogram(profile.column_missing(_measurements(spark, folder)), bins=50)


def batch_file_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file and sensor: missing share and mean against the whole labelled table.

    Flags a batch that arrived shifted or emptier than the rest.  Every row
    counts as it arrived, repeats included, since a file that repeats rows is
    itself what this check looks at.  ``mean_shift_sd`` is the file's mean
    minus the table's, in table standard deviations.
    """
    df = _measurements(spark, folder)
    return profile.group_drift(df, sensor_columns(df), "batch_file")


def feature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Line, station and feature number parsed from each sensor column name."""
    return profile.name_catalog(spark, _measurements(spark, folder).columns)


def features_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor columns per production line."""
    return profile.features_per_line(feature_catalog(spark, folder))


def top_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty stations with the most sensor columns."""
    return profile.top_stations(feature_catalog(spark, folder), k=20)


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile: shape, class balance, missing share, lines and stations."""
    df = _measurements(spark, folder)
    per = profile.column_missing(df).agg(F.first("n_rows").alias("n_rows"), F.sum("n_missing").alias("_missing"))
    labels = df.agg(
        F.count_if(F.col(LABEL_COL) == 0).alias("n_good"),
        F.count_if(F.col(LABEL_COL) == 1).alias("n_defective"),
        F.count("*").alias("_n"),
    )
    n_cols = len(df.columns)
    lines = profile.sensor_lines(df.columns)
    return per.join(labels, per["n_rows"] == labels["_n"]).select(
        "n_rows",
        F.lit(n_cols).alias("n_columns"),
        F.lit(len(sensor_columns(df))).alias("n_sensors"),
        "n_good",
        "n_defective",
        F.round(F.try_divide(F.lit(100.0) * F.col("n_defective"), F.col("n_rows")), 4).alias("failure_pct"),
        F.round(F.try_divide(F.lit(100.0) * F.col("_missing"), F.col("n_rows") * F.lit(n_cols)), 2).alias(
            "missing_pct"
        ),
        F.array(*[F.lit(x) for x in lines]).cast("array<int>").alias("lines"),
        F.lit(profile.sensor_station_count(df.columns)).alias("n_stations"),
    )


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's missing rate and whether it survives the 90% rule (rate < 0.9)."""
    df = _measurements(spark, folder)
    per = profile.column_missing(df, sensor_columns(df))
    return per.select(
        F.lower("column").alias("feature"), F.col("ratio").alias("missing_ratio"), (F.col("ratio") < 0.9).alias("kept")
    )


def drop_correlated_sensors(spark: SparkSession, folder: str, limit: float = 0.95, out: str | None = None) -> DataFrame:
    """Which sensors that survive the 90% rule nearly repeat an earlier one (``abs(r)`` over ``limit``).

    Writes id, label and the kept sensors of each distinct part.
    """
    df = _measurements(spark, folder)
    dense = {r["feature"] for r in drop_sparse_columns(spark, folder).where("kept").collect()}
    sensors = [c for c in sensor_columns(df) if c.lower() in dense]
    parts = cut_lineage(spark, df.select(ID_COL, LABEL_COL, *sensors).dropDuplicates([ID_COL]), "correlated_parts")
    pairs = correlate.pair_correlations(parts, sensors).toPandas()  # at most one row per pair of columns
    largest, kept = correlate.keep_uncorrelated(pairs, len(sensors), limit)
    remaining = [c for c, stays in zip(sensors, kept) if stays]
    parts.select(ID_COL, LABEL_COL, *remaining).write.parquet(out or run_folder(spark, "drop_correlated_sensors"))
    found = list(zip([c.lower() for c in sensors], largest, kept))
    return spark.createDataFrame(found, "feature string, max_abs_r double, kept boolean")


def _half_missing_sensors(df: DataFrame) -> list[str]:
    return clean.keep_by_missing(clean.sensor_missing_rates(df), 0.5)


def cleaning_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns surviving the complete-row clean on half-missing sensors."""
    df = _measurements(spark, folder)
    kept = _half_missing_sensors(df)
    return df.agg(
        F.count("*").alias("rows_in"), F.count_if(clean.complete(kept)).alias("rows_kept")
    ).select("rows_in", "rows_kept", F.lit(len(kept) + 2).alias("columns_kept"))


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows (on half-missing sensors) per part id."""
    df = _measurements(spark, folder)
    kept = _half_missing_sensors(df)
    return clean.complete_rows(df, kept).groupBy(ID_COL).agg(F.count("*").alias("copies"))


def union_export_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean each export file on its own and concatenate the kept rows, repeats included.

    Writes the concatenated clean table and returns rows in and kept per file.
    """
    df = _measurements(spark, folder)
    kept = _half_missing_sensors(df)
    ok = clean.complete(kept)
    out = out or run_folder(spark, "union_export_batches")
    df.where(ok).select(ID_COL, "batch_file", *kept, LABEL_COL).write.parquet(out)
    return df.groupBy("batch_file").agg(F.count("*").alias("rows_in"), F.count_if(ok).alias("rows_kept"))


def fill_sentinel(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replace missing and infinite sensor cells with -999, write the table, count replacements."""
    df = _measurements(spark, folder)
    sensors = sensor_columns(df)
    clean.sentinel_filled(df, sensors).write.parquet(out or run_folder(spark, "fill_sentinel"))
    return clean.sentinel_report(df, sensors)


def fill_median(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Exact medians of the sensors kept by the 90% rule, and the cells each fills.

    Applies the fill (id and response kept) and writes the filled table.
    """
    df = _measurements(spark, folder)
    rates = clean.sensor_missing_rates(df)
    kept = clean.keep_by_missing(rates, 0.9)
    med = clean.sensor_medians(df, kept, exact=True)
    n = df.count()
    result = med.select(
        "feature", "median", (F.lit(n) - F.col("n_present")).cast("bigint").alias("n_filled")
    )
    medians = {r.feature: r.median for r in result.select("feature", "median").collect()}
    filled = clean.median_filled(df.select(ID_COL, *kept, LABEL_COL), medians)
    filled.write.parquet(out or run_folder(spark, "fill_median"))
    return result


def sensor_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate medians (rank error at most 0.0001 n) of the sensors kept by the 90% rule."""
    df = _measurements(spark, folder)
    kept = clean.keep_by_missing(clean.sensor_missing_rates(df), 0.9)
    med = clean.sensor_medians(df, kept, exact=False, accuracy=10000)
    return med.select("feature", F.col("median").alias("median_approx"), "n_present")


def scan_head_parts(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    """The n rows with the smallest id, and whether the table held more."""
    df = _measurements(spark, folder).select(ID_COL, LABEL_COL)
    more = df.limit(n + 1).count() > n
    return first_rows_by_id(df, n).orderBy(ID_COL).withColumn("truncated", F.lit(more))


def scan_selected_columns(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read id, response and the line 3 station 30 sensors, skipping absent names.

    The header (Parquet footer) is read first to find which requested
    columns exist, the label among them, and a report of that is written to
    ``out``; only existing columns reach the scan.
    """
    df = _measurements(spark, folder)
    lookup = {c.lower(): c for c in df.columns}
    wanted = [ID_COL, LABEL_COL] + [c for c in df.columns if c.lower().startswith("l3_s30_")] + ["l9_s99_f99999"]
    present = [lookup[w.lower()] for w in wanted if w.lower() in lookup]
    sensors = [c for c in present if c.lower() not in (ID_COL, LABEL_COL)]
    has_label = LABEL_COL in lookup
    keys = [lookup[ID_COL]] + ([lookup[LABEL_COL]] if has_label else [])
    report = [(w, w.lower() in lookup, w.lower() == LABEL_COL) for w in wanted]
    found = spark.createDataFrame(report, "requested string, present boolean, is_label boolean")
    found.coalesce(1).write.json(out or run_folder(spark, "scan_selected_columns"))
    long = long_values(df.select(*present), sensors, keys)
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        F.col(keys[0]).alias(ID_COL),
        (F.col(lookup[LABEL_COL]) if has_label else F.lit(None).cast("int")).alias(LABEL_COL),
        "feature",
        "value",
    )


def clean_extract_new_parts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean unlabelled parts (strict, else low-missing fallback) and write the clean table."""
    df = read_table(spark, folder, NEW_MEASUREMENTS)
    res = clean.clean_extract(df, min_rows=100, max_missing=0.5, sample_rows=5000)
    out = out or run_folder(spark, "clean_extract_new_parts")
    res.table.write.parquet(f"{out}/table")
    spark.createDataFrame([(res.strategy, s) for s in res.sensors] or [(res.strategy, None)], "strategy string, sensor string").coalesce(1).write.json(f"{out}/sensors")
    kept = spark.read.parquet(f"{out}/table")
    return df.agg(F.count("*").alias("rows_in")).select(
        F.lit(res.strategy).alias("strategy"),
        "rows_in",
        F.lit(kept.count()).cast("bigint").alias("rows_kept"),
        F.lit(len(res.sensors)).alias("sensors_kept"),
    )


def clean_sensor_list(spark: SparkSession, folder: str) -> list[str]:
    """The sensors the clean unlabelled table keeps (lower case)."""
    res = clean.clean_extract(read_table(spark, folder, NEW_MEASUREMENTS))
    return [s.lower() for s in res.sensors]


def conform_training_parts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Restrict labelled parts to the clean sensors, keep complete rows, write them, report balance."""
    df = _measurements(spark, folder)
    sensors = clean_sensor_list(spark, folder)
    present, table = clean.conform_to(df, sensors)
    out = out or run_folder(spark, "conform_training_parts")
    table.write.parquet(out)
    kept = spark.read.parquet(out)
    stats = kept.agg(
        F.count("*").alias("rows_kept"),
        F.count_if(F.col(LABEL_COL) == 0).alias("n_good"),
        F.count_if(F.col(LABEL_COL) == 1).alias("n_defective"),
    )
    rows_in = df.count()
    return stats.select(
        F.lit(rows_in).cast("bigint").alias("rows_in"),
        "rows_kept",
        F.lit(len(present)).alias("sensors_kept"),
        "n_good",
        "n_defective",
        F.try_divide(F.col("n_defective").cast("double"), F.col("rows_kept").cast("double")).alias("defect_rate"),
        F.when(F.col("n_defective") > 0, F.floor(F.col("n_good") / F.col("n_defective"))).cast("bigint").alias(
            "imbalance"
        ),
    )


# ----------------------------------------------------------- reference SQL
# The same results in DuckDB SQL over views named after the tables.

_SENSOR_CELLS = """(SELECT * FROM part_measurements
   UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('(?i)^l\\d+_s\\d+_f\\d+$'))))"""

COLUMN_MISSING_SQL = f"""
WITH s AS (SELECT feature AS "column", count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing
           FROM {_SENSOR_CELLS} GROUP BY feature),
o AS (SELECT 'id' AS "column", count(*) FILTER (WHERE id IS NULL) AS n_missing FROM part_measurements
      UNION ALL SELECT 'batch_file', count(*) FILTER (WHERE batch_file IS NULL) FROM part_measurements
      UNION ALL SELECT 'response', count(*) FILTER (WHERE response IS NULL) FROM part_measurements),
n AS (SELECT count(*) AS n_rows FROM part_measurements)
SELECT "column", CAST(n_missing AS BIGINT) AS n_missing, n_missing::DOUBLE / n_rows AS ratio, n_rows
FROM (SELECT * FROM s UNION ALL SELECT * FROM o), n
"""

MISSING_BY_COLUMN_SQL = f"""SELECT "column", n_missing, ratio FROM ({COLUMN_MISSING_SQL})"""

TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE part_measurements)) AS n_columns,
  (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE part_measurements)
    WHERE regexp_matches(column_name, '(?i)^l\\d+_s\\d+_f\\d+$')) AS n_sensors
FROM part_measurements
"""

CLASS_BALANCE_SQL = """
WITH c AS (SELECT response, CAST(count(*) AS BIGINT) AS n FROM part_measurements GROUP BY response)
SELECT response, n, 100.0 * n / sum(n) OVER () AS pct,
  CAST(CASE WHEN sum(n) FILTER (WHERE response = 1) OVER () > 0
       THEN floor(coalesce(sum(n) FILTER (WHERE response = 0) OVER (), 0)
                  / sum(n) FILTER (WHERE response = 1) OVER ()) END AS BIGINT) AS imbalance
FROM c
"""

MISSING_SUMMARY_SQL = f"""
WITH m AS ({COLUMN_MISSING_SQL})
SELECT CAST(any_value(n_rows) * count(*) AS BIGINT) AS total_cells, CAST(sum(n_missing) AS BIGINT) AS missing_cells,
  100.0 * sum(n_missing) / (any_value(n_rows) * count(*)) AS missing_pct,
  min(100.0 * n_missing / n_rows) AS min_col_pct, max(100.0 * n_missing / n_rows) AS max_col_pct,
  avg(100.0 * n_missing / n_rows) AS mean_col_pct,
  CAST(count(*) FILTER (WHERE n_missing = 0) AS INTEGER) AS complete_columns,
  CAST(count(*) FILTER (WHERE 100.0 * n_missing / n_rows > 90) AS INTEGER) AS columns_over_90
FROM m
"""

MISSING_HISTOGRAM_SQL = f"""
WITH m AS (SELECT 100.0 * n_missing / n_rows AS pct FROM ({COLUMN_MISSING_SQL})),
r AS (SELECT CASE WHEN min(pct) = max(pct) THEN min(pct) - 0.5 ELSE min(pct) END AS lo0,
             CASE WHEN min(pct) = max(pct) THEN max(pct) + 0.5 ELSE max(pct) END AS hi0 FROM m),
g AS (SELECT CAST(b AS INTEGER) AS bin, (b - 1) * ((hi0 - lo0) / 50) + lo0 AS lo,
        CASE WHEN b = 50 THEN hi0 ELSE b * ((hi0 - lo0) / 50) + lo0 END AS hi
      FROM r, range(1, 51) t(b)),
c AS (SELECT (SELECT CAST(max(bin) AS INTEGER) FROM g WHERE g.lo <= m.pct) AS bin FROM m)
SELECT g.bin, g.lo, g.hi, CAST(count(c.bin) AS BIGINT) AS n FROM g LEFT JOIN c USING (bin)
GROUP BY g.bin, g.lo, g.hi
"""

FEATURE_CATALOG_SQL = """
SELECT lower(column_name) AS feature, CAST(position AS INTEGER) AS position,
  CAST(regexp_extract(column_name, '(?i)^l(\\d+)_s(\\d+)_f(\\d+)', 1) AS INTEGER) AS line,
  CAST(regexp_extract(column_name, '(?i)^l(\\d+)_s(\\d+)_f(\\d+)', 2) AS INTEGER) AS station,
  CAST(regexp_extract(column_name, '(?i)^l(\\d+)_s(\\d+)_f(\\d+)', 3) AS INTEGER) AS sensor
FROM (SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE part_measurements))
WHERE regexp_matches(column_name, '(?i)^l\\d+_s\\d+_f\\d+')
"""

FEATURES_PER_LINE_SQL = f"""
SELECT line, CAST(count(*) AS BIGINT) AS n_features FROM ({FEATURE_CATALOG_SQL}) GROUP BY line
"""

TOP_STATIONS_SQL = f"""
WITH s AS (SELECT station, CAST(count(*) AS BIGINT) AS n_features, min(position) AS first_pos
           FROM ({FEATURE_CATALOG_SQL}) GROUP BY station),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_features DESC, first_pos) AS INTEGER) AS rank, station, n_features
      FROM s)
SELECT * FROM r WHERE rank <= 20
"""

PROFILE_REPORT_SQL = f"""
WITH m AS ({COLUMN_MISSING_SQL}),
c AS (SELECT CAST(count(*) AS BIGINT) AS n_rows,
        CAST(count(*) FILTER (WHERE response = 0) AS BIGINT) AS n_good,
        CAST(count(*) FILTER (WHERE response = 1) AS BIGINT) AS n_defective FROM part_measurements),
k AS ({FEATURE_CATALOG_SQL})
SELECT c.n_rows, (SELECT CAST(count(*) AS INTEGER) FROM m) AS n_columns,
  (SELECT CAST(count(*) AS INTEGER) FROM k) AS n_sensors, c.n_good, c.n_defective,
  round(100.0 * c.n_defective / c.n_rows, 4) AS failure_pct,
  round(100.0 * (SELECT sum(n_missing) FROM m) / (c.n_rows * (SELECT count(*) FROM m)), 2) AS missing_pct,
  (SELECT list(DISTINCT line ORDER BY line) FROM k) AS lines,
  (SELECT CAST(count(DISTINCT station) AS INTEGER) FROM k) AS n_stations
FROM c
"""

DROP_SPARSE_COLUMNS_SQL = f"""
SELECT lower("column") AS feature, ratio AS missing_ratio, ratio < 0.9 AS kept
FROM ({COLUMN_MISSING_SQL}) WHERE "column" NOT IN ('id', 'batch_file', 'response')
"""

_HALF_MISSING = f"""SELECT "column" FROM ({COLUMN_MISSING_SQL})
  WHERE "column" NOT IN ('id', 'batch_file', 'response') AND ratio < 0.5"""

_ROW_COMPLETE = f"""
  SELECT rid, bool_and(value IS NOT NULL AND NOT isnan(value)) FILTER (WHERE feature IN ({_HALF_MISSING})) AS ok
  FROM (SELECT * FROM (SELECT row_number() OVER () AS rid, * FROM part_measurements)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('(?i)^l\\d+_s\\d+_f\\d+$'))))
  GROUP BY rid
"""

CLEANING_YIELD_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_in, CAST(count(*) FILTER (WHERE coalesce(ok, true)) AS BIGINT) AS rows_kept,
  (SELECT CAST(count(*) AS INTEGER) + 2 FROM ({_HALF_MISSING})) AS columns_kept
FROM ({_ROW_COMPLETE})
"""

COMPLETE_ROWS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, id, batch_file FROM part_measurements)
SELECT r.id, CAST(count(*) AS BIGINT) AS copies
FROM ({_ROW_COMPLETE}) k JOIN r USING (rid) WHERE coalesce(k.ok, true) GROUP BY r.id
"""

UNION_EXPORT_BATCHES_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, id, batch_file FROM part_measurements)
SELECT r.batch_file, CAST(count(*) AS BIGINT) AS rows_in,
  CAST(count(*) FILTER (WHERE coalesce(k.ok, true)) AS BIGINT) AS rows_kept
FROM ({_ROW_COMPLETE}) k JOIN r USING (rid) GROUP BY r.batch_file
"""

FILL_SENTINEL_SQL = f"""
SELECT lower(feature) AS feature,
  CAST(count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS BIGINT) AS n_missing,
  CAST(count(*) FILTER (WHERE abs(value) = 'inf'::DOUBLE) AS BIGINT) AS n_infinite
FROM {_SENSOR_CELLS} GROUP BY feature
"""

FILL_MEDIAN_SQL = f"""
WITH k AS (SELECT "column" FROM ({COLUMN_MISSING_SQL})
           WHERE "column" NOT IN ('id', 'batch_file', 'response') AND ratio < 0.9),
n AS (SELECT count(*) AS n_rows FROM part_measurements)
SELECT lower(feature) AS feature, median(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS median,
  CAST(any_value(n_rows) - count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS BIGINT) AS n_filled
FROM {_SENSOR_CELLS}, n WHERE feature IN (SELECT "column" FROM k) GROUP BY feature
"""

SCAN_HEAD_PARTS_SQL = """
SELECT id, response, (SELECT count(*) > 5000 FROM part_measurements) AS truncated
FROM part_measurements ORDER BY id LIMIT 5000
"""

SCAN_SELECTED_COLUMNS_SQL = """
SELECT id, response, lower(feature) AS feature, value
FROM (UNPIVOT (SELECT id, response, COLUMNS('(?i)^l3_s30_') FROM part_measurements)
      ON COLUMNS('(?i)^l3_s30_') INTO NAME feature VALUE value)
WHERE value IS NOT NULL AND NOT isnan(value)
"""

BATCH_FILE_DRIFT_SQL = """
WITH c AS (
  SELECT batch_file, sensor, value, isfinite(value) AS ok
  FROM part_measurements
  UNPIVOT INCLUDE NULLS (value FOR sensor IN (COLUMNS('(?i)^l\\d+_s\\d+_f\\d+$')))
),
f AS (
  SELECT batch_file, sensor, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing,
         avg(value) FILTER (WHERE ok) AS mean
  FROM c GROUP BY ALL
),
t AS (
  SELECT sensor, count(*) FILTER (WHERE value IS NULL OR isnan(value))::DOUBLE / count(*) AS table_missing_share,
         avg(value) FILTER (WHERE ok) AS table_mean, stddev_samp(value) FILTER (WHERE ok) AS sd
  FROM c GROUP BY ALL
)
SELECT f.batch_file, f.sensor, f.n_rows, f.n_missing::DOUBLE / f.n_rows AS missing_share, t.table_missing_share,
       f.n_missing::DOUBLE / f.n_rows - t.table_missing_share AS missing_delta, f.mean, t.table_mean,
       CASE WHEN t.sd > 0 THEN (f.mean - t.table_mean) / t.sd END AS mean_shift_sd
FROM f JOIN t USING (sensor)
"""
