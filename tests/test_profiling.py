"""Profiling and cleaning jobs against DuckDB statements, plus properties without an SQL form."""

import os

import pytest
from compare import assert_same, duckdb_frame
from pyspark.sql import functions as F

from linesight.plans import profiling as jobs

CASES = [
    (jobs.table_shape, jobs.TABLE_SHAPE_SQL),
    (jobs.class_balance, jobs.CLASS_BALANCE_SQL),
    (jobs.missing_by_column, jobs.MISSING_BY_COLUMN_SQL),
    (jobs.missing_summary, jobs.MISSING_SUMMARY_SQL),
    (jobs.missing_histogram, jobs.MISSING_HISTOGRAM_SQL),
    (jobs.feature_catalog, jobs.FEATURE_CATALOG_SQL),
    (jobs.features_per_line, jobs.FEATURES_PER_LINE_SQL),
    (jobs.top_stations, jobs.TOP_STATIONS_SQL),
    (jobs.profile_report, jobs.PROFILE_REPORT_SQL),
    (jobs.drop_sparse_columns, jobs.DROP_SPARSE_COLUMNS_SQL),
    (jobs.cleaning_yield, jobs.CLEANING_YIELD_SQL),
    (jobs.complete_rows, jobs.COMPLETE_ROWS_SQL),
    (jobs.union_export_batches, jobs.UNION_EXPORT_BATCHES_SQL),
    (jobs.fill_sentinel, jobs.FILL_SENTINEL_SQL),
    (jobs.fill_median, jobs.FILL_MEDIAN_SQL),
    (jobs.scan_head_parts, jobs.SCAN_HEAD_PARTS_SQL),
    (jobs.scan_selected_columns, jobs.SCAN_SELECTED_COLUMNS_SQL),
    (jobs.batch_file_drift, jobs.BATCH_FILE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duckdb_frame(folder, sql))


def test_approx_median_rank_error(spark, sf001):
    approx = {r.feature: (r.median_approx, r.n_present) for r in jobs.sensor_median_approx(spark, sf001).collect()}
    df = spark.read.parquet(os.path.join(sf001, "part_measurements.parquet"))
    some = sorted(approx)[:25]
    for f in some:
        vals = sorted(
            r[0] for r in df.select(F.col(f)).where(F.col(f).isNotNull() & ~F.isnan(F.col(f))).collect()
        )
        med, n = approx[f]
        assert n == len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == med]
        assert ranks, f
        middle = (n + 1) / 2
        assert min(abs(r - middle) for r in ranks) <= 0.01 * n + 1e-9


def test_histogram_counts_every_column(spark, sf001):
    h = jobs.missing_histogram(spark, sf001)
    assert h.count() == 50
    n_cols = len(spark.read.parquet(os.path.join(sf001, "part_measurements.parquet")).columns)
    assert h.agg(F.sum("n")).first()[0] == n_cols


def test_exact_medians_with_narrow_bracket(spark):
    import numpy as np

    from linesight.operators.clean import exact_medians

    rng = np.random.default_rng(5)
    rows = []
    want = {}
    for f, n in (("a", 4001), ("b", 3000), ("c", 1), ("d", 2)):
        v = rng.integers(-300, 300, size=n) / 100.0  # many ties
        rows += [(f, float(x)) for x in v]
        want[f] = float(np.median(v))
    vals = spark.createDataFrame(rows, "feature string, value double")
    # few ranges hold many values each, so the exact ranking is exercised
    got = {r["feature"]: (r["median"], r["n_present"]) for r in exact_medians(vals, parts=5).collect()}
    assert set(got) == set(want)
    for f, m in want.items():
        assert abs(got[f][0] - m) < 1e-12, (f, got[f], m)


def test_exact_percentiles_match_numpy_linear(spark):
    import numpy as np

    from linesight.operators.clean import exact_percentiles

    rng = np.random.default_rng(9)
    rows, want = [], {}
    for f in ("x", "y"):
        for b in (0, 1, 2):
            n = int(rng.integers(1, 2500))
            v = rng.normal(size=n).round(2)  # rounded: ties
            rows += [(f, b, float(t)) for t in v]
            want[(f, b)] = [float(np.percentile(v, q, method="linear")) for q in (10, 50, 90)]
    vals = spark.createDataFrame(rows, "feature string, bucket int, shap double")
    out = exact_percentiles(vals, ["feature", "bucket"], "shap", [0.1, 0.5, 0.9], ["p10", "p50", "p90"], parts=4)
    got = {(r["feature"], r["bucket"]): [r["p10"], r["p50"], r["p90"]] for r in out.collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert np.allclose(got[k], w, rtol=0, atol=1e-12), (k, got[k], w)


def test_crowded_values_spread_over_ranges(spark):
    from linesight.functions.ranges import in_ranges
    from linesight.operators.clean import exact_medians

    # Nearly all cells of one sensor hold the same value, and nearly all others lie close to zero.
    common = spark.range(50_000).select(F.lit("a").alias("feature"), F.lit(7.0).alias("value"))
    rare = spark.range(5_000).select(F.lit("a").alias("feature"), (F.col("id") / 1e7).alias("value"))
    vals = common.unionByName(rare).unionByName(spark.range(10).select(F.lit("a").alias("feature"), (F.col("id") + 8.0).alias("value")))
    row = exact_medians(vals).first()
    assert (row["median"], row["n_present"]) == (7.0, 55_010)
    sizes = [r["count"] for r in in_ranges(vals.distinct(), ["feature"], "value").groupBy("_range").count().collect()]
    assert len(sizes) > 100 and max(sizes) < 3 * 5_011 / 128
