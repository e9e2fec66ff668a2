"""Feature and sampling jobs against DuckDB statements, plus golden rows and split laws."""

import os

import pytest
from compare import assert_same, duckdb_frame
from pyspark.sql import functions as F

from linesight.operators import features as feat
from linesight.operators import sampling as smp
from linesight.plans import features as fjobs
from linesight.plans import sampling as sjobs

CASES = [
    (fjobs.row_statistics, fjobs.ROW_STATISTICS_SQL),
    (fjobs.line_statistics, fjobs.LINE_STATISTICS_SQL),
    (fjobs.station_means, fjobs.STATION_MEANS_SQL),
    (fjobs.row_statistics_chained, fjobs.ROW_STATISTICS_CHAINED_SQL),
    (fjobs.prepare_scoring_input, fjobs.PREPARE_SCORING_INPUT_SQL),
    (sjobs.stratified_split, sjobs.STRATIFIED_SPLIT_SQL),
    (sjobs.stratified_kfold, sjobs.STRATIFIED_KFOLD_SQL),
    (sjobs.split_summary, sjobs.SPLIT_SUMMARY_SQL),
    (sjobs.class_weights, sjobs.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duckdb_frame(folder, sql))


GOLDEN = [
    (1, 0.5, -0.25, 0.0, 0.25),
    (2, 0.5, None, 0.0, None),
    (3, None, None, None, None),
    (4, None, None, 0.75, None),
    (5, 1.0, 1.0, 1.0, 1.0),
    (6, -0.5, -1.0, -0.25, -0.75),
]
SENSORS = ["l0_s0_f0", "l0_s0_f2", "l0_s1_f24", "l3_s30_f3494"]


def _golden(spark):
    return spark.createDataFrame(GOLDEN, "id long, " + ", ".join(f"{s} double" for s in SENSORS))


def test_golden_row_statistics(spark):
    got = {r.id: r for r in feat.row_statistics(_golden(spark), SENSORS).collect()}
    assert got[1].row_std == pytest.approx(0.322749, abs=1e-6)
    assert (got[1].row_nonzero, got[1].missing_count) == (3, 0)
    assert got[2].row_mean == 0.25 and got[2].row_std == pytest.approx(0.353553, abs=1e-6)
    assert got[3].row_mean is None and got[3].row_nonzero == 4 and got[3].missing_count == 4
    assert got[4].row_std is None and got[4].row_range == 0.0
    assert got[6].row_mean == -0.625


def test_golden_chained(spark):
    got = {r.id: r for r in feat.row_statistics(_golden(spark), SENSORS, mode="chained").collect()}
    assert got[1].row_std == pytest.approx(0.279508, abs=1e-6) and got[1].row_nonzero == 8
    assert (got[5].row_min, got[5].row_max, got[5].row_range, got[5].row_nonzero) == (0.0, 1.0, 1.0, 7)
    assert got[6].row_max == pytest.approx(0.279508, abs=1e-6) and got[6].row_nonzero == 9


def test_nan_and_infinity_are_missing_for_statistics(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), float("inf"), 2.0, 0.0)], "id long, " + ", ".join(f"{s} double" for s in SENSORS)
    )
    r = feat.row_statistics(df, SENSORS).first()
    assert r.row_mean == 1.0 and r.missing_count == 2 and r.row_nonzero == 3


def test_split_quotas_and_rerun(spark, sf001):
    a = sjobs.stratified_split(spark, sf001)
    parts = smp.distinct_parts(spark.read.parquet(os.path.join(sf001, "part_measurements.parquet")))
    n, d = smp.class_counts(parts)
    q = smp.split_quotas(n, d)
    test = a.where(F.col("split") == "test")
    assert test.count() == q.test
    assert test.where(F.col("response") == 1).count() == q.test_defective
    b, _ = smp.stratified_split(parts.repartition(7))
    assert a.where("split = 'test'").select("id").subtract(b.where("split = 'test'").select("id")).count() == 0


def test_quota_rules():
    q = smp.split_quotas(10, 3)
    assert (q.test, q.test_defective, q.test_good) == (2, 1, 1)
    q = smp.split_quotas(7, 2)
    assert q.test == 2 and q.test_defective + q.test_good == 2


def test_first_rows_by_id_counts_repeats(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,)], "id long")
    assert sorted(r.id for r in smp.first_rows_by_id(df, 3).collect()) == [1, 2, 2]
    assert sorted(r.id for r in smp.first_rows_by_id(df, 2).collect()) == [1, 2]


def test_first_rows_by_id_over_wide_id_ranges(spark):
    ids = [-(2**63), -7, -7, 0, 5, 6, 2**40, 2**40 + 1, 2**40 + 1, 2**63 - 1, None, None]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(3)
    for n in (0, 1, 3, 6, 8, 10, 11, 12, 20):
        got = [r.id for r in smp.first_rows_by_id(df, n).collect()]
        assert sorted(got, key=lambda i: (i is None, i or 0)) == ids[:n]
    assert smp.first_rows_by_id(df.limit(0), 3).count() == 0


def test_sparse_feature_set_agrees_with_column_rates(spark, sf001):
    from linesight.plans import profiling

    got = {r["column"]: (r["missing_ratio"], r["derived"]) for r in fjobs.sparse_feature_set(spark, sf001).collect()}
    rates = profiling.missing_by_column(spark, sf001).collect()
    sensors = {r["column"].lower(): r["ratio"] for r in rates if r["column"].lower().startswith("l") and r["ratio"] <= 0.9}
    kept_sensors = {c: v for c, (v, d) in got.items() if not d}
    assert kept_sensors.keys() == sensors.keys()
    for c, v in sensors.items():
        assert abs(kept_sensors[c] - v) < 1e-12
    # row_mean is missing exactly on rows without one present sensor cell
    empty = spark.read.parquet(f"{sf001}/part_measurements.parquet")
    n = empty.count()
    stats = feat.row_statistics(empty, [c for c in empty.columns if c.lower().startswith("l")], ["id"])
    share = stats.where("row_mean IS NULL").count() / n
    assert got["row_mean"][1] and abs(got["row_mean"][0] - share) < 1e-12
