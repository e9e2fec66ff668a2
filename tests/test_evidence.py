"""Calibration, significance of a gain, and sensors that show defects, against reference SQL and hand-computed values."""

from __future__ import annotations

import random

import pytest
from compare import assert_same, data_dir, duckdb_frame

from linesight.operators.calibrate import pooled, rising_shares
from linesight.plans import evidence

PAIRS = {
    evidence.calibrate_scores: evidence.CALIBRATE_SCORES_SQL,
    evidence.model_gain_significance: evidence.MODEL_GAIN_SIGNIFICANCE_SQL,
    evidence.sensor_defect_separation: evidence.SENSOR_DEFECT_SEPARATION_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", PAIRS, ids=lambda j: j.__name__)
def test_matches_reference_sql(spark, job, scale):
    assert_same(job(spark, data_dir(scale)), duckdb_frame(data_dir(scale), PAIRS[job]))


def test_pools_by_hand():
    assert pooled([0.1, 0.2, 0.3, 0.4], [0, 1, 0, 1], [1, 0, 1, 0]) == [(0.1, 0, 1), (0.2, 1, 1), (0.4, 1, 0)]
    assert pooled([], [], []) == []


def test_pooling_in_ranges_equals_pooling_at_once(spark):
    rng = random.Random(5)
    rows = [(g, k / 1000, rng.randrange(4), 1 + rng.randrange(4)) for g in "ab" for k in range(700)]
    table = spark.createDataFrame(rows, "g string, score double, pos long, neg long")
    got = {(r.g, r.score): r.calibrated for r in rising_shares(table, ["g"]).collect()}
    for g in "ab":
        _, scores, pos, neg = zip(*(r for r in rows if r[0] == g))
        pools = pooled(scores, pos, neg)
        for score in scores:
            _, p, n = max(pool for pool in pools if pool[0] <= score)
            assert got[g, score] == p / (p + n)
    assert len(got) == len(rows) and rising_shares(table.limit(0), ["g"]).collect() == []


def test_calibrated_parts_are_written(spark, tmp_path):
    # made-up scores; part 1 is repeated and part 5 has no score
    rows = [(1, "a", 0, 0.1), (1, "a", 0, 0.1), (2, "a", 1, 0.2), (3, "a", 0, 0.3), (4, "a", 1, 0.4), (5, "a", 1, None)]
    table = spark.createDataFrame(rows, "id long, model_version string, response int, score double")
    table.write.parquet(f"{tmp_path}/part_scores.parquet")
    evidence.calibrate_scores(spark, str(tmp_path), out=f"{tmp_path}/out")
    written = spark.read.parquet(f"{tmp_path}/out").collect()
    assert {r.id: r.calibrated for r in written} == {1: 0.0, 2: 0.5, 3: 0.5, 4: 1.0} and len(written) == 4
