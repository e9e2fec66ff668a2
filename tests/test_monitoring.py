"""Station rates, threshold movement, weekly quality, blends and lateness, against hand-computed values and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same, data_dir, duckdb_frame

from linesight.plans import monitoring

PAIRS = {
    monitoring.station_defect_rates: monitoring.STATION_DEFECT_RATES_SQL,
    monitoring.threshold_stability: monitoring.THRESHOLD_STABILITY_SQL,
    monitoring.score_lateness: monitoring.SCORE_LATENESS_SQL,
    monitoring.weekly_model_report: monitoring.WEEKLY_MODEL_REPORT_SQL,
    monitoring.blend_models: monitoring.BLEND_MODELS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", PAIRS, ids=lambda j: j.__name__)
def test_matches_reference_sql(spark, job, scale):
    out = job(spark, data_dir(scale))
    duck = duckdb_frame(data_dir(scale), PAIRS[job])
    for c in {"day", "week"} & set(out.columns):
        out, duck = out.withColumn(c, out[c].cast("string")), duck.assign(**{c: duck[c].dt.strftime("%Y-%m-%d")})
    assert_same(out, duck)


def test_station_rates_by_hand(spark, tmp_path):
    # made-up parts: an infinite reading counts as measured, NaN does not; part 1 is repeated
    rows = [(1, 1, float("inf"), None), (1, 1, float("inf"), None), (2, 0, 0.5, None), (3, 1, float("nan"), None), (4, 0, None, None)]
    table = spark.createDataFrame(rows, "id long, response int, L0_S1_F2 double, l3_s9_f4 double")
    table.write.parquet(f"{tmp_path}/part_measurements.parquet")
    got = {(r.line, r.station): tuple(r)[2:] for r in monitoring.station_defect_rates(spark, str(tmp_path)).collect()}
    assert got == {(0, 1): (2, 1, 0.5, 2, 1, 0.5, 0.0), (3, 9): (0, 0, None, 4, 2, 0.5, None)}


def test_lateness_by_hand(spark, tmp_path):
    at = lambda hours: dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours)
    rows = [(1, at(10), at(10)), (2, at(3), at(10.5)), (3, at(11), at(12)), (4, at(4.5), at(12)), (5, None, at(13))]
    table = spark.createDataFrame(rows, "id long, measured_at timestamp, loaded_at timestamp")
    table.write.parquet(f"{tmp_path}/new_part_measurements.parquet")
    got = {r.window_hours: (r.n_parts, r.n_late, r.max_excess_s) for r in monitoring.score_lateness(spark, str(tmp_path)).collect()}
    assert got[1] == (4, 2, 6 * 3600) and got[6] == (4, 2, 3600) and got[24] == (4, 0, None)


def test_blend_by_hand(spark, tmp_path):
    # made-up scores: each model misorders one pair, their mean none; part 4 has no production score
    prod, other = monitoring.PRODUCTION_VERSION, "other"
    scores = {prod: [(1, 1, 0.9), (2, 1, 0.3), (3, 0, 0.4)], other: [(1, 1, 0.5), (2, 1, 0.9), (3, 0, 0.6), (4, 0, 0.99)]}
    rows = [(*part, version) for version, parts in scores.items() for part in parts]
    table = spark.createDataFrame(rows + rows[:2], "id long, response int, score double, model_version string")
    table.write.parquet(f"{tmp_path}/part_scores.parquet")
    assert [tuple(r) for r in monitoring.blend_models(spark, str(tmp_path)).collect()] == [(other, 3, 2, 0.5, 0.5, 1.0, 0.5)]
