"""Score-table jobs against their DuckDB statements, on the regular and the odd tables."""

import pytest
from compare import assert_same, duckdb_frame
from pyspark.sql import functions as F

from linesight.operators import evaluate as ev
from linesight.plans import evaluation as jobs

CASES = [
    (jobs.confusion_matrix, jobs.CONFUSION_AT_SAVED_SQL),
    (jobs.binary_metrics, jobs.BINARY_METRICS_SQL),
    (jobs.matthews_correlation, jobs.MCC_SQL),
    (jobs.defect_capture, jobs.DEFECT_CAPTURE_SQL),
    (jobs.cost_analysis, jobs.COST_ANALYSIS_SQL),
    (jobs.threshold_sweep, jobs.THRESHOLD_SWEEP_SQL),
    (jobs.best_f1_grid, jobs.BEST_F1_GRID_SQL),
    (jobs.cost_sweep, jobs.COST_SWEEP_SQL),
    (jobs.best_cost_threshold, jobs.BEST_COST_THRESHOLD_SQL),
    (jobs.roc_auc, jobs.ROC_AUC_SQL),
    (jobs.average_precision, jobs.AVERAGE_PRECISION_SQL),
    (jobs.best_f1_exact, jobs.BEST_F1_EXACT_SQL),
    (jobs.pr_curve, jobs.PR_CURVE_SQL),
    (jobs.roc_curve, jobs.ROC_CURVE_SQL),
    (jobs.classification_report, jobs.CLASSIFICATION_REPORT_SQL),
    (jobs.compare_models, jobs.COMPARE_MODELS_SQL),
    (jobs.cv_leaderboard, jobs.CV_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), duckdb_frame(folder, sql))


def _scores(spark, pairs, version="m"):
    return spark.createDataFrame(
        [(i, version, y, s) for i, (y, s) in enumerate(pairs)], "id long, model_version string, response int, score double"
    )


GOLDEN = [(1, 0.9), (0, 0.8), (1, 0.7), (1, 0.5), (0, 0.5), (0, 0.35), (1, 0.3), (0, 0.2), (0, 0.1), (0, 0.05)]


def test_golden_scores(spark):
    scored = ev.scored_rows(_scores(spark, GOLDEN))
    cum = ev.cumulative_from_top(ev.score_histogram(scored))
    assert ev.exact_auc(cum).first().auc == pytest.approx(0.770833, abs=1e-6)
    assert ev.exact_average_precision(cum).first().ap == pytest.approx(0.709524, abs=1e-6)
    assert ev.exact_best_f1(cum).first().threshold == 0.3
    c = ev.confusion_at(scored, [0.5, 0.35, 0.3, 0.05]).orderBy(F.desc("threshold")).collect()
    assert [(r.tn, r.fp, r.fn, r.tp) for r in c] == [(4, 2, 1, 3), (3, 3, 1, 3), (3, 3, 0, 4), (0, 6, 0, 4)]
    strict = ev.confusion_at(scored, [0.5], inclusive=False).first()
    assert (strict.tn, strict.fp, strict.fn, strict.tp) == (5, 1, 2, 2)
    mcc = ev.confusion_at(scored, [0.5]).select(ev.mcc_expr().alias("m")).first().m
    assert mcc == pytest.approx(0.408248, abs=1e-6)


def test_prefix_sum_independent_of_partitioning(spark):
    rows = [(i % 2 if i % 7 else 1, round((i * 37 % 101) / 101, 4)) for i in range(400)]
    a = ev.exact_auc(ev.cumulative_from_top(ev.score_histogram(ev.scored_rows(_scores(spark, rows))))).first().auc
    df = _scores(spark, rows).repartition(13)
    b = ev.exact_auc(ev.cumulative_from_top(ev.score_histogram(ev.scored_rows(df)))).first().auc
    assert a == pytest.approx(b, abs=1e-12)
    binned = ev.binned_auc(ev.scored_rows(df)).first().auc
    assert abs(binned - a) <= 0.005


def test_one_class_gives_null_auc(spark):
    scored = ev.scored_rows(_scores(spark, [(0, 0.1), (0, 0.5)]))
    cum = ev.cumulative_from_top(ev.score_histogram(scored))
    assert ev.exact_auc(cum).first().auc is None
    assert ev.roc_points(cum).count() == 0
    assert ev.pr_points(cum).count() == 0
    assert ev.binned_auc(scored).first().auc is None
