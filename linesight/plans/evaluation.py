"""Jobs over stored model scores (``part_scores``) and run logs.

Each job reads the score table of a data folder, keeps each scored
(model version, part) once and reports alarm quality, curves and costs per
model version.  The SQL constants beside the jobs state the same results
for DuckDB over the same tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.operators import evaluate as ev
from linesight.session import run_folder
from linesight.sources.tables import FOLD_SCORES, RUN_METRICS, SCORES, read_table

GROUP = ["model_version"]
BASELINE_RUN = "ref_baseline_v1"


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return ev.scored_rows(read_table(spark, folder, SCORES))


def _at_saved(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_at(_scored(spark, folder), [ev.SAVED_THRESHOLD], GROUP)


def _grid(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_at(_scored(spark, folder), ev.THRESHOLD_GRID, GROUP)


def _cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return ev.cumulative_from_top(ev.score_histogram(_scored(spark, folder), GROUP), GROUP)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """tn, fp, fn, tp per model version at the saved threshold (score >= 0.35)."""
    return _at_saved(spark, folder).select("model_version", "tn", "fp", "fn", "tp")


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of the defective class per model version."""
    return ev.with_binary_metrics(_at_saved(spark, folder)).select("model_version", "precision", "recall", "f1")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class rows plus accuracy, macro and weighted averages per model version."""
    return ev.classification_rows(_at_saved(spark, folder), GROUP)


def matthews_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Matthews correlation per model version at the saved threshold."""
    return _at_saved(spark, folder).select("model_version", ev.mcc_expr().alias("mcc"))


def defect_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Caught and missed defects and false alarms per model version."""
    tp, fn = F.col("tp"), F.col("fn")
    return _at_saved(spark, folder).select(
        "model_version",
        (tp + fn).alias("failures"),
        tp.alias("caught"),
        fn.alias("missed"),
        ev.ratio(100 * tp, tp + fn, None).alias("caught_pct"),
        ev.ratio(100 * fn, tp + fn, None).alias("missed_pct"),
        F.col("fp").alias("false_alarms"),
    )


def cost_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection and escape costs per model version against shipping without a model."""
    return _at_saved(spark, folder).select("model_version", *ev.cost_columns())


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 on the sixteen-point threshold grid."""
    return ev.with_binary_metrics(_grid(spark, folder)).select(
        "model_version", "threshold", "precision", "recall", "f1"
    )


def best_f1_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The grid threshold with the best F1 (lowest threshold on ties)."""
    sweep = threshold_sweep(spark, folder)
    return ev.pick_best(sweep, GROUP, [F.col("f1"), -F.col("threshold")], ["threshold", "f1"])


def cost_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm cost at each of the sixteen grid thresholds."""
    g = ev.with_binary_metrics(_grid(spark, folder))
    fp_cost, fn_cost, total_cost = ev.cost_columns()[:3]
    return g.select(
        "model_version",
        "threshold",
        total_cost,
        fp_cost,
        fn_cost,
        "recall",
        "precision",
        "fp",
        "fn",
    )


def best_cost_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest grid threshold per model version (lowest threshold on ties)."""
    sweep = cost_sweep(spark, folder)
    return ev.pick_best(
        sweep, GROUP, [-F.col("total_cost"), -F.col("threshold")], ["threshold", "total_cost", "fp", "fn"]
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC per model version, ties counting half."""
    return ev.exact_auc(_cumulative(spark, folder), GROUP)


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC per model version from at most 1,000 equal-frequency thresholds."""
    return ev.binned_auc(_scored(spark, folder), GROUP, max_points=1000)


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision per model version."""
    return ev.exact_average_precision(_cumulative(spark, folder), GROUP)


def best_f1_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct score with the best F1 per model version."""
    return ev.exact_best_f1(_cumulative(spark, folder), GROUP)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall points per model version, with the chance level."""
    return ev.pr_points(_cumulative(spark, folder), GROUP)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points per model version with collinear inner points dropped."""
    return ev.roc_points(_cumulative(spark, folder), GROUP)


def final_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One flat report row per model version: metrics, counts, costs, advice."""
    counts = ev.with_binary_metrics(_at_saved(spark, folder)).select("*", *ev.cost_columns())
    auc = roc_auc(spark, folder)
    recall_pct = F.format_string("%.1f", F.col("recall") * 100)
    advice = F.array(
        F.format_string("The model catches %s%% of defective parts at threshold %.2f.", recall_pct, F.col("threshold")),
        F.format_string(
            "Against shipping without a model it saves $%d (%.1f%%).", F.col("savings"), F.col("savings_pct")
        ),
        F.format_string(
            "Each of the %d false alarms costs $%d in inspection; tune the threshold with the cost sweep.",
            F.col("fp"),
            F.lit(ev.FP_UNIT_COST),
        ),
        F.format_string(
            "Each of the %d missed defects costs $%d; retrain as new labelled parts arrive.",
            F.col("fn"),
            F.lit(ev.FN_UNIT_COST),
        ),
    )
    return (
        counts.join(auc, "model_version", "left")
        .select(
            "model_version",
            F.col("auc").alias("auc_roc"),
            "f1",
            "precision",
            "recall",
            "threshold",
            "tn",
            "fp",
            "fn",
            "tp",
            F.lit(ev.FP_UNIT_COST).cast("bigint").alias("fp_unit_cost"),
            F.lit(ev.FN_UNIT_COST).cast("bigint").alias("fn_unit_cost"),
            F.col("fp_cost").alias("total_fp_cost"),
            F.col("fn_cost").alias("total_fn_cost"),
            "total_cost",
            "savings",
            "savings_pct",
            advice.alias("recommendations"),
        )
    )


def nested_report(flat: DataFrame) -> DataFrame:
    """The report as nested records, one per model version."""
    return flat.select(
        "model_version",
        F.struct("auc_roc", "f1", "precision", "recall", "threshold").alias("model_metrics"),
        F.struct("tn", "fp", "fn", "tp").alias("confusion_matrix"),
        F.struct(
            "fp_unit_cost", "fn_unit_cost", "total_fp_cost", "total_fn_cost", "total_cost", "savings", "savings_pct"
        ).alias("cost_analysis"),
        F.col("recommendations").alias("business_recommendations"),
    )


def final_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the nested JSON report and return its flat rows (read back from the written report)."""
    out = out or run_folder(spark, "final_report")
    nested = nested_report(final_report_rows(spark, folder))
    nested.coalesce(1).write.json(out)
    back = spark.read.schema(nested.schema).json(out)
    return back.select(
        "model_version",
        "model_metrics.auc_roc",
        "model_metrics.f1",
        "model_metrics.precision",
        "model_metrics.recall",
        "model_metrics.threshold",
        "confusion_matrix.*",
        "cost_analysis.*",
        F.col("business_recommendations").alias("recommendations"),
    )


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's recorded metrics against the baseline run."""
    return ev.compare_to_baseline(read_table(spark, folder, RUN_METRICS), BASELINE_RUN)


def cv_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best hyper-parameter combinations of each logged search."""
    return ev.rank_combinations(read_table(spark, folder, FOLD_SCORES), top=10)


# ----------------------------------------------------------- reference SQL
# The same results in DuckDB SQL over views named after the tables.

SCORED_PARTS_SQL = """
  SELECT DISTINCT model_version, id, response, score FROM part_scores
  WHERE score IS NOT NULL AND NOT isnan(score)
"""

CONFUSION_AT_SAVED_SQL = f"""
WITH s AS ({SCORED_PARTS_SQL})
SELECT model_version,
  CAST(count(*) FILTER (WHERE response = 0 AND score < 0.35::DOUBLE) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE response = 0 AND score >= 0.35::DOUBLE) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE response = 1 AND score < 0.35::DOUBLE) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE response = 1 AND score >= 0.35::DOUBLE) AS BIGINT) AS tp
FROM s GROUP BY model_version
"""

BINARY_METRICS_SQL = f"""
WITH c AS ({CONFUSION_AT_SAVED_SQL}),
m AS (SELECT model_version,
  coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT model_version, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m
"""

MCC_SQL = f"""
WITH c AS ({CONFUSION_AT_SAVED_SQL})
SELECT model_version,
  CASE WHEN (tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn) > 0
       THEN (tp::DOUBLE * tn - fp::DOUBLE * fn)
            / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn))
       ELSE 0.0 END AS mcc
FROM c
"""

DEFECT_CAPTURE_SQL = f"""
WITH c AS ({CONFUSION_AT_SAVED_SQL})
SELECT model_version, tp + fn AS failures, tp AS caught, fn AS missed,
  100.0 * tp / nullif(tp + fn, 0) AS caught_pct,
  100.0 * fn / nullif(tp + fn, 0) AS missed_pct, fp AS false_alarms
FROM c
"""

COST_ANALYSIS_SQL = f"""
WITH c AS ({CONFUSION_AT_SAVED_SQL})
SELECT model_version, 10 * fp AS fp_cost, 500 * fn AS fn_cost, 10 * fp + 500 * fn AS total_cost,
  500 * (tp + fn) AS cost_without_model, 500 * (tp + fn) - (10 * fp + 500 * fn) AS savings,
  coalesce(100.0 * (500 * (tp + fn) - (10 * fp + 500 * fn)) / nullif(500 * (tp + fn), 0), 0) AS savings_pct,
  500 * tp AS gross_savings
FROM c
"""

GRID_COUNTS_SQL = f"""
WITH s AS ({SCORED_PARTS_SQL}),
g AS (SELECT k::DOUBLE / 100 AS threshold FROM range(10, 90, 5) t(k)),
v AS (SELECT DISTINCT model_version FROM s)
SELECT v.model_version, g.threshold,
  CAST(count(s.id) FILTER (WHERE s.response = 1 AND s.score >= g.threshold) AS BIGINT) AS tp,
  CAST(count(s.id) FILTER (WHERE s.response = 0 AND s.score >= g.threshold) AS BIGINT) AS fp,
  CAST(count(s.id) FILTER (WHERE s.response = 1 AND s.score < g.threshold) AS BIGINT) AS fn
FROM v CROSS JOIN g LEFT JOIN s ON s.model_version = v.model_version
GROUP BY v.model_version, g.threshold
"""

THRESHOLD_SWEEP_SQL = f"""
WITH c AS ({GRID_COUNTS_SQL}),
m AS (SELECT model_version, threshold,
  coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT model_version, threshold, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m
"""

BEST_F1_GRID_SQL = f"""
WITH t AS ({THRESHOLD_SWEEP_SQL})
SELECT model_version, threshold, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold) AS rn FROM t)
WHERE rn = 1
"""

COST_SWEEP_SQL = f"""
WITH c AS ({GRID_COUNTS_SQL})
SELECT model_version, threshold, 10 * fp + 500 * fn AS total_cost, 10 * fp AS fp_cost, 500 * fn AS fn_cost,
  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
  coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision, fp, fn
FROM c
"""

BEST_COST_THRESHOLD_SQL = f"""
WITH t AS ({COST_SWEEP_SQL})
SELECT model_version, threshold, total_cost, fp, fn FROM (
  SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY total_cost, threshold) AS rn FROM t)
WHERE rn = 1
"""

CUMULATIVE_SQL = f"""
WITH s AS ({SCORED_PARTS_SQL}),
h AS (SELECT model_version, score,
        CAST(count(*) FILTER (WHERE response = 1) AS BIGINT) AS pos,
        CAST(count(*) FILTER (WHERE response = 0) AS BIGINT) AS neg
      FROM s GROUP BY model_version, score)
SELECT model_version, score, pos, neg,
  CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
  CAST(sum(pos) OVER (PARTITION BY model_version) AS BIGINT) AS P,
  CAST(sum(neg) OVER (PARTITION BY model_version) AS BIGINT) AS N,
  lead(pos) OVER (PARTITION BY model_version ORDER BY score DESC) AS next_pos,
  lead(neg) OVER (PARTITION BY model_version ORDER BY score DESC) AS next_neg
FROM h
WINDOW w AS (PARTITION BY model_version ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROC_AUC_SQL = f"""
WITH c AS ({CUMULATIVE_SQL})
SELECT model_version,
  sum(neg * (tp - pos * 0.5)) / nullif(any_value(P)::DOUBLE * any_value(N), 0) AS auc
FROM c GROUP BY model_version
"""

AVERAGE_PRECISION_SQL = f"""
WITH c AS ({CUMULATIVE_SQL})
SELECT model_version, sum(pos * (tp::DOUBLE / (tp + fp))) / nullif(any_value(P), 0) AS ap
FROM c GROUP BY model_version
"""

BEST_F1_EXACT_SQL = f"""
WITH c AS ({CUMULATIVE_SQL}),
p AS (SELECT model_version, score AS threshold, tp::DOUBLE / (tp + fp) AS precision,
        coalesce(tp::DOUBLE / nullif(P, 0), 0) AS recall FROM c),
f AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-10) AS f1 FROM p)
SELECT model_version, threshold, f1, precision, recall FROM (
  SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold) AS rn FROM f)
WHERE rn = 1
"""

PR_CURVE_SQL = f"""
WITH c AS ({CUMULATIVE_SQL})
SELECT model_version, score AS threshold, tp::DOUBLE / (tp + fp) AS precision, tp::DOUBLE / P AS recall,
  P::DOUBLE / (P + N) AS chance
FROM c WHERE P > 0
UNION ALL
SELECT DISTINCT model_version, NULL::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE, P::DOUBLE / (P + N) FROM c WHERE P > 0
"""

ROC_CURVE_SQL = f"""
WITH c AS ({CUMULATIVE_SQL})
SELECT model_version, score AS threshold, fp::DOUBLE / N AS fpr, tp::DOUBLE / P AS tpr
FROM c WHERE P > 0 AND N > 0
  AND ((tp = pos AND fp = neg) OR next_pos IS NULL OR next_pos <> pos OR next_neg <> neg)
UNION ALL
SELECT DISTINCT model_version, 'inf'::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM c WHERE P > 0 AND N > 0
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({CONFUSION_AT_SAVED_SQL}),
b AS (SELECT model_version,
  coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1,
  coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0,
  tp + fn AS s1, tn + fp AS s0, tp + tn + fp + fn AS n,
  coalesce((tp + tn)::DOUBLE / nullif(tp + tn + fp + fn, 0), 0) AS acc FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_1,
        coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f1_0 FROM b)
SELECT model_version, '0' AS row, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT model_version, 'weighted avg',
  coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
  coalesce((f1_0 * s0 + f1_1 * s1) / nullif(n, 0), 0), n FROM f
"""

COMPARE_MODELS_SQL = """
WITH m AS (SELECT run_name, metric, value FROM run_metrics WHERE value IS NOT NULL),
b AS (SELECT metric, value AS baseline FROM m WHERE run_name = 'ref_baseline_v1')
SELECT m.run_name, m.metric, b.baseline, m.value, 100.0 * (m.value - b.baseline) AS delta_points,
  CASE WHEN b.baseline <> 0 THEN 100.0 * (m.value / b.baseline - 1) END AS lift_pct
FROM m JOIN b USING (metric) WHERE m.run_name <> 'ref_baseline_v1'
"""

CV_LEADERBOARD_SQL = """
WITH f AS (SELECT DISTINCT ON (search_id, combo_id, fold) * FROM tuning_fold_scores),
c AS (SELECT search_id, combo_id, any_value(n_estimators) AS n_estimators, any_value(max_depth) AS max_depth,
        any_value(learning_rate) AS learning_rate, any_value(min_child_weight) AS min_child_weight,
        any_value(subsample) AS subsample, count(*) AS n_folds,
        round(avg(roc_auc), 9) AS mean_auc, round(stddev_pop(roc_auc), 9) AS std_auc
      FROM f GROUP BY search_id, combo_id HAVING count(*) FILTER (WHERE roc_auc IS NULL) = 0),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY search_id ORDER BY mean_auc DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""
