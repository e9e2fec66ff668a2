"""Evaluation of stored or fresh scores: confusion counts, curves, costs.

Inputs are tables with a group key (for example ``model_version``), a 0/1
label and a score.  Everything is computed from aggregates:

* fixed thresholds (one or a grid) need a single partial aggregation whose
  size is the number of groups times the number of thresholds;
* exact curves and areas need cumulative counts over the distinct scores.
  Those use a distributed prefix sum: scores are cut into order-preserving
  buckets, each bucket is totalled, the small bucket totals are accumulated
  per group, and the window that finishes the job is partitioned by
  ``(group, bucket)`` so that no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesight.functions.ranges import in_ranges

# Alarm thresholds k/100 for k = 10, 15, ..., 85 (sixteen points).
THRESHOLD_GRID = [k / 100 for k in range(10, 90, 5)]
SAVED_THRESHOLD = 0.35
FP_UNIT_COST = 10
FN_UNIT_COST = 500


def _cols(group_cols: Sequence[str]) -> list[str]:
    return list(group_cols)


def ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den as a double, ``default`` when the denominator is 0."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(default))


def scored_rows(
    scores: DataFrame,
    key_cols: Sequence[str] = ("model_version", "id"),
    score_col: str = "score",
    label_col: str = "response",
) -> DataFrame:
    """Rows with a usable score, each (group, part) once.

    NULL and NaN scores are left out; repeated deliveries of one part are
    identical, so one copy per key is kept.  The de-duplication shuffles on
    the part key, which spreads even a group that holds most of the rows.
    """
    s = F.col(score_col)
    return (
        scores.select(*key_cols, label_col, score_col)
        .where(s.isNotNull() & ~F.isnan(s))
        .dropDuplicates(list(key_cols))
    )


# ---------------------------------------------------------------- thresholds


def confusion_at(
    scored: DataFrame,
    thresholds: Sequence[float],
    group_cols: Sequence[str] = ("model_version",),
    score_col: str = "score",
    label_col: str = "response",
    inclusive: bool = True,
) -> DataFrame:
    """tn, fp, fn, tp per group and threshold, in one partial aggregation.

    A part is flagged when ``score >= threshold`` (``>`` if not inclusive).
    Every threshold appears, even one that flags nothing.
    """
    s, y = F.col(score_col), F.col(label_col)
    aggs = [F.count_if(y == 1).alias("_p"), F.count_if(y == 0).alias("_n")]
    for i, t in enumerate(thresholds):
        flag = (s >= F.lit(t)) if inclusive else (s > F.lit(t))
        aggs += [F.count_if(flag & (y == 1)).alias(f"_tp{i}"), F.count_if(flag & (y == 0)).alias(f"_fp{i}")]
    points = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(float(t)).alias("threshold"),
                    F.col(f"_tp{i}").alias("tp"),
                    F.col(f"_fp{i}").alias("fp"),
                )
                for i, t in enumerate(thresholds)
            ]
        )
    )
    g = _cols(group_cols)
    agg = scored.groupBy(*g).agg(*aggs) if g else scored.agg(*aggs)
    return agg.select(*g, "_p", "_n", points).select(
        *g,
        "threshold",
        (F.col("_n") - F.col("fp")).alias("tn"),
        F.col("fp"),
        (F.col("_p") - F.col("tp")).alias("fn"),
        F.col("tp"),
    )


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 of the positive class (0 when undefined)."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    p = ratio(tp, tp + fp)
    r = ratio(tp, tp + fn)
    return (
        counts.withColumn("precision", p)
        .withColumn("recall", r)
        .withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )


def mcc_expr() -> Column:
    """Matthews correlation over tn, fp, fn, tp; doubles throughout, 0 when undefined."""
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return F.when(den > 0, (tp * tn - fp * fn) / den).otherwise(F.lit(0.0))


def classification_rows(counts: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """Per-class precision / recall / F1 / support, accuracy, macro and weighted averages."""
    g = _cols(group_cols)
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    total = tp + tn + fp + fn

    def f1(p: Column, r: Column) -> Column:
        return ratio(2 * p * r, p + r)

    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    base = counts.select(
        *g,
        p1.alias("p1"), r1.alias("r1"), s1.alias("s1"),
        p0.alias("p0"), r0.alias("r0"), s0.alias("s0"),
        total.alias("n"), ratio(tp + tn, total).alias("acc"),
    ).withColumn("f1_1", f1(F.col("p1"), F.col("r1"))).withColumn("f1_0", f1(F.col("p0"), F.col("r0")))

    def wavg(a: str, b: str) -> Column:
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("row"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", null, null, F.col("acc"), F.col("n")),
        row(
            "macro avg",
            (F.col("p0") + F.col("p1")) / 2,
            (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2,
            F.col("n"),
        ),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f1_0", "f1_1"), F.col("n")),
    )
    return base.select(*g, F.inline(rows))


def cost_columns(fp_cost: int = FP_UNIT_COST, fn_cost: int = FN_UNIT_COST) -> list[Column]:
    """Alarm costs from fp / fn / tp: inspection of false alarms and escaped defects."""
    fp, fn, tp = F.col("fp"), F.col("fn"), F.col("tp")
    total = F.lit(fp_cost) * fp + F.lit(fn_cost) * fn
    without = F.lit(fn_cost) * (tp + fn)
    return [
        (F.lit(fp_cost) * fp).cast("bigint").alias("fp_cost"),
        (F.lit(fn_cost) * fn).cast("bigint").alias("fn_cost"),
        total.cast("bigint").alias("total_cost"),
        without.cast("bigint").alias("cost_without_model"),
        (without - total).cast("bigint").alias("savings"),
        ratio(F.lit(100) * (without - total), without).alias("savings_pct"),
        (F.lit(fn_cost) * tp).cast("bigint").alias("gross_savings"),
    ]


def pick_best(
    df: DataFrame, group_cols: Sequence[str], order: list[Column], keep: Sequence[str]
) -> DataFrame:
    """One row per group: the first by ``order`` (a lexicographic maximum).

    Uses a max over a struct, which aggregates partially and needs no
    window; callers encode "lowest wins" by negating.
    """
    g = _cols(group_cols)
    key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(k) for k in keep])
    agg = df.groupBy(*g).agg(F.max(key).alias("_best")) if g else df.agg(F.max(key).alias("_best"))
    return agg.select(*g, *[F.col(f"_best.{k}").alias(k) for k in keep])


# ------------------------------------------------------------ exact curves


def score_histogram(
    scored: DataFrame,
    group_cols: Sequence[str] = ("model_version",),
    score_col: str = "score",
    label_col: str = "response",
) -> DataFrame:
    """Positives and negatives at each distinct score, per group."""
    y = F.col(label_col)
    return scored.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )


def cumulative_from_top(
    hist: DataFrame,
    group_cols: Sequence[str] = ("model_version",),
    bucket: Column | None = None,
) -> DataFrame:
    """Cumulative counts from the highest score down: the rule ``score >= s``.

    ``hist`` has one row per group and distinct ``score`` with ``pos`` and
    ``neg``.  Adds ``tp``/``fp`` (rows scoring at least ``score``),
    ``next_pos``/``next_neg`` (counts at the next lower distinct score,
    NULL at the last) and the group totals ``P`` and ``N``.

    ``bucket`` must be non-decreasing in the score; by default each group's scores are cut
    at their own quantiles, so that rare-defect scores crowded near zero spread as well.
    """
    g = _cols(group_cols)
    if bucket is None:
        h = in_ranges(hist, g, "score").withColumnRenamed("_range", "_b")
    else:
        h = hist.withColumn("_b", bucket)
    totals = h.groupBy(*g, "_b").agg(
        F.sum("pos").alias("_bp"),
        F.sum("neg").alias("_bn"),
        F.max_by(F.struct("pos", "neg"), "score").alias("_head"),
    )
    before = Window.partitionBy(*g).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    nxt = Window.partitionBy(*g).orderBy(F.desc("_b"))
    offsets = totals.select(
        *g,
        "_b",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"),
        F.sum("_bn").over(whole).alias("N"),
        F.lead("_head").over(nxt).alias("_nb"),
    )
    within = Window.partitionBy(*g, "_b").orderBy(F.desc("score"))
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt_in = F.lead(F.struct("pos", "neg")).over(within)
    return (
        h.join(offsets, [*g, "_b"])
        .withColumn("_nx", F.coalesce(nxt_in, F.col("_nb")))
        .select(
            *g,
            "score",
            "pos",
            "neg",
            (F.col("_op") + F.sum("pos").over(running)).alias("tp"),
            (F.col("_on") + F.sum("neg").over(running)).alias("fp"),
            F.col("_nx.pos").alias("next_pos"),
            F.col("_nx.neg").alias("next_neg"),
            "P",
            "N",
        )
    )


def exact_auc(cum: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """ROC AUC: share of (positive, negative) pairs ordered right, ties half.

    NULL when a group lacks either class.
    """
    g = _cols(group_cols)
    wins = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") * F.lit(0.5)))
    agg = cum.groupBy(*g).agg(wins.alias("_w"), F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(*g, ratio(F.col("_w"), F.col("P") * F.col("N"), None).alias("auc"))


def exact_average_precision(cum: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """Average precision: precision at each distinct score weighted by its positives."""
    g = _cols(group_cols)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    agg = cum.groupBy(*g).agg(F.sum(F.col("pos") * prec).alias("_s"), F.first("P").alias("P"))
    return agg.select(*g, ratio(F.col("_s"), F.col("P"), None).alias("ap"))


def exact_best_f1(cum: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """The distinct score maximising 2PR / (P + R + 1e-10); the lowest wins ties."""
    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("P"))
    pts = cum.select(*group_cols, F.col("score").alias("threshold"), prec.alias("precision"), rec.alias("recall"))
    pts = pts.withColumn(
        "f1", 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(1e-10))
    )
    return pick_best(
        pts, group_cols, [F.col("f1"), -F.col("threshold")], ["threshold", "f1", "precision", "recall"]
    )


def pr_points(cum: DataFrame, group_cols: Sequence[str] = ("model_version",)) -> DataFrame:
    """Precision-recall points per distinct score plus (NULL, precision 1, recall 0)."""
    g = _cols(group_cols)
    pos = cum.where(F.col("P") > 0)
    chance = ratio(F.col("P"), F.col("P") + F.col("N"))
    pts = pos.select(
        *g,
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("P")).alias("recall"),
        chance.alias("chance"),
    )
    ends = (
        pos.groupBy(*g)
        .agg(F.first(chance).alias("chance"))
        .select(
            *g,
            F.lit(None).cast("double").alias("threshold"),
            F.lit(1.0).alias("precision"),
            F.lit(0.0).alias("recall"),
            "chance",
        )
    )
    return pts.unionByName(ends)


def roc_points(cum: DataFrame, group_cols: Sequence[str] = ("model_version",), drop_intermediate: bool = True) -> DataFrame:
    """ROC points: (+inf, 0, 0), then one per distinct score, highest first.

    With ``drop_intermediate``, a point between two others is dropped when
    the second differences of both cumulative counts are zero there, which
    is when the next lower score has the same positive and negative counts.
    The first and last distinct-score points are kept.
    """
    g = _cols(group_cols)
    both = cum.where((F.col("P") > 0) & (F.col("N") > 0))
    if drop_intermediate:
        first = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
        last = F.col("next_pos").isNull()
        same = (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
        both = both.where(first | last | ~same)
    pts = both.select(
        *g,
        F.col("score").alias("threshold"),
        (F.col("fp") / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P")).alias("tpr"),
    )
    starts = (
        cum.where((F.col("P") > 0) & (F.col("N") > 0))
        .select(*g)
        .distinct()
        .select(*g, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    )
    return starts.unionByName(pts)


def binned_auc(
    scored: DataFrame,
    group_cols: Sequence[str] = ("model_version",),
    max_points: int = 1000,
    fine_bits: int = 20,
    score_col: str = "score",
    label_col: str = "response",
) -> DataFrame:
    """Approximate ROC AUC from at most ``max_points`` equal-frequency thresholds.

    Scores in [0, 1] are first counted in 2**fine_bits equal-width bins (a
    partial aggregation whose size does not grow with the rows).  From the
    cumulative bin counts, bins are grouped into ``max_points`` groups of
    nearly equal part counts; the ROC point at the end of each group is
    exact, and the area is the trapezoid sum over those points.
    """
    g = _cols(group_cols)
    fine = 1 << fine_bits
    fb = F.least(F.greatest(F.floor(F.col(score_col) * fine), F.lit(0)), F.lit(fine - 1)).cast("int")
    y = F.col(label_col)
    hist = scored.groupBy(*g, fb.alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    cum = cumulative_from_top(hist, g, bucket=F.shiftright(F.col("score"), max(fine_bits - 12, 0)))
    n = F.col("P") + F.col("N")
    grp = F.ceil((F.col("tp") + F.col("fp")) * F.lit(max_points) / n)
    ends = (
        cum.groupBy(*g, grp.alias("_g"))
        .agg(F.max(F.struct(F.col("tp") + F.col("fp"), "fp", "tp", "P", "N")).alias("_e"))
        .select(*g, "_g", "_e.fp", "_e.tp", "_e.P", "_e.N")
    )
    w = Window.partitionBy(*g).orderBy("_g")
    fpr, tpr = ratio(F.col("fp"), F.col("N"), None), ratio(F.col("tp"), F.col("P"), None)
    seg = ends.select(
        *g,
        ((fpr - F.coalesce(F.lag(fpr).over(w), F.lit(0.0))) * (tpr + F.coalesce(F.lag(tpr).over(w), F.lit(0.0))) / 2).alias(
            "_a"
        ),
    )
    return seg.groupBy(*g).agg(F.sum("_a").alias("auc"))


def compare_to_baseline(metrics: DataFrame, baseline_run: str) -> DataFrame:
    """Change of every run's metrics against a baseline run, in points and percent."""
    m = metrics.where(F.col("value").isNotNull()).select("run_name", "metric", "value")
    base = m.where(F.col("run_name") == baseline_run).select("metric", F.col("value").alias("baseline"))
    return (
        m.where(F.col("run_name") != baseline_run)
        .join(base, "metric")
        .select(
            "run_name",
            "metric",
            "baseline",
            "value",
            (F.lit(100.0) * (F.col("value") - F.col("baseline"))).alias("delta_points"),
            F.when(F.col("baseline") != 0, F.lit(100.0) * (F.col("value") / F.col("baseline") - 1)).alias("lift_pct"),
        )
    )


def rank_combinations(folds: DataFrame, top: int = 10, digits: int = 9) -> DataFrame:
    """Rank hyper-parameter combinations of each search by mean fold ROC AUC.

    A combination with a failed (NULL) fold is left out.  Means and
    population standard deviations are rounded to ``digits`` before
    ranking, and ties share the lowest rank.
    """
    key = ["search_id", "combo_id"]
    params = ["n_estimators", "max_depth", "learning_rate", "min_child_weight", "subsample"]
    per_combo = (
        folds.dropDuplicates([*key, "fold"])
        .groupBy(*key)
        .agg(
            *[F.first(p).alias(p) for p in params],
            F.count("*").alias("n_folds"),
            F.count_if(F.col("roc_auc").isNull()).alias("_failed"),
            F.round(F.avg("roc_auc"), digits).alias("mean_auc"),
            F.round(F.stddev_pop("roc_auc"), digits).alias("std_auc"),
        )
        .where(F.col("_failed") == 0)
    )
    w = Window.partitionBy("search_id").orderBy(F.desc("mean_auc"))
    return (
        per_combo.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select(*key, *params, "n_folds", "mean_auc", "std_auc", "rank")
    )
