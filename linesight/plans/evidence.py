"""Jobs that weigh evidence: true defect chances, whether a model's gain is real, and which sensors show defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.functions.columns import finite_sql, lit, q
from linesight.operators import evaluate as ev
from linesight.operators.calibrate import rising_shares
from linesight.schema import ID_COL, LABEL_COL, sensor_columns
from linesight.session import cut_lineage, run_folder
from linesight.sources.tables import MEASUREMENTS, SCORES, read_table

PRODUCTION_VERSION = "gbt-2026.05-prod"
#: Standard errors either side of an estimate that hold the truth in 95 of 100 cases.
WIDTH_95 = 1.96


def calibrate_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The true defect chance behind each score of each model version; it never falls as the score rises.

    Also writes every scored part with its chance to ``out`` (by default a new folder under
    the shared folder).
    """
    scored = ev.scored_rows(read_table(spark, folder, SCORES))
    keys = ["model_version"]
    chances = cut_lineage(spark, rising_shares(cut_lineage(spark, ev.score_histogram(scored), "scores"), keys), "chances")
    parts = scored.join(chances.select(*keys, "score", "calibrated"), [*keys, "score"])
    parts.select(ID_COL, *keys, LABEL_COL, "score", "calibrated").write.parquet(out or run_folder(spark, "calibrate_scores"))
    return chances.select(*keys, "score", F.expr("pos + neg AS n_parts"), F.col("pos").alias("n_defective"), "calibrated")


def model_gain_significance(spark: SparkSession, folder: str, production: str = PRODUCTION_VERSION) -> DataFrame:
    """Each other model's gain in ROC AUC over the production model, with its 95% range.

    Both models are judged on the parts that both scored.  A part's win is the share of the
    other class that a model ranks on the right side of it; how much the wins change, and how
    unevenly, gives the gain and its standard error.  Parts with equal scores under both
    models are counted together before anything is ranked.
    """
    scores = ev.scored_rows(read_table(spark, folder, SCORES))
    ours = scores.where(F.col("model_version") == production).select(ID_COL, F.col("score").alias("ours"))
    shared = scores.where(F.col("model_version") != production).withColumnRenamed("score", "other").join(ours, ID_COL)
    counts = [F.count_if(F.col(LABEL_COL) == 1).alias("pos"), F.count_if(F.col(LABEL_COL) == 0).alias("neg")]
    cells = cut_lineage(spark, shared.groupBy("model_version", "ours", "other").agg(*counts), "score_pairs")

    keys = ["model_version", "judged"]
    each = cells.selectExpr("model_version", "pos", "neg", "stack(2, 'ours', ours, 'other', other) AS (judged, score)")
    each = each.groupBy(*keys, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    wins = ev.cumulative_from_top(each, keys).selectExpr(
        *keys, "score", "(N - fp + neg / 2) / nullif(N, 0) AS defective", "(tp - pos / 2) / nullif(P, 0) AS good"
    )
    wins = cut_lineage(spark, wins, "wins")
    under = lambda judged: wins.where(F.col("judged") == judged).select(
        "model_version", F.col("score").alias(judged), F.struct("defective", "good").alias(f"{judged}_win")
    )
    changes = cells.join(under("ours"), ["model_version", "ours"]).join(under("other"), ["model_version", "other"])
    changes = changes.selectExpr(
        "model_version", "inline(array(struct(true AS bad, pos AS parts, other_win.defective - ours_win.defective AS change), "
        "struct(false AS bad, neg AS parts, other_win.good - ours_win.good AS change)))"
    )
    changes = cut_lineage(spark, changes.where("parts > 0"), "win_changes")

    # Squares are taken around the mean, as sums of plain squares would lose small variances.
    groups = ["model_version", "bad"]
    means = changes.groupBy(*groups).agg(F.sum("parts").alias("n"), (F.sum(F.expr("parts * change")) / F.sum("parts")).alias("mean"))
    spread = changes.join(F.broadcast(means), groups).groupBy(*groups).agg(
        F.first("n").alias("n"), F.first("mean").alias("mean"), F.sum(F.expr("parts * pow(change - mean, 2)")).alias("squares")
    )
    one = lambda c, bad: F.max(F.when(F.col("bad") == bad, F.col(c)))
    found = spread.groupBy("model_version").agg(
        F.coalesce(one("n", True), F.lit(0)).alias("m"), F.coalesce(one("n", False), F.lit(0)).alias("n"),
        one("mean", True).alias("difference"), one("squares", True).alias("a"), one("squares", False).alias("b"),
    )
    error = F.expr("CASE WHEN m > 1 AND n > 1 THEN sqrt(a / (m - 1) / m + b / (n - 1) / n) END")
    return found.withColumn("std_error", error).select(
        "model_version", F.expr("m + n AS n_parts"), F.col("m").alias("n_defective"), "difference", "std_error",
        (F.col("difference") - WIDTH_95 * F.col("std_error")).alias("low"),
        (F.col("difference") + WIDTH_95 * F.col("std_error")).alias("high"),
    )


def sensor_defect_separation(spark: SparkSession, folder: str) -> DataFrame:
    """How well each sensor's value alone tells defective from good parts: ROC AUC and its rank-sum z score.

    Rows shrink to the readings they have before repeated parts are removed, and equal
    readings become counts before they are ordered.
    """
    df = read_table(spark, folder, MEASUREMENTS)
    names = sensor_columns(df)
    readings = ", ".join(f"named_struct('feature', {lit(c.lower())}, 'score', CAST({q(c)} AS DOUBLE))" for c in names)
    present = f"filter(array({readings}), r -> ({finite_sql('r.score')}) IS NOT NULL) AS readings"
    parts = df.selectExpr(ID_COL, LABEL_COL, present).dropDuplicates([ID_COL])
    counts = ev.score_histogram(parts.selectExpr(LABEL_COL, "inline(readings)"), ["feature"])
    cum = ev.cumulative_from_top(cut_lineage(spark, counts, "reading_counts"), ["feature"])
    found = cum.groupBy("feature").agg(
        F.first("P").alias("m"), F.first("N").alias("n"), F.count("*").alias("n_values"),
        F.sum(F.expr("neg * (tp - pos / 2)")).alias("wins"),
        F.sum(F.expr("pow(pos + neg, 3) - (pos + neg)")).alias("ties"),
    )
    every = spark.createDataFrame([(c.lower(),) for c in names], "feature string")
    rated = every.join(found, "feature", "left").withColumn("auc", F.expr("wins / nullif(double(m) * n, 0)"))
    variance = "(m + n + 1 - ties / (double(m + n) * (m + n - 1))) / (12D * m * n)"
    z = F.expr(f"CASE WHEN n_values > 1 AND auc IS NOT NULL THEN (auc - 0.5) / sqrt({variance}) END")
    whole = lambda c: F.coalesce(F.col(c), F.lit(0))
    return rated.select("feature", whole("m").alias("n_defective"), whole("n").alias("n_good"), "auc", z.alias("z"))


# The least-squares rising fit at a score is the highest, over all starts at or below it, of the
# lowest defect share of any stretch of scores from that start to an end at or above it.
CALIBRATE_SCORES_SQL = """
WITH s AS (SELECT DISTINCT id, model_version, response, score FROM part_scores WHERE score IS NOT NULL AND NOT isnan(score)),
h AS (SELECT model_version, score, count(*) AS n_parts, count(*) FILTER (response = 1) AS n_defective FROM s GROUP BY ALL),
c AS (SELECT *, row_number() OVER w AS i, sum(n_parts) OVER w AS n, sum(n_defective) OVER w AS d
      FROM h WINDOW w AS (PARTITION BY model_version ORDER BY score)),
m AS (SELECT a.model_version, a.i AS j, b.i AS i,
             min((b.d - a.d + a.n_defective) / (b.n - a.n + a.n_parts)) OVER (PARTITION BY a.model_version, a.i ORDER BY b.i DESC) AS low
      FROM c a JOIN c b ON a.model_version = b.model_version AND a.i <= b.i),
f AS (SELECT model_version, i, max(low) AS calibrated FROM m GROUP BY ALL)
SELECT model_version, score, n_parts, n_defective, calibrated FROM c JOIN f USING (model_version, i)
"""

MODEL_GAIN_SIGNIFICANCE_SQL = """
WITH s AS (SELECT DISTINCT id, model_version, response, score FROM part_scores WHERE score IS NOT NULL AND NOT isnan(score)),
b AS (SELECT o.id, o.model_version AS v, o.response AS y, unnest([p.score, o.score]) AS score, unnest([-1, 1]) AS sign
      FROM s o JOIN s p USING (id) WHERE p.model_version = 'gbt-2026.05-prod' AND o.model_version <> p.model_version),
r AS (SELECT *, rank() OVER (PARTITION BY v, sign ORDER BY score) + (count(*) OVER (PARTITION BY v, sign, score) - 1) / 2
              - rank() OVER (PARTITION BY v, sign, y ORDER BY score) - (count(*) OVER (PARTITION BY v, sign, y, score) - 1) / 2 AS below
      FROM b),
d AS (SELECT v, id, y, sum(sign * below) AS moved FROM r GROUP BY ALL),
c AS (SELECT v, count(*) FILTER (y = 1) AS m, count(*) FILTER (y = 0) AS n, avg(moved) FILTER (y = 1) AS mean,
             var_samp(moved) FILTER (y = 1) AS a, var_samp(moved) FILTER (y = 0) AS b FROM d GROUP BY v),
e AS (SELECT *, mean / nullif(n, 0) AS difference,
             CASE WHEN m > 1 AND n > 1 THEN sqrt(a / n / n / m + b / m / m / n) END AS std_error FROM c)
SELECT v AS model_version, m + n AS n_parts, m AS n_defective, difference, std_error,
       difference - 1.96 * std_error AS low, difference + 1.96 * std_error AS high
FROM e
"""

SENSOR_DEFECT_SEPARATION_SQL = r"""
WITH p AS (SELECT * FROM part_measurements QUALIFY row_number() OVER (PARTITION BY id) = 1),
v AS (SELECT lower(feature) AS feature, response, CASE WHEN isfinite(value) THEN value END AS value
      FROM (SELECT * FROM p UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('(?i)^l\d+_s\d+_f\d+$'))))),
r AS (SELECT feature, response, rank() OVER (PARTITION BY feature ORDER BY value) AS r, count(*) OVER (PARTITION BY feature, value) AS t
      FROM v WHERE value IS NOT NULL),
c AS (SELECT feature, count(*) FILTER (response = 1) AS m, count(*) FILTER (response = 0) AS n,
             sum(r + (t - 1) / 2) FILTER (response = 1) AS ranks, sum(t::DOUBLE * t - 1) AS ties, min(t) AS least
      FROM r GROUP BY feature),
a AS (SELECT *, (ranks - m * (m + 1) / 2) / nullif(m * n, 0) AS auc FROM c)
SELECT feature, coalesce(m, 0) AS n_defective, coalesce(n, 0) AS n_good, auc,
       CASE WHEN least < m + n AND m * n > 0
            THEN (auc - 0.5) / sqrt((m + n + 1 - ties / ((m + n) * (m + n - 1))) / (12.0::DOUBLE * m * n)) END AS z
FROM (SELECT DISTINCT feature FROM v) LEFT JOIN a USING (feature)
"""
