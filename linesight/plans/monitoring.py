"""Jobs that watch the line and the models: stations, thresholds, weekly quality, blends, and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesight.functions.columns import double_array_sql, utc_day
from linesight.functions.ranges import in_ranges
from linesight.operators import evaluate as ev
from linesight.operators.sampling import ranked
from linesight.schema import ID_COL, LABEL_COL, sensor_catalog
from linesight.session import cut_lineage
from linesight.sources.tables import MEASUREMENTS, NEW_MEASUREMENTS, SCORES, TIMES, read_table

GRID = [k / 100 for k in range(10, 90, 5)]
FOLDS = 3
IDS_PER_BUCKET = 65_536
FALSE_ALARM_COST, MISSED_DEFECT_COST = 10, 500
WATERMARK_HOURS = [1, 6, 24, 72, 168]
PRODUCTION_VERSION = "gbt-2026.05-prod"


def station_defect_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Defect rate of the parts measured at each station against those that skipped it.

    Wide rows shrink to one flag per station before repeated parts are removed.
    """
    df = read_table(spark, folder, MEASUREMENTS)
    stations: dict[tuple[int, int], list[str]] = {}
    for s in sensor_catalog(df.columns):
        stations.setdefault((s.line, s.station), []).append(s.name)
    flags = [f"exists({double_array_sql(names)}, x -> x IS NOT NULL AND NOT isnan(x))" for names in stations.values()]
    parts = df.selectExpr(ID_COL, LABEL_COL, f"array({', '.join(flags)}) AS measured").dropDuplicates([ID_COL])
    visits = [f"named_struct('line', {k[0]}, 'station', {k[1]}, 'here', measured[{i}])" for i, k in enumerate(stations)]
    counts = (
        parts.selectExpr(f"{LABEL_COL} = 1 AS defective", f"inline(array({', '.join(visits)}))")
        .groupBy("line", "station")
        .agg(
            F.count_if("here").alias("n_measured"),
            F.count_if(F.expr("here AND defective")).alias("defects_measured"),
            F.count_if(~F.col("here")).alias("n_skipped"),
            F.count_if(F.expr("NOT here AND defective")).alias("defects_skipped"),
        )
    )
    rated = counts.withColumns(
        {f"rate_{k}": F.expr(f"defects_{k} / nullif(n_{k}, 0)") for k in ("measured", "skipped")}
    )
    return rated.select(
        "line", "station", "n_measured", "defects_measured", "rate_measured", "n_skipped", "defects_skipped", "rate_skipped",
        (F.col("rate_measured") - F.col("rate_skipped")).alias("difference"),
    )


def threshold_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model version's best-F1 and cheapest thresholds move between stratified folds."""
    scores = read_table(spark, folder, SCORES).where("score IS NOT NULL AND NOT isnan(score)")
    scores = scores.select("model_version", "response", ID_COL, "score").dropDuplicates([ID_COL, "model_version"])
    bucket = F.floor(F.col(ID_COL) / IDS_PER_BUCKET)
    folds = ranked(scores, ["model_version", "response"], F.col(ID_COL), bucket=bucket)
    folds = folds.withColumn("fold", ((F.col("_rank") - 1) % FOLDS).cast("int"))
    counts = ev.confusion_at(folds, GRID, ["model_version", "fold"])
    measured = counts.select(
        "*",
        F.expr("coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0D)").alias("f1"),
        (FALSE_ALARM_COST * F.col("fp") + MISSED_DEFECT_COST * F.col("fn")).alias("cost"),
    )
    best = measured.groupBy("model_version", "fold").agg(
        F.first(F.expr("tn + fp + fn + tp")).alias("n_parts"),
        F.first(F.expr("fn + tp")).alias("n_defective"),
        F.max(F.expr("struct(f1, -threshold AS lowest)")).alias("by_f1"),
        F.min(F.expr("struct(cost, threshold)")).alias("by_cost"),
    )
    found = best.select(
        "model_version", "fold", "n_parts", "n_defective",
        (-F.col("by_f1.lowest")).alias("f1_threshold"), "by_f1.f1",
        F.col("by_cost.threshold").alias("cost_threshold"), "by_cost.cost",
    )
    version = Window.partitionBy("model_version")
    spread = lambda c: F.max(c).over(version) - F.min(c).over(version)
    return found.withColumns({"f1_spread": spread("f1_threshold"), "cost_spread": spread("cost_threshold")})


def weekly_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and cost of each model version by the week in which its parts were made.

    A week is named by its Monday.  Parts without a production time form a week of their own (null).
    """
    scores = ev.scored_rows(read_table(spark, folder, SCORES))
    times = read_table(spark, folder, TIMES).select(ID_COL, "measured_at").dropDuplicates([ID_COL])
    # Null never equals null in a join, so parts without a week carry an empty name until the end.
    week = F.coalesce(F.trunc(utc_day("measured_at"), "week").cast("string"), F.lit(""))
    keys = ["model_version", "week"]
    made = scores.join(times, ID_COL, "left").select(*keys[:1], week.alias("week"), LABEL_COL, "score")
    counts = ev.with_binary_metrics(ev.confusion_at(made, [ev.SAVED_THRESHOLD], keys))
    auc = ev.exact_auc(ev.cumulative_from_top(ev.score_histogram(made, keys), keys), keys)
    return counts.join(auc, keys).select(
        "model_version",
        F.expr("CAST(nullif(week, '') AS date)").alias("week"),
        F.expr("tn + fp + fn + tp").alias("n_parts"),
        "tp", "fp", "fn", "precision", "recall", "f1", "auc",
        (FALSE_ALARM_COST * F.col("fp") + MISSED_DEFECT_COST * F.col("fn")).alias("total_cost"),
    )


def blend_models(spark: SparkSession, folder: str, production: str = PRODUCTION_VERSION) -> DataFrame:
    """Whether the mean of another model's and the production model's score ranks parts better than either.

    Each other version is judged on the parts that both have scored.  Means are rounded to 6
    decimals, so that equal means tie.
    """
    scores = ev.scored_rows(read_table(spark, folder, SCORES))
    ours = scores.where(F.col("model_version") == production).select(ID_COL, F.col("score").alias("ours"))
    shared = scores.where(F.col("model_version") != production).join(ours, ID_COL)
    judged = shared.selectExpr(
        "model_version", LABEL_COL, "stack(3, 'production', ours, 'other', score, 'blend', round((ours + score) / 2, 6)) AS (judged, score)"
    )
    keys = ["model_version", "judged"]
    cum = ev.cumulative_from_top(ev.score_histogram(judged, keys), keys)
    sizes = cum.groupBy(*keys).agg(F.first("P").alias("n_defective"), F.first(F.expr("P + N")).alias("n_parts"))
    each = ev.exact_auc(cum, keys).join(sizes, keys)
    auc = lambda which: F.max(F.when(F.col("judged") == which, F.col("auc"))).alias(f"auc_{which}")
    found = each.groupBy("model_version").agg(
        F.first("n_parts").alias("n_parts"), F.first("n_defective").alias("n_defective"), *map(auc, ["production", "other", "blend"])
    )
    return found.withColumn("gain", F.col("auc_blend") - F.greatest("auc_production", "auc_other"))


def score_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day and candidate watermark window, how many new parts would come too late and by how much.

    Each arrival time becomes one row with its latest production time.  These are cut into
    ranges of about equal size, so a bulk load under one time stamp counts as a single row
    and no task orders the whole table.
    """
    parts = read_table(spark, folder, NEW_MEASUREMENTS).select(ID_COL, "measured_at", "loaded_at").where("measured_at IS NOT NULL")
    parts = parts.dropDuplicates([ID_COL])
    times = parts.groupBy("loaded_at").agg(F.max("measured_at").alias("latest"))
    times = cut_lineage(spark, times.select("*", F.unix_micros("loaded_at").alias("at"), F.lit(0).alias("all")), "arrival_times")
    placed = in_ranges(times, ["all"], "at")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.max("latest").alias("latest")).select("_range", F.max("latest").over(earlier).alias("before"))
    within = F.max("latest").over(Window.partitionBy("_range").orderBy("at")).alias("within")
    marked = parts.join(placed.select("_range", "loaded_at", within).join(ranges, "_range"), "loaded_at")
    lag = (F.unix_micros(F.greatest("within", "before")) - F.unix_micros("measured_at")) / 1e6
    windows = F.explode(F.array(*map(F.lit, WATERMARK_HOURS))).alias("window_hours")
    each = marked.select(utc_day("loaded_at").alias("day"), lag.alias("lag"), windows)
    excess = F.expr("CASE WHEN lag > window_hours * 3600 THEN lag - window_hours * 3600 END")
    return each.groupBy("day", "window_hours").agg(
        F.count("*").alias("n_parts"),
        F.count(excess).alias("n_late"),
        F.avg(excess).alias("mean_excess_s"),
        F.max(excess).alias("max_excess_s"),
    )


STATION_DEFECT_RATES_SQL = r"""
WITH p AS (SELECT * FROM part_measurements QUALIFY row_number() OVER (PARTITION BY id) = 1),
v AS (SELECT id, response, lower(feature) AS f, value
      FROM (SELECT * FROM p UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('(?i)^l\d+_s\d+_f\d+$'))))),
m AS (SELECT regexp_extract(f, 'l(\d+)', 1)::INT AS line, regexp_extract(f, '_s(\d+)', 1)::INT AS station, id,
             max(response) AS bad, count(*) FILTER (value IS NOT NULL AND NOT isnan(value)) > 0 AS here
      FROM v GROUP BY 1, 2, 3),
c AS (SELECT line, station, count(*) FILTER (here) AS n_measured, count(*) FILTER (here AND bad = 1) AS defects_measured,
             count(*) FILTER (NOT here) AS n_skipped, count(*) FILTER (NOT here AND bad = 1) AS defects_skipped
      FROM m GROUP BY 1, 2)
SELECT *, defects_measured / nullif(n_measured, 0) AS rate_measured, defects_skipped / nullif(n_skipped, 0) AS rate_skipped,
       defects_measured / nullif(n_measured, 0) - defects_skipped / nullif(n_skipped, 0) AS difference
FROM c
"""

THRESHOLD_STABILITY_SQL = """
WITH s AS (SELECT DISTINCT id, model_version, response, score FROM part_scores WHERE score IS NOT NULL AND NOT isnan(score)),
f AS (SELECT *, ((row_number() OVER (PARTITION BY model_version, response ORDER BY id) - 1) % 3)::INT AS fold FROM s),
c AS (SELECT model_version, fold, k::DOUBLE / 100 AS t, count(*) AS n_parts, count(*) FILTER (response = 1) AS n_defective,
             count(*) FILTER (response = 1 AND score >= k::DOUBLE / 100) AS tp,
             count(*) FILTER (response = 0 AND score >= k::DOUBLE / 100) AS fp
      FROM f, range(10, 90, 5) r(k) GROUP BY ALL),
m AS (SELECT *, coalesce(2.0::DOUBLE * tp / nullif(tp + fp + n_defective, 0), 0) AS f1, 10 * fp + 500 * (n_defective - tp) AS cost FROM c),
b AS (SELECT model_version, fold, any_value(n_parts) AS n_parts, any_value(n_defective) AS n_defective,
             first(t ORDER BY f1 DESC, t) AS f1_threshold, max(f1) AS f1, first(t ORDER BY cost, t) AS cost_threshold, min(cost) AS cost
      FROM m GROUP BY ALL)
SELECT *, max(f1_threshold) OVER w - min(f1_threshold) OVER w AS f1_spread,
       max(cost_threshold) OVER w - min(cost_threshold) OVER w AS cost_spread
FROM b WINDOW w AS (PARTITION BY model_version)
"""

SCORE_LATENESS_SQL = """
WITH p AS (SELECT id, any_value(measured_at) AS m, any_value(loaded_at) AS a FROM new_part_measurements
           WHERE measured_at IS NOT NULL GROUP BY id),
h AS (SELECT *, epoch_us(max(m) OVER (ORDER BY a)) / 1e6 - epoch_us(m) / 1e6 AS lag FROM p),
e AS (SELECT a::DATE AS day, w AS window_hours, CASE WHEN lag > w * 3600 THEN lag - w * 3600 END AS excess
      FROM h, unnest([1, 6, 24, 72, 168]) u(w))
SELECT day, window_hours, count(*) AS n_parts, count(excess) AS n_late, avg(excess) AS mean_excess_s, max(excess) AS max_excess_s
FROM e GROUP BY ALL
"""

WEEKLY_MODEL_REPORT_SQL = """
WITH t AS (SELECT DISTINCT id, measured_at FROM part_times),
s AS (SELECT DISTINCT id, model_version, response, score FROM part_scores WHERE score IS NOT NULL AND NOT isnan(score)),
w AS (SELECT model_version, date_trunc('week', measured_at)::DATE AS week, response, score FROM s LEFT JOIN t USING (id)),
r AS (SELECT *, rank() OVER (PARTITION BY model_version, week ORDER BY score)
              + (count(*) OVER (PARTITION BY model_version, week, score) - 1) / 2 AS mid FROM w),
c AS (SELECT model_version, week, count(*) AS n_parts, count(*) FILTER (response = 1) AS p,
             count(*) FILTER (response = 1 AND score >= 0.35) AS tp, count(*) FILTER (response = 0 AND score >= 0.35) AS fp,
             count(*) FILTER (response = 1 AND score < 0.35) AS fn, sum(mid) FILTER (response = 1) AS ranks
      FROM r GROUP BY ALL)
SELECT model_version, week, n_parts, tp, fp, fn, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(p, 0), 0) AS recall, coalesce(2 * tp / nullif(tp + fp + p, 0), 0) AS f1,
       (ranks - p * (p + 1) / 2) / nullif(p * (n_parts - p), 0) AS auc, 10 * fp + 500 * fn AS total_cost
FROM c
"""

BLEND_MODELS_SQL = """
WITH s AS (SELECT DISTINCT id, model_version, response, score FROM part_scores WHERE score IS NOT NULL AND NOT isnan(score)),
b AS (SELECT o.model_version, o.response, p.score AS production, o.score AS other, round((p.score + o.score) / 2, 6) AS blend
      FROM s o JOIN s p USING (id) WHERE p.model_version = 'gbt-2026.05-prod' AND o.model_version <> p.model_version),
u AS (UNPIVOT b ON production, other, blend INTO NAME judged VALUE score),
r AS (SELECT *, rank() OVER (PARTITION BY model_version, judged ORDER BY score)
              + (count(*) OVER (PARTITION BY model_version, judged, score) - 1) / 2 AS mid FROM u),
c AS (SELECT model_version, judged, count(*) AS n, count(*) FILTER (response = 1) AS p, sum(mid) FILTER (response = 1) AS ranks
      FROM r GROUP BY ALL),
a AS (SELECT model_version, judged, n, p, (ranks - p * (p + 1) / 2) / nullif(p * (n - p), 0) AS auc FROM c),
m AS (SELECT model_version, any_value(n) AS n_parts, any_value(p) AS n_defective, max(auc) FILTER (judged = 'production') AS auc_production,
             max(auc) FILTER (judged = 'other') AS auc_other, max(auc) FILTER (judged = 'blend') AS auc_blend
      FROM a GROUP BY ALL)
SELECT *, auc_blend - greatest(auc_production, auc_other) AS gain FROM m
"""
