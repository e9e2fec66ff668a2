"""Model training jobs and the shared production bundle.

Each training job: one example per distinct part, an exact stratified
hold-out split (seed 42), features from a saved recipe, class weights from
the training split, an MLlib fit on persisted data whose partitions follow
its size, hold-out scores, and a bundle
(model + manifest) written to the shared folder.

Scoring jobs reuse the production bundle: it is trained once per input
folder and data version and reloaded from the shared folder afterwards.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesight.operators import evaluate as ev
from linesight.operators import sampling as smp
from linesight.operators import train as tr
from linesight.operators.clean import conform_to
from linesight.schema import ID_COL, LABEL_COL
from linesight.session import cut_lineage, run_folder, stable_folder
from linesight.sources.bundle import Bundle, promote, promoted_bundle, save_bundle
from linesight.sources.tables import MEASUREMENTS, NEW_MEASUREMENTS, read_table, table_path

PRODUCTION = dict(trees=200, depth=6, rate=0.05, min_child=3, subsample=0.8, colsample=0.8)
SWEEP_THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5]


@dataclass
class Fitted:
    bundle: Bundle
    predictions: DataFrame  # id, response, probability on the hold-out split
    quotas: smp.Quotas


def data_version(spark: SparkSession, folder: str, tables: list[str]) -> str:
    """A digest of the input files' names, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(table_path(folder, t))
        fs = p.getFileSystem(conf)
        for st in fs.listStatus(p) if fs.getFileStatus(p).isDirectory() else [fs.getFileStatus(p)]:
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def positive_weight(q: smp.Quotas) -> float | None:
    """good / defective in the training split (None when there is no defective part to weight)."""
    return q.train_good / q.train_defective if q.train_defective else None


def split_features(table: DataFrame, recipe: tr.Recipe) -> tuple[DataFrame, DataFrame, smp.Quotas]:
    """Feature vectors of the training and of the test split, and the split's class counts."""
    in_test, qt = smp.split_rule(table)
    feats = tr.recipe_vectors(table, recipe)
    return feats.where(~in_test), feats.where(in_test), qt


def fit_parts(train: DataFrame, features: list[str], learner, weight: Column, rows: int) -> PipelineModel:
    """Fit on one example per part of ``train`` (id, response, feature vector); ``rows`` is about their number.

    The rows are stored first: every job of a fit carries the plan behind them, and the wide
    tables' plans take longer to send than a small tree takes to grow.
    """
    vectors = cut_lineage(train.sparkSession, train, "training_rows")
    data = tr.training_rows(vectors, tr.fit_partitions(rows, len(features))).persist()
    model = tr.fit(data, features, learner, weight)
    data.unpersist()
    return model


def holdout_scores(spark: SparkSession, model: PipelineModel, test: DataFrame) -> DataFrame:
    """``(id, response, probability)`` of each test part's vector, stored once for the reports that read it."""
    scored = model.stages[-1].transform(test).select(ID_COL, LABEL_COL, tr.failure_probability().alias("probability"))
    return cut_lineage(spark, scored.dropDuplicates([ID_COL]), "holdout_scores")


def holdout_metrics(scored: DataFrame, thresholds: list[float], inclusive: bool = True) -> dict:
    """AUC and per-threshold confusion counts and metrics of hold-out scores (small results)."""
    s = scored.select(F.lit("m").alias("g"), LABEL_COL, F.col("probability").alias("score"))
    cum = ev.cumulative_from_top(ev.score_histogram(s, ["g"]), ["g"])
    auc = ev.exact_auc(cum, ["g"]).first()
    counts = ev.with_binary_metrics(ev.confusion_at(s, thresholds, ["g"], inclusive=inclusive))
    rows = counts.select("threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f1", ev.mcc_expr().alias("mcc"))
    return {
        "roc_auc": None if auc is None else auc["auc"],
        "at": {str(r["threshold"]): r.asDict() for r in rows.collect()},
    }


def production_table(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """The clean labelled table: labelled parts on the clean unlabelled table's sensors, complete rows."""
    from linesight.plans.profiling import clean_sensor_list

    sensors = clean_sensor_list(spark, folder)
    present, table = conform_to(read_table(spark, folder, MEASUREMENTS), sensors)
    return table, present


def train_production(spark: SparkSession, folder: str, out: str | None = None) -> Fitted:
    """Chained row statistics over the clean sensors, zero fill, 200 boosted trees; threshold 0.35."""
    table, sensors = production_table(spark, folder)
    recipe = tr.Recipe(sensors=sensors, stats="chained", fill="constant", fill_value=0.0)
    train, test, q = split_features(table, recipe)
    w = positive_weight(q)
    model = fit_parts(train, recipe.features(), tr.gbt(**PRODUCTION), tr.weight_column(F.col(LABEL_COL), w), q.train)
    scored = holdout_scores(spark, model, test)
    metrics = holdout_metrics(scored, SWEEP_THRESHOLDS + [0.35])
    manifest = {
        "recipe": recipe.to_json(),
        "features": recipe.features(),
        "threshold": 0.35,
        "feature_count": len(recipe.features()),
        "model_type": "gbt",
        "positive_weight": w,
        "metrics": metrics,
    }
    out = out or run_folder(spark, "train_production_model")
    bundle = save_bundle(spark, Bundle(model, manifest), out)
    return Fitted(bundle, scored, q)


_BUNDLES: dict[str, Bundle] = {}


def production_registry(spark: SparkSession, folder: str) -> str:
    """The folder that records the production bundles of this data folder and data version."""
    return stable_folder(spark, "bundles", "production", data_version(spark, folder, [MEASUREMENTS, NEW_MEASUREMENTS]))


def production_bundle(spark: SparkSession, folder: str) -> Bundle:
    """The production bundle for this data folder, trained once and reloaded afterwards."""
    registry = production_registry(spark, folder)
    if registry not in _BUNDLES:
        _BUNDLES[registry] = promoted_bundle(spark, registry) or renew_production(spark, folder, registry).bundle
    return _BUNDLES[registry]


def renew_production(spark: SparkSession, folder: str, registry: str) -> Fitted:
    """Train the production model into a new folder and make it the registry's production bundle."""
    fitted = train_production(spark, folder)
    promote(spark, registry, fitted.bundle)
    _BUNDLES[registry] = fitted.bundle
    return fitted


def score_with(bundle: Bundle, df: DataFrame, keys: list[str], absent: str = "NULL") -> DataFrame:
    """Failure probability of each row under a bundle; ``keys`` pass through."""
    feats = tr.recipe_features(df, bundle.recipe, keys=keys, absent=absent)
    return bundle.model.transform(feats).select(*[k for k in keys if k in df.columns], tr.failure_probability().alias("probability"))


def train_production_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the production model, save its bundle, return hold-out predictions at threshold 0.35."""
    fitted = renew_production(spark, folder, production_registry(spark, folder))
    return fitted.predictions.select(
        ID_COL, LABEL_COL, "probability", (F.col("probability") >= 0.35).cast("int").alias("prediction")
    )
