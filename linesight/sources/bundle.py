"""Model bundles: a fitted ``PipelineModel`` plus a JSON manifest.

The manifest carries the feature recipe, the ordered feature list, the
alarm threshold and the evaluation metrics.  Both parts are written with
Spark's writers, so a bundle can live on any file system the cluster
reads.  Loading a missing bundle is an error; a manifest without a
threshold gives the default of 0.35.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from linesight.operators.train import Recipe
from linesight.session import path_exists

DEFAULT_THRESHOLD = 0.35


@dataclass
class Bundle:
    model: PipelineModel
    manifest: dict
    path: str | None = None

    @property
    def recipe(self) -> Recipe:
        return Recipe.from_json(self.manifest["recipe"])

    @property
    def features(self) -> list[str]:
        return list(self.manifest["features"])

    @property
    def threshold(self) -> float:
        t = self.manifest.get("threshold")
        return DEFAULT_THRESHOLD if t is None else float(t)


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> Bundle:
    """Write a bundle to ``path``, which must not hold one yet."""
    bundle.model.write().save(f"{path}/model")
    text = json.dumps(bundle.manifest, sort_keys=True, default=float)
    spark.createDataFrame([(text,)], "manifest string").coalesce(1).write.text(f"{path}/manifest")
    return Bundle(bundle.model, bundle.manifest, path)


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    if not path_exists(spark, f"{path}/model"):
        raise FileNotFoundError(f"no model bundle at {path}")
    model = PipelineModel.load(f"{path}/model")
    manifest: dict = {}
    if path_exists(spark, f"{path}/manifest"):
        rows = spark.read.text(f"{path}/manifest").collect()
        if rows:
            manifest = json.loads(rows[0][0])
    return Bundle(model, manifest, path)


def promote(spark: SparkSession, registry: str, bundle: Bundle) -> None:
    """Make a saved bundle the production bundle of ``registry``.

    Promotions are appended to a small table there, so readers see either the old or the new bundle.
    """
    entry = spark.createDataFrame([(bundle.path,)], "path string").withColumn("promoted_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{registry}/promotions")


def promoted_bundle(spark: SparkSession, registry: str) -> Bundle | None:
    """The bundle promoted last in ``registry``, or None."""
    if not path_exists(spark, f"{registry}/promotions"):
        return None
    last = spark.read.parquet(f"{registry}/promotions").agg(F.max_by("path", "promoted_at").alias("path")).first()
    return load_bundle(spark, last.path) if last.path else None
