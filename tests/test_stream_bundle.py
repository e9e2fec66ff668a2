"""Model bundles survive a save and reload, and the stream scorer resumes without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from linesight.operators import train as tr
from linesight.plans.modeling import score_with
from linesight.sources.bundle import Bundle, load_bundle, save_bundle
from linesight.streaming.score_stream import score_stream

SENSORS = ["l0_s0_f0", "l0_s0_f2", "l1_s3_f7"]
SCHEMA = "id long, loaded_at timestamp, " + ", ".join(f"{s} double" for s in SENSORS)


def _bundle(spark):
    # made-up parts: defect when the first sensor is high; one sensor sometimes missing
    rows = [(i, float(i % 10), None if i % 7 == 0 else float(i % 3), float(i % 5) - 2.0, int(i % 10 >= 8)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, l0_s0_f0 double, l0_s0_f2 double, l1_s3_f7 double, response int")
    recipe = tr.Recipe(sensors=SENSORS, stats="independent", fill="constant", fill_value=0.0)
    feats = tr.recipe_features(df, recipe, keys=["id", "response"])
    model = Pipeline(stages=[tr.assembler(recipe.features()), GBTClassifier(labelCol="response", maxIter=3, seed=1)]).fit(feats)
    return Bundle(model, {"recipe": recipe.to_json(), "features": recipe.features(), "threshold": 0.35})


def _parts(spark, ids):
    t0 = dt.datetime(2026, 3, 1)
    rows = [(i, t0 + dt.timedelta(minutes=i), float(i % 10), float(i % 4), None if i % 5 == 0 else 0.5) for i in ids]
    return spark.createDataFrame(rows, SCHEMA)


def test_bundle_round_trip_scores_identically(spark):
    bundle = _bundle(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="bundle-"), "b")
    save_bundle(spark, bundle, path)
    again = load_bundle(spark, path)
    assert again.features == bundle.features and again.threshold == 0.35
    parts = _parts(spark, range(50))
    a = {r["id"]: r["probability"] for r in score_with(bundle, parts, keys=["id"]).collect()}
    b = {r["id"]: r["probability"] for r in score_with(again, parts, keys=["id"]).collect()}
    assert a == b and len(a) == 50


def test_stream_resumes_without_loss_or_repeats(spark):
    bundle = _bundle(spark)
    root = tempfile.mkdtemp(prefix="stream-")
    land, sink, ck = (os.path.join(root, d) for d in ("land", "sink", "ck"))
    _parts(spark, range(0, 30)).write.parquet(os.path.join(land, "a"))
    schema = _parts(spark, [0]).schema

    def drain():
        score_stream(spark, bundle, os.path.join(land, "*"), schema, sink, ck)

    drain()
    first = spark.read.parquet(sink).count()
    assert first == 30
    # a second file arrives, including a redelivered copy of part 3; a restart must add only it
    _parts(spark, [*range(30, 45), 3]).write.parquet(os.path.join(land, "b"))
    drain()
    drain()  # nothing new: no rows may be written twice
    out = spark.read.parquet(sink)
    assert out.count() == 46
    assert out.where(F.col("id") == 3).count() == 2
    batch = {r["id"]: r["probability"] for r in score_with(bundle, _parts(spark, range(45)), keys=["id"]).collect()}
    for r in out.collect():
        assert r["failure_probability"] == batch[r["id"]]
        assert r["prediction"] == int(r["failure_probability"] >= 0.35)
