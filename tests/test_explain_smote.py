"""Jobs without a SQL statement, checked against brute force on small hand-built rows."""

from __future__ import annotations

import itertools
import math
import os
import tempfile

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from linesight.operators.smote import exact_knn, smote_draws, synthetic_rows


def _points(spark, rows):
    return spark.createDataFrame(rows, "id long, x array<double>")


def test_exact_knn_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    pts = rng.integers(0, 4, size=(40, 3)).astype(float)  # small integer grid: many equal distances
    pts[5] = pts[6]  # a repeated point at distance 0
    rows = [(int(i * 3 + 1), [float(v) for v in p]) for i, p in enumerate(pts)]
    # tiny blocks force several broadcast rounds and the cross-block merge
    got = exact_knn(_points(spark, rows), "id", "x", k=3, group_bytes=8 * 3 * 7).collect()
    got = {(r["base_id"], r["rank"]): (r["neighbour_id"], r["dist"]) for r in got}
    ids = np.array([r[0] for r in rows])
    for i, (qid, q) in enumerate(rows):
        d = np.sqrt(((pts - np.array(q)) ** 2).sum(axis=1))
        d[i] = np.inf
        order = sorted(range(len(ids)), key=lambda j: (d[j], ids[j]))[:3]
        for rank, j in enumerate(order, start=1):
            nid, dist = got[(qid, rank)]
            assert nid == ids[j] and math.isclose(dist, d[j], abs_tol=1e-9)


def test_synthetic_rows_lie_between_base_and_neighbour(spark):
    rows = [(i, [float(i), float(2 * i)]) for i in range(1, 11)]
    pts = _points(spark, rows)
    knn = exact_knn(pts, "id", "x", k=2)
    draws = smote_draws(pts, knn, count=25, seed=42, k=2)
    out = synthetic_rows(draws, pts, "id", "x").join(draws.select((-(F.col("draw") + 1)).alias("id"), "base_id", "neighbour_id", "gap"), "id")
    got = out.collect()
    assert len(got) == 25
    assert sorted(r["id"] for r in got) == list(range(-25, 0))
    for r in got:
        b, n = np.array(rows[r["base_id"] - 1][1]), np.array(rows[r["neighbour_id"] - 1][1])
        assert 0.0 <= r["gap"] < 1.0
        assert np.allclose(r["x"], b + r["gap"] * (n - b))
    # fixed by the seed
    again = synthetic_rows(smote_draws(pts, knn, count=25, seed=42, k=2), pts, "id", "x").collect()
    assert sorted((r["id"], tuple(r["x"])) for r in again) == sorted((r["id"], tuple(r["x"])) for r in got)


def _expected(nodes, root, x, subset):
    """Cover-weighted expectation of one tree's output given only the features in ``subset``."""
    n = nodes[root]
    if n["leftChild"] < 0:
        return n["prediction"]
    f = n["split"]["featureIndex"]
    thr = n["split"]["leftCategoriesOrThreshold"][0]
    left, right = n["leftChild"], n["rightChild"]
    if f in subset:
        return _expected(nodes, left if x[f] <= thr else right, x, subset)
    cl, cr = _cover(nodes[left]), _cover(nodes[right])
    return (cl * _expected(nodes, left, x, subset) + cr * _expected(nodes, right, x, subset)) / (cl + cr)


def _cover(n):
    return float(n["impurityStats"][0]) if n["impurityStats"] else float(n["rawCount"])


def test_first_trees_equal_a_shorter_fit(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    from linesight.operators.train import first_trees

    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 3)).round(3)
    y = ((x[:, 0] - x[:, 1] + 0.4 * rng.normal(size=400)) > 0.5).astype(int)
    df = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y)], "a double, b double, c double, label int")

    def pipe(rounds):
        gbt = GBTClassifier(maxIter=rounds, maxDepth=3, stepSize=0.1, subsamplingRate=0.8, featureSubsetStrategy="0.7", seed=5)
        return Pipeline(stages=[VectorAssembler(inputCols=["a", "b", "c"], outputCol="features"), gbt])

    long_fit = pipe(8).fit(df)
    cut = first_trees(long_fit, 5)
    short_fit = pipe(5).fit(df)
    assert cut.stages[-1].getNumTrees == 5
    a = [r["probability"][1] for r in cut.transform(df).orderBy("a", "b", "c").collect()]
    b = [r["probability"][1] for r in short_fit.transform(df).orderBy("a", "b", "c").collect()]
    assert np.allclose(a, b, rtol=0, atol=1e-12)
