"""Training laws on a small table that the tests build: splits, equal reruns, stopping, grid ranks."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from linesight.operators import sampling as smp
from linesight.operators import train as tr
from linesight.plans import modeling
from linesight.session import checkpoint_root
from linesight.sources.tables import read_table

SENSORS = ["l0_s0_f1", "l0_s1_f2", "l1_s24_f3", "l1_s24_f4"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """400 made-up parts, a fifth defective when the first sensor is high, with gaps and repeated rows."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        x = [float(v) for v in rng.normal(size=4).round(3)]
        label = int(x[0] + 0.3 * rng.normal() > 0.9)
        x[1 + i % 3] = [None, float("nan"), float("inf"), x[3]][i % 4]
        rows.append((3 * i, *x, label))
    rows += rows[::40]
    path = str(tmp_path_factory.mktemp("parts"))
    schema = "id long, " + ", ".join(f"{s} double" for s in SENSORS) + ", response int"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/part_measurements.parquet")
    return path


def stored_tables(spark, job):
    return sorted(Path(checkpoint_root(spark), "runs", job).iterdir())


def _auc(rows):
    good = [r["probability"] for r in rows if r["response"] == 0]
    bad = [r["probability"] for r in rows if r["response"] == 1]
    return sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / (len(bad) * len(good))


def test_split_rule_meets_quotas_on_wide_rows(spark, folder):
    parts = read_table(spark, folder, "part_measurements")
    in_test, q = smp.split_rule(parts)
    pairs = parts.where(in_test).select("id", "response").distinct().collect()
    assert q.n == 400 and len(pairs) == q.test == math.ceil(0.2 * 400)
    assert sum(r["response"] for r in pairs) == q.test_defective > 0
    assert parts.where(~in_test).select("id").distinct().count() == q.train


def test_split_rule_without_parts(spark):
    empty = spark.createDataFrame([], "id long, response int")
    in_test, q = smp.split_rule(empty)
    assert q.n == 0 and empty.where(in_test).count() == 0


def test_equal_data_gives_an_equal_model(spark, folder):
    parts = read_table(spark, folder, "part_measurements")
    recipe = tr.Recipe(sensors=SENSORS, fill_value=-999.0, fill_infinite=True)

    def scores(table):
        train, test, q = modeling.split_features(table, recipe)
        weight = tr.weight_column(F.col("response"), modeling.positive_weight(q))
        model = modeling.fit_parts(train, SENSORS, tr.gbt(trees=3, depth=3, subsample=0.8), weight, q.train)
        return modeling.holdout_scores(spark, model, test).orderBy("id").collect(), q

    first, q = scores(parts)
    again, _ = scores(parts.repartition(7, "l0_s0_f1"))
    assert first == again and len(first) == q.test
    assert all(0 <= r["probability"] <= 1 for r in first) and _auc(first) > 0.7


@pytest.mark.parametrize("fill, infinite, stats", [("constant", True, None), ("constant", False, "chained"), ("median", True, None), ("median", False, None)])
def test_vectors_hold_the_features_in_one_array_expression(spark, folder, fill, infinite, stats):
    parts = read_table(spark, folder, "part_measurements")
    recipe = tr.Recipe(sensors=SENSORS, stats=stats, fill=fill, fill_value=-9.0, fill_infinite=infinite, medians={SENSORS[1]: 0.25})
    vectors = tr.recipe_vectors(parts, recipe)
    wide = tr.assembled(tr.recipe_features(parts, recipe, ["id", "response"]), recipe.features())
    flat = lambda rows: sorted((r["id"], r["response"], *r["features"].toArray()) for r in rows.collect())
    assert flat(vectors) == flat(wide)
    plan = tr.recipe_vectors(parts, tr.Recipe(sensors=SENSORS, fill_infinite=True))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("CASE WHEN") == 1


def test_many_tasks_share_a_fit():
    assert tr.fit_partitions(2_000, 117) == 1
    assert tr.fit_partitions(200_000, 117) >= 8
    for rows in (10**5, 10**6, 10**7):
        assert rows * 968 * 8 / tr.fit_partitions(rows, 968) <= tr.PARTITION_BYTES
    assert tr.fit_partitions(50_000, 968) <= 4
