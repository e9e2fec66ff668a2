"""Settings search: trees against a row-by-row version, and every fit against its held-out rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from linesight.operators import search


def plain_margins(bins, label, weight, fit, trees):
    """Grow each tree node by node, trying every cut."""
    margin = np.zeros(len(label))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = weight * (chance - label), weight * chance * (1 - chance)
        step = np.zeros(len(label))

        def grow(rows, depth):
            known = rows[weight[rows] > 0]
            g, h = slope[known].sum(), curve[known].sum()
            best = (1e-9, None, None)
            for j in range(bins.shape[1] if depth else 0):
                for cut in range(search.BINS):
                    left = known[bins[known, j] <= cut]
                    gl, hl = slope[left].sum(), curve[left].sum()
                    if hl >= fit.min_child and h - hl >= fit.min_child:
                        gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
                        best = max(best, (gain, -j, -cut)) if gain > best[0] + 1e-12 else best
            if best[1] is None:
                step[rows] = -fit.rate * g / (h + 1)
            else:
                high = bins[rows, -best[1]] > -best[2]
                grow(rows[~high], depth - 1)
                grow(rows[high], depth - 1)

        grow(np.arange(len(label)), fit.depth)
        margin = margin + step
    return margin


def test_trees_match_plain_growth(monkeypatch):
    rng = np.random.default_rng(4)
    bins = rng.integers(0, 9, (120, 5)).astype(np.uint8)
    label = (bins[:, 1] + rng.normal(size=120) > 5).astype(int)
    weight = np.where(rng.random(120) < 0.3, 0.0, 1.0 + 2 * label)
    for fit in (search.Fit(3, 0.3, 1.0, 0), search.Fit(2, 0.1, 4.0, 0)):
        for at_once in (4_000_000, 200):
            monkeypatch.setattr(search, "CELLS_AT_ONCE", at_once)
            after_two, after_five = search.boosted_margins(bins, label, weight, fit, [2, 5])
            assert np.allclose(after_two, plain_margins(bins, label, weight, fit, 2))
            assert np.allclose(after_five, plain_margins(bins, label, weight, fit, 5))


def test_sums_skip_the_commonest_bin(monkeypatch):
    rng = np.random.default_rng(6)
    bins = np.where(rng.random((90, 4)) < 0.7, [0, 3, 31, 7], rng.integers(0, search.BINS, (90, 4))).astype(np.uint8)
    rows, value = np.flatnonzero(rng.random(90) < 0.6), rng.normal(size=90)
    node = rng.integers(0, 3, len(rows))
    plain = np.zeros((3, 4, search.BINS))
    for r, k in zip(rows, node):
        plain[k, range(4), bins[r]] += value[r]
    for at_once in (4_000_000, 40):
        monkeypatch.setattr(search, "CELLS_AT_ONCE", at_once)
        cells = search.Cells(bins)
        assert len(cells.codes) < 0.5 * bins.size
        assert np.allclose(cells.sums(rows, node, 3, [value])[0], plain)


def test_every_fit_scores_its_own_fold(spark):
    rows = spark.range(90).select(
        "id", (F.col("id") % 5 == 0).cast("int").alias("response"), (F.col("id") % 3).cast("int").alias("fold"),
        (F.col("id") % 5).cast("double").alias("a"), F.lit(None).cast("double").alias("b"), F.rand(1).alias("c"),
    )
    binned = search.binned(rows.fillna(-999.0), ["a", "b", "c"], ["id", "response", "fold"])
    fits = [search.Fit(2, 0.3, 0.1, f) for f in range(3)]
    got = search.fold_scores(binned, fits, [1, 4]).collect()
    assert len(got) == 180
    assert {(r["fold"], r["trees"], r["id"]) for r in got} == {(i % 3, n, i) for i in range(90) for n in (1, 4)}
    assert min(r["score"] for r in got if r["response"]) > max(r["score"] for r in got if not r["response"])
