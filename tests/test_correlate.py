"""Correlated sensors, against a plain pandas computation and by hand."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from compare import data_dir

from linesight.plans import profiling


def by_pandas(folder: str) -> dict[str, tuple[float | None, bool]]:
    """Pairwise correlation of whole columns, then the same greedy choice in plain Python."""
    table = pd.read_parquet(f"{folder}/part_measurements.parquet")
    sensors = table.drop(columns=["id", "response", "batch_file"]).astype(float)
    x = sensors.loc[:, sensors.isna().mean() < 0.9].loc[~table["id"].duplicated()].replace([np.inf, -np.inf], np.nan)
    r, found, kept = x.corr(min_periods=30).abs(), {}, []
    for c in x:
        earlier = r.loc[kept, c].dropna()
        found[c.lower()] = (earlier.max() if len(earlier) else None, not (earlier > 0.95).any())
        kept += [c] * found[c.lower()][1]
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_pandas(spark, tmp_path, scale):
    folder = data_dir(scale)
    got = {r.feature: (r.max_abs_r, r.kept) for r in profiling.drop_correlated_sensors(spark, folder, out=f"{tmp_path}/out").collect()}
    expected = by_pandas(folder)
    assert {f: k for f, (_, k) in got.items()} == {f: k for f, (_, k) in expected.items()}
    assert all(got[f][0] == pytest.approx(r, abs=1e-9) for f, (r, _) in expected.items())
    written = spark.read.parquet(f"{tmp_path}/out").columns
    assert [c.lower() for c in written] == ["id", "response", *[f for f, (_, k) in expected.items() if k]]


def test_by_hand(spark, tmp_path):
    # made-up parts: f2 is f1 in another unit, f3 is constant, f4 shares 29 parts only, f5 differs
    rows = [(i, 0, float(i), 1e6 - 3.0 * i, 7.0, float(i) if i < 29 else None, float(i * i % 11)) for i in range(40)]
    names = ", ".join(f"l0_s0_f{k} double" for k in range(1, 6))
    table = spark.createDataFrame(rows + rows[:3], f"id long, response int, {names}")
    table.write.parquet(f"{tmp_path}/part_measurements.parquet")
    got = {r.feature[-2:]: (r.max_abs_r, r.kept) for r in profiling.drop_correlated_sensors(spark, str(tmp_path)).collect()}
    assert got["f1"] == got["f3"] == got["f4"] == (None, True)
    assert got["f2"] == (pytest.approx(1), False) and got["f5"][1] and got["f5"][0] < 0.5
