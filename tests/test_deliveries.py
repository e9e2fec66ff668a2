"""Weekly deliveries against reference SQL, and loads that are repeated, late or cut off."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same, data_dir, duckdb_frame
from pyspark.sql import functions as F

from linesight.plans import deliveries


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    found = deliveries.load_weekly_deliveries(spark, data_dir(scale))
    assert_same(found, duckdb_frame(data_dir(scale), deliveries.LOAD_WEEKLY_DELIVERIES_SQL))


def test_repeated_and_cut_off_loads(spark, tmp_path):
    # made-up parts: 2 comes again a week later, 3 has no reading, 4 was made a week before it came, 5 has no time
    day = lambda n: dt.datetime(2026, 3, 2, 12) + dt.timedelta(days=n)
    nan = float("nan")
    rows = [(1, day(0), day(1), 0.5), (2, day(0), day(1), 0.1), (2, day(0), day(1), 0.1), (3, day(1), day(2), nan),
            (2, day(0), day(8), 0.1), (4, day(2), day(8), 0.7), (5, None, day(9), 0.2)]
    table = spark.createDataFrame(rows, "id long, measured_at timestamp, loaded_at timestamp, l0_s0_f0 double")
    table.write.parquet(f"{tmp_path}/new_part_measurements.parquet")
    out = f"{tmp_path}/out"
    # a load that was cut off: its rows were written, but it never finished
    left = table.withColumns({"outcome": F.lit("loaded"), "made_week": F.lit("2026-03-02"), "load": F.lit("load-cut")})
    left.write.partitionBy("outcome", "made_week", "load").parquet(f"{out}/parts")

    week = lambda n: dt.date(2026, 3, 2) + dt.timedelta(weeks=n)
    for _ in range(2):
        got = {tuple(r) for r in deliveries.load_weekly_deliveries(spark, str(tmp_path), out).collect()}
        assert got == {(week(0), 4, 1, 1, 2, 0), (week(1), 3, 1, 0, 2, 1)}
        parts = deliveries.delivered_parts(spark, out).collect()
        assert sorted((r.id, r.made_week) for r in parts if r.id != 5) == [(1, week(0)), (2, week(0)), (4, week(0))]
        assert len(parts) == 4
        assert [(r.id, r.l0_s0_f0) for r in deliveries.delivered_parts(spark, out, "quarantined").collect()] == [(3, None)]
