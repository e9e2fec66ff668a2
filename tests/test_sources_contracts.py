"""Medians with infinite middles, headers by position, reports and stored tables of either form."""

from __future__ import annotations

import json
import math
import os

import pytest

from linesight.operators.clean import exact_medians
from linesight.plans import profiling
from linesight.sources.csv_scan import HeaderError, file_headers, long_present, read_measurement_csv, read_present_cells


def test_medians_with_infinite_values(spark):
    inf = math.inf
    groups = {"a": [1.0, inf, inf], "b": [-inf, 2.0], "c": [3.0], "d": [1.0, 2.0, 4.0, inf], "e": [5.0] * 50 + [1.0, 9.0]}
    vals = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "feature string, value double")
    got = {r.feature: r["median"] for r in exact_medians(vals).collect()}
    assert got == {"a": inf, "b": -inf, "c": 3.0, "d": 3.0, "e": 5.0}


def test_header_is_the_first_line_even_if_data_starts_with_letters(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        for k in range(3):
            (tmp_path / f"{k}.csv").write_text(f"x{k},id\n" + "NaN,1\ninf,2\n" * 2000)
        heads = file_headers(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {os.path.basename(f): names for f, names in heads.items()} == {f"{k}.csv": [f"x{k}", "id"] for k in range(3)}


def test_selected_columns_report(spark, sf001, tmp_path):
    profiling.scan_selected_columns(spark, sf001, out=f"{tmp_path}/report")
    lines = [json.loads(x) for p in (tmp_path / "report").glob("*.json") for x in p.read_text().splitlines()]
    present = {x["requested"]: x["present"] for x in lines}
    assert present["id"] and present["response"] and not present["l9_s99_f99999"]
    assert [x["requested"] for x in lines if x["is_label"]] == ["response"]


def test_present_cells_of_files_with_different_columns(spark, tmp_path):
    """The long form binds cells by header name and keeps repeated rows; all values are made up."""
    (tmp_path / "a.csv").write_text("L0_S0_F1,id,l0_s1_f2,batch_file\n 1.5 ,7,NA,x\ninf,8,-Inf,y\ninf,8,-Inf,y\n")
    (tmp_path / "b.csv").write_text("batch_file,l0_s1_f2,id\nz,NaN,9\nz,2e1,10\n")
    expected = {"id": "bigint", "batch_file": "string", "l0_s0_f1": "double", "l0_s1_f2": "double"}
    cells = read_present_cells(spark, str(tmp_path), expected)
    rows = [(7, "l0_s0_f1", 1.5), *[(8, "l0_s0_f1", math.inf), (8, "l0_s1_f2", -math.inf)] * 2, (10, "l0_s1_f2", 20.0)]
    assert sorted(map(tuple, cells.collect())) == sorted(rows)
    wide = read_measurement_csv(spark, str(tmp_path), expected)
    assert sorted(map(tuple, long_present(wide, ["l0_s0_f1", "l0_s1_f2"]).collect())) == sorted(rows)
    (tmp_path / "c.csv").write_text("id,other\n1,2\n")
    with pytest.raises(HeaderError):
        read_present_cells(spark, str(tmp_path), expected)
