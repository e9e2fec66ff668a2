import os

import duckdb
import pytest
from compare import assert_same

from linesight.llm import line_dedup

SCHEMA = "doc_id long, text string, source string, line int, removed int"


@pytest.mark.parametrize("error", [0.0, 0.9])
def test_spread_lines_go_and_others_stay(spark, monkeypatch, error):
    monkeypatch.setattr(line_dedup, "SKETCH_ERROR", error)  # all lines by sketch, or nearly all by exact count
    rows = [(i, f"own {i}\n  All rights reserved\n\nlocal", f"site{i % 7}", 1, 1) for i in range(21)]
    rows += [(100, None, "site1", 1, 1), (101, "", None, 1, 1), (102, "All rights reserved", None, 1, 1), (103, "menu\n" * 500, "site1", 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in line_dedup.without_spread_lines(spark, docs, sites=7).collect()}
    assert len(got) == len(rows)
    assert all(got[i].text == f"own {i}\n" and (got[i].n_lines, got[i].n_removed) == (4, 2) for i in range(21))
    assert (got[100].text, got[101].text, got[102].text) == (None, "", "")
    assert got[103].n_removed == 0 and got[103].text == "menu\n" * 500
    assert line_dedup.without_spread_lines(spark, docs.limit(0), sites=7).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    expected = con.execute(line_dedup.DOCUMENTS_WITHOUT_BOILERPLATE_SQL).df()
    assert expected.n_removed.sum() > 0
    assert_same(line_dedup.documents_without_boilerplate(spark, folder), expected)
