import os

import pytest
from compare import assert_same

from linesight.llm import exact_dedup

SCHEMA = "doc_id long, text string, mark string, slice int"


def expected(rows, pick):
    groups = {}
    for doc_id, text, *_ in rows:
        body = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        groups.setdefault(body, []).append(doc_id)
    return {i: (pick(ids), len(ids)) for ids in groups.values() for i in ids}


@pytest.mark.parametrize("per_slice", [3, 10_000])
@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_groups_match_brute_force(spark, monkeypatch, keep, pick, per_slice):
    monkeypatch.setattr(exact_dedup, "COPIES_PER_SLICE", per_slice)
    texts = ["Same text", "same TEXT", None, "", "Été", "été", "x" * 200_000, "X" * 200_000, "same text "] + ["Hot"] * 40
    rows = [(i * 7 % 101, t, "clash", 1) for i, t in enumerate(texts)]
    got = exact_dedup.exact_duplicates(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), keep=keep).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == expected(rows, pick)
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark, spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_sql(spark, scale):
    import duckdb

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert_same(exact_dedup.duplicate_documents(spark, folder), con.execute(exact_dedup.DUPLICATE_DOCUMENTS_SQL).df())
