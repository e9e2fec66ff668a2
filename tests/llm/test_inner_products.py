import numpy as np
import pytest

from linesight.llm import inner_products


def plain_search(rows, k):
    usable = [(i, np.floor(np.array(v, np.float32).astype(float) * 64).astype(int)) for i, v in rows]
    for i, q in {(i, tuple(v)) for i, v in usable if i % 20 == 0}:
        scores = sorted((-int(np.dot(q, v)), j) for j, v in usable if j != i)
        yield from ((i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores[:k]))


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_matches_brute_force(spark, monkeypatch, spread):
    for name, value in dict(LEAST_SLICE=200, QUERIES_PER_GROUP=30, QUERY_BLOCK=8, CANDIDATE_BLOCK=32).items():
        monkeypatch.setattr(inner_products, name, value)
    rng = np.random.default_rng(2)
    directions = rng.normal(size=(900, 12)) * spread ** np.arange(12)
    vectors = (directions * rng.lognormal(sigma=1, size=(900, 1))).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000 + i, vectors[7]) for i in range(300)] + [(3, vectors[3])] * 2
    odd = [(2000, None), (2020, [1.0] * 3), (2040, [None] * 12), (2060, [float("nan")] * 12), (None, vectors[0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int")
    got = inner_products.top_products(spark, table, lambda i: i % 20 == 0, k=9)
    assert sorted(map(tuple, got.collect())) == sorted(plain_search(rows, 9))


def test_few_or_no_candidates(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.0, 0.0]), (21, [-1.0, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = inner_products.top_products(spark, table, lambda i: i % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(plain_search(rows, 20))
    assert inner_products.top_products(spark, table.limit(0), lambda i: i % 20 == 0).count() == 0
    assert inner_products.top_products(spark, table, lambda i: i < 0).count() == 0
