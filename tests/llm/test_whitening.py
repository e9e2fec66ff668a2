import numpy as np
import pytest

from linesight.llm import whitening
from linesight.llm.vectors import moments


def plain_whitening(vectors):
    x = np.unique(np.floor(np.array(vectors, float) * 256).astype(int), axis=0)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1], components[:, ::-1]


def test_factor_and_rotation_give_eigenvectors():
    rng = np.random.default_rng(3)
    for size, rank in [(1, 1), (7, 7), (12, 5), (40, 40)]:
        data = rng.normal(size=(size, rank)) * 10.0 ** -np.arange(rank).clip(0, 4)
        matrix = data @ data.T
        factor = whitening.pivoted_cholesky(matrix)
        assert factor.shape == (size, rank)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-12 * np.trace(matrix))
        columns = whitening.orthogonal_columns(factor)
        values = np.sort((columns**2).sum(axis=0))[::-1]
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-14 * np.trace(matrix))


def test_matches_plain_eigenvectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + vectors[:1] * 500 + odd)] + [(None, vectors[1], "clash")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string")
    got = whitening.whiten(spark, table).toPandas()
    x, values, components = plain_whitening(np.array(vectors, np.float32))
    assert len(got) == 801 * 4 and (got["n"] == len(x)).all()
    assert got["identity_error"].max() < 1e-9
    for k in range(4):
        part = got[got["component"] == k + 1].set_index("vec_id").loc[:299]
        mine = np.floor(np.array(vectors, np.float32).astype(float) * 256)
        expected = (mine - x.mean(axis=0)) @ components[:, k] / np.sqrt(values[k])
        sign = np.sign(expected[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * expected, atol=1e-9)
        assert part["explained"].iloc[0] == pytest.approx(values[k] / values.sum())
        assert part["deviation"].tolist() == ((len(x) * mine - x.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert whitening.whiten(spark, table).count() == 0
    assert whitening.whiten(spark, table.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [r.explained for r in whitening.whiten(spark, line).collect()] == pytest.approx([1, 1])


def test_sums_are_exact_for_huge_numbers(spark):
    big = 3_000_000_019
    found = moments(spark.createDataFrame([([big, 1],), ([big, -1],)], "x array<long>"))
    assert (found.n, found.sums, found.products.tolist()) == (2, [2 * big, 0], [[2 * big * big, 0], [0, 2]])
