"""Whitening against plain numpy on all rows, with copies, odd vectors and constant components."""

import numpy as np
import pytest

from wattline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


@pytest.fixture(scope="module")
def vectors(spark):
    pick = np.random.default_rng(2)
    plain = pick.standard_normal((300, 6)) @ pick.standard_normal((6, 6))
    plain[:, 5] = 2  # a constant entry leaves one component without variance
    plain[100:220] = plain[7]  # a hot vector
    rows = [(i, v.tolist(), None, "x") for i, v in enumerate(plain.astype(np.float32))]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (None, [0.0] * 5 + [2.0]), (905, [0.0] * 5 + [2.0])]
    other = [(950 + i, [float(i), 1.0 + i % 3]) for i in range(9)]  # shorter vectors
    return spark.createDataFrame([*rows, rows[3], *((*r, None, None) for r in odd + other)], SCHEMA)


def test_matches_numpy(vectors):
    for every_copy in (True, False):
        found = whitening.whiten(vectors, components=4 if every_copy else 32, every_copy=every_copy, common=2).toPandas()
        rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
        assert len(found) == sum(min(len(v), 4 if every_copy else 32) for _, v in rows)
        for size in (6, 2):
            ids = [i for i, v in rows if len(v) == size]
            x = np.array([np.floor(np.float64(v) * 64) + 1_000_000 for _, v in rows if len(v) == size]).astype(np.int64)
            fit = x if every_copy else np.unique(x, axis=0)
            variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
            centred = x - fit.mean(axis=0)
            for row, i in enumerate(ids):
                if i is None or i == 3:
                    continue
                got = found[found.vec_id == i].sort_values("component")
                assert got.n.eq(len(fit)).all() and int(got.deviation.iloc[0]) == ((len(fit) * x[row].astype(object) - fit.sum(axis=0)) ** 2).sum()
                for k, white, share in zip(got.component, got.whitened, got.explained, strict=True):
                    assert np.isclose(share, max(variances[-k], 0) / variances.sum(), atol=1e-12)
                    if size == 6 and k == 6:
                        assert np.isnan(white)
                    else:
                        assert np.isclose(abs(white), abs(centred[row] @ axes[:, -k]) / np.sqrt(variances[-k]), atol=1e-7)
        assert found.identity_error.max() < 1e-9


def test_exact_where_integers_overflow(spark):
    large = spark.createDataFrame([(i, [1e12 * i, -3e15]) for i in range(5)], "vec_id long, embedding array<double>")
    for row in whitening.whiten(large).where("component = 1").collect():
        assert int(row.deviation) == (5 * 64 * 10**12 * row.vec_id - 64 * 10**12 * 10) ** 2


def test_no_variance_and_no_rows(spark, vectors):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.component, r.whitened, r.explained) for r in whitening.whiten(same).collect()} == {(i, c, None, 0) for i in range(3) for c in (1, 2)}
    empty = whitening.whiten(vectors.limit(0))
    assert empty.count() == 0 and empty.columns == whitening.whiten(same).columns
