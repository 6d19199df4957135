"""Whitening against NumPy on the same small vectors."""

from __future__ import annotations

import numpy as np

from feedweave.llm import whitening


def test_equals_numpy(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6))
    x = np.floor(64 * data).astype(np.int64) + 1_000_000
    odd = [(None, "n"), ([1.0] * 5 + [None], "e"), ([float("nan")] * 6, "n"), ([float("inf")] * 6, "i"), ([1.0, 2.0], "short"), ([], "none")]
    rows = [(v.tolist(), str(i)) for i, v in enumerate(data)]
    table = spark.createDataFrame(rows + odd, "vector array<double>, name string").repartition(5)
    got = whitening.whiten(whitening.whole_numbers(table, "vector"), "vector", 4).collect()

    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov((x - x.mean(0)).T, bias=True))
    want = (x - x.mean(0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 4 * n
    white = np.zeros((n, 4))
    for r in got:
        i, c = int(r.name), r.component - 1
        white[i, c] = r.whitened
        assert r.n == n and int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True))
        assert abs(r.explained - values[::-1][c] / values.sum()) < 1e-9 and r.identity_error < 1e-9
    signs = np.sign((white * want[:, :4]).sum(0))
    assert np.allclose(white * signs, want[:, :4], atol=1e-8)


def test_odd_tables(spark):
    schema = "n string, vector array<bigint>, id long"
    assert whitening.whiten(spark.createDataFrame([], schema), "vector").count() == 0
    same = whitening.whiten(spark.createDataFrame([("a", [1, 2], None), ("b", [1, 2], None)], schema), "vector").collect()
    assert sorted((r.component, r.n, int(r.deviation), r.whitened, r.explained) for r in same) == [(c, 2, 0, None, 0.0) for c in (1, 1, 2, 2)]
    flat = whitening.whiten(spark.createDataFrame([("a", [1, 5], 1), ("b", [3, 5], 2)], schema), "vector").collect()
    assert sorted((r.id, r.component, abs(r.whitened) if r.whitened else None, r.explained) for r in flat) == [(1, 1, 1.0, 1.0), (1, 2, None, 0.0), (2, 1, 1.0, 1.0), (2, 2, None, 0.0)]
