"""Whitened coordinates against a plain computation with fractions."""

from fractions import Fraction

import numpy as np

from gridrisk.llm import whitening

SCHEMA = "vec_id long, vector array<long>, whitened string"


def _plain(vectors):
    """Exact covariance matrix and sums of the distinct vectors."""
    x = [list(v) for v in sorted({tuple(v) for v in vectors})]
    n, size = len(x), len(x[0])
    sums = [sum(v[i] for v in x) for i in range(size)]
    away = [[v[i] - Fraction(sums[i], n) for i in range(size)] for v in x]
    return n, sums, np.array([[float(sum(a[i] * a[j] for a in away) / n) for j in range(size)] for i in range(size)])


def _check(rows, vectors, components):
    n, sums, covariance = _plain(vectors.values())
    variances, axes = np.linalg.eigh(covariance)
    got = {}
    for r in rows:
        assert r.n == n and r.identity_error < 1e-8
        assert int(r.deviation) == sum((n * x - s) ** 2 for x, s in zip(vectors[r.id], sums))
        assert abs(r.explained - variances[-r.component] / np.trace(covariance)) < 1e-9
        got.setdefault(r.component, {})[r.id] = r.whitened
    assert set(got) == set(range(1, components + 1))
    for component, values in got.items():
        assert set(values) == set(vectors)
        centred = np.array([[float(x - Fraction(s, n)) for x, s in zip(vectors[i], sums)] for i in values])
        want = centred @ axes[:, -component] / np.sqrt(variances[-component])
        have = np.array(list(values.values()))
        assert min(abs(have - want).max(), abs(have + want).max()) < 1e-7


def test_given_embeddings(spark, mid_dir):
    rows = spark.read.parquet(f"{mid_dir}/embeddings.parquet").collect()
    vectors = {r.vec_id: [int(x) for x in np.floor(np.array(r.embedding, float) * 256)] for r in rows}
    found = whitening.whitened_embeddings(spark, mid_dir)
    assert dict(found.dtypes)["deviation"] == "bigint"
    _check(found.withColumnRenamed("vec_id", "id").collect(), vectors, 4)


def test_copies_gaps_and_large_numbers(spark):
    rng = np.random.default_rng(5)
    for offset, spread in ((0, 40), (10**12, 40), (0, 10**11)):
        vectors = {i: [int(x) + offset for x in rng.integers(-spread, spread, 3)] for i in range(60)}
        vectors |= {i: vectors[0] for i in range(60, 300)}  # copies don't weigh
        odd = [(900, None, "x"), (901, [1, None, 2], "x"), (902, [], "x"), (903, [1, 2], "x")]
        df = spark.createDataFrame([*((i, v, "x") for i, v in vectors.items()), *odd], SCHEMA)
        _check(whitening.whiten(df, components=3).collect(), vectors, 3)


def test_without_variance(spark):
    make = lambda rows: whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert make([]) == []
    same = make([(1, [3, 4], "x"), (2, [3, 4], "x"), (2, [3, 4], "x")])
    assert len(same) == 6 and {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same} == {(1, 0, None, None, None)}
    line = make([(1, [0, 0], "x"), (None, [2, 2], "x")])
    assert {(r.id, r.component, r.whitened is None) for r in line} == {(1, 1, False), (1, 2, True), (None, 1, False), (None, 2, True)}
    assert all(abs(abs(r.whitened) - 1) < 1e-12 for r in line if r.component == 1)
