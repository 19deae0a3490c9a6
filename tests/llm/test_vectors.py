"""Operators on embeddings against plain numpy restatements."""

import math

import numpy as np
import pytest

from wordloom.llm.near_vectors import Nearness, near_vector_classes
from wordloom.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<double>, label string, n long"


def rows_of(vectors):
    return [(i, v, "clash", -1) for i, v in vectors]


def clustered(seed, groups, each, width, spread):
    """Groups of vectors around random centres, and as many lone ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, width))
    near = np.repeat(centres, each, axis=0) + spread * rng.normal(size=(groups * each, width))
    return np.concatenate((near, rng.normal(size=(groups * each, width))))


ODD = [None, [], [0.0, 0.0], [1.0, None, 0.0], [math.nan, 1.0], [math.inf, 1.0]]


def expected_classes(vectors, cosine):
    whole = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v in vectors]
    width = max(len(v) for _, v in vectors if v)
    matrix = np.array([[*v, *[0] * (width - len(v))] if ok else [0] * width for (_, v), ok in zip(vectors, whole)], float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True).clip(1e-300)
    length = np.linalg.norm(matrix, axis=1)
    matrix /= np.where(length > 0, length, 1)[:, None]
    linked = matrix @ matrix.T >= cosine
    np.fill_diagonal(linked, False)
    least = np.array([i for i, _ in vectors])
    while True:
        spread = np.where(linked, least, least[:, None]).min(axis=1)
        if (spread == least).all():
            return sorted(zip([i for i, _ in vectors], linked.sum(axis=1).tolist(), least.tolist()))
        least = spread


@pytest.mark.parametrize("spread", [0.02, 0.25])
def test_near_vectors_equal_brute_force(spark, spread):
    found = clustered(1, 8, 30, 12, spread)
    vectors = [(i, v.tolist()) for i, v in enumerate(found)]
    vectors += [(1000 + i, found[3].tolist()) for i in range(40)]  # copies, and one of another length
    vectors += [(1100, (5 * found[3]).tolist()), (1101, (1e200 * found[40]).tolist()), (1102, [2.0, 1.0]), (1103, [4.0, 2.0, 0.0])]
    vectors += [(1200 + i, v) for i, v in enumerate(ODD)]
    table = spark.createDataFrame(rows_of(vectors), SCHEMA).repartition(5)
    # small places, so that there are many cells, parts and slices
    got = near_vector_classes(table, Nearness(resident_bytes=8 * 12 * 20, visitors=150)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == expected_classes(vectors, 0.9)


def test_no_near_vectors_without_vectors(spark):
    assert near_vector_classes(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = near_vector_classes(spark.createDataFrame(rows_of(enumerate(ODD)), SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in alone) == [(i, 0, i) for i in range(len(ODD))]


def test_whitening_equals_numpy(spark):
    found = np.round(clustered(2, 5, 20, 6, 0.3) * [5, 4, 3, 2, 1, 1], 3)
    vectors = [*enumerate(found.tolist()), (900, found[0].tolist()), (900, found[0].tolist()), *((901 + i, v) for i, v in enumerate(ODD))]
    table = spark.createDataFrame(rows_of(vectors), SCHEMA).repartition(4)
    fit = fit_whitening(table, components=3)
    got = sorted(whiten(table, fit).collect())

    kept = [(i, [*v, *[0] * (6 - len(v))]) for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    x = np.floor(256 * np.array([v for _, v in kept], float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert (fit.n, fit.sums) == (n, sums.tolist())
    assert sorted((r.vec_id, r.deviation) for r in got) == sorted(zip([i for i, _ in kept], ((n * x - sums) ** 2).sum(axis=1).tolist()))
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert np.allclose(fit.eigenvalues, values[::-1][:3])
    assert np.allclose(fit.explained, values[::-1][:3] / values.sum())
    want = (x - sums / n) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    order = np.argsort([i for i, _ in kept], kind="stable")
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(want[order]))
    assert fit.identity_error < 1e-9


def test_whitening_of_huge_and_constant_vectors(spark):
    assert fit_whitening(spark.createDataFrame([], SCHEMA)) is None
    huge = spark.createDataFrame(rows_of([(1, [1e300, 1.0]), (2, [-1e300, 3.0]), (3, [1e15, 2.0])]), SCHEMA)
    fit = fit_whitening(huge)
    assert fit.n == 3 and fit.identity_error < 1e-4
    assert [r.deviation for r in whiten(huge, fit).collect()] == [None] * 3  # beyond a long
    same = spark.createDataFrame(rows_of([(1, [0.5, 1.0]), (2, [0.5, 1.0])]), SCHEMA)
    fit = fit_whitening(same)
    assert [(r.deviation, r.whitened) for r in whiten(same, fit).collect()] == [(0, [0.0, 0.0])] * 2
