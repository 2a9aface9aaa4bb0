"""Whitened embeddings against plain linear algebra."""

from __future__ import annotations

import math

import numpy as np
import pytest

from docledger.llm.whitening import whiten


def plain_whitening(vectors: list[list[float]], count_copies: bool) -> tuple[np.ndarray, ...]:
    """Rounded vectors, their mean, falling eigenvalues and the directions, from one matrix."""
    x = np.array([[math.floor(256 * c) for c in v] for v in vectors])
    fit = x if count_copies else np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    return x, fit, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_equals_one_matrix(spark, count_copies):
    chance = np.random.default_rng(4)
    vectors = (chance.normal(size=(300, 8)) @ chance.normal(size=(8, 8)) + 3).tolist()
    vectors += [vectors[0]] * 2000 + [vectors[1]] * 3
    docs = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(6)
    got = whiten(docs, count_copies=count_copies).collect()
    x, fit, values, directions = plain_whitening(vectors, count_copies)
    assert sorted(r["row"].vec_id for r in got) == list(range(len(vectors)))
    for r in got:
        mine = x[r["row"].vec_id]
        want = (mine - fit.mean(axis=0)) @ directions[:, :4] / np.sqrt(values[:4])
        assert np.allclose(np.abs(want), np.abs(r.whitened), atol=1e-9)
        assert np.allclose(values[:4] / values.sum(), r.explained)
        assert (r.n, r.deviation) == (len(fit), ((len(fit) * mine - fit.sum(axis=0)) ** 2).sum())
        assert r.identity_error < 1e-9
    # One direction has one sign for all rows.
    together = np.array([r.whitened for r in got]) * np.array([((x[r["row"].vec_id] - fit.mean(axis=0)) @ directions[:, :4]) for r in got])
    assert all((c > -1e-9).all() or (c < 1e-9).all() for c in together.T)


def test_odd_vectors_have_a_defined_result(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [-0.0, 2.0]), (None, [3.0, 1.0]), (3, None), (4, []), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, whitened string")
    got = whiten(docs).collect()
    assert sorted((r["row"].vec_id for r in got), key=str) == [1, 1, 2, None]
    assert {(r.n, len(r.whitened), r["row"].whitened) for r in got} == {(3, 2, "x")}
    assert whiten(docs.limit(0)).count() == 0
    assert [r.whitened for r in whiten(docs.where("vec_id = 1")).collect()] == [[], []]
    wide = spark.createDataFrame([(1, [1e12]), (2, [0.0])], "vec_id long, embedding array<double>")
    assert [r.deviation for r in whiten(wide).collect()] == [None, None]
