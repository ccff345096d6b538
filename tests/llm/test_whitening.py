"""Whitened vectors against a plain computation of the same components."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def _table(spark, vectors, odd=()):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)] + list(odd), SCHEMA)


def _expected(vectors, components):
    """Signless whitened values, exact deviations and shares of variance, in one piece."""
    x = np.floor(np.array(vectors, dtype="float32").astype(float) * 256)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, directions = values[::-1], directions[:, ::-1]
    white = (x - distinct.mean(0)) @ directions[:, :components] / np.sqrt(values[:components])
    whole, sums = x.astype(int).tolist(), distinct.astype(int).sum(0).tolist()
    deviation = [sum((len(distinct) * c - s) ** 2 for c, s in zip(row, sums)) for row in whole]
    return len(distinct), white, deviation, values[:components] / values.sum()


@pytest.mark.parametrize("rows_of_a_block,together", [(1024, 64), (16, 2)])
def test_components_equal_a_plain_computation(spark, monkeypatch, rows_of_a_block, together):
    monkeypatch.setattr(whitening, "ROWS", rows_of_a_block)
    monkeypatch.setattr(whitening, "TOGETHER", together)
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) + 5).astype("float32")
    vectors[200:260] = vectors[7]  # copies count once
    odd = [(900, None, 0), (901, [float("nan")] * 6, 0), (902, [None] + [1.0] * 5, 0), (903, [float("inf")] * 6, 0),
           (904, [], 0), (7, vectors[7].tolist(), 1), (None, vectors[8].tolist(), 1)]
    result = whitening.whitened_vectors(_table(spark, vectors.tolist(), odd)).collect()
    n, white, deviation, explained = _expected(vectors, 4)
    assert n == 240 and len(result) == 4 * 302
    signs = {}
    for row in result:
        at, c = 8 if row["vec_id"] is None else row["vec_id"], row["component"] - 1
        sign = signs.setdefault(c, np.sign(row["whitened"] * white[at, c]))
        assert abs(row["whitened"] * sign - white[at, c]) < 1e-9
        assert (row["n"], int(row["deviation"])) == (n, deviation[at])
        assert abs(row["explained"] - explained[c]) < 1e-12 and row["identity_error"] < 1e-9


def test_directions_without_variance_are_left_out(spark):
    result = whitening.whitened_vectors(_table(spark, [[1.0, 2.0, 3.0], [2.0, 2.0, 3.0], [4.0, 2.0, 3.0]])).collect()
    assert sorted((row["vec_id"], row["component"]) for row in result) == [(0, 1), (1, 1), (2, 1)]
    assert all(row["explained"] == 1 for row in result)
    assert whitening.whitened_vectors(_table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whitened_vectors(_table(spark, [], [(1, None, 0)])).count() == 0
    with pytest.raises(ValueError):
        whitening.whitened_vectors(_table(spark, [[1.0, 2.0], [1.0]]))
