"""Whitened components against a dense eigendecomposition on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from docshift.llm.whitening import Spectrum, whiten


@pytest.mark.parametrize("kind", ["general", "repeated", "flat"])
def test_rank_one_updates_and_merges_keep_the_scatter(kind):
    draw = np.random.default_rng(3)
    rows = draw.integers(-200, 200, (300, 12))
    if kind == "repeated":
        rows = np.repeat(rows[:, :4], 3, axis=1)
    if kind == "flat":
        rows = np.vstack([np.eye(12, dtype=int)] * 3)
    parts = [Spectrum.empty(12) for _ in range(3)]
    for i, row in enumerate(rows):
        parts[i % 3].add(row)
    whole = parts[0]
    whole.absorb(parts[1])
    whole.absorb(parts[2])
    scatter = np.cov(rows.T, bias=True) * len(rows)
    assert whole.n == len(rows) and (whole.sums == rows.sum(axis=0)).all()
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(12), atol=1e-12)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-11 * np.abs(scatter).max())


def test_whitened_embeddings(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist()
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(1000 + i, vectors[3], 0) for i in range(300)]
    odd = [(2000, None, 0), (2001, [1.0] * 5 + [None], 0), (2002, [float("inf")] * 6, 0), (2003, [], 0), (2004, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component int")
    found = {(r["vec_id"], r["component"]): r for r in whiten(table).collect()}
    whole = np.floor(256 * np.array([v for _, v, _ in rows], np.float32).astype(float)).astype(np.int64)
    fit = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (whole - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([[found[name, c]["whitened"] for c in range(1, 5)] for name, *_ in rows])
    assert len(found) == 4 * len(rows)
    assert np.allclose(got * np.sign(got[0]) * np.sign(expected[0]), expected, atol=1e-9)
    deviation = ((len(fit) * whole - fit.sum(axis=0)) ** 2).sum(axis=1)
    for (name, *_), d in zip(rows, deviation, strict=True):
        assert found[name, 1]["deviation"] == d and found[name, 1]["n"] == len(fit)
    assert np.allclose([found[0, c]["explained"] for c in range(1, 5)], values[::-1][:4] / values.sum())
    assert max(r["identity_error"] for r in found.values()) < 1e-9


def test_tables_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    assert whiten(table).collect() == [] and whiten(table.limit(0)).collect() == []
    assert len(whiten(table.union(spark.createDataFrame([(4, [1.0, 3.0])], table.schema))).collect()) == 3


def test_a_deviation_beyond_64_bits_is_an_error(spark):
    table = spark.createDataFrame([(1, [1e9, 0.0]), (2, [0.0, 1e9])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="64 bits"):
        whiten(table).collect()
