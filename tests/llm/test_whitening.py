"""Whitening against numpy on vectors made up here, far from zero and with many copies."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from strata.llm import whitening


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    spread = rng.normal(size=(300, 6)) * [40, 25, 12, 6, 3, 1.5]
    points = np.round(spread @ rng.normal(size=(6, 6))).astype(int) + 1_000_000
    return [*points.tolist(), *[points[0].tolist()] * 200]


def whiten(spark, rows, **options):
    """Columns beside the vector have names that the operator uses inside."""
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "copies long, v array<long>, _deal int")
    result, fitted, error = whitening.whiten(df.repartition(5), "v", components=4, **options)
    assert result.columns == ["copies", "v", "_deal", "whitened"]
    return {r.copies: r.whitened for r in result.collect()}, fitted, error


@pytest.mark.parametrize("hot_rows", [50, 10_000])
def test_equals_numpy_and_copies_weigh_one(spark, vectors, monkeypatch, hot_rows):
    monkeypatch.setattr(whitening, "MIN_HOT_ROWS", hot_rows)
    found, fitted, error = whiten(spark, vectors)
    expected, variances = brute.whitened(vectors, 4)
    got = np.array([found[i] for i in range(len(vectors))])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got * signs, expected, atol=1e-8)
    assert np.allclose(fitted.variances, variances, rtol=1e-10)
    assert fitted.count == len({tuple(v) for v in vectors})
    assert fitted.sums == np.unique(np.array(vectors), axis=0).sum(axis=0).tolist()
    assert error < 1e-9


def test_copies_can_count(spark, vectors):
    found, fitted, error = whiten(spark, vectors, count_copies=True)
    assert fitted.count == len(vectors)
    assert fitted.sums == np.array(vectors).sum(axis=0).tolist()
    covariance = np.cov(np.array(list(found.values())).T, bias=True)
    assert np.allclose(covariance, np.eye(4), atol=1e-9)
    assert error < 1e-9


def test_odd_vectors(spark):
    found, fitted, _ = whiten(spark, [None, [], [1, 5], [3, 5], None])
    assert [found[i] for i in (0, 1, 4)] == [None] * 3
    assert sorted(found[i][0] for i in (2, 3)) == [-1, 1], "a dimension without variance gives no component"
    assert whiten(spark, [[4, 4], [4, 4]])[0] == {0: None, 1: None}
    assert whiten(spark, [])[0] == {}
    with pytest.raises(ValueError, match="length"):
        whiten(spark, [[1, 2], [1, 2, 3]])


def test_result_is_kept_per_row(spark, vectors):
    df = spark.createDataFrame([(v,) for v in vectors], "whitened array<long>")
    result, *_ = whitening.whiten(df.withColumn("v", F.col("whitened")), "v")
    assert result.count() == len(vectors)
