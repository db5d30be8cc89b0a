"""Distributed exact statistics against numpy on made-up columns, including ties."""

from __future__ import annotations

import numpy as np
import pytest

from clinicore.operators.stats import exact_median, exact_order_statistics, grouped_percentiles


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(5)
    xs = np.concatenate([rng.normal(100, 30, 3000).round(2), np.full(700, 42.0), rng.integers(0, 5, 300).astype(float)])
    return spark.createDataFrame([(float(x),) for x in xs] + [(None,)] * 5, "x double"), np.sort(xs)


def test_order_statistics_over_several_rounds(values):
    df, xs = values
    ranks = [0, 1, 1999, 2000, len(xs) - 1]
    got = exact_order_statistics(df, "x", ranks, bins=4)
    assert got == [xs[r] for r in ranks]


def test_exact_median_equals_numpy(values):
    df, xs = values
    assert exact_median(df, "x", bins=2) == pytest.approx(float(np.median(xs)))
    assert exact_median(df, "x") == pytest.approx(float(np.median(xs)))


def test_heavy_ties_resolve(spark):
    df = spark.createDataFrame([(5.0,)] * 600 + [(6.0,)] * 600 + [(1.0,)], "x double")
    assert exact_median(df, "x", bins=2) == 5.0


def test_extreme_values_resolve(spark):
    xs = [-1e308, -5e-324, 0.0, 5e-324, 1e308]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    assert exact_order_statistics(df, "x", range(5), bins=3) == xs


def test_grouped_percentiles_match_numpy(spark):
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 10]] + [("b", float(v)) for v in [7, 7, 8]] + [("b", None)]
    many = [float(v * v % 1013) for v in range(3000)]
    rows += [(None, v) for v in many]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in grouped_percentiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    for g, vals in {"a": [1, 2, 3, 4, 10], "b": [7, 7, 8], None: many}.items():
        q1, med, q3 = np.percentile(vals, [25, 50, 75])
        assert (got[g]["q1"], got[g]["med"], got[g]["q3"]) == pytest.approx((q1, med, q3))
        assert got[g]["n"] == len(vals)
