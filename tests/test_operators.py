"""Operators against brute-force NumPy versions on small generated inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tillroll.operators.quantiles import (approx_quantile_scalar, quantiles, ranked_values,
                                          strict_cut)

SETTINGS = dict(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def type7(values, p):
    return float(np.quantile(np.asarray(values, dtype=float), p, method="linear"))


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.integers(min_value=-50, max_value=50)), min_size=1, max_size=60),
       st.sampled_from([4, 64]))
def test_grouped_quantiles_match_numpy(spark, data, buckets):
    df = spark.createDataFrame(data, "g string, v int")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: r for r in quantiles(df, "v", probs, groups=["g"], buckets=buckets).collect()}
    groups = {g for g, _ in data}
    assert set(got) == groups
    for g in groups:
        vals = [v for gg, v in data if gg == g]
        for p in probs:
            assert got[g][f"p{round(p * 100):02d}"] == pytest.approx(type7(vals, p), abs=1e-9)


@settings(**SETTINGS)
@given(st.lists(st.integers(min_value=0, max_value=20), min_size=1, max_size=80))
def test_ranked_values_count_rows_below(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.v: (r.freq, r.below, r.n) for r in ranked_values(df, "v", buckets=4).collect()}
    for v in set(values):
        assert got[v] == (values.count(v), sum(1 for x in values if x < v), len(values))


def test_strict_cut_excludes_the_cut(spark):
    df = spark.createDataFrame([(float(v),) for v in [10, 20, 20, 30, 40]], "v double")
    assert sorted(r.v for r in strict_cut(df, "v", 0.25, "below").collect()) == [10.0]
    assert sorted(r.v for r in strict_cut(df, "v", 0.25, "above").collect()) == [30.0, 40.0]


def test_approx_quantile_is_exact_on_small_tables(spark):
    vals = [748.7, 6826.9, 8253.3, 8366.5, 26404.2, 35955.4]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = df.select(approx_quantile_scalar(df, "v", 0.9).alias("q")).first().q
    assert got == pytest.approx(type7(vals, 0.9))


def test_approx_quantile_rank_error_is_small(spark):
    rng = np.random.default_rng(7)
    vals = rng.lognormal(2, 1.5, 20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    q = df.select(approx_quantile_scalar(df, "v", 0.9).alias("q")).first().q
    rank = (vals <= q).mean()
    assert abs(rank - 0.9) < 0.01


def _t_975_by_integration(dof: int) -> float:
    """Brute force: Simpson's rule on the t density, then bisection on the two-sided mass."""
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    pts = 20000

    def mass(t: float) -> float:
        xs = np.linspace(0.0, t, pts + 1)
        ys = scale * (1 + xs * xs / dof) ** (-(dof + 1) / 2)
        h = t / pts
        return 2 * h / 3 * (ys[0] + ys[-1] + 4 * ys[1:-1:2].sum() + 2 * ys[2:-1:2].sum())

    lo, hi = 0.0, 20.0
    for _ in range(60):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if mass(mid) < 0.95 else (lo, mid)
    return (lo + hi) / 2


def test_class_filters_keep_exactly_the_class(spark):
    from tillroll.functions.classify import CLASSES, class_filter, is_class
    values = [None, -2, 0, 3]
    rows = [(q, a) for q in values for a in values]
    df = spark.createDataFrame(rows, "sls_qty int, ext_sls_amt int")
    for name in CLASSES:
        kept = sorted(((r.sls_qty, r.ext_sls_amt) for r in df.where(class_filter(name)).collect()), key=str)
        marked = sorted(((r.sls_qty, r.ext_sls_amt) for r in df.where(is_class(name)).collect()), key=str)
        assert kept == marked, name
        assert df.where(is_class(name).isNull()).count() == 0
