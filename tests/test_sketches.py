"""Approximate analyses stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll import runners
from tillroll.functions.classify import is_sale
from tillroll.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


def test_reporting_store_count_within_five_percent(spark, folder):
    exact = runners.reporting_store_count(spark, folder).first().n
    approx = runners.approx_reporting_store_count(spark, folder).first().n
    assert abs(approx - exact) <= 0.05 * exact


def test_distinct_products_per_store(spark, folder):
    sales = load_tables(spark, folder).pos_trans.where(is_sale())
    exact = {r.store_id: r.n for r in sales.groupBy(F.col("phrmcy_nbr").alias("store_id"))
             .agg(F.count_distinct("prod_nbr").alias("n")).collect()}
    approx = {r.store_id: r.products
              for r in runners.approx_distinct_products_per_store(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for store, n in exact.items():
        if n < 100:
            assert approx[store] == n
        assert abs(approx[store] - n) <= 0.05 * n


def test_gross_quantiles_rank_bounds(spark, folder):
    gross = np.array([float(r.gross) for r in
                      runners.gross_sales_lines(spark, folder).select("gross").collect()])
    n = len(gross)
    for r in runners.approx_gross_quantiles(spark, folder).collect():
        v = float(r.value)
        assert v in set(gross)
        assert (gross <= v).sum() >= (r.p - 0.001) * n
        assert (gross >= v).sum() >= (1 - r.p - 0.001) * n


def test_approx_top_stores_brackets_exact_quantiles(spark, folder):
    avgs = np.array([r.avg_sales for r in runners.store_avg_monthly_sales(spark, folder).collect()])
    names = {r.store_name for r in runners.approx_top_stores(spark, folder).collect()}
    by_name = {r.store_name: r.avg_sales for r in runners.store_avg_monthly_sales(spark, folder).collect()}
    hi = np.quantile(avgs, 0.91, method="linear")
    lo = np.quantile(avgs, 0.89, method="linear")
    assert {n for n, v in by_name.items() if v > hi} <= names
    assert all(by_name[n] >= lo for n in names)


def test_heavy_hitters_bounds(spark, folder):
    sales = load_tables(spark, folder).pos_trans.where(is_sale())
    n = sales.count()
    exact = {r.prod_nbr: r["count"] for r in sales.groupBy("prod_nbr").count().collect()}
    got = {r.product_id: r.lines for r in runners.heavy_hitter_products(spark, folder).collect()}
    for product, lines in got.items():
        assert exact[product] - 0.001 * n <= lines <= exact[product]
        assert exact[product] > 0.009 * n
    assert {p for p, c in exact.items() if c > 0.01 * n} <= got.keys()
