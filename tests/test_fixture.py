"""Every analysis on the hand-sized fixture, against values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillroll.operators.hierarchy import product_categories
from tillroll.plans import audit, performance, sales
from tillroll.plans.sales_base import gross_sales_lines, store_month_sales

from .fixture import fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module")
def cats(t):
    return product_categories(t.prod_master, t.prod_seg, t.prod_sub_cat, t.prod_cat)


@pytest.fixture(scope="module")
def sl(t):
    return gross_sales_lines(t.pos_trans)


@pytest.fixture(scope="module")
def sm(sl):
    return store_month_sales(sl)


@pytest.fixture(scope="module")
def avgs(sm, t):
    return performance.store_avg_monthly_sales(sm, t.phrmcy_master)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_class_counts_always_five_rows(t):
    assert rows(audit.transaction_type_summary(t.pos_trans)) == [
        ("sale", 11), ("return_restocked", 1), ("return_discarded", 1), ("void", 3),
        ("anomaly", 1)]


def test_reconciliation_sees_the_unclassified_line(t):
    assert rows(audit.transaction_reconciliation(t.pos_trans)) == [(17, 18, False)]
    assert audit.unclassified_transactions(t.pos_trans).count() == 1


def test_gross_is_amount_times_quantity_and_invalid_dates_stay(sl):
    got = {(r.phrmcy_nbr, r.prod_nbr, r.sls_dte_nbr): (r.gross, r.month) for r in sl.collect()}
    assert got[(1, 10, 20160210)][0] == Decimal("200.00")
    assert got[(7, 30, 20160230)] == (Decimal("8.00"), None)
    assert sl.count() == 11


def test_store_months_drop_invalid_dates_and_merge_years(sm):
    got = {(r.store_id, r.month): r.gross for r in sm.collect()}
    assert len(got) == 7
    assert sum(got.values()) == Decimal("934.00")
    assert got[(2, "Jan")] == Decimal("40.00")


def test_monthly_summary(sm):
    got = {r.month: r for r in performance.monthly_sales_summary(sm).collect()}
    jan = got["Jan"]
    assert (jan.median, jan.mean, jan.total, jan.stores, jan.month_index) == (
        80.0, 175.0, Decimal("700.00"), 4, 1)
    assert [m for m in got] == ["Jan", "Feb", "Mar", "Apr"]
    assert got["Feb"].total == Decimal("204.00")


def test_store_averages_merge_namesakes(avgs):
    got = rows(avgs)
    assert got == [(352.0, "STORE 1", "NJ", "070"), (80.0, "TWIN", "PA", "190"),
                   (40.0, "STORE 2", "NJ", "070"), (20.0, "STORE 7", None, None),
                   (10.0, "STORE 3", "NY", "112")]


def test_top_cohort_and_its_category_mix(avgs, t, sl, cats):
    top = performance.top_stores(avgs, 0.9)
    assert [r.store_name for r in top.collect()] == ["STORE 1"]
    mix = performance.cohort_category_mix(top, t.phrmcy_master, sl, cats)
    assert rows(mix) == [("SERVICES", 2), ("FOOD", 1)]


def test_bottom_cohort_drops_orphan_products(avgs, t, sl, cats):
    bottom = performance.bottom_stores(avgs, 0.1)
    assert [r.store_name for r in bottom.collect()] == ["STORE 3"]
    assert rows(performance.cohort_category_mix(bottom, t.phrmcy_master, sl, cats)) == [
        ("FOOD", 1)]


def test_a_name_exactly_on_the_cut_is_in_neither_cohort(avgs):
    assert [r.store_name for r in performance.bottom_stores(avgs, 0.25).collect()] == ["STORE 3"]
    assert "STORE 7" not in [r.store_name for r in performance.top_stores(avgs, 0.25).collect()]


def test_high_value_products_round_from_exact_ratios(sl, t):
    got = rows(sales.high_value_products(sl, t.prod_master, min_total=500))
    assert got == [(10, Decimal("700.00"), 3, "MONEY ORDER", 233.33, 74.3)]


def test_profile(sl):
    p = sales.gross_sales_profile(sl).first()
    assert (p.n, p.missing, p.distinct, p.p50) == (11, 0, 10, 20.0)
    assert p.mean == pytest.approx(942 / 11)
    assert [float(v) for v in p.lowest] == [4.0, 6.0, 8.0, 10.0, 20.0]
    assert [float(v) for v in p.highest] == [500.0, 200.0, 100.0, 60.0, 30.0]


def test_home_health_care_subcategories(t):
    got = sorted(r.subcategory_desc for r in
                 sales.category_subcategories(t.prod_cat, t.prod_sub_cat).collect())
    assert got == ["BATH SAFETY", "MOBILITY"]


def test_audit_by_store_and_category(t, cats):
    assert rows(audit.anomalies_by_store(t.pos_trans, t.phrmcy_master)) == [("STORE 3", "NY", 1)]
    voids = rows(audit.voids_by_store(t.pos_trans, t.phrmcy_master))
    assert voids == [("STORE 2", "NJ", 2), ("STORE 1", "NJ", 1)]
    assert rows(audit.voids_by_category(t.pos_trans, cats)) == [("FOOD", 3)]


def test_orphans_and_hierarchy(t, cats):
    got = {(r.reason, r.store_id): r.rows for r in
           audit.orphan_transactions(t.pos_trans, t.phrmcy_master, t.prod_master, cats).collect()}
    assert got == {("no_category", 3): 1}
    flat = {r.product_id: r for r in
            __import__("tillroll.operators.hierarchy", fromlist=["x"]).flatten_hierarchy(
                t.prod_master, t.prod_seg, t.prod_sub_cat, t.prod_cat, t.major_prod_cat).collect()}
    assert flat[40].complete is False and flat[40].segment_id is None
    assert flat[10].major_desc == "FRONT STORE"


def test_invalid_sale_dates(t):
    assert rows(audit.invalid_sale_dates(t.pos_trans)) == [(20160230, 1)]


def test_category_return_rates(t):
    from tillroll.plans.audit import category_return_rates
    cats = product_categories(t.prod_master, t.prod_seg, t.prod_sub_cat, t.prod_cat)
    got = [tuple(r) for r in category_return_rates(t.pos_trans, cats).collect()]
    assert got == [("HOME HEALTH CARE", 3, 1, 1, pytest.approx(0.4)),
                   ("FOOD", 5, 0, 0, 0.0), ("SERVICES", 2, 0, 0, 0.0)]


def test_store_month_over_month(t):
    from tillroll.plans.performance import store_month_over_month, store_year_month_sales
    rows = store_month_over_month(store_year_month_sales(gross_sales_lines(t.pos_trans))).collect()
    got = {(r.store_id, r.year_month): r for r in rows}
    assert set(got) == {(1, "2016-01"), (1, "2016-02"), (2, "2016-01"), (2, "2017-01"),
                        (3, "2016-03"), (4, "2016-01"), (5, "2016-01"), (7, "2016-04")}
    second = got[(1, "2016-02")]
    assert (second.gross, second.prev_year_month, second.prev_gross, second.change) == \
        (Decimal("204.00"), "2016-01", Decimal("500.00"), Decimal("-296.00"))
    assert second.pct_change == pytest.approx(-59.2)
    later_year = got[(2, "2017-01")]
    assert (later_year.prev_year_month, later_year.change) == ("2016-01", Decimal("-20.00"))
    assert later_year.pct_change == pytest.approx(-200 / 3)
    first = got[(3, "2016-03")]
    assert first.gross == Decimal("10.00")
    assert (first.prev_year_month, first.prev_gross, first.change, first.pct_change) == \
        (None, None, None, None)


def test_product_unit_prices(spark):
    from tillroll.plans.sales import product_unit_prices
    # Made-up sale lines: one price charged by two stores, an outlier price, an unknown product.
    lines = spark.createDataFrame(
        [(1, 1, Decimal("5.00")), (1, 1, Decimal("5.00")), (2, 1, Decimal("5.00")),
         (3, 1, Decimal("50.00")), (1, 2, Decimal("1.00"))],
        "phrmcy_nbr long, prod_nbr long, ext_sls_amt decimal(18,2)")
    products = spark.createDataFrame([(1, "ASPIRIN", "S1")],
                                     "prod_nbr long, prod_desc string, segment_cd string")
    got = [tuple(r) for r in product_unit_prices(lines, products).collect()]
    assert got == [(1, "ASPIRIN", Decimal("5.00"), 3, 2, 0.75),
                   (1, "ASPIRIN", Decimal("50.00"), 1, 1, 0.25),
                   (2, None, Decimal("1.00"), 1, 1, 1.0)]
