"""Every analysis with reference SQL returns the same rows as that SQL on DuckDB.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and
repeated keys).  Rows compare as multisets; doubles to nine significant
digits, since the two engines sum floating point in different orders.
"""

from __future__ import annotations

import pytest

from tillroll import runners
from tillroll.plans import (audit, chain_estimate, openings, performance, register_practice, restatements,
                            return_matching, sales, sales_changes, store_calendar)

from .compare import duckdb_over, normalised, spark_rows, sql_rows

REFERENCE_SQL = {
    "register_practice_review": register_practice.REGISTER_PRACTICE_REVIEW_SQL,
    "sales_change_drivers": sales_changes.SALES_CHANGE_DRIVERS_SQL,
    "anomalies_by_category": audit.ANOMALIES_BY_CATEGORY_SQL,
    "anomalies_by_store": audit.ANOMALIES_BY_STORE_SQL,
    "bottom_stores": performance.BOTTOM_STORES_SQL,
    "bottom_stores_by_state": performance.BOTTOM_STORES_BY_STATE_SQL,
    "bottom_stores_category_mix": performance.BOTTOM_STORES_CATEGORY_MIX_SQL,
    "category_gross_share": sales.CATEGORY_GROSS_SHARE_SQL,
    "category_return_rates": audit.CATEGORY_RETURN_RATES_SQL,
    "category_subcategories": sales.CATEGORY_SUBCATEGORIES_SQL,
    "duplicate_transaction_rows": audit.DUPLICATE_TRANSACTION_ROWS_SQL,
    "gross_sales_histogram": sales.GROSS_SALES_HISTOGRAM_SQL,
    "gross_sales_lines": sales.GROSS_SALES_LINES_SQL,
    "gross_sales_profile": sales.GROSS_SALES_PROFILE_SQL,
    "heavy_hitter_products": sales.HEAVY_HITTER_PRODUCTS_SQL,
    "high_value_products": sales.HIGH_VALUE_PRODUCTS_SQL,
    "invalid_sale_dates": audit.INVALID_SALE_DATES_SQL,
    "monthly_category_sales": sales.MONTHLY_CATEGORY_SALES_SQL,
    "monthly_sales_summary": performance.MONTHLY_SALES_SUMMARY_SQL,
    "monthly_store_averages": performance.MONTHLY_STORE_AVERAGES_SQL,
    "orphan_transactions": audit.ORPHAN_TRANSACTIONS_SQL,
    "parse_sale_dates": sales.PARSE_SALE_DATES_SQL,
    "product_hierarchy_flat": sales.PRODUCT_HIERARCHY_FLAT_SQL,
    "product_return_rates": audit.PRODUCT_RETURN_RATES_SQL,
    "product_sales_by_store": sales.PRODUCT_SALES_BY_STORE_SQL,
    "product_unit_prices": sales.PRODUCT_UNIT_PRICES_SQL,
    "store_avg_monthly_sales": performance.STORE_AVG_MONTHLY_SALES_SQL,
    "store_avg_monthly_sales_by_id": performance.STORE_AVG_MONTHLY_SALES_BY_ID_SQL,
    "store_category_mix": sales.STORE_CATEGORY_MIX_SQL,
    "store_month_over_month": performance.STORE_MONTH_OVER_MONTH_SQL,
    "store_month_sales": performance.STORE_MONTH_SALES_SQL,
    "store_return_rates": audit.STORE_RETURN_RATES_SQL,
    "store_year_month_sales": performance.STORE_YEAR_MONTH_SALES_SQL,
    "top_stores": performance.TOP_STORES_SQL,
    "top_stores_by_state": performance.TOP_STORES_BY_STATE_SQL,
    "top_stores_category_mix": performance.TOP_STORES_CATEGORY_MIX_SQL,
    "transaction_reconciliation": audit.TRANSACTION_RECONCILIATION_SQL,
    "transaction_type_summary": audit.TRANSACTION_TYPE_SUMMARY_SQL,
    "unclassified_transactions": audit.UNCLASSIFIED_TRANSACTIONS_SQL,
    "voids_by_category": audit.VOIDS_BY_CATEGORY_SQL,
    "voids_by_store": audit.VOIDS_BY_STORE_SQL,
    "cohort_category_contrast": performance.COHORT_CATEGORY_CONTRAST_SQL,
    "comparable_store_growth": store_calendar.COMPARABLE_STORE_GROWTH_SQL,
    "gross_amount_readings": sales.GROSS_AMOUNT_READINGS_SQL,
    "revenue_reconciliation_job": audit.REVENUE_RECONCILIATION_SQL,
    "store_open_month_averages": store_calendar.STORE_OPEN_MONTH_AVERAGES_SQL,
    "store_reporting_gaps": store_calendar.STORE_REPORTING_GAPS_SQL,
    "unbacked_returns": audit.UNBACKED_RETURNS_SQL,
    "chain_revenue_estimate": chain_estimate.CHAIN_REVENUE_ESTIMATE_SQL,
    "opening_cannibalisation": openings.OPENING_CANNIBALISATION_SQL,
    "returns_matched_to_sales": return_matching.RETURNS_MATCHED_TO_SALES_SQL,
    "sales_restatement_history": restatements.SALES_RESTATEMENT_HISTORY_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, folder, con, name):
    df = getattr(runners, name)(spark, folder)
    got_cols, got = spark_rows(df)
    want_cols, want = sql_rows(con, REFERENCE_SQL[name])
    assert got_cols == want_cols
    assert normalised(got) == normalised(want)
