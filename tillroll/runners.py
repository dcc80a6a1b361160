"""Ready-to-run analyses: each takes a session and the folder holding the extracts.

Every function here reads the point-of-sale extracts from ``folder``
(``<name>.parquet``), runs one analysis with its default parameters and
returns the result as a DataFrame.  They are the command-line and notebook
entry points; the analyses themselves live in ``tillroll.plans`` and take
DataFrames.

An analysis that has a report publishes it as it runs, as the full report
run would: the result is checkpointed once, written as a CSV report in the
run folder of ``folder`` (below ``spark.checkpoint.dir``), and the same saved
rows are returned, so the work is never done twice.  Analyses whose result
other reports read (store-months, store averages, ZIP counts, populations)
also replace their catalog table, and the quarantines write theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.hierarchy import flatten_hierarchy, product_categories
from tillroll.plans import (assortment, audit, chain_estimate, clustering, coverage, daily_summaries, density, forecast, incremental, jobs,
                            name_variants, openings, register_practice, restatements, return_matching, sales, sales_changes, segments, shifts,
                            store_calendar)
from tillroll.plans import performance as perf
from tillroll.plans.sales_base import gross_sales_lines as _gross_sales_lines
from tillroll.plans.sales_base import store_month_sales as _store_month_sales
from tillroll.session import materialize, work_folder
from tillroll.sources.catalog import publish_table
from tillroll.sources.reports import read_report, write_report
from tillroll.sources.tables import PosTables, load_tables


def _tables(spark: SparkSession, folder: str) -> PosTables:
    return load_tables(spark, folder)


def _sales(t: PosTables) -> DataFrame:
    return _gross_sales_lines(t.pos_trans)


def _store_months(t: PosTables) -> DataFrame:
    return _store_month_sales(_sales(t))


def _store_avgs(t: PosTables) -> DataFrame:
    return perf.store_averages(_store_months(t), t.phrmcy_master)


def _categories(t: PosTables) -> DataFrame:
    return product_categories(t.prod_master, t.prod_seg, t.prod_sub_cat, t.prod_cat)


def _report_run(spark: SparkSession, folder: str) -> jobs.ReportRun:
    key = jobs.default_run_key(folder, "parquet")
    return jobs.ReportRun(spark, work_folder(spark, f"reports-{key}"), key)


def _reported(spark: SparkSession, folder: str, report: str, df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, publish it as ``report`` of this folder's run, return the saved rows."""
    saved = materialize(df)
    _report_run(spark, folder).publish(report, saved)
    return saved


# Gross sales and months -----------------------------------------------------

def gross_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(_tables(spark, folder))


def store_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store-month gross, also stored as catalog table ``store_month_sales``."""
    return publish_table(_store_months(_tables(spark, folder)), "store_month_sales")


def monthly_store_averages(spark: SparkSession, folder: str) -> DataFrame:
    return _reported(spark, folder, "AggMonthSales",
                     perf.monthly_store_averages(_store_months(_tables(spark, folder))))


def monthly_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _reported(spark, folder, "monthsalesfinal",
                     perf.monthly_sales_summary(_store_months(_tables(spark, folder))))


def store_avg_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Average monthly gross per store name: catalog table and report, largest first."""
    table = publish_table(_store_avgs(_tables(spark, folder)), "store_avg_monthly_sales")
    return _reported(spark, folder, "AverageMonthlySales",
                     table.orderBy(F.desc("avg_sales"), "store_name"))


def store_avg_monthly_sales_by_id(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return perf.store_avg_monthly_sales_by_id(_store_months(t), t.phrmcy_master)


def store_year_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    return perf.store_year_month_sales(_sales(_tables(spark, folder)))


def store_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return perf.store_month_over_month(perf.store_year_month_sales(_sales(_tables(spark, folder))))


# Store performance ----------------------------------------------------------

def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return _reported(spark, folder, "SaleTop10", perf.top_stores(_store_avgs(_tables(spark, folder))))


def bottom_stores(spark: SparkSession, folder: str) -> DataFrame:
    return _reported(spark, folder, "SaleBottom10",
                     perf.bottom_stores(_store_avgs(_tables(spark, folder))))


def approx_top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return perf.approx_top_stores(_store_avgs(_tables(spark, folder)))


def top_stores_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return perf.cohort_by_state(perf.top_stores(_store_avgs(_tables(spark, folder))))


def bottom_stores_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return perf.cohort_by_state(perf.bottom_stores(_store_avgs(_tables(spark, folder))))


def top_stores_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    cohort = perf.top_stores(_store_avgs(t))
    return _reported(spark, folder, "SalesHigh",
                     perf.cohort_category_mix(cohort, t.phrmcy_master, _sales(t), _categories(t)))


def bottom_stores_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    cohort = perf.bottom_stores(_store_avgs(t))
    return _reported(spark, folder, "SalesPoor",
                     perf.cohort_category_mix(cohort, t.phrmcy_master, _sales(t), _categories(t)))


def cohort_category_contrast(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return perf.cohort_category_contrast(_store_avgs(t), t.phrmcy_master, _sales(t), _categories(t))


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return segments.store_segments(_sales(t), t.phrmcy_master, _categories(t))


def comparable_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return store_calendar.comparable_store_growth(_sales(t), t.phrmcy_dates)


def store_open_month_averages(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return store_calendar.store_open_month_averages(_sales(t), t.phrmcy_master, t.phrmcy_dates)


def store_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return store_calendar.store_reporting_gaps(t.pos_trans, t.phrmcy_master)


def opening_cannibalisation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return openings.opening_effects(_sales(t), t.phrmcy_master, t.phrmcy_dates)


def assortment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return assortment.assortment_gaps(assortment.store_products(_sales(t)), _store_avgs(t), t.phrmcy_master)


def store_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.store_sales_forecast(_sales(_tables(spark, folder)))


def sales_restatement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each store's months, stored as catalog table ``sales_history``."""
    history = restatements.sales_history(restatements.receipts(_sales(_tables(spark, folder))))
    return publish_table(history, "sales_history")


def chain_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of the whole chain; the stores' weights become catalog table ``reporting_store_weights``."""
    t = _tables(spark, folder)
    months = materialize(chain_estimate.store_months(_sales(t)))
    weights = publish_table(chain_estimate.reporting_weights(months, t.phrmcy_master), "reporting_store_weights")
    return chain_estimate.chain_revenue_estimate(months, weights)


def store_sales_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.store_sales_shifts(shifts.weekly_gross(_sales(_tables(spark, folder))))


def top_store_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.top_store_clustering(_store_avgs(_tables(spark, folder)))


def date_range_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The first half of 2016 per state, from catalog table ``daily_state_summaries``, which is written first."""
    t = _tables(spark, folder)
    summaries = publish_table(daily_summaries.daily_summaries(_sales(t), t.phrmcy_master), "daily_state_summaries")
    return daily_summaries.date_range_summaries(summaries, "2016-01-01", "2016-06-30")


# Transaction audit ----------------------------------------------------------

def transaction_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _reported(spark, folder, "POS_summary",
                     audit.transaction_type_summary(_tables(spark, folder).pos_trans))


def transaction_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audit.transaction_reconciliation(_tables(spark, folder).pos_trans)


def anomalies_by_store(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _reported(spark, folder, "otherLocations",
                     audit.anomalies_by_store(t.pos_trans, t.phrmcy_master))


def voids_by_store(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _reported(spark, folder, "void_locations",
                     audit.voids_by_store(t.pos_trans, t.phrmcy_master))


def anomalies_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _reported(spark, folder, "OtherTransactionSummary",
                     audit.anomalies_by_category(t.pos_trans, _categories(t)))


def voids_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _reported(spark, folder, "VoidTransactionSummary",
                     audit.voids_by_category(t.pos_trans, _categories(t)))


def store_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    return audit.store_return_rates(_tables(spark, folder).pos_trans)


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audit.product_return_rates(t.pos_trans, t.prod_master)


def category_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audit.category_return_rates(t.pos_trans, _categories(t))


def unclassified_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Lines in no class, written to quarantine table ``quarantine_unclassified_lines``."""
    return publish_table(audit.unclassified_transactions(_tables(spark, folder).pos_trans),
                         jobs.QUARANTINE_LINES_TABLE)


def duplicate_transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_transaction_rows(_tables(spark, folder).pos_trans)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audit.orphan_transactions(t.pos_trans, t.phrmcy_master, t.prod_master, _categories(t))


def invalid_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audit.invalid_sale_dates(_tables(spark, folder).pos_trans)


def parse_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    return sales.parse_sale_dates(_tables(spark, folder).pos_trans)


def unbacked_returns(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unbacked_returns(_tables(spark, folder).pos_trans)


def register_practice_review(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return register_practice.register_practice_review(t.pos_trans, _categories(t))


def returns_matched_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    return return_matching.returns_matched_to_sales(return_matching.unit_days(_tables(spark, folder).pos_trans))


# Sample coverage ------------------------------------------------------------

def reporting_store_count(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.reporting_store_count(_tables(spark, folder).pos_trans)


def approx_reporting_store_count(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.approx_reporting_store_count(_tables(spark, folder).pos_trans)


def reporting_stores(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return coverage.reporting_stores(t.pos_trans, t.phrmcy_master)


def store_populations(spark: SparkSession, folder: str) -> DataFrame:
    """Both store populations, replacing catalog table ``store_populations``."""
    t = _tables(spark, folder)
    return publish_table(coverage.store_populations(t.pos_trans, t.phrmcy_master),
                         "store_populations")


def store_coverage_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _reported(spark, folder, "Store_Tally",
                     coverage.store_coverage_by_state(t.pos_trans, t.phrmcy_master))


def non_reporting_stores(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return coverage.non_reporting_stores(t.pos_trans, t.phrmcy_master)


def namesake_stores(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.namesake_stores(_tables(spark, folder).phrmcy_master)


def store_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return name_variants.store_name_variants(_tables(spark, folder).phrmcy_master)


def store_master_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged master stores, written to quarantine table ``quarantine_store_master``."""
    return publish_table(coverage.store_master_issues(_tables(spark, folder).phrmcy_master),
                         jobs.QUARANTINE_STORES_TABLE)


def state_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return coverage.state_sales_summary(t.pos_trans, t.phrmcy_master)


def zip_sales_density(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return coverage.zip_sales_density(t.pos_trans, t.phrmcy_master)


# Products and categories ----------------------------------------------------

def high_value_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _reported(spark, folder, "HighValueProds",
                     sales.high_value_products(_sales(t), t.prod_master))


def product_sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _reported(spark, folder, "MoneyOrderLocations",
                     sales.product_sales_by_store(_sales(t), t.prod_master, t.phrmcy_master))


def gross_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sales.gross_sales_profile(_sales(_tables(spark, folder)))


def gross_sales_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return sales.gross_sales_histogram(_sales(_tables(spark, folder)))


def approx_gross_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_gross_quantiles(_sales(_tables(spark, folder)))


def approx_distinct_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return sales.approx_distinct_products_per_store(_sales(_tables(spark, folder)))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return sales.heavy_hitter_products(_sales(_tables(spark, folder)))


def product_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sales.product_unit_prices(_sales(t), t.prod_master)


def gross_amount_readings(spark: SparkSession, folder: str) -> DataFrame:
    return sales.gross_amount_readings(_sales(_tables(spark, folder)))


def category_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _reported(spark, folder, "HomeHealthCare",
                     sales.category_subcategories(t.prod_cat, t.prod_sub_cat))


def category_gross_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sales.category_gross_share(_sales(t), _categories(t))


def monthly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sales.monthly_category_sales(_sales(t), _categories(t))


def sales_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sales_changes.sales_change_drivers(_sales(t), _categories(t))


def store_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sales.store_category_mix(_sales(t), _categories(t))


def product_hierarchy_flat(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return flatten_hierarchy(t.prod_master, t.prod_seg, t.prod_sub_cat, t.prod_cat,
                             t.major_prod_cat)


# Store density --------------------------------------------------------------

def _densities(t: PosTables) -> DataFrame:
    return density.store_density(_store_avgs(t), density.zip_store_counts(t.phrmcy_master))


def zip_store_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stores per ZIP prefix, also stored as catalog table ``zip_store_counts``."""
    return publish_table(density.zip_store_counts(_tables(spark, folder).phrmcy_master),
                         "zip_store_counts")


def store_density(spark: SparkSession, folder: str) -> DataFrame:
    return _densities(_tables(spark, folder))


def density_upper_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return density.density_upper_cohort(_densities(_tables(spark, folder)))


def density_lower_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return density.density_lower_cohort(_densities(_tables(spark, folder)))


def density_upper_trend(spark: SparkSession, folder: str) -> DataFrame:
    return density.density_trend(density_upper_cohort(spark, folder))


def density_lower_trend(spark: SparkSession, folder: str) -> DataFrame:
    return density.density_trend(density_lower_cohort(spark, folder))


def expansion_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return _reported(spark, folder, "StoreDensity1",
                     density.expansion_candidates(density_upper_cohort(spark, folder)))


def closure_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return _reported(spark, folder, "StoreDensityBottom",
                     density.closure_candidates(density_lower_cohort(spark, folder)))


# Jobs -----------------------------------------------------------------------

def ingest_pos_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ingest_pos_extracts(spark, folder)


def transaction_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.transaction_audit_job(_tables(spark, folder), _report_run(spark, folder))


def data_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.data_quality_job(_tables(spark, folder))


def revenue_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and removed sale lines as tables ``clean_sales`` and ``quarantine_sales``, and the gross of each part."""
    return jobs.revenue_reconciliation_job(_tables(spark, folder))


def gross_sales_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.gross_sales_refresh(_tables(spark, folder).pos_trans)


def product_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return jobs.product_sales_report_job(_sales(t), t, _report_run(spark, folder))


def store_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.store_coverage_job(_tables(spark, folder), _report_run(spark, folder))


def monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.monthly_revenue_job(_sales(_tables(spark, folder)), _report_run(spark, folder))


def store_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return jobs.store_performance_job(_sales(t), _store_months(t), t, _report_run(spark, folder))


def store_density_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return jobs.store_density_job(_store_avgs(t), t, _report_run(spark, folder))


def full_report_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.full_report_run(spark, folder, _report_run(spark, folder).out_dir)


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Average monthly sales written as a CSV report and read back as text."""
    path = f"{_report_run(spark, folder).out_dir}/exports/store_avg_monthly_sales"
    write_report(_store_avgs(_tables(spark, folder)), path)
    return read_report(spark, path)


def catalog_table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Store-month sales saved as a catalog table (replacing it) and read back by name."""
    publish_table(_store_months(_tables(spark, folder)), "store_month_sales")
    return spark.table("STORE_MONTH_SALES")


def incremental_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store-month sales merged receipt day by receipt day; loaded days are skipped."""
    key = jobs.default_run_key(folder, "parquet")
    return incremental.merge_receipt_days(_tables(spark, folder).pos_trans,
                                          work_folder(spark, f"store-month-merge-{key}"))
