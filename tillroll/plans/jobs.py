"""Report jobs: ingest the extracts, then write the eighteen analysis reports.

The full run follows the analysis from top to bottom:

1. ingest the seven extracts as catalog tables (declared types, sale date);
2. audit the transactions from one pre-aggregate of class counts per store
   and product (five reports);
3. rebuild the gross sales table, which every later report reads;
4. product reports, store coverage, monthly revenue, store performance and
   store density.

Intermediates that several reports share (class counts, gross sales,
store-months, store averages) are written once as tables in the cluster's
shared folder and read back, which both shares the work and cuts the
lineage, so a lost executor never forces a recomputation from the raw scan.

Reports are published whole or not at all (see
:mod:`tillroll.sources.reports`).  A run has a *run key*; a report that is
complete for the same key is skipped when the run is restarted, and an
interrupted one is rewritten, so a restarted run ends with exactly the
reports an uninterrupted run writes.  It also goes on with the tables it stored
before, and leaves out every step whose reports are all finished.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tillroll
from tillroll.functions.dates import parse_sale_date
from tillroll.operators.hierarchy import flatten_hierarchy, product_categories
from tillroll.plans import audit, coverage, density, performance, sales
from tillroll.plans.sales_base import gross_sales_lines, store_month_sales
from tillroll.session import materialize, shared_folder
from tillroll.sources.catalog import drop_table, publish_table, show_version, write_version
from tillroll.sources.reports import (path_exists, publish_report, read_marker, read_report, report_complete,
                                      write_marker)
from tillroll.sources.tables import TABLE_NAMES, PosTables, read_extract

# The eighteen report names of the analysis, in the order it writes them.
REPORT_NAMES = (
    "POS_summary", "otherLocations", "OtherTransactionSummary", "void_locations",
    "VoidTransactionSummary", "HighValueProds", "MoneyOrderLocations", "Store_Tally",
    "AggMonthSales", "monthsalesfinal", "AverageMonthlySales", "SaleTop10", "SalesHigh",
    "SaleBottom10", "SalesPoor", "HomeHealthCare", "StoreDensity1", "StoreDensityBottom",
)

GROSS_SALES_TABLE = "gross_sales"
QUARANTINE_LINES_TABLE = "quarantine_unclassified_lines"
QUARANTINE_STORES_TABLE = "quarantine_store_master"
CLEAN_SALES_TABLE = "clean_sales"
QUARANTINE_SALES_TABLE = "quarantine_sales"
GROSS_SALES_COLUMNS = ("phrmcy_nbr", "prod_nbr", "sls_qty", "ext_sls_amt", "rcvd_ts",
                       "sale_date", "gross", "month")


@dataclass
class ReportRun:
    """Where one run writes its reports, and which of them it should produce.

    ``only`` limits the run to some report names; ``None`` means all.  Reports are
    always written anew, except when ``restart`` says that this run goes on with
    the stopped run of the same key; then finished reports stay.
    """

    spark: SparkSession
    out_dir: str
    run_key: str
    only: frozenset[str] | None = None
    written: list[str] = field(default_factory=list)
    restart: bool = False

    def path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"

    def wanted(self, name: str) -> bool:
        return self.only is None or name in self.only

    def publish(self, name: str, df: DataFrame) -> None:
        """Write report ``name``; a restarted run keeps it if it is complete."""
        if not self.wanted(name):
            return
        if self.restart and report_complete(self.spark, self.path(name), self.run_key):
            return
        publish_report(df, self.path(name), self.run_key)
        self.written.append(name)

    def chart(self, name: str, df: DataFrame) -> None:
        """Write the statistics behind a chart, below ``charts/``."""
        if self.only is None:
            publish_report(df, self.path(f"charts/{name}"), self.run_key)

    def finished(self, *names: str) -> bool:
        """Whether nothing is left to write of these reports and charts (``charts/...``)."""
        return all(self.restart and report_complete(self.spark, self.path(name), self.run_key)
                   for name in names if self.wanted(name))

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Catalog table ``name``; a restarted run goes on with the version it stored before."""
        note = self.path(f"tables/{name}")
        run_key, _, version = ((read_marker(self.spark, note) if self.restart else None) or "").partition(" ")
        if run_key != self.run_key or not path_exists(self.spark, f"{version}/_SUCCESS"):
            version = write_version(build(), name)
            write_marker(self.spark, note, f"{self.run_key} {version}")
        return show_version(self.spark, name, version)

    def summary(self, names: Iterable[str]) -> DataFrame:
        """One row per report present: report, rows (data rows read back from disk)."""
        parts = [read_report(self.spark, self.path(n)).agg(
            F.lit(n).alias("report"), F.count(F.lit(1)).alias("rows"))
            for n in names if report_complete(self.spark, self.path(n), self.run_key)]
        if not parts:
            return self.spark.createDataFrame([], "report string, rows bigint")
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def default_run_key(source: str, fmt: str, **params) -> str:
    """A run key from the inputs, the parameters and the library version."""
    text = "|".join([source, fmt, tillroll.__version__] +
                    [f"{k}={params[k]}" for k in sorted(params)])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


# Ingest ---------------------------------------------------------------------

def _extract_with_date(spark: SparkSession, source: str, name: str, fmt: str, null_text: str = "NA") -> DataFrame:
    """One extract with declared types; ``pos_trans`` gains ``sale_date``."""
    df = read_extract(spark, source, name, fmt, null_text)
    return df.withColumn("sale_date", parse_sale_date("sls_dte_nbr")) if name == "pos_trans" else df


def ingest_pos_extracts(spark: SparkSession, source: str, fmt: str = "parquet",
                        prefix: str = "") -> DataFrame:
    """Store the seven extracts as catalog tables; report rows and unparseable dates.

    Columns are selected by name with declared types; ``pos_trans`` gains
    ``sale_date``.  Each table replaces its earlier version, so a rerun gives
    the same tables.  Returns table_name, rows, bad_dates.
    """
    parts = []
    for name in TABLE_NAMES:
        stored = publish_table(_extract_with_date(spark, source, name, fmt), f"{prefix}{name}")
        if name == "pos_trans":
            bad = F.count_if(F.col("sls_dte_nbr").isNotNull() & F.col("sale_date").isNull())
        else:
            bad = F.lit(0)
        parts.append(stored.agg(F.lit(name).alias("table_name"),
                                F.count(F.lit(1)).alias("rows"),
                                bad.cast("long").alias("bad_dates")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Audit ----------------------------------------------------------------------

def transaction_audit_job(tables: PosTables, run: ReportRun) -> DataFrame:
    """Classify every line and write the five audit reports.

    One scan of the fact table builds class counts per store and product,
    checkpointed to the shared folder; all five reports come from it.
    Returns the reports stacked: report, label, state, n.
    """
    shared_folder(run.spark)
    base = audit.class_counts_by(tables.pos_trans, ["phrmcy_nbr", "prod_nbr"]).checkpoint()
    classes = list(audit.CLASSES)
    per_store = base.groupBy("phrmcy_nbr").agg(*[F.sum(c).alias(c) for c in classes])
    per_product = base.groupBy("prod_nbr").agg(*[F.sum(c).alias(c) for c in classes])
    cats = product_categories(tables.prod_master, tables.prod_seg, tables.prod_sub_cat,
                              tables.prod_cat)
    summary = audit.type_summary_from_counts(base)
    anomaly_store = audit.counts_by_store_name(per_store, tables.phrmcy_master, "anomaly")
    void_store = audit.counts_by_store_name(per_store, tables.phrmcy_master, "void") \
        .orderBy(F.desc("n"), "store_name", "state")
    anomaly_cat = audit.counts_by_category(per_product, cats, "anomaly")
    void_cat = audit.counts_by_category(per_product, cats, "void")

    run.publish("POS_summary", summary)
    run.publish("otherLocations", anomaly_store)
    run.publish("OtherTransactionSummary", anomaly_cat)
    run.publish("void_locations", void_store)
    run.publish("VoidTransactionSummary", void_cat)

    no_state = F.lit(None).cast("string")
    return (summary.select(F.lit("type_summary").alias("report"), F.col("type").alias("label"),
                           no_state.alias("state"), "n")
            .unionByName(anomaly_store.select(F.lit("anomaly_store").alias("report"),
                                              F.col("store_name").alias("label"), "state", "n"))
            .unionByName(void_store.select(F.lit("void_store").alias("report"),
                                           F.col("store_name").alias("label"), "state", "n"))
            .unionByName(anomaly_cat.select(F.lit("anomaly_category").alias("report"),
                                            F.col("category_desc").alias("label"),
                                            no_state.alias("state"), "n"))
            .unionByName(void_cat.select(F.lit("void_category").alias("report"),
                                         F.col("category_desc").alias("label"),
                                         no_state.alias("state"), "n")))


def data_quality_job(tables: PosTables, prefix: str = "") -> DataFrame:
    """Quarantine unclassified lines and flagged stores as their own tables.

    Returns table_name and rows of the two quarantine tables.
    """
    lines = publish_table(audit.unclassified_transactions(tables.pos_trans),
                          f"{prefix}{QUARANTINE_LINES_TABLE}")
    stores = publish_table(coverage.store_master_issues(tables.phrmcy_master),
                           f"{prefix}{QUARANTINE_STORES_TABLE}")
    return (lines.agg(F.lit(QUARANTINE_LINES_TABLE).alias("table_name"),
                      F.count(F.lit(1)).alias("rows"))
            .unionByName(stores.agg(F.lit(QUARANTINE_STORES_TABLE).alias("table_name"),
                                    F.count(F.lit(1)).alias("rows"))))


def revenue_reconciliation_job(tables: PosTables, prefix: str = "") -> DataFrame:
    """Store clean sale lines and removed ones as tables, and account for the gross of all.

    The removed lines carry the reason as ``status``.  Returns status, lines and
    gross for the five statuses and for ``raw``, all sale lines.  Raises if the
    parts do not add up to it.
    """
    judged = materialize(audit.judged_sales(tables.pos_trans, tables.phrmcy_master, product_categories(
        tables.prod_master, tables.prod_seg, tables.prod_sub_cat, tables.prod_cat)))
    clean = publish_table(judged.where("status = 'clean'").select(*audit.RAW_COLUMNS, "gross"),
                          f"{prefix}{CLEAN_SALES_TABLE}")
    removed = publish_table(audit.removed_sales(judged), f"{prefix}{QUARANTINE_SALES_TABLE}")
    raw = gross_sales_lines(tables.pos_trans).select(F.lit("raw").alias("status"), "gross")
    parts = removed.select("status", "gross").unionByName(clean.select(F.lit("clean").alias("status"), "gross"))
    summary = materialize(audit.gross_by_status(parts.unionByName(raw)))
    found = {row.status: (row.lines, row.gross) for row in summary.collect()}  # six rows
    whole = found.pop("raw")
    if tuple(map(sum, zip(*found.values()))) != whole:
        raise RuntimeError(f"sale lines do not add up: {found} against {whole}")
    return summary


# Gross sales ----------------------------------------------------------------

def gross_sales_refresh(pos_trans: DataFrame, name: str = GROSS_SALES_TABLE) -> DataFrame:
    """Drop and rebuild the gross sales table; returns it as read back by name."""
    spark = pos_trans.sparkSession
    drop_table(spark, name)
    return publish_table(gross_sales_lines(pos_trans).select(*GROSS_SALES_COLUMNS), name)


# Products -------------------------------------------------------------------

def product_sales_report_job(sales_table: DataFrame, tables: PosTables, run: ReportRun,
                             min_total: float = 500000, product: str = "MONEY ORDER") -> DataFrame:
    """High-value products, one product's sales by store, and the gross distribution.

    Three of them read all sale lines as soon as they are built, so they are built only if they are still to write.
    """
    if not run.finished("HighValueProds"):
        run.publish("HighValueProds",
                    sales.high_value_products(sales_table, tables.prod_master, min_total))
    run.publish("MoneyOrderLocations",
                sales.product_sales_by_store(sales_table, tables.prod_master,
                                             tables.phrmcy_master, product))
    if not run.finished("charts/gross_sales_profile"):
        run.chart("gross_sales_profile", sales.gross_sales_profile(sales_table))
    if not run.finished("charts/gross_sales_histogram"):
        run.chart("gross_sales_histogram", sales.gross_sales_histogram(sales_table))
    return run.summary(["HighValueProds", "MoneyOrderLocations"])


# Coverage -------------------------------------------------------------------

def store_coverage_job(tables: PosTables, run: ReportRun, prefix: str = "") -> DataFrame:
    """Reporting stores against the whole master: count, populations and state shares."""
    run.chart("reporting_store_count", coverage.reporting_store_count(tables.pos_trans))
    stored = None
    if run.only is None:
        stored = publish_table(coverage.store_populations(tables.pos_trans, tables.phrmcy_master),
                               f"{prefix}store_populations")
    if not run.finished("Store_Tally"):
        run.publish("Store_Tally",
                    coverage.store_coverage_by_state(tables.pos_trans, tables.phrmcy_master, stored))
    return run.summary(["Store_Tally"])


# Monthly revenue ------------------------------------------------------------

def monthly_revenue_job(sales_table: DataFrame, run: ReportRun, prefix: str = "") -> DataFrame:
    """Store-month table, month medians and means, and the monthly summary in calendar order.

    Returns month, median_sales, mean_sales, total_sales, stores, month_index.
    """
    return monthly_reports(publish_table(store_month_sales(sales_table), f"{prefix}store_month_sales"), run)


def monthly_reports(store_months: DataFrame, run: ReportRun) -> DataFrame:
    """The monthly reports of :func:`monthly_revenue_job` from stored store-months."""
    summary = performance.monthly_sales_summary(store_months)
    run.publish("AggMonthSales", summary.select("month", "median", "mean"))
    run.publish("monthsalesfinal", summary)
    return summary.select("month", F.col("median").alias("median_sales"),
                          F.col("mean").alias("mean_sales"), F.col("total").alias("total_sales"),
                          "stores", "month_index").orderBy("month_index")


# Store performance ----------------------------------------------------------

def store_performance_job(sales_table: DataFrame, store_months: DataFrame, tables: PosTables,
                          run: ReportRun, prefix: str = "", **cuts) -> DataFrame:
    """Average monthly sales per store name, top and bottom cohorts and their mix.

    ``cuts`` goes to :func:`performance_reports`.
    """
    avgs = publish_table(performance.store_averages(store_months, tables.phrmcy_master),
                         f"{prefix}store_avg_monthly_sales")
    return performance_reports(sales_table, avgs, tables, run, **cuts)


def performance_reports(sales_table: DataFrame, avgs: DataFrame, tables: PosTables, run: ReportRun,
                        top_p: float = 0.9, bottom_p: float = 0.1,
                        category: str = "HOME HEALTH CARE") -> DataFrame:
    """The reports of :func:`store_performance_job` from stored averages per store name."""
    cats = product_categories(tables.prod_master, tables.prod_seg, tables.prod_sub_cat,
                              tables.prod_cat)
    top = performance.top_stores(avgs, top_p)
    bottom = performance.bottom_stores(avgs, bottom_p)
    run.publish("AverageMonthlySales",
                avgs.orderBy(F.desc("avg_sales"), "store_name"))
    run.publish("SaleTop10", top)
    run.publish("SalesHigh",
                performance.cohort_category_mix(top, tables.phrmcy_master, sales_table, cats))
    run.chart("top_stores_by_state", performance.cohort_by_state(top))
    run.publish("SaleBottom10", bottom)
    run.chart("bottom_stores_by_state", performance.cohort_by_state(bottom))
    run.publish("SalesPoor",
                performance.cohort_category_mix(bottom, tables.phrmcy_master, sales_table, cats))
    run.publish("HomeHealthCare",
                sales.category_subcategories(tables.prod_cat, tables.prod_sub_cat, category))
    return run.summary(["AverageMonthlySales", "SaleTop10", "SalesHigh", "SaleBottom10",
                        "SalesPoor", "HomeHealthCare"])


# Store density --------------------------------------------------------------

def store_density_job(store_avgs: DataFrame, tables: PosTables, run: ReportRun,
                      prefix: str = "", p: float = 0.25, min_sales: float = 200000,
                      min_density: int = 15,
                      name_prefix: str = "CORNERSTONE PHARMACY ") -> DataFrame:
    """Expansion and closure candidates from store density, with both trend lines."""
    counts = density.zip_store_counts(tables.phrmcy_master)
    if run.only is None:
        counts = publish_table(counts, f"{prefix}zip_store_counts")
    densities = density.store_density(store_avgs, counts)
    upper = density.density_upper_cohort(densities, p)
    lower = density.density_lower_cohort(densities, p, name_prefix)
    run.publish("StoreDensity1", density.expansion_candidates(upper, min_sales))
    run.publish("StoreDensityBottom", density.closure_candidates(lower, min_density))
    run.chart("density_upper_trend", density.density_trend(upper))
    run.chart("density_lower_trend", density.density_trend(lower))
    return run.summary(["StoreDensity1", "StoreDensityBottom"])


# The whole analysis ---------------------------------------------------------

def _stored_tables(run: ReportRun, source: str, fmt: str, prefix: str, amount_is_total: bool,
                   null_text: str) -> tuple[PosTables, DataFrame]:
    """The extracts and the gross sales table as ``run`` stores them, or has stored them if it is restarted."""
    tables = PosTables.of(**{name: run.table(f"{prefix}{name}", partial(
        _extract_with_date, run.spark, source, name, fmt, null_text)) for name in TABLE_NAMES})
    return tables, run.table(f"{prefix}{GROSS_SALES_TABLE}", lambda: gross_sales_lines(
        tables.pos_trans, amount_is_total).select(*GROSS_SALES_COLUMNS))


def full_report_run(spark: SparkSession, source: str, out_dir: str, fmt: str = "parquet",
                    run_key: str | None = None, reports: Iterable[str] | None = None,
                    prefix: str = "", amount_is_total: bool = False, null_text: str = "NA") -> DataFrame:
    """Ingest, audit, gross sales, coverage, months, performance and density.

    Writes the eighteen reports below ``out_dir`` (or only ``reports``) and
    returns one row per report present for this run: report, rows.  Every report
    is written anew, unless ``run_key`` names a stopped run to go on with: its
    finished reports and stored tables stay, the rest is written.  Each step gets
    the tables of this run itself, so runs that share a catalog do not mix.
    """
    key = run_key or default_run_key(source, fmt)
    run = ReportRun(spark, out_dir, key, frozenset(reports) if reports is not None else None,
                    restart=run_key is not None)
    tables, sales_table = _stored_tables(run, source, fmt, prefix, amount_is_total, null_text)
    store_months = run.table(f"{prefix}store_month_sales", lambda: store_month_sales(sales_table))
    store_avgs = run.table(f"{prefix}store_avg_monthly_sales", lambda: performance.store_averages(
        store_months, tables.phrmcy_master))
    if not run.finished("POS_summary", "otherLocations", "OtherTransactionSummary", "void_locations",
                        "VoidTransactionSummary"):
        transaction_audit_job(tables, run)
    if not run.finished("HighValueProds", "MoneyOrderLocations", "charts/gross_sales_profile",
                        "charts/gross_sales_histogram"):
        product_sales_report_job(sales_table, tables, run)
    if not run.finished("Store_Tally", "charts/reporting_store_count"):
        store_coverage_job(tables, run, prefix)
    if not run.finished("AggMonthSales", "monthsalesfinal"):
        monthly_reports(store_months, run)
    if not run.finished("AverageMonthlySales", "SaleTop10", "SalesHigh", "SaleBottom10", "SalesPoor",
                        "HomeHealthCare", "charts/top_stores_by_state", "charts/bottom_stores_by_state"):
        performance_reports(sales_table, store_avgs, tables, run)
    if not run.finished("StoreDensity1", "StoreDensityBottom", "charts/density_upper_trend",
                        "charts/density_lower_trend"):
        store_density_job(store_avgs, tables, run, prefix)
    return run.summary(REPORT_NAMES)


def csv_report_run(spark: SparkSession, source: str, out_dir: str, null_text: str = "NA") -> DataFrame:
    """The full report run from CSV extracts; returns sales by state and category from the same files.

    Reading CSV text is the dearest step, so each file is read once: the result
    comes from the tables that the run stored from the files.
    """
    full_report_run(spark, source, out_dir, fmt="csv", prefix="csv_", null_text=null_text)
    run = ReportRun(spark, out_dir, default_run_key(source, "csv"), restart=True)
    t, sales_table = _stored_tables(run, source, "csv", "csv_", False, null_text)
    return sales.state_category_sales(sales_table, t.phrmcy_master, flatten_hierarchy(
        t.prod_master, t.prod_seg, t.prod_sub_cat, t.prod_cat, t.major_prod_cat))
