"""Sources, sinks and jobs: CSV round trips, catalog replacement, reruns and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll import runners
from tillroll.operators.hierarchy import flatten_hierarchy
from tillroll.plans import incremental, jobs, sales
from tillroll.plans.sales_base import gross_sales_lines, store_month_sales
from tillroll.sources.catalog import create_table, publish_table
from tillroll.sources.reports import CSV_OPTIONS, plain_number, read_report, write_report
from tillroll.sources.tables import load_tables, read_extract

from .compare import normalised


def test_csv_report_round_trip(spark):
    # Made-up awkward text: commas, quotes, a line break, padding, accents, empty text.
    rows = [("a,b", 'say "hi"', "line1\nline2", "  padded  ", "", 17000000000.0, 0.1),
            (None, "x", "é", "y", "z", None, 1e-7)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, "
                                     "big double, small double")
    path = tempfile.mkdtemp(prefix="tillroll-csv-") + "/report"
    write_report(df, path)
    back = read_report(spark, path)
    assert back.columns == df.columns
    got = sorted((tuple(r) for r in back.collect()), key=str)
    assert ("a,b", 'say "hi"', "line1\nline2", "  padded  ", "", "17000000000", "0.1") in got
    assert (None, "x", "é", "y", "z", None, "0.0000001") in got
    write_report(df.limit(1), path)
    assert read_report(spark, path).count() == 1


def test_csv_extracts_read_by_name(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tillroll-extract-")
    master = read_extract(spark, sf0001, "phrmcy_master")
    # Columns upper-cased and reordered, with an extra column, as raw extracts may come.
    shuffled = master.select(F.col("zip_3_cd").alias("ZIP_3_CD"), F.lit(1).alias("EXTRA"),
                             F.col("phrmcy_nam").alias("PHRMCY_NAM"),
                             F.col("st_cd").alias("ST_CD"), F.col("phrmcy_nbr").alias("PHRMCY_NBR"))
    shuffled.coalesce(1).write.option("header", True).option("nullValue", "NA") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .csv(f"{folder}/phrmcy_master.csv")
    back = read_extract(spark, folder, "phrmcy_master", fmt="csv")
    assert back.schema == master.schema
    assert normalised(back.collect()) == normalised(master.collect())


def test_catalog_table_replace_keeps_only_latest(spark, sf0001):
    first = spark.createDataFrame([(1, "Jan", 1)], "store_id long, month string, gross int")
    publish_table(first, "replace_check")
    got = runners.catalog_table_replace(spark, sf0001)
    publish_table(got.limit(3), "Replace_Check")
    assert spark.table("REPLACE_CHECK").count() == 3
    expected = store_month_sales(gross_sales_lines(load_tables(spark, sf0001).pos_trans))
    assert normalised(spark.table("store_month_sales").collect()) == normalised(expected.collect())


def test_ingest_is_rerunnable(spark, sf0001):
    first = {r.table_name: (r.rows, r.bad_dates) for r in
             jobs.ingest_pos_extracts(spark, sf0001, prefix="ing_").collect()}
    again = {r.table_name: (r.rows, r.bad_dates) for r in
             jobs.ingest_pos_extracts(spark, sf0001, prefix="ing_").collect()}
    assert first == again
    assert first["pos_trans"][0] == read_extract(spark, sf0001, "pos_trans").count()
    assert spark.table("ing_pos_trans").count() == first["pos_trans"][0]
    assert "sale_date" in spark.table("ing_pos_trans").columns


def test_incremental_merge_reruns_and_matches_batch(spark, sf0001):
    pos = read_extract(spark, sf0001, "pos_trans")
    table = tempfile.mkdtemp(prefix="tillroll-merge-") + "/store_months"
    early = pos.where(F.to_date("rcvd_ts") < "2016-03-01")
    incremental.merge_receipt_days(early, table).collect()
    incremental.merge_receipt_days(early, table).collect()
    merged = incremental.merge_receipt_days(pos, table)
    again = incremental.merge_receipt_days(pos, table)
    batch = store_month_sales(gross_sales_lines(pos))
    assert normalised(merged.select("store_id", "month", "gross").collect()) == \
        normalised(batch.collect())
    assert normalised(again.collect()) == normalised(merged.collect())
    lines = gross_sales_lines(pos).where(F.col("month").isNotNull())
    last = {(r.phrmcy_nbr, r.month): r.d for r in
            lines.groupBy("phrmcy_nbr", "month").agg(F.max(F.to_date("rcvd_ts")).alias("d")).collect()}
    assert {(r.store_id, r.month): r.last_rcvd_date for r in merged.collect()} == last
    days = incremental.loaded_receipt_days(spark, table)
    assert days.count() == pos.select(F.to_date("rcvd_ts")).distinct().count()


def test_restarted_run_equals_uninterrupted_run(spark, sf0001):
    base = tempfile.mkdtemp(prefix="tillroll-run-")
    whole = {r.report: r.rows for r in
             jobs.full_report_run(spark, sf0001, f"{base}/whole", run_key="a").collect()}
    assert set(whole) == set(jobs.REPORT_NAMES)
    out = f"{base}/restarted"
    jobs.full_report_run(spark, sf0001, out, run_key="b", reports=jobs.REPORT_NAMES[:5]).collect()
    broken = f"{out}/{jobs.REPORT_NAMES[2]}"
    os.remove(os.path.join(broken, "_SUCCESS"))
    restarted = {r.report: r.rows for r in
                 jobs.full_report_run(spark, sf0001, out, run_key="b").collect()}
    assert restarted == whole
    assert read_report(spark, f"{out}/POS_summary").count() == 5


@pytest.mark.parametrize("name", ["transaction_audit_job", "monthly_revenue_job"])
def test_fixed_job_outputs(spark, sf0001, name):
    df = getattr(runners, name)(spark, sf0001)
    assert df.count() > 0
    if name == "monthly_revenue_job":
        assert df.columns == ["month", "median_sales", "mean_sales", "total_sales", "stores",
                              "month_index"]
        months = [r.month_index for r in df.collect()]
        assert months == sorted(months)
    else:
        reports = {r.report for r in df.collect()}
        assert reports == {"type_summary", "anomaly_store", "void_store", "anomaly_category",
                           "void_category"}


@pytest.mark.parametrize("name, report", [("top_stores", "SaleTop10"),
                                          ("voids_by_category", "VoidTransactionSummary"),
                                          ("monthly_sales_summary", "monthsalesfinal")])
def test_analysis_publishes_its_report(spark, sf0001, name, report):
    df = getattr(runners, name)(spark, sf0001)
    run = runners._report_run(spark, sf0001)
    back = read_report(spark, run.path(report))
    assert back.columns == df.columns
    as_text = df.select([F.col(c).cast("string") for c in df.columns])
    assert back.count() == df.count()
    if name == "voids_by_category":
        assert normalised(back.collect()) == normalised(as_text.collect())


@pytest.mark.parametrize("name, table", [("store_month_sales", "store_month_sales"),
                                         ("zip_store_counts", "zip_store_counts"),
                                         ("store_populations", "store_populations"),
                                         ("unclassified_transactions",
                                          jobs.QUARANTINE_LINES_TABLE),
                                         ("store_master_issues", jobs.QUARANTINE_STORES_TABLE)])
def test_analysis_writes_its_table(spark, odd, name, table):
    df = getattr(runners, name)(spark, odd)
    assert normalised(spark.table(table).collect()) == normalised(df.collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_plain_numbers_keep_every_digit(spark, ansi):
    expected = {1 / 15: "0.06666666666666667", 1e-17: "0.00000000000000001", 1e25: "1" + "0" * 25, 0.0: "0",
                -0.0: "0", 12.5: "12.5", -1234567.25: "-1234567.25", 3e7: "30000000", -2.5e-5: "-0.000025",
                float("inf"): "Infinity"}
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(x,) for x in expected], "x double").select("x", plain_number(F.col("x")).alias("text")).collect()
        assert [row.text for row in rows] == [expected[row.x] for row in rows]
        path = tempfile.mkdtemp(prefix="tillroll-csv-") + "/report"
        write_report(spark.sql("SELECT CAST(0 AS DECIMAL(38,16)) AS zero, CAST('0.0000001' AS DECIMAL(20,16)) AS small"), path)
        assert not any("E" in value for value in read_report(spark, path).first())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_replaced_table_takes_new_columns_and_types(spark):
    publish_table(spark.createDataFrame([(1, "Jan", 1)], "store_id long, month string, gross int"), "retyped")
    publish_table(spark.sql("SELECT 'x' AS store_id, 2 AS mon, CAST(1.5 AS DECIMAL(9,2)) AS gross"), "retyped")
    table = spark.table("retyped")
    assert table.dtypes == [("store_id", "string"), ("mon", "int"), ("gross", "decimal(9,2)")]
    assert [tuple(map(str, row)) for row in table.collect()] == [("x", "2", "1.50")]


def test_report_follows_its_data(spark):
    run = jobs.ReportRun(spark, tempfile.mkdtemp(prefix="tillroll-report-"), "same-key")
    run.publish("sales", spark.range(3).toDF("n"))
    run.publish("sales", spark.range(5).toDF("n"))
    assert read_report(spark, run.path("sales")).count() == 5
    again = jobs.ReportRun(spark, run.out_dir, "same-key", restart=True)
    again.publish("sales", spark.range(7).toDF("n"))
    assert read_report(spark, run.path("sales")).count() == 5


def test_half_received_day_is_loaded_again(spark, sf0001):
    lines = load_tables(spark, sf0001).pos_trans
    folder = tempfile.mkdtemp(prefix="tillroll-merge-") + "/table"
    incremental.merge_receipt_days(lines.where("prod_nbr % 2 = 0"), folder).collect()
    merged = incremental.merge_receipt_days(lines, folder).select("store_id", "month", "gross")
    whole = store_month_sales(gross_sales_lines(lines)).select("store_id", "month", "gross")
    assert normalised(merged.collect()) == normalised(whole.collect())


def test_corrected_days_are_loaded_again(spark):
    # Made-up lines of two receipt days; later the first is corrected, then loses its sale.
    day = ", timestamp'2016-01-06 22:00' AS rcvd_ts"
    other = spark.sql("SELECT 1L AS phrmcy_nbr, 2L AS prod_nbr, 20160105L AS sls_dte_nbr, 1 AS sls_qty, 10.00BD AS ext_sls_amt, timestamp'2016-01-07' AS rcvd_ts")
    folder = tempfile.mkdtemp(prefix="tillroll-merge-") + "/table"
    for quantity, amount, total in ((1, 5, 15), (1, 7, 17), (0, 7, 10), (-1, -7, 10), (2, 7, 24)):
        first = spark.sql(f"SELECT 1L AS phrmcy_nbr, 2L AS prod_nbr, 20160105L AS sls_dte_nbr, {quantity} AS sls_qty, {amount}.00BD AS ext_sls_amt{day}")
        for _ in range(2):
            merged = incremental.merge_receipt_days(first.unionByName(other), folder).collect()
            assert [(row.store_id, row.month, int(row.gross)) for row in merged] == [(1, "Jan", total)]
    assert incremental.loaded_receipt_days(spark, folder).count() == 2


def test_created_table_is_never_replaced(spark):
    assert create_table(spark.range(3), "made_once").count() == 3
    with pytest.raises(ValueError, match="exists already"):
        create_table(spark.range(5), "Made_Once")
    assert spark.table("made_once").count() == 3


def test_csv_extracts_give_the_same_reports(spark, odd):
    base = tempfile.mkdtemp(prefix="tillroll-csv-run-")
    for name, df in load_tables(spark, odd).as_dict().items():
        df.write.options(**CSV_OPTIONS).csv(f"{base}/{name}.csv")
    jobs.full_report_run(spark, odd, f"{base}/a", prefix="a_").collect()
    jobs.full_report_run(spark, base, f"{base}/b", fmt="csv", prefix="b_").collect()
    for name in jobs.REPORT_NAMES:
        first, second = (read_report(spark, f"{base}/{run}/{name}").collect() for run in "ab")
        assert normalised(first) == normalised(second), name


def test_csv_report_run_reads_each_file_once(spark, odd):
    base = tempfile.mkdtemp(prefix="tillroll-csv-once-")
    for name, df in load_tables(spark, odd).as_dict().items():
        df.write.options(**CSV_OPTIONS).csv(f"{base}/{name}.csv")
    result = jobs.csv_report_run(spark, base, f"{base}/reports")
    assert result.inputFiles() and not [path for path in result.inputFiles() if ".csv/" in path]
    t = load_tables(spark, base, "csv")
    want = sales.state_category_sales(gross_sales_lines(t.pos_trans), t.phrmcy_master, flatten_hierarchy(
        t.prod_master, t.prod_seg, t.prod_sub_cat, t.prod_cat, t.major_prod_cat))
    assert result.schema == want.schema
    assert normalised(result.collect()) == normalised(want.collect())


def test_runs_that_share_a_catalog_do_not_mix(spark):
    runs = [jobs.ReportRun(spark, tempfile.mkdtemp(prefix="tillroll-run-"), key) for key in "ab"]
    first = runs[0].table("shared_name", lambda: spark.range(3).toDF("n"))
    second = runs[1].table("shared_name", lambda: spark.range(5).toDF("n"))
    assert (first.count(), second.count(), spark.table("shared_name").count()) == (3, 5, 5)
    # The first run is restarted: it goes on with its own version and builds nothing.
    again = jobs.ReportRun(spark, runs[0].out_dir, "a", restart=True)
    assert again.table("shared_name", lambda: pytest.fail("built again")).count() == 3


def test_amounts_may_be_line_totals(spark):
    lines = spark.sql("SELECT 20160105L AS sls_dte_nbr, 3 AS sls_qty, CAST(2.50 AS DECIMAL(18,2)) AS ext_sls_amt")
    each, total = (gross_sales_lines(lines, amount_is_total=flag) for flag in (False, True))
    assert [str(df.first().gross) for df in (each, total)] == ["7.50", "2.50"]
    assert each.schema["gross"].dataType == total.schema["gross"].dataType


def test_csv_extracts_keep_every_value(spark):
    # Made-up descriptions with everything that CSV files are prone to lose.
    texts = ["  padded ", "", None, "NA", 'say "hi", now', "two\nlines", "back\\slash", "café 漢", "007", ",", '"']
    rows = [(k, text, text) for k, text in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="tillroll-csv-values-")
    made = spark.createDataFrame(rows, "prod_nbr bigint, prod_desc string, segment_cd string")
    made.write.options(**CSV_OPTIONS | {"nullValue": r"\N"}).csv(f"{folder}/prod_master.csv")
    back = read_extract(spark, folder, "prod_master", "csv", r"\N")
    assert sorted(map(tuple, back.collect())) == rows
