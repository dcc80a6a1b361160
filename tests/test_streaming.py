"""Streaming jobs equal their batch counterparts after a stop and restart.

The sf0.001 register table is delivered to a landing folder in two parts by
receipt day; each job runs to the end of the first part, stops, and resumes
from its checkpoint after the second part lands.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll import runners
from tillroll.functions.classify import is_class
from tillroll.functions.dates import parse_sale_date
from tillroll.sources.tables import read_extract
from tillroll.streaming import jobs, pipelines

from .compare import duckdb_over, normalised, spark_rows, sql_rows


def _deliver(lines, folder, stamp):
    lines.repartition("rcvd_date").write.partitionBy("rcvd_date").parquet(folder)
    for d in sorted(x for x in os.listdir(folder) if x.startswith("rcvd_date=")):
        for f in sorted(os.listdir(os.path.join(folder, d))):
            if f.endswith(".parquet"):
                stamp += 1
                os.utime(os.path.join(folder, d, f), (stamp, stamp))
    return stamp


def run_twice(spark, folder, job):
    base = tempfile.mkdtemp(prefix="tillroll-stream-")
    landing, work = f"{base}/landing", f"{base}/work"
    lines = read_extract(spark, folder, "pos_trans").withColumn("rcvd_date", F.to_date("rcvd_ts"))
    cut = "2016-04-01"
    stamp = _deliver(lines.where(F.col("rcvd_date") < cut), f"{landing}/d1", 1_600_000_000)
    job(spark, landing, work).collect()
    _deliver(lines.where(F.col("rcvd_date") >= cut), f"{landing}/d2", stamp)
    return job(spark, landing, work)


def same(a, b):
    assert normalised([tuple(r) for r in a.collect()]) == normalised([tuple(r) for r in b.collect()])


@pytest.fixture(scope="module")
def folder(sf0001):
    return sf0001


def test_type_counts(spark, folder):
    same(run_twice(spark, folder, jobs.stream_transaction_type_counts),
         runners.transaction_type_summary(spark, folder))


def test_store_month_sales(spark, folder):
    batch = runners.gross_sales_lines(spark, folder).where(F.col("month").isNotNull()) \
        .groupBy(F.col("phrmcy_nbr").alias("store_id"), "month") \
        .agg(F.sum("gross").alias("gross"), F.count(F.lit(1)).alias("lines"))
    same(run_twice(spark, folder, jobs.stream_store_month_sales), batch)


def test_gross_sales_append_exactly_once(spark, folder):
    same(run_twice(spark, folder, jobs.stream_gross_sales_append),
         runners.gross_sales_lines(spark, folder))


def test_dedup(spark, folder):
    same(run_twice(spark, folder, jobs.stream_dedup_transactions),
         read_extract(spark, folder, "pos_trans").distinct())


def test_dedup_writes_one_file_a_date(spark, folder):
    base = tempfile.mkdtemp(prefix="tillroll-stream-")
    lines = read_extract(spark, folder, "pos_trans")
    lines.write.parquet(f"{base}/landing")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = jobs.stream_dedup_transactions(spark, f"{base}/landing", f"{base}/work")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found.inputFiles()) == lines.select(F.to_date("rcvd_ts")).distinct().count()


def test_dedup_of_files_in_reverse_order(spark, folder):
    base = tempfile.mkdtemp(prefix="tillroll-stream-")
    lines = read_extract(spark, folder, "pos_trans").withColumn("rcvd_date", F.to_date("rcvd_ts"))
    # Both deliveries hold every line, the later receipt dates land first.
    for part, condition in enumerate(["rcvd_date >= '2016-03-01'", "true"]):
        _deliver(lines.where(condition), f"{base}/landing/d{part}", 1_600_000_000 + part * 10_000)
        found = jobs.stream_dedup_transactions(spark, f"{base}/landing", f"{base}/work")
        found.collect()
    same(found, read_extract(spark, folder, "pos_trans").distinct())


def test_dedup_reads_only_stored_lines_of_the_same_dates(spark):
    # Made-up lines; quantities and receipt times may be missing, and copies come in both deliveries.
    base = tempfile.mkdtemp(prefix="tillroll-stream-")
    deliveries = [[(1, 5, "2016-01-01"), (1, None, "2016-01-01"), (1, 5, "2016-01-02"), (1, 5, None), (1, 5, None)],
                  [(1, 5, "2016-01-01"), (1, None, "2016-01-01"), (2, None, "2016-01-01"), (2, None, "2016-01-01"), (1, 5, None), (2, 5, None)],
                  []]
    sink = f"{base}/work/distinct_lines/out"
    for k, rows in enumerate(deliveries):
        (spark.createDataFrame(rows, "phrmcy_nbr long, sls_qty int, day string")
         .selectExpr("phrmcy_nbr", "1L AS prod_nbr", "20160101L AS sls_dte_nbr", "sls_qty", "1.00BD AS ext_sls_amt", "CAST(day AS timestamp_ntz) AS rcvd_ts")
         .coalesce(1).write.parquet(f"{base}/landing/d{k}"))
        jobs.stream_dedup_transactions(spark, f"{base}/landing", f"{base}/work")
        if k == 0:
            # Made unreadable for the test: no later line has this receipt date.
            for name in os.listdir(f"{sink}/epoch=0/rcvd_date=2016-01-02"):
                with open(f"{sink}/epoch=0/rcvd_date=2016-01-02/{name}", "w") as file:
                    file.write("not a table")
    added = spark.read.parquet(f"{sink}/epoch=1")
    assert {(row.phrmcy_nbr, row.sls_qty, str(row.rcvd_date)) for row in added.collect()} == {(2, None, "2016-01-01"), (2, 5, "None")}
    assert added.count() == 2
    assert pipelines.finished(spark, sink, "epoch") == [0, 1, 2]


def test_late_arrivals(spark, folder):
    lines = read_extract(spark, folder, "pos_trans")
    lag = F.datediff(F.to_date("rcvd_ts"), parse_sale_date("sls_dte_nbr"))
    batch = (lines.where(lag >= 2).groupBy(F.col("phrmcy_nbr").alias("store_id"))
             .agg(F.count(F.lit(1)).alias("late_lines"), F.max(lag).cast("int").alias("max_lag_days")))
    same(run_twice(spark, folder, jobs.stream_late_arrivals), batch)


def test_store_day_voids(spark, folder):
    lines = read_extract(spark, folder, "pos_trans")
    batch = (lines.where(is_class("void") | is_class("anomaly"))
             .groupBy(F.col("phrmcy_nbr").alias("store_id"),
                      parse_sale_date("sls_dte_nbr").alias("sale_date"))
             .agg(F.count_if(is_class("void")).alias("voids"),
                  F.count_if(is_class("anomaly")).alias("anomalies")))
    same(run_twice(spark, folder, jobs.stream_store_day_voids), batch)


@pytest.mark.parametrize("files_per_batch", [7, 1000])
def test_silent_stores(spark, folder, files_per_batch):
    found = run_twice(spark, folder, lambda *where: jobs.stream_silent_store_alerts(*where, files_per_batch=files_per_batch))
    columns, expected = sql_rows(duckdb_over(folder), pipelines.SILENT_STORES_SQL)
    assert found.columns == columns and expected
    assert normalised(spark_rows(found)[1]) == normalised(expected)


def test_silence_is_known_before_the_store_sends_again(spark):
    # Made-up arrivals, one file a day: store 1 pauses from day 1 to 9, a late line of day 5 shortens the pause, store 2 stops on day 2.
    base = tempfile.mkdtemp(prefix="tillroll-stream-")
    seen = {}
    for k, (store, day) in enumerate([(1, 1), (2, 2), (3, 4), (3, 6), (1, 9), (1, 5)]):
        line = spark.sql(f"SELECT {store}L AS phrmcy_nbr, 1L AS prod_nbr, 0L AS sls_dte_nbr, 0 AS sls_qty, 0.00BD AS ext_sls_amt, timestamp'2016-01-0{day} 10:00' AS rcvd_ts")
        line.write.parquet(f"{base}/landing/d{k}")
        alerts = jobs.stream_silent_store_alerts(spark, f"{base}/landing", f"{base}/work").collect()
        seen[k] = {(row.store_id, row.silent_since.day, row.resumed_at and row.resumed_at.day) for row in alerts}
    assert seen == {0: set(), 1: set(), 2: set(), 3: {(1, 1, None), (2, 2, None)}, 4: {(1, 1, 9), (2, 2, None)},
                    5: {(1, 1, 5), (1, 5, 9), (2, 2, None)}}


def test_upsert_log_is_read_from_its_last_snapshot(spark, monkeypatch):
    monkeypatch.setattr(pipelines.run_upserts, "__defaults__", (None, 2))
    base = tempfile.mkdtemp(prefix="tillroll-stream-")
    for k in range(5):
        spark.sql(f"SELECT 1L AS phrmcy_nbr, 1L AS prod_nbr, 20160105L AS sls_dte_nbr, 1 AS sls_qty, {k + 1}.00BD AS ext_sls_amt, timestamp'2016-01-0{k + 1}' AS rcvd_ts"
                  ).write.parquet(f"{base}/landing/d{k}")
        found = jobs.stream_store_month_sales(spark, f"{base}/landing", f"{base}/work")
        assert [(row.store_id, row.month, int(row.gross), row.lines) for row in found.collect()] == [(1, "Jan", (k + 1) * (k + 2) // 2, k + 1)]
    sink = f"{base}/work/store_month_sales/out"
    assert pipelines.finished(spark, sink, "snapshot") == [1, 3]
    assert not [path for path in found.inputFiles() if "epoch=0" in path or "epoch=3" in path]
