"""Ready-to-run streaming jobs over a landing folder of register extracts.

Each job starts (or resumes) its streaming query from the checkpoint below
``work``, processes every file that has landed, and returns the current
result table.  Running a job again after more files have landed continues
from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.streaming import pipelines as p


def _paths(work: str, name: str) -> tuple[str, str]:
    base = f"{work.rstrip('/')}/{name}"
    return f"{base}/out", f"{base}/checkpoint"


def stream_transaction_type_counts(spark: SparkSession, landing: str, work: str,
                                   files_per_batch: int = 30) -> DataFrame:
    """Running counts of the five classes; all five rows, zeros included."""
    sink, checkpoint = _paths(work, "transaction_type_counts")
    p.run_upserts(p.type_counts(p.pos_stream(spark, landing, files_per_batch)),
                  sink, checkpoint, ["type"]).awaitTermination()
    return p.complete_type_counts(p.read_upserts(spark, sink, ["type"]))


def stream_store_month_sales(spark: SparkSession, landing: str, work: str,
                             files_per_batch: int = 30) -> DataFrame:
    """Gross and sale lines per store and month, maintained incrementally."""
    sink, checkpoint = _paths(work, "store_month_sales")
    p.run_upserts(p.store_month_totals(p.pos_stream(spark, landing, files_per_batch)),
                  sink, checkpoint, ["store_id", "month"]).awaitTermination()
    return p.read_upserts(spark, sink, ["store_id", "month"])


def stream_gross_sales_append(spark: SparkSession, landing: str, work: str,
                              files_per_batch: int = 30) -> DataFrame:
    """The gross sales table, appended to exactly once as sale lines arrive."""
    sink, checkpoint = _paths(work, "gross_sales")
    p.run_append(p.gross_sale_lines(p.pos_stream(spark, landing, files_per_batch)),
                 sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def stream_late_arrivals(spark: SparkSession, landing: str, work: str,
                         files_per_batch: int = 30) -> DataFrame:
    """Per store: lines received two or more days after the sale, and the longest lag."""
    sink, checkpoint = _paths(work, "late_arrivals")
    p.run_upserts(p.late_arrivals(p.pos_stream(spark, landing, files_per_batch)),
                  sink, checkpoint, ["store_id"]).awaitTermination()
    return p.read_upserts(spark, sink, ["store_id"])


def stream_dedup_transactions(spark: SparkSession, landing: str, work: str,
                              files_per_batch: int = 30) -> DataFrame:
    """Each distinct line once, appended as lines arrive."""
    sink, checkpoint = _paths(work, "distinct_lines")
    p.run_distinct(p.pos_stream(spark, landing, files_per_batch), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink).select(*p.RAW_COLUMNS)


def stream_store_day_voids(spark: SparkSession, landing: str, work: str,
                           files_per_batch: int = 30) -> DataFrame:
    """Void and anomaly lines per store and sale day."""
    sink, checkpoint = _paths(work, "store_day_voids")
    p.run_upserts(p.store_day_voids(p.pos_stream(spark, landing, files_per_batch)),
                  sink, checkpoint, ["store_id", "sale_date"]).awaitTermination()
    return p.read_upserts(spark, sink, ["store_id", "sale_date"])


def stream_silent_store_alerts(spark: SparkSession, landing: str, work: str, files_per_batch: int = 30) -> DataFrame:
    """Stores that sent nothing for more than three days: since when, and until when if they sent again."""
    sink, checkpoint = _paths(work, "silent_stores")
    p.run_silence_alerts(p.pos_stream(spark, landing, files_per_batch), sink, checkpoint).awaitTermination()
    return spark.read.parquet(f"{sink}/alerts/epoch={p.finished(spark, f'{sink}/alerts', 'epoch')[-1]}")
