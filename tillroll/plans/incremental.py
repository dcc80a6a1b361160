"""Daily incremental loads into the store-month sales table.

Lines are loaded in batches by the calendar date they reached the central
system (``rcvd_ts``).  Each receipt day is a batch:

* its sale lines are summed per store and month and written as that day's
  increment, in the day's own partition, replacing the partition if the day
  is loaded again (so a rerun after a failure never adds a day twice);
* once its increment is committed, the day is recorded in the load log with its
  number of lines and a checksum of them, and later runs skip it unless either has
  changed (a day that was still arriving, or was corrected, is loaded again, whole).
  A day that has lost all its sales gets an empty increment, so nothing old stays.

All pending days are processed by one Spark job (one shuffle), each into its
own partition.  The store-month table is the sum of all increments per store
and month, with the latest receipt day that changed the row; late lines for
an old month simply add to that month's row when their day is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.classify import is_sale
from tillroll.functions.dates import month_name, parse_sale_date
from tillroll.functions.money import gross
from tillroll.session import materialize
from tillroll.sources.reports import path_exists


LOG = "rcvd_date date, n_lines bigint, checksum decimal(38,0), loaded_at timestamp"


def _loaded_days(spark: SparkSession, log_dir: str) -> DataFrame:
    """Receipt days with the number and checksum of the lines they had when last loaded."""
    log = spark.read.schema(LOG).parquet(log_dir) if path_exists(spark, log_dir) else spark.createDataFrame([], LOG)
    return (log.groupBy("rcvd_date").agg(F.max_by(F.struct("n_lines", "checksum"), "loaded_at").alias("last"))
            .select("rcvd_date", "last.*"))


def merge_receipt_days(pos_trans: DataFrame, table_dir: str) -> DataFrame:
    """Load every receipt day that is new or has changed and return the merged store-month table.

    Columns: store_id, month, gross (exact sum) and last_rcvd_date.
    """
    spark = pos_trans.sparkSession
    base = table_dir.rstrip("/")
    increments_dir, log_dir = f"{base}/increments", f"{base}/loaded"

    lines = pos_trans.withColumn("rcvd_date", F.to_date("rcvd_ts"))
    # A sum, unlike an exclusive or, also changes when a line repeats.
    line = F.xxhash64("phrmcy_nbr", "sls_dte_nbr", "sls_qty", "ext_sls_amt").cast("decimal(20,0)")
    counts = lines.groupBy("rcvd_date").agg(F.count("*").alias("n_lines"), F.sum(line).cast("decimal(38,0)").alias("checksum"))
    known = _loaded_days(spark, log_dir)
    days = materialize(counts.join(known, counts["rcvd_date"].eqNullSafe(known["rcvd_date"])
                                   & (counts["n_lines"] == known["n_lines"]) & (counts["checksum"] == known["checksum"]), "left_anti"))
    pending = lines.join(days, lines["rcvd_date"].eqNullSafe(days["rcvd_date"]), "left_semi")
    increments = (pending.where(is_sale())
                  .withColumn("month", month_name(parse_sale_date("sls_dte_nbr")))
                  .where(F.col("month").isNotNull())
                  .groupBy("rcvd_date", F.col("phrmcy_nbr").alias("store_id"), "month")
                  .agg(F.sum(gross()).alias("gross")))
    # A row without store and month replaces the partition of a day that has no sales any more.
    replaced = days.select("rcvd_date").withColumns({name: F.lit(None).cast(increments.schema[name].dataType) for name in increments.columns[1:]})
    (increments.unionByName(replaced).repartition("rcvd_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("rcvd_date").parquet(increments_dir))
    days.withColumn("loaded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(log_dir)
    return store_month_table(spark, table_dir)


def store_month_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged store-month table: every loaded increment summed per store and month."""
    if not path_exists(spark, f"{table_dir.rstrip('/')}/loaded"):
        return spark.createDataFrame(
            [], "store_id bigint, month string, gross decimal(38,2), last_rcvd_date date")
    increments = spark.read.schema("store_id bigint, month string, gross decimal(38,2), rcvd_date date").parquet(
        f"{table_dir.rstrip('/')}/increments")
    return (increments.where("month IS NOT NULL").groupBy("store_id", "month")
            .agg(F.sum("gross").cast("decimal(38,2)").alias("gross"),
                 F.max("rcvd_date").alias("last_rcvd_date")))


def loaded_receipt_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """The load log: one row per receipt day already merged."""
    return _loaded_days(spark, f"{table_dir.rstrip('/')}/loaded")
