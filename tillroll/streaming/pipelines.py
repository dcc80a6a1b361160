"""Streaming versions of the audit and sales rollups, as register lines arrive.

Register extracts land as files in a folder (one or more per receipt day).
``pos_stream`` reads them with the declared schema, oldest files first, a
bounded number of files per micro-batch.  Every pipeline keeps its progress
and state in a checkpoint folder, so a stopped query restarts where it left
off without losing or doubling a line.

Two sinks are used:

* **Append** (Spark's file sink): each line is written once; the sink's own
  commit log makes the output exactly-once across restarts.
* **Upsert log**: running aggregates are emitted in update mode and each
  micro-batch writes the changed rows to its own ``epoch=<id>`` folder,
  overwriting it if the batch is replayed.  The current table is the latest
  row per key, so reading it never double-counts.  Every hundredth batch also
  writes the whole table as a snapshot, and only batches after the last one are
  read along with it, however long the stream has run.

No aggregate drops late lines: aggregates are keyed by store, month, day or
class, without a watermark (their state grows with the keys, not the lines).
De-duplication keeps no state at all: it compares each micro-batch with the
stored lines of the same receipt dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.functions.classify import CLASSES, class_filter, is_class, is_sale, txn_class
from tillroll.functions.dates import month_name, parse_sale_date
from tillroll.functions.money import gross
from tillroll.plans.audit import RAW_COLUMNS
from tillroll.sources.reports import path_exists
from tillroll.sources.tables import SCHEMAS


# Batches after which an upsert log writes its whole table.
SNAPSHOT_EVERY = 100


def pos_stream(spark: SparkSession, landing: str, files_per_batch: int = 30) -> DataFrame:
    """Register lines landing as Parquet files below ``landing``, oldest files first."""
    return (spark.readStream.schema(SCHEMAS["pos_trans"])
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing)
            .select(*RAW_COLUMNS))


# Stream shapes ---------------------------------------------------------------

def type_counts(lines: DataFrame) -> DataFrame:
    """Running line counts per class (unclassified lines are left out)."""
    return (lines.select(txn_class().alias("type")).where(F.col("type").isNotNull())
            .groupBy("type").agg(F.count(F.lit(1)).alias("n")))


def store_month_totals(lines: DataFrame) -> DataFrame:
    """Running gross and sale lines per store and month name."""
    return (lines.where(is_sale())
            .select(F.col("phrmcy_nbr").alias("store_id"),
                    month_name(parse_sale_date("sls_dte_nbr")).alias("month"),
                    gross().alias("gross"))
            .where(F.col("month").isNotNull())
            .groupBy("store_id", "month")
            .agg(F.sum("gross").alias("gross"), F.count(F.lit(1)).alias("lines")))


def gross_sale_lines(lines: DataFrame) -> DataFrame:
    """Sale lines with sale_date, gross and month, one output row per arriving line."""
    return (lines.where(is_sale())
            .withColumn("sale_date", parse_sale_date("sls_dte_nbr"))
            .withColumn("gross", gross())
            .withColumn("month", month_name("sale_date")))


def late_arrivals(lines: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Per store: lines received ``min_lag_days`` or more after their sale date."""
    lag = F.datediff(F.to_date("rcvd_ts"), parse_sale_date("sls_dte_nbr"))
    return (lines.select("phrmcy_nbr", lag.alias("lag_days"))
            .where(F.col("lag_days") >= min_lag_days)
            .groupBy(F.col("phrmcy_nbr").alias("store_id"))
            .agg(F.count(F.lit(1)).alias("late_lines"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))


def store_day_voids(lines: DataFrame) -> DataFrame:
    """Void and anomaly lines per store and sale day (the day may be null)."""
    return (lines.where(class_filter("void") | class_filter("anomaly"))
            .groupBy(F.col("phrmcy_nbr").alias("store_id"),
                     parse_sale_date("sls_dte_nbr").alias("sale_date"))
            .agg(F.count_if(is_class("void")).alias("voids"),
                 F.count_if(is_class("anomaly")).alias("anomalies")))


# Sinks -----------------------------------------------------------------------

def finished(spark: SparkSession, sink: str, kind: str) -> list[int]:
    """Numbers of the completely written ``<sink>/<kind>=<number>`` folders, ascending."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{sink}/{kind}=*/_SUCCESS")
    markers = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(marker.getPath().getParent().getName().split("=")[1]) for marker in markers)


def run_upserts(aggregates: DataFrame, sink: str, checkpoint: str, keys: Sequence[str],
                name: str | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Run ``aggregates`` to the end of the available input, upserting changed rows.

    Each micro-batch's changed rows go to ``<sink>/epoch=<batch id>``,
    replaced if that batch runs again after a restart.  Every ``snapshot_every``
    batches the whole table follows as ``<sink>/snapshot=<batch id>``.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")
        if (epoch_id + 1) % snapshot_every == 0:
            read_upserts(batch.sparkSession, sink, keys, epoch_id).write.mode("overwrite").parquet(f"{sink}/snapshot={epoch_id}")

    writer = (aggregates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_upserts(spark: SparkSession, sink: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The current table of an upsert log: the latest row per key, from the last snapshot and the batches after it.

    With ``before``, snapshots of that batch and later ones are not used.
    """
    start = max((n for n in finished(spark, sink, "snapshot") if before is None or n < before), default=-1)
    epochs = [f"{sink}/epoch={n}" for n in finished(spark, sink, "epoch") if n > start]
    parts = [spark.read.option("basePath", sink).parquet(*epochs)] if epochs else []
    if start >= 0:
        parts.append(spark.read.parquet(f"{sink}/snapshot={start}").withColumn("epoch", F.lit(start)))
    log = reduce(DataFrame.unionByName, parts)
    values = [c for c in log.columns if c not in set(keys) | {"epoch"}]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_append(rows: DataFrame, sink: str, checkpoint: str,
               name: str | None = None) -> StreamingQuery:
    """Append ``rows`` to Parquet files at ``sink`` exactly once, to the end of the input."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def date_text(date: Column) -> Column:
    """A date as text that is never null, so that missing dates match each other."""
    return F.coalesce(date.cast("string"), F.lit("none"))


def run_distinct(lines: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct line once, in whatever order copies arrive.

    Copies share their receipt time, so a micro-batch is compared only with the
    stored lines of the receipt dates it holds, and reads no others; there is no
    state to outgrow memory and no line is ever too late.  A batch that runs again after a
    restart replaces its own files and ignores them in the comparison.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select(*RAW_COLUMNS).distinct().withColumn("rcvd_date", F.to_date("rcvd_ts"))
        if epoch_id and path_exists(spark, sink):
            # The dates are few; named in the filter, they let Spark leave the files of all other dates unread.
            dates = [row.day for row in batch.select(date_text(F.to_date("rcvd_ts")).alias("day")).distinct().collect()]
            stored = (spark.read.schema(StructType([*fresh.schema.fields, StructField("epoch", LongType())]))
                      .parquet(sink).where((F.col("epoch") < epoch_id) & date_text(F.col("rcvd_date")).isin(dates)))
            same = reduce(and_, (fresh[name].eqNullSafe(stored[name]) for name in RAW_COLUMNS))
            fresh = fresh.join(stored, same, "left_anti")
        # Each date's lines come together, or every task would write a file for every date.
        (fresh.hint("rebalance", F.col("rcvd_date")).write.mode("overwrite").partitionBy("rcvd_date")
         .parquet(f"{sink}/epoch={epoch_id}"))

    return (lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def complete_type_counts(current: DataFrame) -> DataFrame:
    """All five classes from a running type-count table, zeros included."""
    spark = current.sparkSession
    labels = spark.createDataFrame([(c, i) for i, c in enumerate(CLASSES)], "type string, _ord int")
    return (labels.join(current, "type", "left")
            .select("type", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "_ord")
            .orderBy("_ord").drop("_ord"))


# Silent stores -----------------------------------------------------------------

def reporting_spells(seen: DataFrame, hours: int) -> DataFrame:
    """``store_id, first_ts, last_ts``: spells in which a store's lines arrive at most ``hours`` apart.

    ``seen`` has the same columns; its rows may overlap and come in any order.
    """
    order = Window.partitionBy("store_id").orderBy("first_ts", "last_ts")
    before = F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (F.col("first_ts") - F.expr(f"INTERVAL {hours} HOURS") > before), 1).otherwise(0)
    return (seen.withColumn("starts", starts).withColumn("spell", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("store_id", "spell").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).drop("spell"))


def silent_stores(spells: DataFrame, hours: int) -> DataFrame:
    """``store_id, silent_since, resumed_at``: every pause between spells, and those that last until now.

    Now is the latest arrival of any store's lines.
    """
    latest = spells.agg(F.max("last_ts").alias("latest")).scalar()
    following = F.lead("first_ts").over(Window.partitionBy("store_id").orderBy("first_ts"))
    return (spells.select("store_id", F.col("last_ts").alias("silent_since"), following.alias("resumed_at"))
            .where(F.col("resumed_at").isNotNull() | (latest - F.expr(f"INTERVAL {hours} HOURS") > F.col("silent_since"))))


def run_silence_alerts(lines: DataFrame, sink: str, checkpoint: str, hours: int = 72) -> StreamingQuery:
    """Keep a table of silent stores up to date, to the end of the available input.

    After each micro-batch ``<sink>/alerts/epoch=<batch id>`` holds all silences known
    so far, among them those of stores that may never send again: other stores' lines
    show that time has passed.  The state is a few spells per store, written as a
    whole, so lines may arrive in any order and a batch that runs again
    changes nothing.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # Lines of one store within half the time belong together, also where clocks change; a busy store shrinks before the shuffle.
        stretch = F.floor(F.unix_seconds(F.col("rcvd_ts").cast("timestamp")) / (hours * 1800))
        seen = (batch.where("phrmcy_nbr IS NOT NULL AND rcvd_ts IS NOT NULL").groupBy(F.col("phrmcy_nbr").alias("store_id"), stretch)
                .agg(F.min("rcvd_ts").alias("first_ts"), F.max("rcvd_ts").alias("last_ts")).select("store_id", "first_ts", "last_ts"))
        earlier = [n for n in finished(spark, f"{sink}/spells", "epoch") if n < epoch_id]
        if earlier:
            seen = seen.unionByName(spark.read.parquet(f"{sink}/spells/epoch={earlier[-1]}"))
        reporting_spells(seen, hours).write.mode("overwrite").parquet(f"{sink}/spells/epoch={epoch_id}")
        silent_stores(spark.read.parquet(f"{sink}/spells/epoch={epoch_id}"), hours).write.mode("overwrite").parquet(f"{sink}/alerts/epoch={epoch_id}")

    return lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# Reference SQL: which stores are silent once all lines have arrived.

SILENT_STORES_SQL = """
WITH seen AS (SELECT phrmcy_nbr AS store_id, rcvd_ts AS silent_since,
                     lead(rcvd_ts) OVER (PARTITION BY phrmcy_nbr ORDER BY rcvd_ts) AS resumed_at FROM pos_trans)
SELECT * FROM seen
WHERE coalesce(resumed_at, (SELECT MAX(rcvd_ts) FROM pos_trans)) > silent_since + INTERVAL 72 HOURS
"""
