"""Monthly sales as they were known on any earlier day.

Late lines keep changing months that were reported long ago.  The history has a
version of each store's month for every day on which lines for it arrived, valid
until the next one, so a report of last spring can be made again as it stood then.
New receipt days extend the history from the history itself: the difference
between two versions is what arrived in between, and no old line is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import year_month
from tillroll.plans.sql_parts import SALES_CTE

MONTH = ["store_id", "year_month"]


def receipts(sales: DataFrame) -> DataFrame:
    """Sale lines and gross per store, calendar month and day of arrival; lines without a valid sale date are left out."""
    return (sales.where("sale_date IS NOT NULL AND rcvd_ts IS NOT NULL")
            .groupBy(F.col("phrmcy_nbr").alias("store_id"), year_month("sale_date").alias("year_month"), F.to_date("rcvd_ts").alias("received"))
            .agg(F.count("*").alias("lines"), F.sum("gross").cast("decimal(38,2)").alias("gross")))


def sales_history(received: DataFrame) -> DataFrame:
    """``store_id, year_month, known_from, known_to, lines, gross``: every version of each month.

    A store's month has at most one version per day, so no task sorts more than that for one key.
    """
    days = Window.partitionBy(*MONTH).orderBy("received")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return received.select(
        *MONTH, F.col("received").alias("known_from"), F.date_sub(F.lead("received").over(days), 1).alias("known_to"),
        F.sum("lines").over(so_far).alias("lines"), F.sum("gross").over(so_far).cast("decimal(38,2)").alias("gross"))


def extended_history(history: DataFrame, sales: DataFrame) -> DataFrame:
    """``history`` with further receipt days, each given once and whole, in any order."""
    versions = Window.partitionBy(*MONTH).orderBy("known_from")
    known = history.select(*MONTH, F.col("known_from").alias("received"),
                           (F.col("lines") - F.lag("lines", 1, 0).over(versions)).alias("lines"),
                           (F.col("gross") - F.coalesce(F.lag("gross").over(versions), F.lit(0).cast("decimal(38,2)"))).alias("gross"))
    both = known.unionByName(receipts(sales)).groupBy(*MONTH, "received").agg(
        F.sum("lines").alias("lines"), F.sum("gross").cast("decimal(38,2)").alias("gross"))
    return sales_history(both)


def months_as_of(history: DataFrame, day: str) -> DataFrame:
    """``store_id, year_month, lines, gross`` as they were known at the end of ``day``."""
    as_of = F.lit(day).cast("date")
    return (history.where((F.col("known_from") <= as_of) & (F.col("known_to").isNull() | (F.col("known_to") >= as_of)))
            .select(*MONTH, "lines", "gross"))


# Reference SQL: what the history returns.

SALES_RESTATEMENT_HISTORY_SQL = f"""
WITH {SALES_CTE},
days AS (SELECT DISTINCT phrmcy_nbr, strftime(sale_date, '%Y-%m') AS ym, CAST(rcvd_ts AS DATE) AS day FROM sales WHERE sale_date IS NOT NULL)
SELECT d.phrmcy_nbr AS store_id, d.ym AS year_month, d.day AS known_from,
       CAST((SELECT MIN(n.day) FROM days n WHERE n.phrmcy_nbr = d.phrmcy_nbr AND n.ym = d.ym AND n.day > d.day) - 1 AS DATE) AS known_to,
       COUNT(*) AS lines, CAST(SUM(s.gross) AS DECIMAL(38,2)) AS gross
FROM days d JOIN sales s ON s.phrmcy_nbr = d.phrmcy_nbr AND strftime(s.sale_date, '%Y-%m') = d.ym AND CAST(s.rcvd_ts AS DATE) <= d.day
GROUP BY ALL
"""
