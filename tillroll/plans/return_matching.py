"""Charging returned units to the days on which they were sold, oldest first.

Units are laid out on a line for each store and product: sold units in order of
their days, and under them the returned units that find a sale.  Where a stretch
of the one lies over a stretch of the other, those units belong together.  All is
done with running totals over days; lines are never paired with lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.classify import is_sale
from tillroll.functions.dates import parse_sale_date
from tillroll.plans.sql_parts import SALE, SALE_DATE

KEY = ["store_id", "product_id"]


def unit_days(pos_trans: DataFrame) -> DataFrame:
    """Units sold and returned per store, product and day; lines without a valid date are left out."""
    returned = (F.col("ext_sls_amt") < 0) & (F.col("sls_qty") != 0)
    units = F.abs(F.col("sls_qty").cast("bigint"))
    return (pos_trans.where(is_sale() | returned).withColumn("day", parse_sale_date("sls_dte_nbr")).where("day IS NOT NULL")
            .groupBy(F.col("phrmcy_nbr").alias("store_id"), F.col("prod_nbr").alias("product_id"), "day")
            .agg(F.coalesce(F.sum(F.when(is_sale(), units)), F.lit(0)).alias("sold"),
                 F.coalesce(F.sum(F.when(returned, units)), F.lit(0)).alias("returned")))


def returns_matched_to_sales(days: DataFrame) -> DataFrame:
    """``store_id, product_id, return_date, sale_date, units``; units that no earlier sale covers have a null ``sale_date``.

    A store's product has a row per day here, so no task sorts more than the calendar for one key.
    """
    by_day = Window.partitionBy(*KEY).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.select(*KEY, "day", "sold", "returned", F.sum("sold").over(so_far).alias("all_sold"), F.sum("returned").over(so_far).alias("all_returned"))
    # Returns beyond all units sold so far stay unmatched for good.
    lost = totals.withColumn("lost", F.greatest(F.max(F.col("all_returned") - F.col("all_sold")).over(so_far), F.lit(0)))
    known = lost.withColumn("unmatched", F.col("lost") - F.lag("lost", 1, 0).over(by_day))
    no_day = F.lit(None).cast("date")
    ends = known.select(*KEY, F.explode(F.array(
        F.struct(F.when(F.col("sold") > 0, F.col("all_sold")).alias("at"), F.col("day").alias("sale_date"), no_day.alias("return_date"), F.lit(False).alias("apart")),
        F.struct(F.when(F.col("returned") > F.col("unmatched"), F.col("all_returned") - F.col("lost")).alias("at"), no_day.alias("sale_date"),
                 F.col("day").alias("return_date"), F.lit(False).alias("apart")),
        F.struct(F.when(F.col("unmatched") > 0, F.col("unmatched")).alias("at"), no_day.alias("sale_date"), F.col("day").alias("return_date"),
                 F.lit(True).alias("apart")))).alias("end")).select(*KEY, "end.*").where("at IS NOT NULL")
    # From the last unit back, each stretch belongs to the sale and the return that end next.
    back = Window.partitionBy(*KEY, "apart").orderBy(F.desc("at"))
    onwards = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = ends.select(
        *KEY, F.when(F.col("apart"), F.col("return_date")).otherwise(F.last("return_date", True).over(onwards)).alias("return_date"),
        F.when(~F.col("apart"), F.last("sale_date", True).over(onwards)).alias("sale_date"),
        F.when(F.col("apart"), F.col("at")).otherwise(F.col("at") - F.lead("at", 1, 0).over(back)).alias("units"))
    return stretches.where("return_date IS NOT NULL AND units > 0")


# Reference SQL: what the matching returns, from overlaps of unit ranges.

RETURNS_MATCHED_TO_SALES_SQL = f"""
WITH days AS (
    SELECT phrmcy_nbr AS s, prod_nbr AS p, {SALE_DATE} AS d, coalesce(SUM(abs(sls_qty)) FILTER {SALE}, 0) AS sold,
           coalesce(SUM(abs(sls_qty)) FILTER (ext_sls_amt < 0 AND sls_qty != 0), 0) AS back
    FROM pos_trans WHERE {SALE_DATE} IS NOT NULL AND ({SALE} OR (ext_sls_amt < 0 AND sls_qty != 0)) GROUP BY ALL),
sums AS (SELECT *, SUM(sold) OVER w AS so, SUM(back) OVER w AS re FROM days WINDOW w AS (PARTITION BY s, p ORDER BY d)),
lost AS (SELECT *, greatest(MAX(re - so) OVER (PARTITION BY s, p ORDER BY d), 0) AS lo FROM sums),
known AS (SELECT *, lo - lag(lo, 1, 0) OVER (PARTITION BY s, p ORDER BY d) AS un FROM lost)
SELECT r.s AS store_id, r.p AS product_id, r.d AS return_date, b.d AS sale_date,
       CAST(least(r.re - r.lo, b.so) - greatest(r.re - r.lo - r.back + r.un, b.so - b.sold) AS BIGINT) AS units
FROM known r JOIN known b ON r.s = b.s AND r.p = b.p
WHERE least(r.re - r.lo, b.so) > greatest(r.re - r.lo - r.back + r.un, b.so - b.sold)
UNION ALL SELECT s, p, d, NULL, CAST(un AS BIGINT) FROM known WHERE un > 0
"""
