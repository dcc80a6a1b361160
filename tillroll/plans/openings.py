"""What a new store takes from the stores around it.

For every opening, the gross of the stores in its ZIP prefix over the eight weeks
after it is set against the eight weeks before, and the same ratio of all other
stores removes season and trend.  Only stores open through all sixteen weeks count.

A store's day counts for a whole range of possible opening days: those that have it
within their eight weeks and find the store open.  Its gross is added where
the range starts and taken off where it ends, so running totals over the calendar
give every opening day's sums at once, without joining days to openings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.sql_parts import SALES_CTE
from tillroll.session import materialize

WEEKS = 8


def opening_days(phrmcy_master: DataFrame, phrmcy_dates: DataFrame) -> DataFrame:
    """``zip3, day, openings`` for stores that opened in a known ZIP prefix; those closed before they opened never did."""
    return (phrmcy_master.where("zip_3_cd IS NOT NULL").select("phrmcy_nbr", F.col("zip_3_cd").alias("zip3"))
            .join(phrmcy_dates, "phrmcy_nbr").where("open_dte IS NOT NULL AND (close_dte IS NULL OR close_dte >= open_dte)")
            .groupBy("zip3", F.col("open_dte").alias("day")).agg(F.count("*").alias("openings")))


def opening_effects(sales: DataFrame, phrmcy_master: DataFrame, phrmcy_dates: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """One row per ZIP prefix and day with openings: gross near it and elsewhere, before and after, and the effect in percent.

    Returns ``zip3, open_date, openings, near_before, near_after,
    control_before, control_after, effect_pct``, for openings with sales near them
    before, and elsewhere before and after.  A missing date sets a store no limit.
    """
    span = 7 * weeks
    store_days = (sales.where("sale_date IS NOT NULL").groupBy("phrmcy_nbr", F.col("sale_date").alias("sold"))
                  .agg(F.sum("gross").cast("decimal(38,2)").alias("gross")))
    stores = (phrmcy_master.where("zip_3_cd IS NOT NULL").select("phrmcy_nbr", F.col("zip_3_cd").alias("zip3"))
              .join(phrmcy_dates.select("phrmcy_nbr", "open_dte", "close_dte"), "phrmcy_nbr", "left"))
    dated = store_days.join(stores, "phrmcy_nbr")
    nothing = F.lit(0).cast("decimal(38,2)")

    def changes(first: Column, last: Column, name: str) -> list[Column]:
        """Where the store's day starts and stops to count, if the store is open that long."""
        start = F.greatest(first, F.date_add("open_dte", span))
        end = F.least(last, F.date_sub("close_dte", span - 1))
        counts = start <= end
        return [F.struct(F.when(counts, day).alias("day"), *[(amount if own == name else nothing).alias(own) for own in ("before", "after")])
                for day, amount in ((start, F.col("gross")), (F.date_add(end, 1), -F.col("gross")))]

    parts = changes(F.date_add("sold", 1), F.date_add("sold", span), "before") + changes(F.date_sub("sold", span - 1), F.col("sold"), "after")
    steps = (dated.select("zip3", F.explode(F.array(*parts)).alias("step")).select("zip3", "step.*").where("day IS NOT NULL")
             .groupBy("zip3", "day").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    # One row per ZIP prefix and calendar day from here on.
    steps = materialize(steps)
    openings = opening_days(phrmcy_master, phrmcy_dates)

    def running(changed: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
        """The running totals of ``changed`` on the days of ``asked``."""
        so_far = Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return (changed.unionByName(asked, allowMissingColumns=True)
                .withColumns({name: F.coalesce(F.sum(name).over(so_far), nothing).cast("decimal(38,2)") for name in ("before", "after")})
                .where("asked"))

    near = running(steps, openings.withColumn("asked", F.lit(True)), ["zip3"])
    whole = running(steps.groupBy("day").agg(F.sum("before").alias("before"), F.sum("after").alias("after")),
                    openings.select("day").distinct().withColumn("asked", F.lit(True)), [])
    both = near.join(whole.select("day", F.col("before").alias("all_before"), F.col("after").alias("all_after")), "day").select(
        "zip3", F.col("day").alias("open_date"), "openings", F.col("before").alias("near_before"), F.col("after").alias("near_after"),
        (F.col("all_before") - F.col("before")).cast("decimal(38,2)").alias("control_before"),
        (F.col("all_after") - F.col("after")).cast("decimal(38,2)").alias("control_after"))
    ratio = [F.col(f"{who}_after").cast("double") / F.col(f"{who}_before").cast("double") for who in ("near", "control")]
    return both.where("near_before > 0 AND control_before > 0 AND control_after > 0").withColumn("effect_pct", 100 * (ratio[0] / ratio[1] - 1))


# Reference SQL: what the comparison returns.

OPENING_CANNIBALISATION_SQL = f"""
WITH {SALES_CTE},
stores AS (SELECT m.phrmcy_nbr, m.zip_3_cd AS zip3, d.open_dte, d.close_dte
           FROM phrmcy_master m LEFT JOIN phrmcy_dates d USING (phrmcy_nbr) WHERE m.zip_3_cd IS NOT NULL),
openings AS (SELECT zip3, open_dte AS d, COUNT(*) AS openings FROM stores
             WHERE open_dte IS NOT NULL AND coalesce(close_dte >= open_dte, TRUE) GROUP BY ALL),
days AS (SELECT phrmcy_nbr, sale_date, SUM(gross) AS gross FROM sales WHERE sale_date IS NOT NULL GROUP BY ALL),
sums AS (SELECT o.zip3, o.d, o.openings, s.zip3 = o.zip3 AS near, x.sale_date < o.d AS early, SUM(x.gross) AS gross
         FROM openings o JOIN days x ON x.sale_date BETWEEN o.d - 56 AND o.d + 55
         JOIN stores s ON s.phrmcy_nbr = x.phrmcy_nbr AND coalesce(s.open_dte <= o.d - 56, TRUE) AND coalesce(s.close_dte >= o.d + 55, TRUE)
         GROUP BY ALL),
wide AS (SELECT zip3, d AS open_date, openings,
                {", ".join(f"CAST(coalesce(SUM(gross) FILTER ({near} AND {early}), 0) AS DECIMAL(38,2)) AS {name}" for name, near, early in (
                    ("near_before", "near", "early"), ("near_after", "near", "NOT early"),
                    ("control_before", "NOT near", "early"), ("control_after", "NOT near", "NOT early")))}
         FROM sums GROUP BY ALL)
SELECT *, 100 * ((CAST(near_after AS DOUBLE) / CAST(near_before AS DOUBLE))
                 / (CAST(control_after AS DOUBLE) / CAST(control_before AS DOUBLE)) - 1) AS effect_pct
FROM wide WHERE near_before > 0 AND control_before > 0 AND control_after > 0
"""
