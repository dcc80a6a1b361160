"""Sales seen against the calendar: when stores were open, and when they sent nothing.

Register lines are first reduced to one row per store and month, or per store
and day.  A store is open from its opening to its closing date, both included;
a missing date sets no limit, and a store without a row in the table of dates
was never open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_sale_date, year_month
from tillroll.operators.scalars import scalar
from tillroll.plans.sql_parts import SALE_DATE, SALES_CTE
from tillroll.session import materialize


def calendar_months(sales: DataFrame) -> DataFrame:
    """Exact gross per store and calendar month (its first day), over lines with a valid date."""
    return (sales.where(F.col("sale_date").isNotNull())
            .groupBy("phrmcy_nbr", F.trunc("sale_date", "month").alias("first_day")).agg(F.sum("gross").alias("gross")))


def _open_within(first: Column, last: Column) -> Column:
    """Whether a store was open on at least one day from ``first`` to ``last``."""
    opened, closed = F.col("open_dte"), F.col("close_dte")
    return ((F.coalesce(opened <= last, F.lit(True))) & F.coalesce(closed >= first, F.lit(True))
            & F.coalesce(opened <= closed, F.lit(True)))


def comparable_store_growth(sales: DataFrame, phrmcy_dates: DataFrame) -> DataFrame:
    """Gross per month against the same month a year before, over stores open from the one to the other.

    Returns ``year_month, stores, gross, prior_gross, growth_pct`` for the months in which both have sales.
    """
    nothing = F.lit(None).cast("decimal(38,2)")
    own = calendar_months(sales).select("phrmcy_nbr", F.explode(F.array(
        F.struct(F.col("first_day").alias("month"), F.col("gross").cast("decimal(38,2)").alias("gross"), nothing.alias("prior_gross")),
        F.struct(F.add_months("first_day", 12).alias("month"), nothing.alias("gross"),
                 F.col("gross").cast("decimal(38,2)").alias("prior_gross")))).alias("part")).select("phrmcy_nbr", "part.*")
    open_all_year = (F.coalesce(F.col("open_dte") <= F.add_months("month", -12), F.lit(True))
                     & F.coalesce(F.col("close_dte") >= F.last_day("month"), F.lit(True)))
    per_store = (own.join(phrmcy_dates, "phrmcy_nbr").where(open_all_year)
                 .groupBy("month", "phrmcy_nbr").agg(F.sum("gross").alias("gross"), F.sum("prior_gross").alias("prior_gross")))
    return (per_store.groupBy("month")
            .agg(F.count(F.lit(1)).alias("stores"), F.sum("gross").alias("gross"), F.sum("prior_gross").alias("prior_gross"))
            .where("gross IS NOT NULL AND prior_gross IS NOT NULL")
            .select(year_month("month").alias("year_month"), "stores", "gross", "prior_gross",
                    (100 * (F.col("gross") - F.col("prior_gross")).cast("double")
                     / F.col("prior_gross").cast("double")).alias("growth_pct")))


def store_open_month_averages(sales: DataFrame, phrmcy_master: DataFrame, phrmcy_dates: DataFrame) -> DataFrame:
    """Average monthly gross per store, where a month without sales is a zero if the store was open.

    Counts the months in which any store sold something.  Returns ``store_id,
    store_name, months, zero_months, gross, avg_sales`` for stores with sales.
    """
    months = materialize(calendar_months(sales))
    # One entry per calendar month, however many lines there are.
    covered = scalar(months.agg(F.collect_set("first_day").alias("covered")), "covered")
    in_month = _open_within(F.col("first_day"), F.last_day("first_day"))
    dates = phrmcy_dates.select("phrmcy_nbr", "open_dte", "close_dte", F.lit(True).alias("_known"))
    per_store = (months.join(dates, "phrmcy_nbr", "left")
                 .groupBy("phrmcy_nbr", "open_dte", "close_dte", "_known")
                 .agg(F.count(F.lit(1)).alias("_sold"), F.sum("gross").cast("decimal(38,2)").alias("gross"),
                      F.count_if(in_month & F.col("_known")).alias("_sold_open")))
    open_months = F.size(F.filter("_covered", lambda day: _open_within(day, F.last_day(day))))
    zeros = F.when(F.col("_known"), open_months).otherwise(0).cast("long") - F.col("_sold_open")
    stores = phrmcy_master.select("phrmcy_nbr", F.col("phrmcy_nam").alias("store_name"))
    return (per_store.withColumn("_covered", covered).withColumn("zero_months", zeros)
            .withColumn("months", F.col("_sold") + F.col("zero_months")).join(stores, "phrmcy_nbr")
            .select(F.col("phrmcy_nbr").alias("store_id"), "store_name", "months", "zero_months", "gross",
                    (F.col("gross").cast("double") / F.col("months")).alias("avg_sales")))


def store_reporting_gaps(pos_trans: DataFrame, phrmcy_master: DataFrame) -> DataFrame:
    """Runs of days without any register line between two days on which a store sent some.

    ``chain_silent_days`` counts the days of a gap on which no store sent anything.
    """
    days = materialize(pos_trans.select("phrmcy_nbr", parse_sale_date().alias("day")).where("day IS NOT NULL").distinct())
    # One row per calendar day, numbered: the numbers of two days tell how many reported days lie between.
    numbered = days.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    by_store = Window.partitionBy("phrmcy_nbr").orderBy("day")
    stores = phrmcy_master.select("phrmcy_nbr").distinct()
    return (days.join(stores, "phrmcy_nbr", "left_semi").join(numbered, "day")
            .withColumn("before", F.lag("day").over(by_store)).withColumn("number_before", F.lag("number").over(by_store))
            .withColumn("days", (F.datediff("day", "before") - 1).cast("long")).where("days > 0")
            .select(F.col("phrmcy_nbr").alias("store_id"), F.date_add("before", 1).alias("gap_start"),
                    F.date_sub("day", 1).alias("gap_end"), "days",
                    (F.col("days") - (F.col("number") - F.col("number_before") - 1)).alias("chain_silent_days")))


# Reference SQL: what each analysis returns.

_MONTHS = f"""{SALES_CTE},
months AS (SELECT phrmcy_nbr, date_trunc('month', sale_date)::DATE AS m, SUM(gross) AS gross
           FROM sales WHERE sale_date IS NOT NULL GROUP BY ALL)"""

COMPARABLE_STORE_GROWTH_SQL = f"""
WITH {_MONTHS},
wanted AS (SELECT DISTINCT m FROM months WHERE (m - INTERVAL 1 YEAR)::DATE IN (SELECT m FROM months)),
comparable AS (
    SELECT w.m, d.phrmcy_nbr FROM wanted w, phrmcy_dates d
    WHERE (open_dte IS NULL OR open_dte <= w.m - INTERVAL 1 YEAR) AND (close_dte IS NULL OR close_dte >= last_day(w.m))),
per_store AS (
    SELECT c.m, c.phrmcy_nbr, n.gross, p.gross AS prior_gross
    FROM comparable c LEFT JOIN months n ON n.phrmcy_nbr = c.phrmcy_nbr AND n.m = c.m
    LEFT JOIN months p ON p.phrmcy_nbr = c.phrmcy_nbr AND p.m = (c.m - INTERVAL 1 YEAR)::DATE
    WHERE n.gross IS NOT NULL OR p.gross IS NOT NULL)
SELECT strftime(m, '%Y-%m') AS year_month, COUNT(*) AS stores, CAST(SUM(gross) AS DECIMAL(38,2)) AS gross,
       CAST(SUM(prior_gross) AS DECIMAL(38,2)) AS prior_gross,
       100 * CAST(SUM(gross) - SUM(prior_gross) AS DOUBLE) / CAST(SUM(prior_gross) AS DOUBLE) AS growth_pct
FROM per_store GROUP BY m HAVING COUNT(gross) > 0 AND COUNT(prior_gross) > 0
"""

STORE_OPEN_MONTH_AVERAGES_SQL = f"""
WITH {_MONTHS},
covered AS (SELECT DISTINCT m FROM months),
counted AS (
    SELECT s.phrmcy_nbr, s.phrmcy_nam, c.m, n.gross
    FROM phrmcy_master s CROSS JOIN covered c
    LEFT JOIN months n ON n.phrmcy_nbr = s.phrmcy_nbr AND n.m = c.m
    LEFT JOIN phrmcy_dates d ON d.phrmcy_nbr = s.phrmcy_nbr
    WHERE n.gross IS NOT NULL OR (
        d.phrmcy_nbr IS NOT NULL AND (open_dte IS NULL OR close_dte IS NULL OR open_dte <= close_dte)
        AND (open_dte IS NULL OR open_dte <= last_day(c.m)) AND (close_dte IS NULL OR close_dte >= c.m)))
SELECT phrmcy_nbr AS store_id, phrmcy_nam AS store_name, COUNT(*) AS months, COUNT(*) - COUNT(gross) AS zero_months,
       CAST(SUM(gross) AS DECIMAL(38,2)) AS gross, CAST(SUM(gross) AS DOUBLE) / COUNT(*) AS avg_sales
FROM counted GROUP BY phrmcy_nbr, phrmcy_nam HAVING COUNT(gross) > 0
"""

STORE_REPORTING_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT phrmcy_nbr, {SALE_DATE} AS day FROM pos_trans WHERE {SALE_DATE} IS NOT NULL),
pairs AS (SELECT phrmcy_nbr, lag(day) OVER (PARTITION BY phrmcy_nbr ORDER BY day) AS before, day FROM days),
reported AS (SELECT DISTINCT day AS any_day FROM days)
SELECT phrmcy_nbr AS store_id, before + 1 AS gap_start, day - 1 AS gap_end, CAST(day - before - 1 AS BIGINT) AS days,
       CAST(day - before - 1 - COUNT(any_day) AS BIGINT) AS chain_silent_days
FROM pairs LEFT JOIN reported ON any_day > before AND any_day < day
WHERE day - before > 1 AND phrmcy_nbr IN (SELECT phrmcy_nbr FROM phrmcy_master)
GROUP BY phrmcy_nbr, before, day
"""
