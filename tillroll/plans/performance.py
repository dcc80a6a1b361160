"""Monthly revenue and store performance.

Store-months are summed per store number and month name.  Averages per store
*name* follow the chain's reporting habit: namesake stores merge, and the mean
runs over all their store-months.  State and ZIP prefix of a name come from
its lowest store number among the stores that have sales.  Cohorts are the
names strictly above (top) or below (bottom) an exact quantile of those
averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, year_month
from tillroll.operators.quantiles import approx_quantile_scalar, quantiles, strict_cut
from tillroll.operators.scalars import attach
from tillroll.plans.sql_parts import CATEGORIES_CTE, SALES_CTE, STORE_AVGS_CTE, STORE_MONTHS_CTE
from tillroll.session import materialize

AVG_COLUMNS = ("avg_sales", "store_name", "state", "zip3")


def monthly_store_averages(store_months: DataFrame) -> DataFrame:
    """Median and mean store gross per month name: month, median, mean."""
    return monthly_sales_summary(store_months).select("month", "median", "mean")


def monthly_sales_summary(store_months: DataFrame) -> DataFrame:
    """Per month: median, mean, exact total, store count and month_index, in calendar order."""
    store_months = materialize(store_months)
    medians = quantiles(store_months, "gross", [0.5], groups=["month"], names=["median"], save_counts=False)
    sums = store_months.groupBy("month").agg(
        F.sum("gross").alias("total"), F.count("gross").alias("stores"))
    return (sums.join(medians.select("month", "median"), "month")
            .select("month", "median",
                    (F.col("total").cast("double") / F.col("stores")).alias("mean"),
                    "total", "stores", month_index("month").alias("month_index"))
            .orderBy("month_index"))


def store_avg_monthly_sales(store_months: DataFrame, phrmcy_master: DataFrame) -> DataFrame:
    """The rows of :func:`store_averages`, largest first."""
    return store_averages(store_months, phrmcy_master).orderBy(F.desc("avg_sales"), "store_name")


def store_averages(store_months: DataFrame, phrmcy_master: DataFrame) -> DataFrame:
    """Mean store-month gross per store name, with state and ZIP prefix, in no order.

    Store numbers missing from the master drop out; months without sales are
    absent, not zeros.
    """
    stores = phrmcy_master.select("phrmcy_nbr", "phrmcy_nam", "st_cd", "zip_3_cd")
    joined = store_months.join(stores, F.col("store_id") == F.col("phrmcy_nbr"))
    per_name = joined.groupBy(F.col("phrmcy_nam").alias("store_name")).agg(
        (F.sum("gross").cast("double") / F.count("gross")).alias("avg_sales"),
        F.min_by(F.struct(F.col("st_cd").alias("state"), F.col("zip_3_cd").alias("zip3")),
                 F.col("phrmcy_nbr")).alias("_where"))
    return per_name.select("avg_sales", "store_name", "_where.state", "_where.zip3")


def store_avg_monthly_sales_by_id(store_months: DataFrame, phrmcy_master: DataFrame) -> DataFrame:
    """Mean store-month gross per store number, so namesakes stay apart."""
    per_store = store_months.groupBy("store_id").agg(
        F.count("gross").alias("months"),
        (F.sum("gross").cast("double") / F.count("gross")).alias("avg_sales"))
    stores = phrmcy_master.select(F.col("phrmcy_nbr").alias("store_id"),
                                  F.col("phrmcy_nam").alias("store_name"),
                                  F.col("st_cd").alias("state"), F.col("zip_3_cd").alias("zip3"))
    return (per_store.join(stores, "store_id")
            .select("store_id", "store_name", "state", "zip3", "months", "avg_sales"))


def store_year_month_sales(sales: DataFrame) -> DataFrame:
    """Gross and sale lines per store and calendar year-month (years kept apart)."""
    return (sales.where(F.col("sale_date").isNotNull())
            .groupBy(F.col("phrmcy_nbr").alias("store_id"),
                     year_month("sale_date").alias("year_month"))
            .agg(F.sum("gross").alias("gross"), F.count(F.lit(1)).alias("lines")))


def store_month_over_month(store_year_months: DataFrame) -> DataFrame:
    """Each store-month's gross against the store's previous calendar month with sales.

    Input: :func:`store_year_month_sales`.  The window holds one row per
    store and month, so it stays small however many lines a store has.
    Columns: store_id, year_month, gross, prev_year_month, prev_gross,
    change (exact), pct_change (double, null without a previous month or
    when its gross is zero).
    """
    by_store = Window.partitionBy("store_id").orderBy("year_month")
    prev_gross = F.lag("gross").over(by_store)
    return (store_year_months
            .select("store_id", "year_month", "gross",
                    F.lag("year_month").over(by_store).alias("prev_year_month"),
                    prev_gross.alias("prev_gross"))
            .withColumn("change", F.col("gross") - F.col("prev_gross"))
            .withColumn("pct_change", F.try_divide(F.col("change").cast("double"),
                                                   F.col("prev_gross").cast("double")) * 100))


def top_stores(store_avgs: DataFrame, p: float = 0.9) -> DataFrame:
    """Names strictly above the exact quantile ``p`` of average monthly gross."""
    return (strict_cut(store_avgs, "avg_sales", p, "above")
            .select(*AVG_COLUMNS).orderBy(F.desc("avg_sales"), "store_name"))


def bottom_stores(store_avgs: DataFrame, p: float = 0.1) -> DataFrame:
    """Names strictly below the exact quantile ``p``, largest first."""
    return (strict_cut(store_avgs, "avg_sales", p, "below")
            .select(*AVG_COLUMNS).orderBy(F.desc("avg_sales"), "store_name"))


def approx_top_stores(store_avgs: DataFrame, p: float = 0.9,
                      buckets: int = 1000) -> DataFrame:
    """Names above an approximate quantile cut with rank error about m/buckets.

    The cut comes from mergeable sketches and per-bucket counts, so it costs
    two passes and no per-name ranking however many names there are.
    """
    store_avgs = materialize(store_avgs)
    cut = approx_quantile_scalar(store_avgs, "avg_sales", p, buckets=buckets)
    return (store_avgs.withColumn("cut", cut)
            .where(F.col("avg_sales") > F.col("cut"))
            .select(*AVG_COLUMNS, "cut").orderBy(F.desc("avg_sales"), "store_name"))


def cohort_by_state(cohort: DataFrame) -> DataFrame:
    """Cohort names per state (null state is one group): state, n."""
    return cohort.groupBy("state").agg(F.count(F.lit(1)).alias("n"))


def store_product_lines(sales: DataFrame) -> DataFrame:
    """Sale lines per store and product; the pre-aggregate for category mixes."""
    return sales.groupBy("phrmcy_nbr", "prod_nbr").agg(F.count(F.lit(1)).alias("lines"))


def cohort_category_mix(cohort: DataFrame, phrmcy_master: DataFrame, sales: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """Sale lines per category description for every master store named as a cohort name.

    All sale lines count, invalid dates and copies included; products whose
    chain to a category breaks drop out.  Largest first.
    """
    names = cohort.select(F.col("store_name").alias("_name")).distinct()
    cohort_stores = (phrmcy_master.join(names, F.col("phrmcy_nam") == F.col("_name"), "left_semi")
                     .select("phrmcy_nbr"))
    lines = store_product_lines(sales).join(cohort_stores, "phrmcy_nbr", "left_semi")
    return (lines.join(categories.select("prod_nbr", "cat_desc"), "prod_nbr")
            .groupBy(F.col("cat_desc").alias("category_desc"))
            .agg(F.sum("lines").alias("n"))
            .orderBy(F.desc("n"), "category_desc"))


def cohort_category_contrast(store_avgs: DataFrame, phrmcy_master: DataFrame, sales: DataFrame,
                             categories: DataFrame, top_p: float = 0.9, bottom_p: float = 0.1) -> DataFrame:
    """Each category's share of sale lines in the top and in the bottom cohort.

    ``lift`` is the top share over the bottom share.  Lines are counted once for
    both cohorts, as :func:`cohort_category_mix` counts them.
    """
    avgs = materialize(store_avgs.select("store_name", "avg_sales"))
    cuts = quantiles(avgs, "avg_sales", [bottom_p, top_p], names=["low", "high"], save_counts=False)
    names = (attach(avgs, cuts, "_cut").where("avg_sales > _cut.high OR avg_sales < _cut.low")
             .select(F.col("store_name").alias("_name"), F.expr("avg_sales > _cut.high").alias("_top")))
    stores = phrmcy_master.join(names, F.col("phrmcy_nam") == F.col("_name")).select("phrmcy_nbr", "_top")
    counts = (store_product_lines(sales).join(stores, "phrmcy_nbr")
              .join(categories.select("prod_nbr", "cat_desc"), "prod_nbr")
              .groupBy(F.col("cat_desc").alias("category_desc"))
              .agg(F.sum(F.when(F.col("_top"), F.col("lines")).otherwise(0)).alias("top_lines"),
                   F.sum(F.when(F.col("_top"), 0).otherwise(F.col("lines"))).alias("bottom_lines")))
    # One row per category from here on.
    every = Window.partitionBy()
    return (counts.withColumn("top_pct", F.try_divide(F.col("top_lines") * 100.0, F.sum("top_lines").over(every)))
            .withColumn("bottom_pct", F.try_divide(F.col("bottom_lines") * 100.0, F.sum("bottom_lines").over(every)))
            .withColumn("lift", F.try_divide("top_pct", "bottom_pct")))


# Reference SQL: what each monthly and performance report returns.

STORE_MONTH_SALES_SQL = f"""
WITH {STORE_MONTHS_CTE}
SELECT store_id, month, gross FROM store_months
"""

MONTHLY_STORE_AVERAGES_SQL = f"""
WITH {STORE_MONTHS_CTE}
SELECT month, median(CAST(gross AS DOUBLE)) AS median, CAST(SUM(gross) AS DOUBLE) / COUNT(*) AS mean
FROM store_months GROUP BY month
"""

MONTHLY_SALES_SUMMARY_SQL = f"""
WITH {STORE_MONTHS_CTE}
SELECT month, median(CAST(gross AS DOUBLE)) AS median,
       CAST(SUM(gross) AS DOUBLE) / COUNT(*) AS mean,
       CAST(SUM(gross) AS DECIMAL(38,2)) AS total, CAST(COUNT(*) AS BIGINT) AS stores,
       CAST(month(strptime('2016-' || month || '-01', '%Y-%b-%d')) AS INTEGER) AS month_index
FROM store_months GROUP BY month ORDER BY month_index
"""

STORE_AVG_MONTHLY_SALES_SQL = f"""
WITH {STORE_AVGS_CTE}
SELECT avg_sales, store_name, state, zip3 FROM store_avgs ORDER BY avg_sales DESC, store_name
"""

STORE_AVG_MONTHLY_SALES_BY_ID_SQL = f"""
WITH {STORE_MONTHS_CTE}
SELECT m.phrmcy_nbr AS store_id, m.phrmcy_nam AS store_name, m.st_cd AS state,
       m.zip_3_cd AS zip3, CAST(COUNT(*) AS BIGINT) AS months,
       CAST(SUM(sm.gross) AS DOUBLE) / COUNT(*) AS avg_sales
FROM store_months sm JOIN phrmcy_master m ON sm.store_id = m.phrmcy_nbr
GROUP BY m.phrmcy_nbr, m.phrmcy_nam, m.st_cd, m.zip_3_cd
"""

STORE_YEAR_MONTH_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT phrmcy_nbr AS store_id, strftime(sale_date, '%Y-%m') AS year_month,
       CAST(SUM(gross) AS DECIMAL(38,2)) AS gross, CAST(COUNT(*) AS BIGINT) AS lines
FROM sales WHERE sale_date IS NOT NULL GROUP BY store_id, year_month
"""


STORE_MONTH_OVER_MONTH_SQL = f"""
WITH {SALES_CTE},
     m AS (SELECT phrmcy_nbr AS store_id, strftime(sale_date, '%Y-%m') AS year_month,
                  CAST(SUM(gross) AS DECIMAL(38,2)) AS gross
           FROM sales WHERE sale_date IS NOT NULL GROUP BY store_id, year_month),
     l AS (SELECT store_id, year_month, gross,
                  lag(year_month) OVER (PARTITION BY store_id ORDER BY year_month) AS prev_year_month,
                  lag(gross) OVER (PARTITION BY store_id ORDER BY year_month) AS prev_gross
           FROM m)
SELECT store_id, year_month, gross, prev_year_month, prev_gross, gross - prev_gross AS change,
       CASE WHEN prev_gross <> 0
            THEN CAST(gross - prev_gross AS DOUBLE) / CAST(prev_gross AS DOUBLE) * 100 END
           AS pct_change
FROM l
"""


def _cohort_sql(p: float, op: str) -> str:
    return f"""
WITH {STORE_AVGS_CTE},
cut AS (SELECT quantile_cont(avg_sales, {p}) AS q FROM store_avgs),
cohort AS (SELECT avg_sales, store_name, state, zip3 FROM store_avgs, cut WHERE avg_sales {op} q)"""


TOP_STORES_SQL = _cohort_sql(0.9, ">") + """
SELECT * FROM cohort ORDER BY avg_sales DESC, store_name
"""

BOTTOM_STORES_SQL = _cohort_sql(0.1, "<") + """
SELECT * FROM cohort ORDER BY avg_sales DESC, store_name
"""

TOP_STORES_BY_STATE_SQL = _cohort_sql(0.9, ">") + """
SELECT state, CAST(COUNT(*) AS BIGINT) AS n FROM cohort GROUP BY state
"""

BOTTOM_STORES_BY_STATE_SQL = _cohort_sql(0.1, "<") + """
SELECT state, CAST(COUNT(*) AS BIGINT) AS n FROM cohort GROUP BY state
"""

_MIX = f""",
{CATEGORIES_CTE}
SELECT c.cat_desc AS category_desc, CAST(COUNT(*) AS BIGINT) AS n
FROM sales s
JOIN categories c ON s.prod_nbr = c.prod_nbr
WHERE s.phrmcy_nbr IN (SELECT m.phrmcy_nbr FROM phrmcy_master m
                       WHERE m.phrmcy_nam IN (SELECT store_name FROM cohort))
GROUP BY c.cat_desc ORDER BY n DESC, category_desc
"""

TOP_STORES_CATEGORY_MIX_SQL = _cohort_sql(0.9, ">") + _MIX
BOTTOM_STORES_CATEGORY_MIX_SQL = _cohort_sql(0.1, "<") + _MIX

COHORT_CATEGORY_CONTRAST_SQL = f"""
WITH {STORE_AVGS_CTE}, {CATEGORIES_CTE},
cuts AS (SELECT quantile_cont(avg_sales, 0.1) AS low, quantile_cont(avg_sales, 0.9) AS high FROM store_avgs),
lines AS (
    SELECT c.cat_desc, a.avg_sales > high AS top
    FROM sales s JOIN phrmcy_master m ON s.phrmcy_nbr = m.phrmcy_nbr
    JOIN store_avgs a ON m.phrmcy_nam = a.store_name JOIN categories c ON s.prod_nbr = c.prod_nbr, cuts
    WHERE a.avg_sales > high OR a.avg_sales < low),
counts AS (SELECT cat_desc AS category_desc, COUNT(*) FILTER (top) AS top_lines, COUNT(*) FILTER (NOT top) AS bottom_lines
           FROM lines GROUP BY cat_desc),
shares AS (SELECT *, 100.0::DOUBLE * top_lines / NULLIF(SUM(top_lines) OVER (), 0) AS top_pct,
                  100.0::DOUBLE * bottom_lines / NULLIF(SUM(bottom_lines) OVER (), 0) AS bottom_pct FROM counts)
SELECT *, top_pct / NULLIF(bottom_pct, 0) AS lift FROM shares
"""
