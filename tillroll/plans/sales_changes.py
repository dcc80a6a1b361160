"""Why a category's sales rose or fell from one month to the next.

The change of a product sold in both months splits without a rest: its change in
price counts at the mean of both volumes, its change in volume at the mean of both
prices.  Products that came or went change the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import year_month
from tillroll.operators.hierarchy import category_of_product
from tillroll.plans.sql_parts import CATEGORY_OF_PRODUCT_CTE, SALES_CTE


def sales_change_drivers(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """``year_month, category_id, gross, prior_gross, price_effect, volume_effect, range_effect``.

    One row per category sold in a calendar month or the one before, if both months
    have sales at all; products without a category form one of their own.
    The three effects add up to the change in gross.
    """
    months = (sales.where("sale_date IS NOT NULL").groupBy("prod_nbr", F.trunc("sale_date", "month").alias("month"))
              .agg(F.sum("gross").alias("gross"), F.sum(F.col("sls_qty").cast("bigint")).alias("units")))
    # Each month of a product stands for itself and as the month before the next, so no month is joined to another.
    roles = F.array(F.struct("month", F.lit(True).alias("now")), F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("now")))
    pairs = (months.select("prod_nbr", "gross", "units", F.explode(roles).alias("role")).groupBy("prod_nbr", "role.month")
             .agg(*[F.sum(F.when(F.col("role.now") == now, F.col(value))).alias(name) for name, value, now in (
                 ("gross", "gross", True), ("prior_gross", "gross", False), ("units", "units", True), ("prior_units", "units", False))]))
    price, prior_price = F.col("gross").cast("double") / F.col("units"), F.col("prior_gross").cast("double") / F.col("prior_units")
    stayed, zero = F.col("units").isNotNull() & F.col("prior_units").isNotNull(), F.lit(0).cast("decimal(38,2)")
    per_category = (pairs.join(category_of_product(categories), "prod_nbr", "left").groupBy("month", F.col("cat_cd").alias("category_id")).agg(
        F.sum("gross").alias("_gross"), F.sum("prior_gross").alias("_prior"),
        F.sum(F.when(stayed, (price - prior_price) * (F.col("units") + F.col("prior_units")) / 2).otherwise(0.0)).alias("price_effect"),
        F.sum(F.when(stayed, (F.col("units") - F.col("prior_units")) * (price + prior_price) / 2).otherwise(0.0)).alias("volume_effect"),
        F.sum(F.when(stayed, zero).otherwise(F.coalesce("gross", zero) - F.coalesce("prior_gross", zero))).cast("double").alias("range_effect")))
    # One row per category here, so a month's rows are few.
    whole_month = Window.partitionBy("month")
    return (per_category.withColumn("_both", F.max("_gross").over(whole_month).isNotNull() & F.max("_prior").over(whole_month).isNotNull()).where("_both")
            .select(year_month("month").alias("year_month"), "category_id",
                    *[F.coalesce(column, zero).cast("decimal(38,2)").alias(name) for column, name in (("_gross", "gross"), ("_prior", "prior_gross"))],
                    "price_effect", "volume_effect", "range_effect"))


# Reference SQL: each product's month joined to its month before.

SALES_CHANGE_DRIVERS_SQL = f"""
WITH {SALES_CTE}, {CATEGORY_OF_PRODUCT_CTE},
months AS (
    SELECT prod_nbr AS p, CAST(date_trunc('month', sale_date) AS DATE) AS m, SUM(gross) AS g, SUM(sls_qty) AS u, CAST(SUM(gross) AS DOUBLE) / SUM(sls_qty) AS a
    FROM sales WHERE sale_date IS NOT NULL GROUP BY ALL),
earlier AS (SELECT p, CAST(m + INTERVAL 1 MONTH AS DATE) AS m, g, u, a FROM months),
pairs AS (
    SELECT coalesce(n.p, e.p) AS prod_nbr, coalesce(n.m, e.m) AS m, n.g AS g1, e.g AS g0, n.u AS u1, e.u AS u0, n.a AS p1, e.a AS p0
    FROM months n FULL JOIN earlier e ON n.p IS NOT DISTINCT FROM e.p AND n.m = e.m)
SELECT strftime(m, '%Y-%m') AS year_month, cat_cd AS category_id,
       CAST(coalesce(SUM(g1), 0) AS DECIMAL(38,2)) AS gross, CAST(coalesce(SUM(g0), 0) AS DECIMAL(38,2)) AS prior_gross,
       coalesce(SUM((p1 - p0) * (u0 + u1) / 2), 0) AS price_effect, coalesce(SUM((u1 - u0) * (p0 + p1) / 2), 0) AS volume_effect,
       CAST(coalesce(SUM(g1) FILTER (g0 IS NULL), 0) - coalesce(SUM(g0) FILTER (g1 IS NULL), 0) AS DOUBLE) AS range_effect
FROM pairs LEFT JOIN category_of_product USING (prod_nbr)
WHERE m IN (SELECT m FROM months) AND m IN (SELECT m FROM earlier) GROUP BY m, cat_cd
"""
