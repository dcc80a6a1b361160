"""Gross sales by product and category, the gross distribution, and sketches.

All analyses start from the sale lines of
:func:`tillroll.plans.sales_base.gross_sales_lines`.  Lines are aggregated per
product (or store and product) before they meet the product master or the
hierarchy, which are small, fixed-size dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, month_name, parse_sale_date, year_month
from tillroll.operators.profile import PROFILE_PROBS, log_histogram, profile
from tillroll.operators.scalars import attach
from tillroll.plans.sql_parts import CATEGORIES_CTE, SALES_CTE, sale_date
from tillroll.session import materialize

# Probabilities reported by the approximate gross quantiles.
APPROX_PROBS = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95)


def _per_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy("prod_nbr").agg(
        F.sum("gross").alias("total"), F.sum("sls_qty").alias("units"),
        F.count(F.lit(1)).alias("lines"))


def _rounded_ratio(num_cents: str, den: str, scale: int, digits: int) -> F.Column:
    """Exact ``num / den`` rounded half away from zero to ``digits`` places.

    Works in whole numbers: with ``a = num * 10**scale`` (an integer) the
    result is ``(2a + den) div (2 den)`` over ``10**scale``, for positive
    operands, so no binary rounding is involved.
    """
    a = f"(cast({num_cents} as decimal(38,0)) * {2 * 10 ** scale})"
    b = f"cast({den} as decimal(38,0))"
    return (F.expr(f"({a} + {b}) div (2 * {b})").cast("double") / (10 ** digits))


def high_value_products(sales: DataFrame, prod_master: DataFrame, min_total: float = 500000,
                        grand_total: float | None = None) -> DataFrame:
    """Products whose total gross is above ``min_total``, largest first.

    ``avg_price`` (total/units, 2 places) and ``pct_of_gross`` (share of
    ``grand_total``, 1 place) are rounded half away from zero from the exact
    ratio.  ``grand_total`` defaults to the gross of all sale lines, known
    product or not, computed before the threshold.
    """
    per_product = materialize(_per_product(sales))
    if grand_total is None:
        grand = per_product.agg(F.sum("total").alias("g"))
    else:
        grand = sales.sparkSession.range(1).select(
            F.lit(grand_total).cast("decimal(38,2)").alias("g"))
    products = prod_master.select("prod_nbr", "prod_desc")
    top = (per_product.where(F.col("total") > F.lit(min_total))
           .join(products, "prod_nbr"))
    top = attach(top, grand, "_grand").withColumns({
        "_cents": F.col("total") * 100,
        "_grand_cents": F.col("_grand.g") * 100,
    })
    # avg_price = total / units to cents: (total*100) / units rounded, over 100.
    # pct_of_gross = 100 * total / grand to one place: (total*1000) / grand, over 10.
    return (top.select(
        F.col("prod_nbr").alias("product_id"), "total", F.col("units").cast("long").alias("units"),
        F.col("prod_desc").alias("product_desc"),
        _rounded_ratio("_cents", "units", 0, 2).alias("avg_price"),
        _rounded_ratio("_cents", "_grand_cents", 3, 1).alias("pct_of_gross"))
        .orderBy(F.desc("total"), "product_id"))


def product_sales_by_store(sales: DataFrame, prod_master: DataFrame, phrmcy_master: DataFrame,
                           product: str = "MONEY ORDER") -> DataFrame:
    """Gross of one exact product description per store and product number, largest first."""
    products = prod_master.where(F.col("prod_desc") == F.lit(product)).select("prod_nbr", "prod_desc")
    per_pair = (sales.join(products.select("prod_nbr"), "prod_nbr", "left_semi")
                .groupBy("phrmcy_nbr", "prod_nbr").agg(F.sum("gross").alias("total")))
    stores = phrmcy_master.select("phrmcy_nbr", "phrmcy_nam", "st_cd")
    return (per_pair.join(stores, "phrmcy_nbr").join(products, "prod_nbr")
            .select(F.col("phrmcy_nbr").alias("store_id"), F.col("prod_nbr").alias("product_id"),
                    F.col("prod_desc").alias("product_desc"), "total",
                    F.col("phrmcy_nam").alias("store_name"), F.col("st_cd").alias("state"))
            .orderBy(F.desc("total"), "store_id", "product_id"))


def gross_sales_profile(sales: DataFrame) -> DataFrame:
    """Profile of line gross; a sale line's gross is never null, so ``missing`` is 0."""
    return profile(sales, "gross", PROFILE_PROBS)


def gross_sales_histogram(sales: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of line gross in ``bins`` equal-width log10 bins, empty bins included."""
    return log_histogram(sales, "gross", bins)


def approx_gross_quantiles(sales: DataFrame, probs: Sequence[float] = APPROX_PROBS,
                           accuracy: int = 10000) -> DataFrame:
    """Gross quantiles in one pass, each a value that occurs, rank error n/accuracy."""
    row = sales.agg(F.percentile_approx("gross", list(probs), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                         F.col("_q").alias("value"))
    return row.select(F.explode(pairs).alias("_pq")).select("_pq.p", "_pq.value")


def approx_distinct_products_per_store(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct products per selling store, from HLL sketches.

    Sketch buffers adapt to the count (list and set modes for small stores),
    so small counts are exact and large ones are within about 1%.
    """
    return (sales.groupBy(F.col("phrmcy_nbr").alias("store_id"))
            .agg(F.hll_sketch_agg("prod_nbr", lg_config_k).alias("_sketch"))
            .select("store_id",
                    F.greatest(F.round(F.hll_sketch_estimate("_sketch")), F.lit(1))
                    .cast("long").alias("products")))


def heavy_hitter_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with more than ``share`` of all sale lines: product_id, lines.

    Counting per product is a mergeable summary: each task keeps one counter
    per product it saw and the shuffle merges them, so the counts are exact
    and the product dimension bounds memory.
    """
    per_product = materialize(sales.groupBy(F.col("prod_nbr").alias("product_id")).agg(
        F.count(F.lit(1)).alias("lines")))
    total = per_product.agg(F.sum("lines").alias("n"))
    return (attach(per_product, total, "_t")
            .where(F.col("lines") > F.col("_t.n") * F.lit(share))
            .select("product_id", "lines"))


def category_subcategories(prod_cat: DataFrame, prod_sub_cat: DataFrame,
                           category: str = "HOME HEALTH CARE") -> DataFrame:
    """Subcategories under one exact category description, not deduplicated."""
    cats = prod_cat.where(F.col("cat_desc") == F.lit(category)).select("cat_cd", "cat_desc")
    return (cats.join(prod_sub_cat.select("cat_cd", "sub_cat_desc"), "cat_cd")
            .select(F.col("cat_desc").alias("category_desc"),
                    F.col("sub_cat_desc").alias("subcategory_desc")))


def category_gross_share(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Gross, units, lines and share of all gross per category code reached."""
    per_product = materialize(_per_product(sales))
    grand = per_product.agg(F.sum("total").alias("g"))
    per_cat = (per_product.join(categories, "prod_nbr")
               .groupBy("cat_cd", "cat_desc")
               .agg(F.sum("total").alias("total"), F.sum("units").alias("units"),
                    F.sum("lines").alias("lines")))
    return (attach(per_cat, grand, "_grand")
            .select(F.col("cat_cd").alias("category_id"), F.col("cat_desc").alias("category_desc"),
                    "total", F.col("units").cast("long").alias("units"), "lines",
                    ((F.col("total") * 100).cast("double") / F.col("_grand.g").cast("double"))
                    .alias("pct_of_gross")))


def monthly_category_sales(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Gross and sale lines per calendar year-month and category code."""
    per_product = (sales.where(F.col("sale_date").isNotNull())
                   .groupBy(year_month("sale_date").alias("year_month"), "prod_nbr")
                   .agg(F.sum("gross").alias("_g"), F.count(F.lit(1)).alias("_l")))
    return (per_product.join(categories, "prod_nbr")
            .groupBy("year_month", F.col("cat_cd").alias("category_id"),
                     F.col("cat_desc").alias("category_desc"))
            .agg(F.sum("_g").alias("total"), F.sum("_l").alias("lines")))


def store_category_mix(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Sale lines, gross and line share per store and category code."""
    per_pair = sales.groupBy("phrmcy_nbr", "prod_nbr").agg(
        F.sum("gross").alias("_g"), F.count(F.lit(1)).alias("_l"))
    per_cat = (per_pair.join(categories, "prod_nbr")
               .groupBy(F.col("phrmcy_nbr").alias("store_id"), F.col("cat_cd").alias("category_id"),
                        F.col("cat_desc").alias("category_desc"))
               .agg(F.sum("_l").alias("lines"), F.sum("_g").alias("gross")))
    store = Window.partitionBy("store_id")
    return per_cat.withColumn(
        "share", F.col("lines").cast("double") / F.sum("lines").over(store).cast("double"))


def product_unit_prices(sales: DataFrame, prod_master: DataFrame) -> DataFrame:
    """Every per-unit amount charged for each product, to spot price-entry errors.

    One row per product and per-unit amount on sale lines: product_id,
    product_desc (null for products missing from the master), unit_price,
    lines, stores (distinct stores charging it) and line_share (its share of
    the product's sale lines).  Lines are first counted per product, price
    and store, so distinct stores come from a second grouping, never from a
    collected set.  Ordered by product, then most lines first.
    """
    per_store = sales.groupBy("prod_nbr", "ext_sls_amt", "phrmcy_nbr").agg(
        F.count(F.lit(1)).alias("_lines"))
    per_price = per_store.groupBy(F.col("prod_nbr").alias("product_id"),
                                  F.col("ext_sls_amt").alias("unit_price")).agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("stores"))
    by_product = Window.partitionBy("product_id")
    products = prod_master.select(F.col("prod_nbr").alias("product_id"),
                                  F.col("prod_desc").alias("product_desc"))
    return (per_price.join(products, "product_id", "left")
            .select("product_id", "product_desc", "unit_price", "lines", "stores",
                    (F.col("lines") / F.sum("lines").over(by_product)).alias("line_share"))
            .orderBy("product_id", F.desc("lines"), "unit_price"))


def parse_sale_dates(pos_trans: DataFrame) -> DataFrame:
    """Every distinct raw sale date number (null too) with its date, month and lines."""
    per_raw = pos_trans.groupBy(F.col("sls_dte_nbr").alias("raw_date")).agg(
        F.count(F.lit(1)).alias("rows"))
    dated = per_raw.withColumn("sale_date", parse_sale_date("raw_date"))
    return dated.select("raw_date", "sale_date", month_name("sale_date").alias("month"),
                        month_index(month_name("sale_date")).alias("month_index"), "rows")


def gross_amount_readings(sales: DataFrame) -> DataFrame:
    """Per product its gross if amounts are prices per unit, and if they are line totals.

    ``amount_ratio`` compares the mean amount of lines of several units with that
    of single units: near 1 speaks for prices per unit, near ``multi_units`` for totals.
    """
    single, multi = F.col("sls_qty") == 1, F.col("sls_qty") > 1
    amount = F.col("ext_sls_amt")

    def mean(value: F.Column, rows: F.Column) -> F.Column:
        return F.try_divide(F.sum(F.when(rows, value)).cast("double"), F.count_if(rows))

    return (sales.groupBy(F.col("prod_nbr").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("gross").cast("decimal(38,2)").alias("gross_per_unit"),
                 F.sum(amount).cast("decimal(38,2)").alias("gross_line_total"),
                 mean(amount, single).alias("single_amount"), mean(amount, multi).alias("multi_amount"),
                 mean(F.col("sls_qty"), multi).alias("multi_units"))
            .withColumn("amount_ratio", F.col("multi_amount") / F.col("single_amount")))


def state_category_sales(sales: DataFrame, phrmcy_master: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Sale lines and gross per state, major category and category.

    ``hierarchy`` has the levels above each product; lines of unknown stores and
    of products without a major category drop out.
    """
    per_pair = sales.groupBy("phrmcy_nbr", "prod_nbr").agg(F.count(F.lit(1)).alias("lines"), F.sum("gross").alias("gross"))
    levels = hierarchy.where("major_id IS NOT NULL").select(
        "product_id", F.col("major_desc").alias("major_category"), F.col("category_desc").alias("category"))
    return (per_pair.join(phrmcy_master.select("phrmcy_nbr", F.col("st_cd").alias("state")), "phrmcy_nbr")
            .join(levels, F.col("prod_nbr") == F.col("product_id"))
            .groupBy("state", "major_category", "category")
            .agg(F.sum("lines").alias("lines"), F.sum("gross").cast("decimal(38,2)").alias("gross")))


# Reference SQL: what each sales report returns.

GROSS_SALES_LINES_SQL = f"""
WITH {SALES_CTE}
SELECT phrmcy_nbr, prod_nbr, sls_dte_nbr, sls_qty, ext_sls_amt, rcvd_ts, sale_date, gross, month
FROM sales
"""

HIGH_VALUE_PRODUCTS_SQL = f"""
WITH {SALES_CTE},
per_product AS (SELECT prod_nbr, SUM(gross) AS total, SUM(sls_qty) AS units
                FROM sales GROUP BY prod_nbr),
grand AS (SELECT SUM(total) AS g FROM per_product)
SELECT p.prod_nbr AS product_id, CAST(p.total AS DECIMAL(38,2)) AS total,
       CAST(p.units AS BIGINT) AS units, pm.prod_desc AS product_desc,
       CAST((2 * CAST(p.total * 100 AS HUGEINT) + p.units) // (2 * p.units) AS DOUBLE) / 100
           AS avg_price,
       CAST((2000 * CAST(p.total * 100 AS HUGEINT) + CAST(g * 100 AS HUGEINT))
            // (2 * CAST(g * 100 AS HUGEINT)) AS DOUBLE) / 10 AS pct_of_gross
FROM per_product p JOIN prod_master pm ON p.prod_nbr = pm.prod_nbr, grand
WHERE p.total > 500000
ORDER BY total DESC, product_id
"""

PRODUCT_SALES_BY_STORE_SQL = f"""
WITH {SALES_CTE}
SELECT s.phrmcy_nbr AS store_id, s.prod_nbr AS product_id, pm.prod_desc AS product_desc,
       CAST(SUM(s.gross) AS DECIMAL(38,2)) AS total, m.phrmcy_nam AS store_name, m.st_cd AS state
FROM sales s
JOIN prod_master pm ON s.prod_nbr = pm.prod_nbr
JOIN phrmcy_master m ON s.phrmcy_nbr = m.phrmcy_nbr
WHERE pm.prod_desc = 'MONEY ORDER'
GROUP BY s.phrmcy_nbr, s.prod_nbr, pm.prod_desc, m.phrmcy_nam, m.st_cd
ORDER BY total DESC, store_id, product_id
"""

GROSS_SALES_PROFILE_SQL = f"""
WITH {SALES_CTE},
f AS (SELECT gross AS v, COUNT(*) AS f FROM sales GROUP BY gross),
r AS (SELECT v, f, SUM(f) OVER (ORDER BY v ROWS UNBOUNDED PRECEDING) - f AS c,
             SUM(f) OVER () AS n FROM f),
stats AS (
    SELECT CAST(MAX(n) AS BIGINT) AS n, CAST(COUNT(*) AS BIGINT) AS distinct_values,
           CASE WHEN MAX(n) >= 2 THEN (1 - SUM(pow(f / n, 3))) / (1 - 1 / (MAX(n) * MAX(n))) END
               AS info,
           CAST(SUM(v * f) AS DOUBLE) / MAX(n) AS mean,
           CASE WHEN MAX(n) >= 2 THEN 2 * SUM(CAST(v AS DOUBLE) * f * (2 * c + f - n))
                                      / (MAX(n) * (MAX(n) - 1)) END AS gmd
    FROM r),
q AS (SELECT quantile_cont(CAST(gross AS DOUBLE), [0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95])
             AS qs FROM sales),
lo AS (SELECT list_sort(list(v)) AS lowest FROM (SELECT v FROM f ORDER BY v LIMIT 5)),
hi AS (SELECT list_reverse(list_sort(list(v))) AS highest
       FROM (SELECT v FROM f ORDER BY v DESC LIMIT 5))
SELECT n, CAST(0 AS BIGINT) AS missing, distinct_values AS "distinct", info, mean, gmd,
       qs[1] AS p05, qs[2] AS p10, qs[3] AS p25, qs[4] AS p50, qs[5] AS p75, qs[6] AS p90,
       qs[7] AS p95, lowest, highest
FROM stats, q, lo, hi
"""

GROSS_SALES_HISTOGRAM_SQL = f"""
WITH {SALES_CTE},
z AS (SELECT log10(CAST(gross AS DOUBLE)) AS z, CAST(gross AS DOUBLE) AS x FROM sales
      WHERE gross > 0),
s AS (SELECT MIN(z) AS lo, MAX(z) AS hi, (MAX(z) - MIN(z)) / 29 AS w, COUNT(*) AS rows,
             MIN(x) AS x_min FROM z),
k AS (SELECT lo, w, x_min, CASE WHEN w = 0 THEN 0 ELSE CAST(ceil(lo / w - 0.5) AS INTEGER) END AS k_lo,
             CASE WHEN w = 0 THEN 0 ELSE CAST(ceil(hi / w - 0.5) AS INTEGER) END AS k_hi
      FROM s WHERE rows > 0),
counted AS (SELECT CASE WHEN w = 0 THEN 0 ELSE CAST(ceil(z / w - 0.5) AS INTEGER) END AS bin,
                   COUNT(*) AS n FROM z, s GROUP BY bin),
grid AS (SELECT CAST(unnest(generate_series(k_lo, k_hi)) AS INTEGER) AS bin, w, x_min FROM k)
SELECT g.bin,
       CASE WHEN w = 0 THEN x_min ELSE pow(10, g.bin * w - w / 2) END AS lower,
       CASE WHEN w = 0 THEN x_min ELSE pow(10, g.bin * w + w / 2) END AS upper,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counted c ON g.bin = c.bin
"""

HEAVY_HITTER_PRODUCTS_SQL = f"""
WITH {SALES_CTE}
SELECT prod_nbr AS product_id, CAST(COUNT(*) AS BIGINT) AS lines
FROM sales GROUP BY prod_nbr
HAVING COUNT(*) > 0.01 * (SELECT COUNT(*) FROM sales)
"""

CATEGORY_SUBCATEGORIES_SQL = """
SELECT c.cat_desc AS category_desc, sc.sub_cat_desc AS subcategory_desc
FROM prod_cat c JOIN prod_sub_cat sc ON c.cat_cd = sc.cat_cd
WHERE c.cat_desc = 'HOME HEALTH CARE'
"""

CATEGORY_GROSS_SHARE_SQL = f"""
WITH {SALES_CTE}, {CATEGORIES_CTE}
SELECT c.cat_cd AS category_id, c.cat_desc AS category_desc,
       CAST(SUM(s.gross) AS DECIMAL(38,2)) AS total, CAST(SUM(s.sls_qty) AS BIGINT) AS units,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(s.gross) * 100 AS DOUBLE) / CAST((SELECT SUM(gross) FROM sales) AS DOUBLE)
           AS pct_of_gross
FROM sales s JOIN categories c ON s.prod_nbr = c.prod_nbr
GROUP BY c.cat_cd, c.cat_desc
"""

MONTHLY_CATEGORY_SALES_SQL = f"""
WITH {SALES_CTE}, {CATEGORIES_CTE}
SELECT strftime(s.sale_date, '%Y-%m') AS year_month, c.cat_cd AS category_id,
       c.cat_desc AS category_desc, CAST(SUM(s.gross) AS DECIMAL(38,2)) AS total,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM sales s JOIN categories c ON s.prod_nbr = c.prod_nbr
WHERE s.sale_date IS NOT NULL
GROUP BY year_month, c.cat_cd, c.cat_desc
"""

STORE_CATEGORY_MIX_SQL = f"""
WITH {SALES_CTE}, {CATEGORIES_CTE},
per_cat AS (
    SELECT s.phrmcy_nbr AS store_id, c.cat_cd AS category_id, c.cat_desc AS category_desc,
           CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(s.gross) AS DECIMAL(38,2)) AS gross
    FROM sales s JOIN categories c ON s.prod_nbr = c.prod_nbr
    GROUP BY s.phrmcy_nbr, c.cat_cd, c.cat_desc)
SELECT *, CAST(lines AS DOUBLE) / SUM(lines) OVER (PARTITION BY store_id) AS share FROM per_cat
"""

PRODUCT_HIERARCHY_FLAT_SQL = """
SELECT pm.prod_nbr AS product_id, pm.prod_desc AS product_desc, s.seg_cd AS segment_id,
       sc.sub_cat_cd AS subcategory_id, sc.sub_cat_desc AS subcategory_desc,
       c.cat_cd AS category_id, c.cat_desc AS category_desc,
       mc.maj_cat_cd AS major_id, mc.maj_cat_desc AS major_desc,
       c.cat_cd IS NOT NULL AS complete
FROM prod_master pm
LEFT JOIN prod_seg s ON pm.segment_cd = s.seg_cd
LEFT JOIN prod_sub_cat sc ON s.sub_cat_cd = sc.sub_cat_cd
LEFT JOIN prod_cat c ON sc.cat_cd = c.cat_cd
LEFT JOIN major_prod_cat mc ON c.maj_cat_cd = mc.maj_cat_cd
"""

PRODUCT_UNIT_PRICES_SQL = f"""
WITH {SALES_CTE},
     p AS (SELECT prod_nbr, ext_sls_amt, CAST(COUNT(*) AS BIGINT) AS lines,
                  CAST(COUNT(DISTINCT phrmcy_nbr) AS BIGINT) AS stores
           FROM sales GROUP BY prod_nbr, ext_sls_amt)
SELECT p.prod_nbr AS product_id, pm.prod_desc AS product_desc, p.ext_sls_amt AS unit_price,
       p.lines, p.stores,
       CAST(p.lines AS DOUBLE) / SUM(p.lines) OVER (PARTITION BY p.prod_nbr) AS line_share
FROM p LEFT JOIN prod_master pm ON p.prod_nbr = pm.prod_nbr
"""

PARSE_SALE_DATES_SQL = f"""
WITH per_raw AS (SELECT sls_dte_nbr AS raw_date, CAST(COUNT(*) AS BIGINT) AS rows
                 FROM pos_trans GROUP BY sls_dte_nbr),
dated AS (SELECT raw_date, {sale_date("raw_date")} AS sale_date, rows FROM per_raw)
SELECT raw_date, sale_date, strftime(sale_date, '%b') AS month,
       CAST(month(sale_date) AS INTEGER) AS month_index, rows
FROM dated
"""

GROSS_AMOUNT_READINGS_SQL = f"""
WITH {SALES_CTE}
SELECT prod_nbr AS product_id, COUNT(*) AS lines, CAST(SUM(gross) AS DECIMAL(38,2)) AS gross_per_unit,
       CAST(SUM(ext_sls_amt) AS DECIMAL(38,2)) AS gross_line_total,
       AVG(ext_sls_amt) FILTER (sls_qty = 1) AS single_amount,
       AVG(ext_sls_amt) FILTER (sls_qty > 1) AS multi_amount,
       AVG(sls_qty) FILTER (sls_qty > 1) AS multi_units,
       AVG(ext_sls_amt) FILTER (sls_qty > 1) / AVG(ext_sls_amt) FILTER (sls_qty = 1) AS amount_ratio
FROM sales GROUP BY prod_nbr
"""

STATE_CATEGORY_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT m.st_cd AS state, mc.maj_cat_desc AS major_category, c.cat_desc AS category, COUNT(*) AS lines,
       CAST(SUM(gross) AS DECIMAL(38,2)) AS gross
FROM sales s JOIN phrmcy_master m USING (phrmcy_nbr) JOIN prod_master p USING (prod_nbr)
JOIN prod_seg g ON p.segment_cd = g.seg_cd JOIN prod_sub_cat u ON g.sub_cat_cd = u.sub_cat_cd
JOIN prod_cat c ON u.cat_cd = c.cat_cd JOIN major_prod_cat mc ON c.maj_cat_cd = mc.maj_cat_cd
GROUP BY ALL
"""
