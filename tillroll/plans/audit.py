"""Transaction audit: classify register lines and find where bad entries cluster.

Every report here aggregates the fact table *before* it meets a dimension:
lines are counted per store number or product number first (partial
aggregation absorbs hot stores and products), and only those counts are
joined to the store master or the product hierarchy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.classify import (CLASSES, class_counts, class_filter, is_class,
                                         is_unclassified)
from tillroll.functions.dates import parse_sale_date
from tillroll.functions.money import gross, ratio
from tillroll.plans.sql_parts import CATEGORIES_CTE, LINE_CLASS, SALE, SALE_DATE

RAW_COLUMNS = ("phrmcy_nbr", "prod_nbr", "sls_dte_nbr", "sls_qty", "ext_sls_amt", "rcvd_ts")


def transaction_type_summary(pos_trans: DataFrame) -> DataFrame:
    """Lines per class, always five rows in report order, zeros included: type, n."""
    return type_summary_from_counts(pos_trans.agg(*class_counts()))


def type_summary_from_counts(counts: DataFrame) -> DataFrame:
    """Five rows (type, n) from a table with one count column per class.

    The counts may be split over many rows (for example per store and
    product); they are summed first.
    """
    totals = counts.agg(*[F.sum(c).alias(c) for c in CLASSES])
    return (totals.unpivot([], list(CLASSES), "type", "n")
            .select("type", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def transaction_reconciliation(pos_trans: DataFrame) -> DataFrame:
    """One row: classified lines, all lines, and whether they balance."""
    counts = pos_trans.agg(
        F.count_if(~is_unclassified()).alias("classified"), F.count(F.lit(1)).alias("total"))
    return counts.select("classified", "total",
                         (F.col("classified") == F.col("total")).alias("balanced"))


def class_counts_by(pos_trans: DataFrame, keys: list[str]) -> DataFrame:
    """Lines per class for each combination of ``keys``: one column per class."""
    return pos_trans.groupBy(*keys).agg(*class_counts())


def counts_by_store_name(per_store: DataFrame, phrmcy_master: DataFrame, column: str) -> DataFrame:
    """Sum ``column`` of per-store-number counts per exact store name and state.

    Store numbers missing from the master drop out; names and states with a
    zero total give no row.
    """
    stores = phrmcy_master.select("phrmcy_nbr", "phrmcy_nam", "st_cd")
    return (per_store.where(F.col(column) > 0).join(stores, "phrmcy_nbr")
            .groupBy(F.col("phrmcy_nam").alias("store_name"), F.col("st_cd").alias("state"))
            .agg(F.sum(column).cast("long").alias("n")))


def counts_by_category(per_product: DataFrame, categories: DataFrame, column: str) -> DataFrame:
    """Sum ``column`` of per-product counts per exact category description, largest first."""
    return (per_product.where(F.col(column) > 0)
            .join(categories.select("prod_nbr", "cat_desc"), "prod_nbr")
            .groupBy(F.col("cat_desc").alias("category_desc"))
            .agg(F.sum(column).cast("long").alias("n"))
            .orderBy(F.desc("n"), "category_desc"))


def lines_of_class_by_store(pos_trans: DataFrame, phrmcy_master: DataFrame,
                            txn_class: str) -> DataFrame:
    """Lines of one class per exact store name and state; unknown stores drop out."""
    per_store = (pos_trans.where(class_filter(txn_class))
                 .groupBy("phrmcy_nbr").agg(F.count(F.lit(1)).alias(txn_class)))
    return counts_by_store_name(per_store, phrmcy_master, txn_class)


def lines_of_class_by_category(pos_trans: DataFrame, categories: DataFrame,
                               txn_class: str) -> DataFrame:
    """Lines of one class per exact category description, largest first."""
    per_product = (pos_trans.where(class_filter(txn_class))
                   .groupBy("prod_nbr").agg(F.count(F.lit(1)).alias(txn_class)))
    return counts_by_category(per_product, categories, txn_class)


def anomalies_by_store(pos_trans: DataFrame, phrmcy_master: DataFrame) -> DataFrame:
    return lines_of_class_by_store(pos_trans, phrmcy_master, "anomaly")


def voids_by_store(pos_trans: DataFrame, phrmcy_master: DataFrame) -> DataFrame:
    return (lines_of_class_by_store(pos_trans, phrmcy_master, "void")
            .orderBy(F.desc("n"), "store_name", "state"))


def anomalies_by_category(pos_trans: DataFrame, categories: DataFrame) -> DataFrame:
    return lines_of_class_by_category(pos_trans, categories, "anomaly")


def voids_by_category(pos_trans: DataFrame, categories: DataFrame) -> DataFrame:
    return lines_of_class_by_category(pos_trans, categories, "void")


def store_return_rates(pos_trans: DataFrame) -> DataFrame:
    """Per store number in the fact table: lines per class and the share of returns."""
    names = {"sale": "sale_rows", "return_restocked": "restocked",
             "return_discarded": "discarded", "void": "voids", "anomaly": "anomalies"}
    per_store = pos_trans.groupBy(F.col("phrmcy_nbr").alias("store_id")).agg(
        F.count(F.lit(1)).alias("lines"), *class_counts(names=names))
    return per_store.select(
        "store_id", "lines", "sale_rows", "restocked", "discarded", "voids", "anomalies",
        ratio(F.col("restocked") + F.col("discarded"), F.col("lines")).alias("return_rate"))


def product_return_rates(pos_trans: DataFrame, prod_master: DataFrame) -> DataFrame:
    """Per product with sales or returns: sale lines, returned lines and return rate."""
    per_product = (pos_trans.groupBy(F.col("prod_nbr").alias("product_id")).agg(
        F.count_if(is_class("sale")).alias("sale_rows"),
        (F.count_if(is_class("return_restocked")) + F.count_if(is_class("return_discarded")))
        .alias("returns"))
        .where((F.col("sale_rows") + F.col("returns")) > 0))
    products = prod_master.select(F.col("prod_nbr").alias("product_id"),
                                  F.col("prod_desc").alias("product_desc"))
    return (per_product.join(products, "product_id", "left")
            .select("product_id", "product_desc", "sale_rows", "returns",
                    ratio(F.col("returns"), F.col("sale_rows") + F.col("returns"))
                    .alias("return_rate")))


def category_return_rates(pos_trans: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category description: sale lines, restocked and discarded returns, return rate.

    Lines are counted per product and class first, so only one row per
    product meets the category lookup; products whose chain to a category
    breaks drop out.  Categories without sales or returns give no row.
    Ordered by return rate, highest first.
    """
    per_product = class_counts_by(pos_trans, ["prod_nbr"])
    per_category = (per_product.join(categories.select("prod_nbr", "cat_desc"), "prod_nbr")
                    .groupBy(F.col("cat_desc").alias("category_desc"))
                    .agg(F.sum("sale").cast("long").alias("sale_rows"),
                         F.sum("return_restocked").cast("long").alias("restocked"),
                         F.sum("return_discarded").cast("long").alias("discarded")))
    moved = F.col("sale_rows") + F.col("restocked") + F.col("discarded")
    return (per_category.where(moved > 0)
            .select("category_desc", "sale_rows", "restocked", "discarded",
                    ratio(F.col("restocked") + F.col("discarded"), moved).alias("return_rate"))
            .orderBy(F.desc("return_rate"), "category_desc"))


def unclassified_transactions(pos_trans: DataFrame) -> DataFrame:
    """Lines in no class (a value missing, no zero), unchanged; copies stay."""
    return pos_trans.where(is_unclassified()).select(*RAW_COLUMNS)


def duplicate_transaction_rows(pos_trans: DataFrame) -> DataFrame:
    """Lines identical in all six columns (null equals null) that occur twice or more."""
    return (pos_trans.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def orphan_transactions(pos_trans: DataFrame, phrmcy_master: DataFrame,
                        prod_master: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines per reason and store whose store, product or category cannot be found.

    Reasons: ``unknown_store``, ``unknown_product`` and ``no_category`` (the
    product is known but its chain to a category breaks).  Lines are first
    counted per store and product, so the lookups move aggregated rows.
    """
    pairs = pos_trans.groupBy("phrmcy_nbr", "prod_nbr").agg(F.count(F.lit(1)).alias("_n"))
    stores = phrmcy_master.select("phrmcy_nbr", F.lit(True).alias("_store_known"))
    products = prod_master.select("prod_nbr", F.lit(True).alias("_product_known"))
    reached = categories.select("prod_nbr", F.lit(True).alias("_category_known"))
    flagged = (pairs.join(stores, "phrmcy_nbr", "left")
               .join(products, "prod_nbr", "left")
               .join(reached, "prod_nbr", "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("_store_known").isNull(), F.lit("unknown_store")),
        F.when(F.col("_product_known").isNull(), F.lit("unknown_product")),
        F.when(F.col("_product_known") & F.col("_category_known").isNull(),
               F.lit("no_category"))))
    return (flagged.select("phrmcy_nbr", "_n", F.explode(reasons).alias("reason"))
            .groupBy("reason", F.col("phrmcy_nbr").alias("store_id"))
            .agg(F.sum("_n").alias("rows")))


def invalid_sale_dates(pos_trans: DataFrame) -> DataFrame:
    """Raw sale date values (null included) that are not a real date, with their lines."""
    return (pos_trans.groupBy(F.col("sls_dte_nbr").alias("raw_date"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(parse_sale_date("raw_date").isNull()))


# Why a sale line is removed, in the order of the checks; what passes all is ``clean``.
SALE_STATUSES = ("repeated_load", "invalid_date", "unknown_store", "no_category", "clean")


def judged_sales(pos_trans: DataFrame, phrmcy_master: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct sale lines with ``gross``, the number of ``copies`` and the ``status`` of the first copy."""
    distinct = pos_trans.where(class_filter("sale")).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    stores = phrmcy_master.select(F.col("phrmcy_nbr").alias("_store")).distinct()
    products = categories.select(F.col("prod_nbr").alias("_product")).distinct()
    status = (F.when(parse_sale_date().isNull(), "invalid_date").when(F.col("_store").isNull(), "unknown_store")
              .when(F.col("_product").isNull(), "no_category").otherwise("clean"))
    return (distinct.join(stores, F.col("phrmcy_nbr") == F.col("_store"), "left")
            .join(products, F.col("prod_nbr") == F.col("_product"), "left")
            .select(*RAW_COLUMNS, gross().alias("gross"), "copies", status.alias("status")))


def removed_sales(judged: DataFrame) -> DataFrame:
    """The lines of :func:`judged_sales` that are not clean, every further copy as a line of its own."""
    further = judged.where("copies > 1").withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("copies"))))
    columns = [*RAW_COLUMNS, "gross", "status"]
    return judged.where("status != 'clean'").select(*columns).unionByName(
        further.withColumn("status", F.lit("repeated_load")).select(*columns))


def gross_by_status(lines: DataFrame) -> DataFrame:
    """Lines and exact gross per status; every status and ``raw`` appear, zeros included."""
    sums = lines.groupBy(F.col("status").alias("_status")).agg(F.count(F.lit(1)).alias("lines"), F.sum("gross").alias("gross"))
    names = lines.sparkSession.createDataFrame([(name,) for name in ("raw", *SALE_STATUSES)], "status string")
    return names.join(sums, F.col("status") == F.col("_status"), "left").select(
        "status", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("gross", F.lit(0)).cast("decimal(38,2)").alias("gross"))


def unbacked_returns(pos_trans: DataFrame) -> DataFrame:
    """Days by which a store had taken back more units of a product than it had sold.

    Units are summed per store, product and day first, so a running total holds at
    most one row per day.  Sales on the day of the return count.
    """
    units = F.abs(F.col("sls_qty").cast("long"))
    returns = (F.col("ext_sls_amt") < 0) & (F.col("sls_qty") != 0)
    days = (pos_trans.where(class_filter("sale") | returns)
            .withColumn("return_date", parse_sale_date()).where("return_date IS NOT NULL")
            .groupBy(F.col("phrmcy_nbr").alias("store_id"), F.col("prod_nbr").alias("product_id"), "return_date")
            .agg(F.sum(F.when(class_filter("sale"), units).otherwise(0)).alias("_sold"),
                 F.sum(F.when(returns, units).otherwise(0)).alias("_returned")))
    so_far = Window.partitionBy("store_id", "product_id").orderBy("return_date")
    return (days.withColumn("sold", F.sum("_sold").over(so_far)).withColumn("returned", F.sum("_returned").over(so_far))
            .where("_returned > 0 AND returned > sold")
            .select("store_id", "product_id", "return_date", "sold", "returned",
                    (F.col("returned") - F.col("sold")).alias("excess")))


# Reference SQL: what each audit report returns.

TRANSACTION_TYPE_SUMMARY_SQL = f"""
WITH labels(type, ord) AS (VALUES ('sale', 1), ('return_restocked', 2), ('return_discarded', 3),
                                  ('void', 4), ('anomaly', 5)),
     lines AS (SELECT {LINE_CLASS} AS type FROM pos_trans)
SELECT labels.type, CAST(COUNT(lines.type) AS BIGINT) AS n
FROM labels LEFT JOIN lines ON lines.type = labels.type
GROUP BY labels.type, labels.ord ORDER BY labels.ord
"""

TRANSACTION_RECONCILIATION_SQL = f"""
SELECT CAST(COUNT({LINE_CLASS}) AS BIGINT) AS classified, CAST(COUNT(*) AS BIGINT) AS total,
       COUNT({LINE_CLASS}) = COUNT(*) AS balanced
FROM pos_trans
"""


def _class_by_store_sql(cls: str, ordered: bool) -> str:
    order = "ORDER BY n DESC, store_name, state" if ordered else ""
    return f"""
SELECT m.phrmcy_nam AS store_name, m.st_cd AS state, CAST(COUNT(*) AS BIGINT) AS n
FROM pos_trans p JOIN phrmcy_master m ON p.phrmcy_nbr = m.phrmcy_nbr
WHERE {LINE_CLASS} = '{cls}'
GROUP BY m.phrmcy_nam, m.st_cd {order}
"""


def _class_by_category_sql(cls: str) -> str:
    return f"""
WITH {CATEGORIES_CTE}
SELECT c.cat_desc AS category_desc, CAST(COUNT(*) AS BIGINT) AS n
FROM pos_trans p JOIN categories c ON p.prod_nbr = c.prod_nbr
WHERE {LINE_CLASS} = '{cls}'
GROUP BY c.cat_desc ORDER BY n DESC, category_desc
"""


ANOMALIES_BY_STORE_SQL = _class_by_store_sql("anomaly", ordered=False)
VOIDS_BY_STORE_SQL = _class_by_store_sql("void", ordered=True)
ANOMALIES_BY_CATEGORY_SQL = _class_by_category_sql("anomaly")
VOIDS_BY_CATEGORY_SQL = _class_by_category_sql("void")

STORE_RETURN_RATES_SQL = f"""
WITH c AS (SELECT phrmcy_nbr, {LINE_CLASS} AS cls FROM pos_trans)
SELECT phrmcy_nbr AS store_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(count_if(cls = 'sale') AS BIGINT) AS sale_rows,
       CAST(count_if(cls = 'return_restocked') AS BIGINT) AS restocked,
       CAST(count_if(cls = 'return_discarded') AS BIGINT) AS discarded,
       CAST(count_if(cls = 'void') AS BIGINT) AS voids,
       CAST(count_if(cls = 'anomaly') AS BIGINT) AS anomalies,
       CAST(count_if(cls IN ('return_restocked', 'return_discarded')) AS DOUBLE) / COUNT(*)
           AS return_rate
FROM c GROUP BY phrmcy_nbr
"""

PRODUCT_RETURN_RATES_SQL = f"""
WITH c AS (SELECT prod_nbr, {LINE_CLASS} AS cls FROM pos_trans),
     p AS (SELECT prod_nbr, CAST(count_if(cls = 'sale') AS BIGINT) AS sale_rows,
                  CAST(count_if(cls IN ('return_restocked', 'return_discarded')) AS BIGINT) AS returns
           FROM c GROUP BY prod_nbr)
SELECT p.prod_nbr AS product_id, pm.prod_desc AS product_desc, p.sale_rows, p.returns,
       CAST(p.returns AS DOUBLE) / (p.sale_rows + p.returns) AS return_rate
FROM p LEFT JOIN prod_master pm ON p.prod_nbr = pm.prod_nbr
WHERE p.sale_rows + p.returns > 0
"""

CATEGORY_RETURN_RATES_SQL = f"""
WITH {CATEGORIES_CTE},
     c AS (SELECT t.prod_nbr, {LINE_CLASS} AS cls FROM pos_trans t),
     k AS (SELECT categories.cat_desc AS category_desc,
                  CAST(count_if(cls = 'sale') AS BIGINT) AS sale_rows,
                  CAST(count_if(cls = 'return_restocked') AS BIGINT) AS restocked,
                  CAST(count_if(cls = 'return_discarded') AS BIGINT) AS discarded
           FROM c JOIN categories ON c.prod_nbr = categories.prod_nbr
           GROUP BY categories.cat_desc)
SELECT category_desc, sale_rows, restocked, discarded,
       CAST(restocked + discarded AS DOUBLE) / (sale_rows + restocked + discarded) AS return_rate
FROM k WHERE sale_rows + restocked + discarded > 0
"""

UNCLASSIFIED_TRANSACTIONS_SQL = f"""
SELECT phrmcy_nbr, prod_nbr, sls_dte_nbr, sls_qty, ext_sls_amt, rcvd_ts
FROM pos_trans WHERE {LINE_CLASS} IS NULL
"""

DUPLICATE_TRANSACTION_ROWS_SQL = """
SELECT phrmcy_nbr, prod_nbr, sls_dte_nbr, sls_qty, ext_sls_amt, rcvd_ts,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM pos_trans
GROUP BY phrmcy_nbr, prod_nbr, sls_dte_nbr, sls_qty, ext_sls_amt, rcvd_ts
HAVING COUNT(*) >= 2
"""

ORPHAN_TRANSACTIONS_SQL = f"""
WITH {CATEGORIES_CTE},
flagged AS (
    SELECT 'unknown_store' AS reason, p.phrmcy_nbr FROM pos_trans p
    WHERE NOT EXISTS (SELECT 1 FROM phrmcy_master m WHERE m.phrmcy_nbr = p.phrmcy_nbr)
    UNION ALL
    SELECT 'unknown_product', p.phrmcy_nbr FROM pos_trans p
    WHERE NOT EXISTS (SELECT 1 FROM prod_master pm WHERE pm.prod_nbr = p.prod_nbr)
    UNION ALL
    SELECT 'no_category', p.phrmcy_nbr FROM pos_trans p
    WHERE EXISTS (SELECT 1 FROM prod_master pm WHERE pm.prod_nbr = p.prod_nbr)
      AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.prod_nbr = p.prod_nbr))
SELECT reason, phrmcy_nbr AS store_id, CAST(COUNT(*) AS BIGINT) AS rows
FROM flagged GROUP BY reason, phrmcy_nbr
"""

INVALID_SALE_DATES_SQL = f"""
SELECT sls_dte_nbr AS raw_date, CAST(COUNT(*) AS BIGINT) AS rows
FROM pos_trans WHERE {SALE_DATE} IS NULL GROUP BY sls_dte_nbr
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH {CATEGORIES_CTE},
numbered AS (
    SELECT *, {SALE_DATE} AS sale_date, CAST(ext_sls_amt * sls_qty AS DECIMAL(29,2)) AS gross,
           row_number() OVER (PARTITION BY phrmcy_nbr, prod_nbr, sls_dte_nbr, sls_qty, ext_sls_amt, rcvd_ts) AS copy
    FROM pos_trans WHERE {SALE}),
judged AS (
    SELECT gross, CASE WHEN copy > 1 THEN 'repeated_load'
                       WHEN sale_date IS NULL THEN 'invalid_date'
                       WHEN phrmcy_nbr NOT IN (SELECT phrmcy_nbr FROM phrmcy_master) THEN 'unknown_store'
                       WHEN prod_nbr NOT IN (SELECT prod_nbr FROM categories) THEN 'no_category'
                       ELSE 'clean' END AS status
    FROM numbered
    UNION ALL SELECT gross, 'raw' FROM numbered)
SELECT status, COUNT(gross) AS lines, CAST(COALESCE(SUM(gross), 0) AS DECIMAL(38,2)) AS gross
FROM (VALUES ('raw'), ('repeated_load'), ('invalid_date'), ('unknown_store'), ('no_category'), ('clean')) names(status)
LEFT JOIN judged USING (status) GROUP BY status
"""

UNBACKED_RETURNS_SQL = f"""
WITH dated AS (SELECT *, {SALE_DATE} AS day FROM pos_trans WHERE {SALE_DATE} IS NOT NULL),
returns AS (SELECT * FROM dated WHERE ext_sls_amt < 0 AND sls_qty != 0),
days AS (SELECT DISTINCT phrmcy_nbr, prod_nbr, day FROM returns),
back AS (SELECT d.phrmcy_nbr, d.prod_nbr, d.day, SUM(abs(r.sls_qty)) AS returned
         FROM days d JOIN returns r ON r.phrmcy_nbr = d.phrmcy_nbr AND r.prod_nbr = d.prod_nbr AND r.day <= d.day
         GROUP BY ALL),
both_sums AS (SELECT b.phrmcy_nbr, b.prod_nbr, b.day, b.returned, COALESCE(SUM(s.sls_qty), 0) AS sold
              FROM back b LEFT JOIN dated s ON s.phrmcy_nbr = b.phrmcy_nbr AND s.prod_nbr = b.prod_nbr
                  AND s.day <= b.day AND s.sls_qty > 0 AND s.ext_sls_amt > 0
              GROUP BY ALL)
SELECT phrmcy_nbr AS store_id, prod_nbr AS product_id, day AS return_date, CAST(sold AS BIGINT) AS sold,
       CAST(returned AS BIGINT) AS returned, CAST(returned - sold AS BIGINT) AS excess
FROM both_sums WHERE returned > sold
"""
