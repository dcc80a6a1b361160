"""Stores with more voids, bad entries or returns than their products explain.

Some products come back or are mistyped more often than others, so a plain rate
blames stores for what they sell.  Here a store is measured against the number of
such lines that it would have if each category behaved there as it does everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.classify import CLASSES, class_counts
from tillroll.functions.money import ratio
from tillroll.operators.hierarchy import category_of_product
from tillroll.plans.sql_parts import CATEGORY_OF_PRODUCT_CTE, LINE_CLASS
from tillroll.session import materialize

REVIEWED = tuple(name for name in CLASSES if name != "sale")


def register_practice_review(pos_trans: DataFrame, categories: DataFrame) -> DataFrame:
    """``store_id, type, observed, expected, ratio``: four rows per store with classified lines, one for each class but sales.

    Lines of products without a category are compared with each other.  Over all
    stores, ``observed`` and ``expected`` have the same total.
    """
    per_product = pos_trans.groupBy(F.col("phrmcy_nbr").alias("store_id"), "prod_nbr").agg(*class_counts())
    lines = sum(F.col(name) for name in CLASSES)
    mixes = materialize(per_product.join(category_of_product(categories), "prod_nbr", "left").groupBy("store_id", "cat_cd")
                        .agg(*[F.sum(name).alias(name) for name in REVIEWED], F.sum(lines).alias("lines")).where("lines > 0"))
    usual = mixes.groupBy(F.col("cat_cd").alias("_category")).agg(*[(F.sum(name) / F.sum("lines")).alias(f"_{name}") for name in REVIEWED])
    per_store = (mixes.join(usual, F.col("cat_cd").eqNullSafe(F.col("_category"))).groupBy("store_id")
                 .agg(*[F.struct(F.lit(name).alias("type"), F.sum(name).alias("observed"), F.sum(F.col("lines") * F.col(f"_{name}")).alias("expected"))
                        .alias(name) for name in REVIEWED]))
    return (per_store.select("store_id", F.explode(F.array(*REVIEWED)).alias("_class")).select("store_id", "_class.*")
            .withColumn("ratio", ratio(F.col("observed"), F.col("expected"))))


# Reference SQL: each line expects its category's share of every class.

REGISTER_PRACTICE_REVIEW_SQL = f"""
WITH {CATEGORY_OF_PRODUCT_CTE},
classed AS (SELECT phrmcy_nbr AS s, {LINE_CLASS} AS class, cat_cd AS c FROM pos_trans LEFT JOIN category_of_product USING (prod_nbr) WHERE class IS NOT NULL),
types AS (SELECT unnest(['return_restocked', 'return_discarded', 'void', 'anomaly']) AS type),
shares AS (SELECT c, type, COUNT(*) FILTER (class = type) / COUNT(*) AS share FROM classed CROSS JOIN types GROUP BY ALL),
sums AS (
    SELECT l.s AS store_id, h.type, COUNT(*) FILTER (l.class = h.type) AS observed, SUM(h.share) AS expected
    FROM classed l JOIN shares h ON l.c IS NOT DISTINCT FROM h.c GROUP BY ALL)
SELECT *, observed / nullif(expected, 0) AS ratio FROM sums
"""
