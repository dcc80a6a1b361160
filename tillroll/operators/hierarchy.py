"""The product hierarchy: product, segment, subcategory, category, major category.

The dimension tables are joined to each other first; fact rows meet the
hierarchy only after they have been aggregated per product, so the join with
the fact side moves one row per product and task, however skewed product
popularity is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_categories(prod_master: DataFrame, prod_seg: DataFrame,
                       prod_sub_cat: DataFrame, prod_cat: DataFrame) -> DataFrame:
    """One row per product whose chain reaches a category: prod_nbr, cat_cd, cat_desc.

    Links are exact text equality; a product whose segment, subcategory or
    category cannot be found drops out.
    """
    seg = prod_seg.select("seg_cd", "sub_cat_cd")
    sub = prod_sub_cat.select(F.col("sub_cat_cd").alias("_sub"), "cat_cd")
    cat = prod_cat.select(F.col("cat_cd").alias("_cat"), "cat_desc")
    return (prod_master.select("prod_nbr", "segment_cd")
            .join(seg, F.col("segment_cd") == F.col("seg_cd"))
            .join(sub, F.col("sub_cat_cd") == F.col("_sub"))
            .join(cat, F.col("cat_cd") == F.col("_cat"))
            .select("prod_nbr", "cat_cd", "cat_desc"))


def category_of_product(categories: DataFrame) -> DataFrame:
    """``prod_nbr, cat_cd`` with one row per product: of several categories the lowest code, so that no line counts twice."""
    return categories.groupBy("prod_nbr").agg(F.min("cat_cd").alias("cat_cd"))


def flatten_hierarchy(prod_master: DataFrame, prod_seg: DataFrame, prod_sub_cat: DataFrame,
                      prod_cat: DataFrame, major_prod_cat: DataFrame) -> DataFrame:
    """One row per product with every level found above it.

    Where the chain breaks, that level and all above are null; the product
    still appears.  ``complete`` is true when a category was reached.
    """
    seg = prod_seg.select(F.col("seg_cd").alias("segment_id"), F.col("sub_cat_cd").alias("_sub_ref"))
    sub = prod_sub_cat.select(F.col("sub_cat_cd").alias("subcategory_id"),
                              F.col("sub_cat_desc").alias("subcategory_desc"),
                              F.col("cat_cd").alias("_cat_ref"))
    cat = prod_cat.select(F.col("cat_cd").alias("category_id"),
                          F.col("cat_desc").alias("category_desc"),
                          F.col("maj_cat_cd").alias("_maj_ref"))
    maj = major_prod_cat.select(F.col("maj_cat_cd").alias("major_id"),
                                F.col("maj_cat_desc").alias("major_desc"))
    return (prod_master
            .join(seg, F.col("segment_cd") == F.col("segment_id"), "left")
            .join(sub, F.col("_sub_ref") == F.col("subcategory_id"), "left")
            .join(cat, F.col("_cat_ref") == F.col("category_id"), "left")
            .join(maj, F.col("_maj_ref") == F.col("major_id"), "left")
            .select(F.col("prod_nbr").alias("product_id"), F.col("prod_desc").alias("product_desc"),
                    "segment_id", "subcategory_id", "subcategory_desc", "category_id",
                    "category_desc", "major_id", "major_desc",
                    F.col("category_id").isNotNull().alias("complete")))
