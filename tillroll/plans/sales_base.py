"""Gross sales lines and the store-month rollup every sales report starts from.

Only ``sale`` lines (quantity and amount both positive) count as gross sales.
Gross is amount per unit times quantity, in exact decimal.  The month is the
English name of the sale date without its year, so Januaries of different
years merge; a line with an invalid sale date stays a sale line but has no
month and leaves at the store-month rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.classify import is_sale
from tillroll.functions.dates import month_name, parse_sale_date
from tillroll.functions.money import gross


def gross_sales_lines(pos_trans: DataFrame, amount_is_total: bool = False) -> DataFrame:
    """Sale lines with ``sale_date``, ``gross`` and ``month`` added; copies kept.

    ``amount_is_total`` is for extracts whose amount already covers the whole quantity.
    """
    return (pos_trans.where(is_sale())
            .withColumn("sale_date", parse_sale_date("sls_dte_nbr"))
            .withColumn("gross", gross(amount_is_total=amount_is_total))
            .withColumn("month", month_name("sale_date")))


def store_month_sales(sales: DataFrame) -> DataFrame:
    """Exact gross per store number and month name, over lines with a month.

    Partial aggregation runs before the shuffle, so a store holding a large
    share of all lines sends one row per month and task.
    """
    return (sales.where(F.col("month").isNotNull())
            .groupBy(F.col("phrmcy_nbr").alias("store_id"), "month")
            .agg(F.sum("gross").alias("gross")))
