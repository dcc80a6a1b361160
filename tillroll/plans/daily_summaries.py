"""Daily summaries per state that answer questions about any range of dates.

Each sale day and state keeps exact counts and sums, a sketch of which products
were sold and one of how line values are spread.  Sketches of several days merge into
that of the whole range, so a year is answered from a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative error about 0.8%; ranks are off by about 0.3% of the lines.
PRODUCT_SKETCH = 14
VALUE_SKETCH = 1000


def daily_summaries(sales: DataFrame, phrmcy_master: DataFrame) -> DataFrame:
    """``sale_date, state, lines, gross, products, line_values``, the last two as sketches; values are in cents.

    Lines without a valid date or of stores that the master lacks are left out.
    """
    stores = phrmcy_master.select(F.col("phrmcy_nbr").alias("_store"), F.col("st_cd").alias("state"))
    known = sales.where("sale_date IS NOT NULL").join(stores, F.col("phrmcy_nbr") == F.col("_store"))
    return known.groupBy("sale_date", "state").agg(
        F.count("*").alias("lines"), F.sum("gross").cast("decimal(38,2)").alias("gross"), F.hll_sketch_agg("prod_nbr", PRODUCT_SKETCH).alias("products"),
        F.kll_sketch_agg_bigint((F.col("gross") * 100).cast("bigint"), VALUE_SKETCH).alias("line_values"))


def date_range_summaries(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Per state, from ``first`` to ``last``: exact ``lines`` and ``gross``, about how many ``products``, and a line value in the middle."""
    median = F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("line_values"), F.lit(0.5))
    return (summaries.where(F.col("sale_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("state")
            .agg(F.sum("lines").alias("lines"), F.sum("gross").cast("decimal(38,2)").alias("gross"),
                 F.hll_sketch_estimate(F.hll_union_agg("products")).alias("products"), (median.cast("decimal(27,0)") / 100).cast("decimal(29,2)").alias("median_gross")))
