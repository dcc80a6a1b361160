"""Each store's weekly gross a few weeks ahead.

Stores differ: some sell evenly, some owe a week's gross to a few large lines.  So
several plain forecasts compete for each store, means and medians of its latest
weeks, and the one that would have missed least on the store's own past is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_MONDAY = "2016-01-04"
HISTORY = 21
AHEAD = 4
# Numbers of latest weeks that a forecast may rest on.
SPANS = (4, 8, 13, 21)


def _forecasts(past: str, end: Column) -> Column:
    """What each forecast says after the first ``end`` weeks of ``past``."""
    found = []
    for span in SPANS:
        weeks = F.array_sort(F.slice(past, F.greatest(end - span, F.lit(0)) + 1, F.least(end, F.lit(span))))
        size = F.size(weeks)
        middle = (F.get(weeks, F.floor((size - 1) / 2).cast("int")) + F.get(weeks, F.floor(size / 2).cast("int"))) / 2
        found += [F.aggregate(weeks, F.lit(0.0), lambda total, gross: total + gross) / size, middle]
    return F.array(*found)


def store_sales_forecast(sales: DataFrame, first: str = FIRST_MONDAY, history: int = HISTORY, ahead: int = AHEAD) -> DataFrame:
    """``store_id, week_start, gross, forecast``: ``ahead`` rows per store with sales in the ``history`` weeks from Monday ``first``.

    ``gross`` is what the week brought in the end, to judge the forecast by; it takes no
    part in it.  Every forecast is tried on the last ``ahead`` weeks of the past and on those
    two, four and more weeks earlier, as long as half of the past lies before them; of
    forecasts that missed equally the first is used.
    """
    week = F.floor(F.datediff("sale_date", F.lit(first).cast("date")) / 7)
    per_store = (sales.withColumn("_week", week).where(F.col("_week").between(0, history + ahead - 1)).groupBy(F.col("phrmcy_nbr").alias("store_id"))
                 .agg(*[F.sum(F.when(F.col("_week") == k, F.col("gross"))).alias(f"_{k}") for k in range(history + ahead)]))
    known = F.array(*[F.coalesce(F.col(f"_{k}").cast("double"), F.lit(0.0)) for k in range(history)])
    later = F.array(*[F.coalesce(F.col(f"_{k}"), F.lit(0)).cast("decimal(38,2)") for k in range(history, history + ahead)])
    stores = per_store.where(F.coalesce(*[F.col(f"_{k}") for k in range(history)]).isNotNull()).select("store_id", known.alias("past"), later.alias("later"))
    trials = F.array(*[F.lit(end) for end in range(history - ahead, max(history // 2 - 1, 0), -2)])

    def missed(sums: Column, end: Column) -> Column:
        actual = F.slice("past", end + 1, F.lit(ahead))
        return F.zip_with(sums, _forecasts("past", end), lambda total, forecast: total + F.aggregate(
            actual, F.lit(0.0), lambda miss, gross: miss + F.abs(gross - forecast)))

    misses = F.aggregate(trials, F.array(*[F.lit(0.0)] * 2 * len(SPANS)), missed)
    chosen = stores.withColumn("misses", misses).withColumn("best", F.array_position("misses", F.array_min("misses")).cast("int"))
    return (chosen.select("store_id", F.element_at(_forecasts("past", F.lit(history)), F.col("best")).alias("forecast"), F.posexplode("later").alias("_week", "gross"))
            .select("store_id", F.date_add(F.lit(first).cast("date"), (F.col("_week") + history) * 7).alias("week_start"), "gross", "forecast"))
