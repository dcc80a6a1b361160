"""Weeks in which a store's sales level changed for good.

A store's weekly gross is cut into stretches with a mean each.  More stretches fit
better, so each one after the first costs as much as the store's own week-to-week
noise suggests; the cut of least total cost separates lasting shifts from noise.
"""

from __future__ import annotations

import datetime
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions below travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_MONDAY = "2016-01-04"
WEEKS = 25
SHORTEST = 4


def weekly_gross(sales: DataFrame, first: str = FIRST_MONDAY, weeks: int = WEEKS) -> DataFrame:
    """``store_id, gross``: one row per store with sales in the period, its gross in each week, zeros included."""
    week = F.floor(F.datediff("sale_date", F.lit(first).cast("date")) / 7)
    per_store = (sales.withColumn("_week", week).where(F.col("_week").between(0, weeks - 1)).groupBy(F.col("phrmcy_nbr").alias("store_id"))
                 .agg(*[F.sum(F.when(F.col("_week") == k, F.col("gross"))).alias(f"_{k}") for k in range(weeks)]))
    return per_store.select("store_id", F.array(*[F.coalesce(F.col(f"_{k}").cast("double"), F.lit(0.0)) for k in range(weeks)]).alias("gross"))


def cut_points(series: np.ndarray, shortest: int = SHORTEST) -> list[list[int]]:
    """For each row of ``series``, where the stretches of its cheapest cut start.

    Prefix by prefix, the cheapest cut ends with some stretch behind the cheapest
    cut of all weeks before it.  All rows are cut at once.
    """
    rows, weeks = series.shape
    moved = series - series[:, :1]  # a level store has exact zeros
    sums, squares = (np.pad(np.cumsum(part, axis=1), ((0, 0), (1, 0))) for part in (moved, moved**2))
    price = 3 * math.log(weeks) * np.mean(np.diff(series, axis=1) ** 2, axis=1) / 2
    # Of cuts that cost the same, up to rounding, the one with fewer stretches wins.
    price = price + 1e-9 * (squares[:, -1] + 1)
    cost, start = np.full((rows, weeks + 1), np.inf), np.zeros((rows, weeks + 1), dtype=int)
    for end in range(min(shortest, weeks), weeks + 1):
        for first in [0, *range(shortest, end - shortest + 1)]:
            spread = squares[:, end] - squares[:, first] - (sums[:, end] - sums[:, first]) ** 2 / (end - first)
            total = np.maximum(spread, 0) + (cost[:, first] + price if first else 0)
            better = total < cost[:, end]
            cost[better, end], start[better, end] = total[better], first
    cuts = []
    for own in start:
        found = [int(own[weeks])]
        while found[-1]:
            found.append(int(own[found[-1]]))
        cuts.append(found[::-1])
    return cuts


def store_sales_shifts(weekly: DataFrame, first: str = FIRST_MONDAY, shortest: int = SHORTEST) -> DataFrame:
    """``store_id, from_week, weeks, mean_gross``: the stretches of each store's series, at least ``shortest`` weeks long."""
    monday = datetime.date.fromisoformat(first)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                series = np.stack(batch["gross"])
                yield pd.DataFrame([(store, monday + datetime.timedelta(weeks=begin), end - begin, own[begin:end].mean())
                                    for store, own, starts in zip(batch["store_id"], series, cut_points(series, shortest))
                                    for begin, end in zip(starts, [*starts[1:], len(own)])],
                                   columns=["store_id", "from_week", "weeks", "mean_gross"])

    return weekly.mapInPandas(cut, "store_id bigint, from_week date, weeks int, mean_gross double")
