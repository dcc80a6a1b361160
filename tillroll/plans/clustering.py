"""Do the top stores sit together, or is it chance?

Counts the pairs of top stores that share a state or ZIP prefix and compares them
with random draws of as many stores.  A draw needs only the number of stores in each
area, so it costs the same however large the chain is; the draws are spread over
tasks, each with a seed of its own, and reruns agree.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quantiles import quantile_scalar
from tillroll.session import materialize

# The functions below travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 40,000 draws put the probability within 0.01, four standard errors.
TASKS = 40
TASK_DRAWS = 1000


def _pairs(n: Column) -> Column:
    return n * (n - 1) / 2


def area_counts(store_avgs: DataFrame, p: float = 0.9) -> DataFrame:
    """``area, names, top_names, pairs, expected_pairs, sizes`` for the areas ``state`` and ``zip3``.

    Top names sell strictly more than the quantile ``p`` of all names.  ``sizes``
    has the number of names for each value of the area: one for each state or ZIP prefix.
    """
    names = materialize(store_avgs)
    top = F.col("avg_sales") > quantile_scalar(names, "avg_sales", p, save_counts=False)
    placed = names.withColumn("top", top).select("top", F.explode(F.array(
        *[F.struct(F.lit(area).alias("area"), F.col(area).alias("value")) for area in ("state", "zip3")])).alias("place"))
    values = placed.where("place.value IS NOT NULL").groupBy("place.area", "place.value").agg(
        F.count("*").alias("n"), F.count_if("top").alias("top"))
    found = values.groupBy("area").agg(F.sum("n").alias("names"), F.sum("top").alias("top_names"), F.sum(_pairs(F.col("top"))).alias("pairs"),
                                       F.sum(_pairs(F.col("n"))).alias("same"), F.sort_array(F.collect_list("n")).alias("sizes"))
    areas = store_avgs.sparkSession.createDataFrame([("state",), ("zip3",)], "area string")
    none = F.lit(0).cast("bigint")
    chance = F.try_divide(_pairs(F.col("top_names")), _pairs(F.col("names")))
    return areas.join(found, "area", "left").select(
        "area", *[F.coalesce(F.col(name).cast("bigint"), none).alias(name) for name in ("names", "top_names", "pairs")],
        F.coalesce(F.col("same") * chance, F.lit(0.0)).alias("expected_pairs"), F.coalesce("sizes", F.array().cast("array<bigint>")).alias("sizes"))


def top_store_clustering(store_avgs: DataFrame, p: float = 0.9, seed: int = 2016) -> DataFrame:
    """``area, names, top_names, pairs, expected_pairs, p_value`` for states and ZIP prefixes.

    ``p_value`` is the share of random draws with at least as many pairs.
    """
    counts = materialize(area_counts(store_avgs, p))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reached = []
            for row in batch.itertuples():
                rng = np.random.default_rng([seed, row.task, len(row.area)])
                drawn = rng.multivariate_hypergeometric(row.sizes, row.top_names, size=TASK_DRAWS, method="marginals") if len(row.sizes) else np.zeros((TASK_DRAWS, 1))
                reached.append(int(((drawn * (drawn - 1) // 2).sum(axis=1) >= row.pairs).sum()))
            yield pd.DataFrame({"area": batch["area"], "reached": reached})

    tasks = counts.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(TASKS - 1)))).repartition(TASKS, "task")
    reached = tasks.mapInPandas(draw, "area string, reached bigint").groupBy("area").agg((F.sum("reached") / (TASKS * TASK_DRAWS)).alias("p_value"))
    return counts.drop("sizes").join(reached, "area")
