"""Store segments: groups of stores that sell a similar mix of categories.

A store's profile holds the share of its sale lines in every category.  Equal
profiles are grouped as one point that weighs as much as its stores.  Spark's
k-means finds the segments; its result is then settled: stores move to the
nearest segment mean until no mean moves any more, and a segment that lost all
its stores starts again at the profile farthest from its own mean.

Only the means travel to the tasks: one number per segment and category.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.performance import store_product_lines
from tillroll.session import materialize

SEGMENTS = 5
# Means that move less than this have settled.
SETTLED = 1e-4


def store_profiles(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """``phrmcy_nbr, profile``: shares of a store's sale lines by category, in the order of their codes."""
    codes = [row.cat_cd for row in categories.select("cat_cd").distinct().orderBy("cat_cd").collect()]
    lines = (store_product_lines(sales).join(categories.select("prod_nbr", "cat_cd"), "prod_nbr")
             .groupBy("phrmcy_nbr", "cat_cd").agg(F.sum("lines").alias("lines")))
    # At most one entry per category and store.
    per_store = lines.groupBy("phrmcy_nbr").agg(
        F.map_from_entries(F.collect_list(F.struct("cat_cd", "lines"))).alias("_lines"), F.sum("lines").alias("_all"))
    shares = F.transform(F.array(*map(F.lit, codes)).cast("array<string>"),
                         lambda code: F.coalesce(F.element_at("_lines", code), F.lit(0)) / F.col("_all"))
    return per_store.select("phrmcy_nbr", shares.alias("profile"))


def _distance(profile: str, mean: list[float]) -> Column:
    squares = F.zip_with(profile, F.array(*map(F.lit, mean)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def _nearest(points: DataFrame, means: list[list[float]]) -> DataFrame:
    """``points`` with the ``segment`` of the nearest mean and the distance to it as ``away``."""
    options = [F.struct(_distance("profile", mean).alias("away"), F.lit(k).alias("segment")) for k, mean in enumerate(means)]
    return points.withColumn("_best", F.array_min(F.array(*options))).select("*", "_best.segment", "_best.away").drop("_best")


def segment_means(points: DataFrame, k: int, seed: int = 1) -> tuple[list[list[float]], list[list[float]]]:
    """The settled means that tell the segments apart, and the exact means of the segments they give.

    ``points`` are distinct profiles with their number of ``stores``.
    """
    if points.count() <= k:
        means = [row.profile for row in points.select("profile").collect()]
        return means, means
    model = KMeans(k=k, seed=seed, weightCol="stores").fit(
        points.select(array_to_vector("profile").alias("features"), F.col("stores").cast("double").alias("stores")))
    means = [[float(x) for x in centre] for centre in model.clusterCenters()]
    while True:
        placed = _nearest(points, means)
        sums = (placed.select("segment", "stores", F.posexplode("profile").alias("place", "share"))
                .groupBy("segment", "place").agg((F.sum(F.col("share") * F.col("stores")) / F.sum("stores")).alias("mean")))
        found: dict[int, dict[int, float]] = {}
        for row in sums.collect():  # one row per segment and category
            found.setdefault(row.segment, {})[row.place] = row["mean"]
        moved = [[found[s][place] for place in sorted(found[s])] for s in sorted(found)]
        if len(found) == k and all(math.dist(old, new) <= SETTLED for old, new in zip(means, moved)):
            return means, moved
        if len(moved) < k:
            moved.append(placed.agg(F.max_by("profile", F.struct("away", "profile"))).first()[0])
        means = moved


def store_segments(sales: DataFrame, phrmcy_master: DataFrame, categories: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """``store_id, segment, distance`` for every master store with sales in a category.

    ``distance`` is the Euclidean distance from the store's profile to its segment's mean.
    """
    stores = materialize(store_profiles(sales, categories).join(phrmcy_master.select("phrmcy_nbr").distinct(), "phrmcy_nbr", "left_semi"))
    points = materialize(stores.groupBy("profile").agg(F.count(F.lit(1)).alias("stores")))
    apart, means = segment_means(points, k)
    if not apart:
        return stores.select(F.col("phrmcy_nbr").alias("store_id"), F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    own = F.element_at(F.array(*[_distance("profile", mean) for mean in means]), F.col("segment") + 1)
    return _nearest(stores, apart).select(F.col("phrmcy_nbr").alias("store_id"), "segment", own.alias("distance"))
