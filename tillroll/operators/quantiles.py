"""Exact quantiles and rank statistics that scale with the data.

Spark's ``percentile`` keeps every distinct value of a group in one buffer, in
one task.  That is fine for a few thousand stores but not for billions of
register lines, or for a group that holds a third of all rows.  The operators
here rank values without ever holding a whole group in one place:

1. Count each distinct value per group (partial aggregation collapses copies,
   so a hot value or a hot group costs one row per task).
2. Cut each group's distinct values into ordered buckets at boundaries from
   ``percentile_approx``.  The boundaries only balance the work; any
   boundaries give the same exact answer.
3. Sum frequencies per bucket (a table of groups x buckets rows) and turn them
   into bucket offsets with a window over that small table.
4. Rank values inside each bucket with a window partitioned by group and
   bucket, so the sort runs in parallel across buckets.

Quantiles follow the usual linear interpolation (type 7): quantile ``p`` of
``n`` sorted values interpolates at zero-based rank ``(n - 1) p``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.scalars import attach
from tillroll.session import materialize

# Fewest buckets; a session with more shuffle partitions gets one for each.
MIN_BUCKETS = 64
DEFAULT_ACCURACY = 10000


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null matches null (group keys may be null)."""
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk_{k}" for k in keys])


def _target_ranks(n: Column, probs: Sequence[float]) -> Column:
    """Zero-based ranks needed to interpolate every probability."""
    ranks = []
    for p in probs:
        h = (n - 1).cast("double") * F.lit(float(p))
        ranks += [F.floor(h), F.ceil(h)]
    return F.array(*[r.cast("long") for r in ranks])


def value_counts(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values per group as ``_v``, with the rows that hold them as ``_f``."""
    return (df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_f")))


def ranked_values(df: DataFrame, value: str, groups: Sequence[str] = (),
                  probs: Sequence[float] | None = None,
                  buckets: int | None = None,
                  accuracy: int = DEFAULT_ACCURACY, save_counts: bool = True) -> DataFrame:
    """Distinct non-null values with their frequency and the rows below them.

    Returns the group columns and ``value``, ``freq`` (rows holding the
    value), ``below`` (rows of the group with a smaller value) and ``n``
    (non-null rows of the group).  With ``probs`` only the buckets holding the
    ranks needed for those quantiles are ranked.  The value counts are read three
    times; ``save_counts=False`` counts again instead of saving them, for a ``df``
    that is itself saved and holds about one row per value.
    """
    freq = value_counts(df, value, groups)
    return rank_counts(materialize(freq) if save_counts else freq, value, groups, probs, buckets, accuracy)


def rank_counts(freq: DataFrame, value: str, groups: Sequence[str] = (), probs: Sequence[float] | None = None,
                buckets: int | None = None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """The result of :func:`ranked_values` from the :func:`value_counts` of a table."""
    groups = list(groups)
    buckets = buckets or max(MIN_BUCKETS, int(freq.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    fractions = [i / buckets for i in range(1, buckets)]
    stats = freq.groupBy(*groups).agg(
        F.sum("_f").alias("_n"),
        F.percentile_approx("_v", fractions, accuracy).alias("_bounds"))
    if groups:
        with_stats = join_on_keys(freq, stats, groups)
    else:
        with_stats = (attach(freq, stats, "_s")
                      .select("_v", "_f", F.col("_s._n").alias("_n"),
                              F.col("_s._bounds").alias("_bounds")))
    bucketed = with_stats.withColumn(
        "_b", F.size(F.filter("_bounds", lambda x: x < F.col("_v")))).drop("_bounds")

    per_bucket = bucketed.groupBy(*groups, "_b").agg(
        F.sum("_f").alias("_bf"), F.max("_n").alias("_n"))
    by_group = Window.partitionBy(*groups).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumn("_off", F.sum("_bf").over(by_group) - F.col("_bf"))
    if probs:
        targets = _target_ranks(F.col("_n"), probs)
        per_bucket = per_bucket.where(F.exists(
            targets, lambda r: (F.col("_off") <= r) & (r < F.col("_off") + F.col("_bf"))))
    offsets = per_bucket.select(*groups, "_b", "_off")

    ranked = join_on_keys(bucketed, offsets, groups + ["_b"])
    in_bucket = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn(
        "_below", F.col("_off") + F.sum("_f").over(in_bucket) - F.col("_f"))
    return ranked.select(*groups, F.col("_v").alias(value), F.col("_f").alias("freq"),
                         F.col("_below").alias("below"), F.col("_n").alias("n"))


def _name(p: float) -> str:
    return f"p{round(p * 100):02d}"


def quantile_aggregates(value: str, probs: Sequence[float], names: Sequence[str]) -> list[Column]:
    """Aggregates over a ranked-values table that yield each quantile's inputs."""
    v = F.col(value).cast("double")
    below, freq, n = F.col("below"), F.col("freq"), F.col("n")
    aggs = []
    for p, name in zip(probs, names):
        h = (n - 1).cast("double") * F.lit(float(p))
        for tag, rank in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            aggs.append(F.max(F.when((below <= rank) & (rank < below + freq), v))
                        .alias(f"_{name}_{tag}"))
        aggs.append(F.max(h - F.floor(h)).alias(f"_{name}_d"))
    return aggs


def quantile_result(name: str) -> Column:
    """Quantile ``name`` interpolated from its aggregated inputs."""
    lo, hi, d = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_d")
    return F.when(d == 0, lo).otherwise(lo + (hi - lo) * d).alias(name)


def quantiles(df: DataFrame, value: str, probs: Sequence[float],
              groups: Sequence[str] = (), names: Sequence[str] | None = None,
              buckets: int | None = None, save_counts: bool = True) -> DataFrame:
    """Exact interpolated quantiles of ``value``, one row per group.

    Columns: the group columns, one double per probability (named ``names``
    or ``p05``-style) and ``n``, the non-null count.  Groups without non-null
    values give no row.
    """
    groups = list(groups)
    names = list(names or [_name(p) for p in probs])
    ranked = ranked_values(df, value, groups, probs, buckets, save_counts=save_counts)
    out = ranked.groupBy(*groups).agg(F.max("n").alias("n"), *quantile_aggregates(value, probs, names))
    return out.select(*groups, *[quantile_result(name) for name in names], "n")


def quantile_scalar(df: DataFrame, value: str, p: float, save_counts: bool = True) -> Column:
    """Exact quantile ``p`` of ``value`` over the whole table, as a scalar column."""
    return quantiles(df, value, [p], names=["q"], save_counts=save_counts).select("q").scalar()


def strict_cut(df: DataFrame, value: str, p: float, side: str) -> DataFrame:
    """Rows strictly above (``side="above"``) or below the table's own quantile ``p``.

    A row exactly on the cut is in neither side.  Adds column ``cut``.  The
    input is read twice (for the cut and for the filter), so it is
    materialized once first; it is meant for summary tables (one row per
    store or name), not for raw fact rows.
    """
    df = materialize(df)
    cut = quantile_scalar(df, value, p, save_counts=False)
    with_cut = df.withColumn("cut", cut)
    if side == "above":
        return with_cut.where(F.col(value) > F.col("cut"))
    if side == "below":
        return with_cut.where(F.col(value) < F.col("cut"))
    raise ValueError("side must be 'above' or 'below'")


def approx_quantile_scalar(df: DataFrame, value: str, p: float,
                           buckets: int = 1000, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Approximate quantile ``p`` with rank error at most about ``n / buckets``.

    Two passes and no per-value ranking: ``percentile_approx`` gives bucket
    boundaries, one aggregation counts each bucket exactly and records its
    smallest and largest value, and the quantile is interpolated inside the
    bucket holding rank ``(n - 1) p``.  When buckets hold a single distinct
    value (small tables) the result is exact.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = vals.agg(F.count(F.lit(1)).alias("n"),
                      F.percentile_approx("_v", fractions, accuracy).alias("bounds"))
    bucketed = (attach(vals, bounds, "_s")
                .select("_v", F.col("_s.n").alias("_n"), F.col("_s.bounds").alias("_bounds"))
                .withColumn("_b", F.size(F.filter("_bounds", lambda x: x < F.col("_v")))))
    per_bucket = bucketed.groupBy("_b").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
        F.max("_n").alias("_n"))
    # Bucket offsets over at most `buckets` rows.
    order = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumn("_off", F.sum("_c").over(order) - F.col("_c"))

    def at(rank: Column) -> Column:
        inside = (F.col("_off") <= rank) & (rank < F.col("_off") + F.col("_c"))
        frac = F.when(F.col("_c") > 1, (rank - F.col("_off")) / (F.col("_c") - 1)).otherwise(0.0)
        return F.max(F.when(inside, F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac))

    h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
    est = per_bucket.agg(at(F.floor(h)).alias("lo"), at(F.ceil(h)).alias("hi"),
                         F.max(h - F.floor(h)).alias("d"))
    cut = est.select(F.when(F.col("d") == 0, F.col("lo"))
                     .otherwise(F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("d")).alias("q"))
    return cut.select("q").scalar()
