"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Its whole multiples are certain:
all documents are taken that often.  For the rest each document draws a random
number ``u``, fixed by its identifier, and is ranked by its random odds
``u / (1 - u)`` divided by its inclusion odds; the lowest ranks are taken until
the source's words are reached.  That is Pareto sampling of fixed size, the size
counted in words.  Inclusion odds follow from the source's target and a
preference for each document: by default longer texts are likelier to be taken
once more, in proportion to the logarithm of their length.

No source is ever sorted whole: its words are summed in ``RANK_BUCKETS`` ranges
of the rank, and only the range in which the target falls is put in order.  Only
DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, saved, small, unused

RANK_BUCKETS = 4096
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2


def uniform(id_col: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the identifier and the seed alone."""
    bits = F.xxhash64(F.lit(seed), id_col).bitwiseAND(F.lit((1 << 52) - 1))
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``total_share`` of all words.  No target exceeds ``most_copies`` times
    its source; what is over goes to the others by weight.
    """
    if not 0 <= total_share <= most_copies:
        raise ValueError("total_share must lie between 0 and most_copies")
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    # One row per source from here on.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most_copies)
    ranked = totals.withColumn("weight", weight).withColumn("full_at", cap / F.col("weight"))
    # Sources fill up in the order of full_at.  ``level`` is the words per unit of
    # weight if all before this one are full; the first source that can hold it sets it.
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(total_share))
    level = (wanted - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    held = ranked.withColumn("level", level).withColumn("turn", F.row_number().over(order))
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("turn", "level"))).over(Window.partitionBy())
    return (held.withColumn("common", first["level"])
            .select("source", "source_size",
                    F.least(cap, F.coalesce(F.col("common") * F.col("weight"), cap)).alias("target")))


def by_length(text_col: str) -> Column:
    """Inclusion odds that grow with the logarithm of a text's length; 1 for an empty or null text."""
    return 1 + F.log2(1 + F.coalesce(F.length(text_col), F.lit(0)))


def _rank(id_col: Column, preference: Column, seed: int) -> Column:
    """The Pareto rank squeezed into (0, 1): u's odds over the odds from the preference.

    The part of the inclusion odds that a source's documents share does not
    change their order and is left out.
    """
    u = uniform(id_col, seed)
    odds = u / (1 - u) / F.greatest(preference, F.lit(1e-9))
    return odds / (1 + odds)


def sampling_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the certain copies and the highest rank that gets one more.

    ``sized`` has ``source, size, rank``; returns ``targets`` with ``certain``
    and ``last_rank`` (-1 if no document gets one more).
    """
    goal = targets.withColumn("certain", F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
    goal = saved(goal.withColumn("more", F.col("target") - F.col("certain") * F.col("source_size")), "mix-targets")
    bucket = F.floor(F.col("rank") * RANK_BUCKETS).cast("int")
    sums = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    sums = sums.withColumn("upto", running).withColumnRenamed("source", "_source")
    edge = (sums.join(small(goal), F.col("_source").eqNullSafe(F.col("source")))
            .where("upto >= more AND upto - size < more")
            .select("_source", "more", F.col("bucket").alias("_bucket"), (F.col("upto") - F.col("size")).alias("below")))
    edge = saved(edge, "mix-edges")
    inside = sized.join(small(edge), F.col("source").eqNullSafe(F.col("_source")) & (bucket == F.col("_bucket")))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("rank")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A document counts if more than half of it fits.
    last = (inside.withColumn("middle", F.col("below") + before + F.col("size") / 2)
            .groupBy(F.col("source").alias("_source"))
            .agg(F.max(F.when(F.col("middle") <= F.col("more"), F.col("rank"))).alias("_last"),
                 F.first("_bucket").alias("_bucket")))
    last_rank = F.coalesce("_last", F.col("_bucket") / F.lit(float(RANK_BUCKETS)) - F.lit(1e-12), F.lit(-1.0))
    return (goal.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target", "certain",
                    F.when(F.col("more") > 0, last_rank).otherwise(-1.0).alias("last_rank")))


def with_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                preference: Column | None = None, seed: int = 7, **mix) -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each row.

    Returns the saved rows ``doc_id, source, size, rank`` with ``source_size,
    target, copies``, and the plan per source.  A null text has no words; a null
    source is a source of its own; rows repeating an identifier are taken
    alike.  ``mix`` goes to :func:`source_targets`.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.alias("size"),
        _rank(F.col(id_col), preference if preference is not None else by_length(text_col), seed).alias("rank")), "mix-sizes")
    plan = saved(sampling_plan(sized, source_targets(sized, **mix)), "mix-plan")
    per_source = small(plan.withColumnRenamed("source", "_source"))
    rows = sized.join(per_source, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    return rows.withColumn("copies", F.col("certain") + (F.col("rank") <= F.col("last_rank")).cast("long")), plan


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          preference: Column | None = None, seed: int = 7, **mix) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, all columns kept."""
    _, plan = with_copies(docs, id_col, text_col, source_col, preference, seed, **mix)
    name = unused(docs, "_plan")
    per_source = small(plan.select(F.struct("source", "certain", "last_rank").alias(name)))
    rank = _rank(F.col(id_col), preference if preference is not None else by_length(text_col), seed)
    copies = (F.col(f"{name}.certain") + (rank <= F.col(f"{name}.last_rank")).cast("long")).cast("int")
    taken = docs.join(per_source, F.col(source_col).eqNullSafe(F.col(f"{name}.source")))
    return taken.withColumn(name, F.explode(F.array_repeat(F.lit(1), copies))).drop(name)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed: words each source should give, and words taken from each document."""
    rows, _ = with_copies(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
