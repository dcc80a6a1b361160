"""Exact top-k search by inner product, pruned a block of vectors at a time.

A vector is a document whose terms are its components.  Vectors are put in an
order in which those with the same strongest components are neighbours, and cut
into blocks of ``BLOCK_ROWS``.  The index keeps, for every block, the largest and the
smallest weight of each component, and the vectors themselves (the forward
index).  The sum over components of a query's weight times the block's extreme
weight is a bound that no vector of the block exceeds.

A query visits blocks from the highest bound down, scores whole blocks through
the forward index, and stops where bounds fall below its ``k``-th best score.
It first searches the shard of blocks it lies in itself, among its likes, and
takes that score along to all other shards.  Every vector is either scored or
shown to be worse than ``k`` others, so the result is exact.

Weights are whole numbers, and sums are computed in a type that holds them
without rounding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, saved

BLOCK_ROWS = 64
# Weights in a shard of blocks (2 MB); so many shards and so many times as many query weights meet in one task.
SHARD_WEIGHTS = 1 << 18
TASK_SHARDS = 16
LONGEST = 2**63 - 1

_BEST = pa.list_(pa.struct([("score", pa.int64()), ("vec_id", pa.int64())]))
_QUERIES = pa.list_(pa.struct([("query", pa.int64()), ("vec_id", pa.int64()), ("home", pa.int64()), ("weights", pa.list_(pa.float64())), ("best", _BEST)]))
_SHARD = pa.schema([("shard", pa.int64()), ("ids", pa.binary()), ("forward", pa.binary()), ("high", pa.binary()), ("low", pa.binary()),
                    ("queries", _QUERIES)])
_SHARD_ROWS = ("shard bigint, ids binary, forward binary, high binary, low binary, queries array<struct<query:bigint,vec_id:bigint,home:bigint,"
               "weights:array<double>,best:array<struct<score:bigint,vec_id:bigint>>>>")


def padded(lists: pa.Array) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    table = np.zeros((len(lists), lengths.max(initial=0)))
    table[np.arange(table.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return table


def exact(*tables: np.ndarray) -> list[np.ndarray]:
    """Weights cut to common components, in the smallest type in which all their inner products are exact."""
    width = min(table.shape[1] for table in tables)
    tables = [table[:, :width] for table in tables]
    weight = max(float(np.abs(table).max(initial=1)) for table in tables)
    most = max(width, 1) * weight * weight
    if most < 2**53:
        return [table.astype(np.float32 if most < 2**24 else np.float64) for table in tables]
    return [np.frompyfunc(int, 1, 1)(table).astype(object) for table in tables]


def block_bounds(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each query and block, a score that no vector of the block exceeds."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def search(query: np.ndarray, bounds: np.ndarray, forward: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int,
           own: int = -1) -> tuple[list[tuple[int, int]], int]:
    """The ``k`` best of ``best`` and a shard's vectors, as sorted ``(-score, id)``, and how many blocks were scored.

    ``own`` is the query's own row in the shard, which is left out.
    """
    order, done, step, scored = np.argsort(-bounds, kind="stable"), 0, 1, 0
    firsts = np.minimum.reduceat(ids, np.arange(0, len(ids), BLOCK_ROWS))
    while done < len(order) and (len(best) < k or bounds[order[done]] >= -best[-1][0]):
        blocks = order[done:done + step]
        done, step = done + step, step * 2
        least, last = (-best[-1][0], best[-1][1]) if len(best) == k else (-LONGEST, LONGEST)
        # At an equal score only a smaller identifier can still get in.
        blocks = blocks[(bounds[blocks] > least) | ((bounds[blocks] == least) & (firsts[blocks] < last))] if len(best) == k else blocks
        scored += len(blocks)
        rows = (blocks[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)).ravel()
        rows = rows[(rows < len(ids)) & (rows != own)]
        scores = forward[rows] @ query
        if len(best) == k:
            rows, scores = rows[scores >= least], scores[scores >= least]
        if len(rows) > k and scores.dtype != object:
            top = np.lexsort((ids[rows], -scores))[:k]
            rows, scores = rows[top], scores[top]
        found = [(-max(min(int(score), LONGEST), -LONGEST), int(key)) for score, key in zip(scores, ids[rows])]
        best = sorted(best + found)[:k]
    return best, scored


def block_index(vectors: DataFrame, asks: Column, k: int, scale: int, id_col: str, vec_col: str) -> DataFrame:
    """The saved index: a row for each shard of blocks, with the queries that lie in it and the best they find there."""
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.coalesce(asks, F.lit(False)).alias("asks"),
                          F.transform(vec_col, lambda x: x.cast("double") * scale).alias("weights"))
    whole = F.forall("weights", lambda weight: F.coalesce(F.abs(weight) < float("inf"), F.lit(False)))
    strongest = F.slice(F.sort_array(F.transform("weights", lambda weight, place: F.struct(
        F.abs(weight).alias("size"), place.alias("place"), (weight > 0).alias("above"))), asc=False), 1, 3)
    ordered = (rows.where(F.col("vec_id").isNotNull() & whole)
               .withColumn("likes", F.transform(strongest, lambda term: F.struct(term["place"], term["above"])))
               .repartitionByRange("likes", "vec_id").sortWithinPartitions("likes", "vec_id")
               .select(F.monotonically_increasing_id().alias("row"), "vec_id", "asks", "weights"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.floor(padded(batch.column("weights")))
            size = max(SHARD_WEIGHTS // max(weights.shape[1], 1) // BLOCK_ROWS, 1) * BLOCK_ROWS
            for first in range(0, len(batch), size):
                shard, forward = batch.slice(first, size), weights[first:first + size]
                row, ids = shard.column("row")[0].as_py(), shard.column("vec_id").to_numpy()
                starts = np.arange(0, len(ids), BLOCK_ROWS)
                high, low = np.maximum.reduceat(forward, starts), np.minimum.reduceat(forward, starts)
                own, top, bottom = exact(forward, high, low)
                queries = []
                for place in np.flatnonzero(shard.column("asks").to_numpy(zero_copy_only=False)):
                    bounds = block_bounds(own[place:place + 1], top, bottom)[0]
                    best, _ = search(own[place], bounds, own, ids, [], k, place)
                    queries.append({"query": row + int(place), "vec_id": int(ids[place]), "home": row, "weights": forward[place].tolist(),
                                    "best": [{"score": -score, "vec_id": key} for score, key in best]})
                yield pa.RecordBatch.from_pylist([{"shard": row, "ids": ids.tobytes(), "forward": forward.tobytes(), "high": high.tobytes(),
                                                   "low": low.tobytes(), "queries": queries}], schema=_SHARD)

    return saved(ordered.mapInArrow(index, _SHARD_ROWS), "vector-blocks")


def top_products(vectors: DataFrame, asks: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                 vec_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each vector for which ``asks`` holds.

    Each component counts ``scale``-fold, rounded down.  All other rows are
    candidates, those that repeat the query's identifier or vector included; ties
    go to the smaller identifier.  Rows without an identifier or vector and
    vectors with null, NaN or infinite components take no part.  Vectors of
    different lengths are compared over the components they share.  A score
    beyond the range of a 64-bit number counts as the end of that range.  Other
    columns are not read, and an empty table gives an empty result.
    """
    index = block_index(vectors, asks, k, scale, id_col, vec_col)
    queries = index.select(F.explode("queries").alias("query")).select("query.*")
    shards, asked = index.agg(F.count("*"), F.sum(F.size("queries") * F.length("forward") / F.length("ids"))).first()
    # Shards and queries are each dealt into parts; every part of the one meets every part of the other, in a task of its own.
    parallel = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(math.ceil(shards / TASK_SHARDS), min(shards, parallel), 1)
    groups = max(math.ceil((asked or 0) / (TASK_SHARDS * SHARD_WEIGHTS)), 1)
    dealt = (index.drop("queries").withColumn("part", F.pmod(F.xxhash64("shard"), F.lit(parts)))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    sent = (queries.withColumn("group", F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))))

    def meet(blocks: pa.Table, asking: pa.Table) -> pa.Table:
        asking = asking.combine_chunks()
        found = {name: [] for name in ("query", "score", "vec_id")}
        if len(blocks) and len(asking):
            weights, homes = padded(asking["weights"].combine_chunks()), asking["home"].to_numpy()
            given = [[(-own["score"], own["vec_id"]) for own in best] for best in asking["best"].to_pylist()]
            best = [list(own) for own in given]
            for shard in blocks.to_pylist():
                ids = np.frombuffer(shard["ids"], np.int64)
                forward, high, low = (np.frombuffer(shard[name]).reshape(rows, -1) for name, rows in (
                    ("forward", len(ids)), ("high", -(-len(ids) // BLOCK_ROWS)), ("low", -(-len(ids) // BLOCK_ROWS))))
                own, forward, high, low = exact(weights, forward, high, low)
                bounds = block_bounds(own, high, low)
                for place in np.flatnonzero(homes != shard["shard"]):
                    best[place], _ = search(own[place], bounds[place], forward, ids, best[place], k)
            for query, before, after in zip(asking["query"].to_pylist(), given, best):
                for score, key in after:
                    if (score, key) in before:
                        before.remove((score, key))
                    else:
                        found["query"].append(query)
                        found["score"].append(-score)
                        found["vec_id"].append(key)
        return pa.table(found, schema=pa.schema([(name, pa.int64()) for name in found]))

    others = dealt.groupBy("part", "group").cogroup(sent.groupBy("part", "group")).applyInArrow(meet, "query bigint, score bigint, vec_id bigint")
    near = queries.select("query", F.explode("best").alias("best")).select("query", "best.*")
    ranked = near.unionByName(others).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)
    return (ranked.join(queries.select("query", F.col("vec_id").alias("query_id")), "query")
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner products."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
