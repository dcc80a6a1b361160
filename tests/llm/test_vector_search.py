"""Exact top-k search against scoring every pair, over made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import vector_search

KIND = "vec_id bigint, embedding array<double>, score string, rank string"


def expected(rows, k: int) -> list[tuple]:
    whole = [(key, [math.floor(256 * x) for x in vector]) for key, vector, *_ in rows
             if key is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    result = []
    for place, (key, query) in enumerate(whole):
        if key % 3 == 0:
            scores = [(-max(min(sum(map(int.__mul__, query, vector)), 2**63 - 1), 1 - 2**63), other)
                      for j, (other, vector) in enumerate(whole) if j != place]
            result += [(key, rank, other, -score) for rank, (score, other) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def found(spark, rows, k: int) -> list[tuple]:
    # Further columns carry the names of the result's own.
    vectors = spark.createDataFrame([(*row, "x", "y") for row in rows], KIND)
    return sorted(map(tuple, vector_search.top_products(vectors, F.col("vec_id") % 3 == 0, k).collect()))


@pytest.fixture(params=[1 << 18, 300])
def shard_weights(request, monkeypatch):
    """One shard for all vectors, and several of a single block."""
    monkeypatch.setattr(vector_search, "SHARD_WEIGHTS", request.param)
    monkeypatch.setattr(vector_search, "TASK_SHARDS", 2)


def test_search_finds_what_scoring_all_pairs_finds(spark, shard_weights):
    rng = np.random.default_rng(5)
    rows = [(k, rng.normal(size=4).round(1).tolist()) for k in range(400)]
    rows += [(k, rows[7][1]) for k in range(400, 550)]  # many copies: ties go to the smaller identifier
    rows += [(7, rows[7][1]), (9, [0.5] * 4), (None, [1.0] * 4), (600, None), (603, [1.0, None]), (606, [1.0, math.nan]),
             (609, [math.inf]), (612, []), (615, [2.0]), (618, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])]
    assert found(spark, rows, 5) == expected(rows, 5)


def test_large_components_are_not_rounded(spark):
    rows = [(0, [2.0**30, 1.0]), (1, [2.0**30, 1.0]), (2, [2.0**30, 0.5]), (3, [1e300, 1.0]), (4, [-1e300, 0.0])]
    assert found(spark, rows, 3) == expected(rows, 3)


def test_few_or_no_vectors(spark):
    assert found(spark, [], 5) == []
    assert found(spark, [(3, [1.0])], 5) == []
    assert found(spark, [(3, [1.0]), (4, [-1.0])], 5) == [(3, 1, 4, -65536)]


def test_blocks_that_cannot_hold_a_better_vector_are_skipped():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(50, 32)) * 100
    forward = np.floor(np.repeat(centres, vector_search.BLOCK_ROWS, axis=0) + rng.normal(size=(50 * vector_search.BLOCK_ROWS, 32)))
    starts = np.arange(0, len(forward), vector_search.BLOCK_ROWS)
    bounds = vector_search.block_bounds(forward[:1], np.maximum.reduceat(forward, starts), np.minimum.reduceat(forward, starts))[0]
    best, scored = vector_search.search(forward[0], bounds, forward, np.arange(len(forward)), [], 5, own=0)
    scores = forward @ forward[0]
    assert [-score for score, _ in best] == sorted(scores[1:], reverse=True)[:5]
    assert scored < 5
