"""Importance resampling against a plain computation over made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tillroll.llm import importance

from .test_operators import made_up

BUCKETS = 50
TEXTS = [(k, made_up(k, 15 + k)) for k in range(40)] + [
    (100, None), (101, ""), (102, "..!"), (103, "É ÉÉ zwölf  ZWÖLF\x00Å9 " * 8), (104, made_up(7, 30)), (104, made_up(7, 30)),
    (105, made_up(8, 200_000)), (106, "aa bb " * 10 + "bb"), (107, "bb")]
TARGET = [(1, made_up(3, 300)), (2, None), (3, made_up(105, 20)), (4, "aa bb bb")]


def runs_of(text: str | None, longest: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[k:k + n]).encode()) % BUCKETS for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def expected(texts, target, longest: int, percent: int) -> Counter:
    s, t = (Counter(run for _, text in rows for run in runs_of(text, longest)) for rows in (texts, target))
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS)))) for b in range(BUCKETS)]
    rows = []
    for key, text in texts:
        runs = runs_of(text, longest)
        weight = sum(gains[run] for run in runs) // len(runs) if runs else 0
        chance = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 2**32))), None])
    able = [row for row, (_, text) in zip(rows, texts) if len(runs_of(text, 1)) >= 20]
    for rank, row in enumerate(sorted(able, key=lambda row: (-row[3], row[0]))[:percent * len(able) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize(("longest", "percent"), [(1, 30), (3, 100), (2, 0)])
def test_draw_equals_plain_computation(spark, longest, percent):
    # Further columns carry the names of the result's own.
    docs = spark.createDataFrame([(*row, 5, "x") for row in TEXTS], "doc_id bigint, text string, score bigint, rank string").repartition(3)
    target = spark.createDataFrame(TARGET, "item_id bigint, text string")
    found = importance.resample(docs, target, percent, longest=longest, buckets=BUCKETS)
    assert Counter(map(tuple, found.collect())) == expected(TEXTS, TARGET, longest, percent)


def test_empty_tables(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id bigint, text string")
    assert importance.resample(docs.limit(0), docs).count() == 0
    found = importance.resample(docs, docs.limit(0), buckets=BUCKETS)
    assert Counter(map(tuple, found.collect())) == expected(TEXTS, [], 1, 10)


def test_texts_like_the_target_are_preferred(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat(IF(id % 2 = 0, 'bread milk ', 'screw nail '), 20) AS text")
    target = spark.createDataFrame([(1, "milk and bread " * 500)], "item_id bigint, text string")
    drawn = [row.doc_id % 2 for row in importance.resample(docs, target).where("rank IS NOT NULL").collect()]
    assert len(drawn) == 200 and sum(drawn) < 10
