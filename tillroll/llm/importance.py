"""Drawing documents that resemble a target collection, by importance resampling.

Every run of one to ``longest`` words is hashed to one of ``buckets`` buckets.
The counts of both collections, over all their texts, give each bucket a gain:
the log-odds of meeting it in the target rather than in the documents.  A
document's weight is the mean gain of its runs.  A random amount with a Gumbel
distribution, fixed by the document's identifier and the seed, is added; the
largest sums are a draw without replacement in proportion to the weights.

Words and runs are counted with Arrow's own kernels, one batch at a time.  No
string is hashed twice in a batch: words become dictionary indices, and a longer
run is a pair of a shorter run's index and the index of the word that follows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, saved, small
from tillroll.llm.words import pieces, text_bytes

BUCKETS = 10_000
# Scores count thousandths, so gains and random amounts add up as whole numbers.
UNIT = 1000
# ASCII characters other than digits and lower-case letters end a word.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_runs(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the buckets of all runs in order, and the bounds of each text's runs."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), BREAK)
    words, rows = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")
    coded, rows = words.filter(real).dictionary_encode(), rows.filter(real).to_numpy()
    index, spelled = coded.indices.to_numpy().astype(np.int64), [word.encode() for word in coded.dictionary.to_pylist()]
    runs, sums = index, np.array([zlib.crc32(word) for word in spelled], dtype=np.int64)
    texts_bounds = np.arange(len(texts) + 1)
    for length in range(1, longest + 1):
        if length > 1:
            # A run and the word after it, both as indices; each distinct pair is hashed once.
            inside = rows[:len(runs) - 1] == rows[length - 1:]
            pairs = (runs[:-1] * len(spelled) + index[length - 1:])[inside]
            distinct = pa.array(pairs).dictionary_encode()
            before, last = np.divmod(distinct.dictionary.to_numpy(), max(len(spelled), 1))
            sums = np.array([zlib.crc32(b" " + spelled[word], int(sums[run])) for run, word in zip(before, last)], dtype=np.int64)
            # Runs keep their places; those that cross into the next text are never looked up.
            runs = np.zeros(len(inside), dtype=np.int64)
            runs[inside] = distinct.indices.to_numpy()
            crossing = ~inside
        else:
            crossing = np.zeros(len(runs), dtype=bool)
        yield sums[runs[~crossing]] % buckets, np.searchsorted(rows[:len(runs)][~crossing], texts_bounds)


def text_runs(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """:func:`word_runs` for stretches of rows that need little memory together, with the first row and the one after the last."""
    raw, offsets = text_bytes(texts)
    for first, end in pieces(offsets):
        # Each stretch has buffers of its own: ascii_lower misreads an array whose offsets start above 0.
        own, part = offsets[first:end + 1] - offsets[first], raw[offsets[first]:offsets[end]]
        whole = pa.LargeStringArray.from_buffers(end - first, pa.py_buffer(own), pa.py_buffer(part))
        yield first, end, list(word_runs(whole, longest, buckets))


def bucket_counts(docs: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket.

    A task sends one row per bucket, however many texts it reads, and so does the result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, runs in text_runs(batch.column(0), longest, buckets):
                for found, _ in runs:
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in docs.select(text_col).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, the log-odds of the target against the documents, every bucket counted once more than seen."""
    size, all_docs, all_target = len(docs), int(docs.sum()), int(target.sum())
    return np.array([math.floor(UNIT * math.log((t + 1) * (all_docs + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(docs.tolist(), target.tolist())], dtype=np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                       longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for every row of ``docs``.

    ``weight`` is the mean gain of the text's runs, rounded down; a text without words (null, empty) has weight 0.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, runs_of, total = (np.zeros(len(batch), dtype=np.int64) for _ in range(3))
            for first, end, runs in text_runs(batch.column(1), longest, len(gains)):
                words[first:end] = np.diff(runs[0][1])
                for found, bounds in runs:
                    sums = np.append(0, np.cumsum(gains.take(found)))
                    total[first:end] += np.diff(sums[bounds])
                    runs_of[first:end] += np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (words, runs_of, total // np.maximum(runs_of, 1)))],
                names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("doc_id"), text_col)
    return rows.mapInArrow(weigh, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``; the drawn ones have a rank.

    Of the documents with at least ``least_words`` words, ``percent`` of a
    hundred are drawn (rounded down): those with the highest scores, ties going
    to the smaller identifier.  Rows that repeat an identifier have the same
    random amount.  With an empty target all documents still have weights,
    with no documents the result is empty.  Other columns of ``docs`` are not read.

    Scores are whole numbers within a range that no amount of documents widens,
    so ranks follow from the small table of documents per score: no task sorts
    all documents.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-UNIT * F.log(-F.log((chance.cast("long") + 0.5) / 2.0**32)))
    scored = saved(importance_weights(docs, gains, id_col, text_col, longest)
                   .select("doc_id", "n_features", "weight", (F.col("weight") + gumbel).alias("score"),
                           (F.col("n_words") >= least_words).alias("eligible")), "importance")
    downwards = Window.orderBy(F.desc("score"))
    places = (scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
              .select("score", F.lit(True).alias("eligible"), (F.sum("n").over(downwards) - F.col("n")).alias("above"),
                      F.floor(percent * F.sum("n").over(Window.partitionBy()) / 100).alias("drawn"))
              .where("above < drawn"))
    placed = scored.join(small(saved(places, "score-places")), ["score", "eligible"], "left")
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = placed.where("above IS NOT NULL").withColumn("rank", rank)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank")).unionByName(
        placed.where("above IS NULL").select(*columns, F.lit(None).cast("bigint").alias("rank")))


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn for their resemblance to the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
