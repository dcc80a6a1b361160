"""A binary factorization machine over hashed words and a few statistics.

Besides a weight, every feature has a short vector; the product of two vectors
is the weight of seeing both features in one text.  The sum over all pairs
takes linear time: half the difference between the square of the sum and the
sum of the squares, per component.

Words are 64-bit fingerprints.  The model keeps the words that tell most about
the label; it is fitted on at most ``MAX_ROWS`` labelled rows, chosen by a hash
of their identifier, whose features fit the driver.  Scoring reads all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import text_pieces, word_hashes

MAX_ROWS = 12_000
MAX_TERMS = 1024
MIN_ROWS_PER_TERM = 5
MIN_SURPRISE = 11.0
RANK = 8
STEPS = 150

Statistics = Callable[[pa.RecordBatch], np.ndarray]


@dataclass
class Model:
    """Word features first, then the statistics, which are standardised with ``mean`` and ``spread``."""

    terms: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def no_statistics(batch: pa.RecordBatch) -> np.ndarray:
    return np.zeros((batch.num_rows, 0))


def pair_sum(total: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Sum over all pairs of features from the sums of ``v * x`` and of ``(v * x) ** 2``."""
    return 0.5 * (total ** 2 - squares).sum(axis=1)


def fit(x: np.ndarray, y: np.ndarray, rank: int = RANK, steps: int = STEPS, rate: float = 0.05,
        penalty: float = 1e-4, seed: int = 11) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors for features ``x`` and labels ``y`` by Adam steps on the log loss."""
    n, m = x.shape
    squared = x * x
    values = np.concatenate([np.zeros((m, 1)), np.random.default_rng(seed).normal(0, 0.01, (m, rank))], 1)
    values = values.astype(np.float32)
    share = np.clip(y.mean() if n else 0.5, 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    first, second = np.zeros_like(values), np.zeros_like(values)
    bias_first = bias_second = 0.0
    for step in range(1, steps + 1 if n else 1):
        product = x @ values
        margin = bias + product[:, 0] + pair_sum(product[:, 1:], squared @ values[:, 1:] ** 2)
        error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / n).astype(np.float32)
        pull = np.concatenate([np.ones((n, 1), np.float32), product[:, 1:]], 1) * error[:, None]
        slope = x.T @ pull + penalty * values
        slope[:, 1:] -= values[:, 1:] * (squared.T @ error)[:, None]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        total = float(error.sum())
        bias_first, bias_second = 0.9 * bias_first + 0.1 * total, 0.99 * bias_second + 0.01 * total ** 2
        bias -= rate * (bias_first / (1 - 0.9 ** step)) / (np.sqrt(bias_second / (1 - 0.99 ** step)) + 1e-8)
    return bias, values[:, 0], values[:, 1:]


def telling_terms(rows: np.ndarray, terms: np.ndarray, y: np.ndarray, most: int = MAX_TERMS) -> np.ndarray:
    """Sorted terms whose presence deviates most from independence of the label (chi-square).

    Words that always come together stem from one repeated passage and would be
    mistaken for many witnesses; terms seen in the same rows as two others are
    left out.
    """
    found, place = np.unique(terms, return_inverse=True)
    pattern = np.bincount(place, weights=np.random.default_rng(5).random(len(y))[rows]).round(9)
    _, same, alike = np.unique(pattern, return_inverse=True, return_counts=True)
    seen, ones = np.bincount(place), np.bincount(place, weights=y[rows])
    share = y.mean() if len(y) else 0.0
    expected = seen * share
    surprise = (ones - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9)
    surprise[(seen < MIN_ROWS_PER_TERM) | (alike[same] > 2) | (surprise < MIN_SURPRISE)] = -1
    best = np.argsort(-surprise, kind="stable")[:most]
    return np.sort(found[best[surprise[best] > 0]])


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
          statistics: Statistics = no_statistics, max_rows: int = MAX_ROWS) -> Model:
    """Fit a model on at most about ``max_rows`` rows of ``labels`` (``id_col``, ``label_col``).

    Rows without a label are left out; without any labelled row the model
    answers one half for every text.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    share = min(1.0, max_rows / max(known.count(), 1))
    known = (known.where(F.pmod(F.xxhash64(F.lit("train"), id_col), F.lit(1_000_000)) < int(share * 1_000_000))
             .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")))
    rows = docs.join(F.broadcast(known), F.col(id_col) == F.col("_id")).drop("_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = []
            for _, hashes, bounds in word_hashes(batch.column(text_col)):
                terms += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_label"), pa.array(terms, pa.list_(pa.int64())),
                 pa.array(list(statistics(batch)), pa.list_(pa.float64()))], names=["label", "terms", "stats"])

    table = rows.mapInArrow(features, "label double, terms array<bigint>, stats array<double>").toArrow()
    n = table.num_rows
    y = table["label"].to_numpy().astype(np.float32) if n else np.zeros(0, np.float32)
    lists = table["terms"].combine_chunks()
    terms = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    row = np.repeat(np.arange(n), lists.value_lengths().to_numpy(zero_copy_only=False))
    stats = np.array(table["stats"].to_pylist(), dtype=np.float64).reshape(n, -1)
    mean, spread = (stats.mean(0), stats.std(0) + 1e-6) if n else (np.zeros(0), np.ones(0))
    chosen = telling_terms(row, terms, y) if n else np.zeros(0, np.uint64)
    x = np.zeros((n, len(chosen) + stats.shape[1]), np.float32)
    if len(chosen):
        at = np.minimum(np.searchsorted(chosen, terms), len(chosen) - 1)
        hit = chosen[at] == terms
        x[row[hit], at[hit]] = 1
    x[:, len(chosen):] = np.clip((stats - mean) / spread, -4, 4)
    bias, weights, vectors = fit(x, y)
    return Model(chosen, mean, spread, bias if n else 0.0, weights, vectors)


def probabilities(model: Model, batch: pa.RecordBatch, text_col: str, statistics: Statistics) -> np.ndarray:
    """The probability of label 1 for each text of a batch."""
    n, m = batch.num_rows, len(model.terms)
    rank = model.vectors.shape[1]
    linear, total, squares = np.full(n, model.bias), np.zeros((n, rank)), np.zeros((n, rank))
    for first, hashes, bounds in word_hashes(batch.column(text_col)) if m else ():
        at = np.minimum(np.searchsorted(model.terms, hashes), m - 1)
        hit = np.flatnonzero(model.terms[at] == hashes)
        pairs = np.unique((np.searchsorted(bounds, hit, side="right") - 1) * m + at[hit])
        row, term, rows = pairs // m, pairs % m, len(bounds) - 1
        here = slice(first, first + rows)
        linear[here] += np.bincount(row, model.weights[term], rows)
        for k in range(rank):
            part = model.vectors[term, k]
            total[here, k] += np.bincount(row, part, rows)
            squares[here, k] += np.bincount(row, part * part, rows)
    stats = statistics(batch)
    if stats.shape[1] and len(model.mean):
        x = np.clip((stats - model.mean) / model.spread, -4, 4)
        linear += x @ model.weights[m:]
        total += x @ model.vectors[m:]
        squares += (x * x) @ (model.vectors[m:] ** 2)
    return 1 / (1 + np.exp(-np.clip(linear + pair_sum(total, squares), -30, 30)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
          statistics: Statistics = no_statistics) -> DataFrame:
    """``id_col`` and ``score`` for every row of ``docs``; an empty or null text is scored as one without words."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(probabilities(model, batch, text_col, statistics))],
                names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.mapInArrow(scored, f"`{id_col}` {kind}, score double")


def remainder(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its identifier as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def byte_shares(batch: pa.RecordBatch, text_col: str, groups: list[np.ndarray]) -> np.ndarray:
    """Per text its number of bytes, then how many of them each 256-entry table marks."""
    counts = np.zeros((batch.num_rows, len(groups) + 1))
    for first, raw, bounds, _ in text_pieces(batch.column(text_col)):
        here = slice(first, first + len(bounds) - 1)
        counts[here, 0] = np.diff(bounds)
        for k, marked in enumerate(groups, 1):
            places = np.flatnonzero(marked[raw])
            counts[here, k] = np.diff(np.searchsorted(places, bounds))
    return counts
