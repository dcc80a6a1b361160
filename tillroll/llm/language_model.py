"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts all training texts; what it counts becomes sorted arrays in the
shared folder, which the scoring workers map into memory:

* the vocabulary: word fingerprints in order, so a word's place is its number,
  and the running total of their counts;
* the bigrams: pairs of word numbers in order, and their counts;
* per word number: how often it is a context, how many words follow it once,
  twice and more often, and how many different words precede it.

Counts are summed within a task, then dealt to parts by range.  The ranges of
bigrams follow from the running totals, so a word that fills a third of the
corpus is spread over a third of the parts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.array_files import map_array, write_array
from tillroll.llm.factorization import remainder
from tillroll.llm.tables import read_table, saved
from tillroll.llm.words import word_hashes
from tillroll.session import work_folder

END = np.uint64(0x5E2D58D8B3BCDEE7)
HELD_OUT_FOLDS, HELD_OUT = 7, 2
TEXT_BYTES_PER_PART = 24 << 20
HELD_COUNTS = 2_000_000
SLICE = 1 << 19


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    return key[starts], np.add.reduceat(count[order].astype(np.int64), starts) if len(key) else count


def token_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, their tokens (words, then one end per text) and each row's bounds."""
    for first, hashes, bounds in word_hashes(texts):
        yield first, np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def summed(batches: Iterator[pa.RecordBatch], text_col: str, keys_of: Callable, part_of: Callable) -> Iterator[pa.RecordBatch]:
    """Counts of a task's keys, cut into parts; ``part_of`` never falls as the keys rise."""
    keys, counts, held = [], [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        key, count = merged(keys, counts)
        if len(key):
            part = part_of(key)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(key)]])
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(part[cuts[:-1]].astype(np.int64)),
                "keys": pa.array([key[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                "counts": pa.array([count[a:b].astype(np.uint64).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    for batch in batches:
        for _, tokens, bounds in token_runs(batch.column(text_col)):
            key, count = np.unique(keys_of(tokens, bounds), return_counts=True)
            keys.append(key)
            counts.append(count)
            held += len(key)
            if held >= HELD_COUNTS:
                yield from flush()
                keys, counts, held = [], [], 0
    if keys:
        yield from flush()


def part_counts(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """A part's number, and its keys with their counts over all tasks."""
    return (table["part"][0].as_py(), *merged([np.frombuffer(x.as_py(), np.uint64) for x in table["keys"]],
                                              [np.frombuffer(x.as_py(), np.uint64) for x in table["counts"]]))


@dataclass
class SortedParts:
    """A sorted array in several files: the part numbers, their first keys and their sizes."""

    folder: str
    name: str
    parts: list[int]
    firsts: np.ndarray
    sizes: np.ndarray

    def open(self, values: type) -> SortedParts:
        self.keys = [map_array(self.folder, f"{self.name}-{part}.keys", np.uint64) for part in self.parts]
        self.values = [map_array(self.folder, f"{self.name}-{part}.values", values) for part in self.parts]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)
        return self

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted ``wanted`` keys their places in the whole array (-1: absent) and their values (0)."""
        place, value = np.full(len(wanted), -1, np.int64), np.zeros(len(wanted), np.float64)
        cuts = np.append(np.searchsorted(wanted, self.firsts), len(wanted))
        for k in np.flatnonzero(np.diff(cuts)):
            here = slice(cuts[k], cuts[k + 1])
            at = np.minimum(np.searchsorted(self.keys[k], wanted[here]), len(self.keys[k]) - 1)
            hit = self.keys[k][at] == wanted[here]
            place[here] = np.where(hit, at + self.starts[k], -1)
            value[here] = np.where(hit, self.values[k][at], 0)
        return place, value


def discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, from how many keys were seen 1, 2, 3 and 4 times."""
    one, two, three, four = (float(x) for x in seen)
    if not (one and two and three and four):
        return np.array([0, 0.5, 0.75, 0.9])  # too few texts to estimate
    share = one / (one + 2 * two)
    return np.clip([0, 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three],
                   [0, 0.01, 0.01, 0.01], [0, 0.99, 1.99, 2.99])


@dataclass
class LanguageModel:
    """Places of the arrays and the few totals that scoring needs."""

    vocabulary: SortedParts
    pairs: SortedParts
    tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float

    def open(self) -> LanguageModel:
        self.vocabulary.open(np.uint64)
        self.pairs.open(np.uint32)
        self.words = int(self.vocabulary.sizes.sum())
        self.distinct_pairs = int(self.pairs.sizes.sum())
        self.slices = [map_array(self.pairs.folder, f"words-{k}", np.float32).reshape(-1, 5)
                       for k in range(self.words // SLICE + 1)] if self.words else []
        return self

    def about(self, numbers: np.ndarray) -> np.ndarray:
        """The five figures of each word number; zeros for unknown words."""
        found = np.zeros((len(numbers), 5))
        for k, values in enumerate(self.slices):
            here = np.flatnonzero((numbers >= 0) & (numbers // SLICE == k))
            found[here] = values[numbers[here] % SLICE]
        return found

    def score(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: known tokens, the logarithm with add-one word counts, and the model's."""
        word, back = np.unique(tokens, return_inverse=True)
        number, count = self.vocabulary.find(word)
        total = max(self.tokens + self.words + 1, 1)
        base = np.log10((count + 1) / total)[back]
        known = (count > 0)[back]
        about = self.about(number)
        taken = self.word_discounts[np.minimum(about[:, 4], 3).astype(int)]
        alone = np.maximum(about[:, 4] - taken, 0) / max(self.distinct_pairs, 1) + self.word_rest / (self.words + 1)
        # Contexts: the token before, or the start of the text.
        before = np.concatenate([[len(word)], back[:-1]])
        before[bounds[:-1]] = len(word)
        number = np.append(number, self.words)
        about = np.concatenate([about, self.about(np.array([self.words]))])
        pair = np.where((number[before] < 0) | (number[back] < 0), -1, number[before] << 32 | np.maximum(number[back], 0)).view(np.uint64)
        wanted, place = np.unique(pair, return_inverse=True)
        _, together = self.pairs.find(wanted)
        together, context = together[place], about[before]
        kept = np.maximum(together - self.pair_discounts[np.minimum(together, 3).astype(int)], 0)
        rest = context[:, 1:4] @ self.pair_discounts[1:]
        seen = context[:, 0]
        chance = np.where(seen > 0, (kept + rest * alone[back]) / np.maximum(seen, 1), alone[back])
        return tuple(np.add.reduceat(x, bounds[:-1]) for x in (known.astype(np.int64), base, np.log10(chance)))


def train_model(texts: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count all ``texts`` (null is empty) and write the model below the shared folder."""
    spark = texts.sparkSession
    folder = work_folder(spark, "llm/language-model", fresh=True)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    size, rows = texts.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)), F.count("*")).first()
    bits = max(2, math.ceil(math.log2(size / TEXT_BYTES_PER_PART + 1)))
    shift = np.uint64(64 - bits)
    texts = texts.select(text_col)
    counted = "part bigint, keys binary, counts binary"

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(batches, text_col, lambda tokens, bounds: tokens, lambda key: key >> shift)

    def keep_words(table: pa.Table) -> pa.Table:
        part, key, count = part_counts(table)
        write_array(folder, f"vocabulary-{part}.keys", key)
        write_array(folder, f"vocabulary-{part}.values", count.astype(np.uint64))
        write_array(folder, f"vocabulary-{part}.totals", np.cumsum(count).astype(np.uint64))
        return pa.table({"part": [part], "first": pa.array([int(key[0].view(np.int64))]), "size": [len(key)], "total": [int(count.sum())]})

    def listed(parts: DataFrame, name: str) -> tuple[SortedParts, list]:
        found = sorted(parts.collect(), key=lambda row: row.part)
        firsts = np.array([row.first for row in found], np.int64).view(np.uint64)
        return SortedParts(folder, name, [row.part for row in found], firsts, np.array([row["size"] for row in found], np.int64)), found

    vocabulary, found = listed(texts.mapInArrow(words, counted).groupBy("part").applyInArrow(
        keep_words, "part bigint, first bigint, size bigint, total bigint"), "vocabulary")
    known, tokens = int(vocabulary.sizes.sum()), sum(row.total for row in found)
    if known >= 2**32 - 1:
        raise ValueError("more than 2**32 different words")
    totals_before = np.concatenate([[0], np.cumsum([row.total for row in found])]).astype(np.float64)
    parts = 1 << bits

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary.open(np.uint64)
        totals = [map_array(folder, f"vocabulary-{part}.totals", np.uint64) for part in vocabulary.parts]

        def numbered(run: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            word, back = np.unique(run, return_inverse=True)
            number = vocabulary.find(word)[0][back]
            before = np.concatenate([[known], number[:-1]])
            before[bounds[:-1]] = known
            return (before << 32 | number).view(np.uint64)

        def part_of(key: np.ndarray) -> np.ndarray:
            """Where a pair stands if every context takes as much room as it has tokens."""
            context, start = np.unique(key >> np.uint64(32), return_index=True)
            upto, own = np.full(len(context), float(tokens)), np.full(len(context), float(rows))
            for k, values in enumerate(totals):
                here = np.flatnonzero((context >= vocabulary.starts[k]) & (context < vocabulary.starts[k + 1]))
                at = context[here].astype(np.int64) - vocabulary.starts[k]
                upto[here] = totals_before[k] + np.where(at > 0, values[np.maximum(at - 1, 0)], 0)
                own[here] = totals_before[k] + values[at] - upto[here]
            times = np.diff(np.append(start, len(key)))
            share = (key & np.uint64(0xFFFFFFFF)).astype(np.float64) / (known + 1)
            place = np.repeat(upto, times) + np.repeat(own, times) * share
            return np.minimum(place / (tokens + rows) * parts, parts - 1).astype(np.int64)

        return summed(batches, text_col, numbered, part_of)

    def keep_pairs(table: pa.Table) -> pa.Table:
        part, key, count = part_counts(table)
        write_array(folder, f"pairs-{part}.keys", key)
        write_array(folder, f"pairs-{part}.values", np.minimum(count, 2**32 - 1).astype(np.uint32))
        context, start = np.unique(key >> np.uint64(32), return_index=True)
        figures = np.column_stack([np.add.reduceat(x.astype(np.float64), start) for x in (count, count == 1, count == 2, count > 2)])
        follows, times = np.unique(key & np.uint64(0xFFFFFFFF), return_counts=True)
        rows = {"slice": [-1], "ids": [None], "figures": [None]}
        for ids, values in ((context, figures), (follows, times[:, None].astype(np.float64))):
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(ids // SLICE)) + 1, [len(ids)]])
            for a, b in zip(cuts[:-1], cuts[1:]):
                rows["slice"].append(int(ids[a] // SLICE))
                rows["ids"].append((ids[a:b] % SLICE).astype(np.uint32).tobytes())
                rows["figures"].append(values[a:b].astype(np.float32).tobytes())
        only = lambda value: [value] + [None] * (len(rows["slice"]) - 1)
        return pa.table({"slice": pa.array(rows["slice"], pa.int64()), "ids": pa.array(rows["ids"], pa.binary()),
                         "figures": pa.array(rows["figures"], pa.binary()), "part": pa.array(only(part), pa.int64()),
                         "first": pa.array(only(int(key[0].view(np.int64))), pa.int64()), "size": pa.array(only(len(key)), pa.int64()),
                         "seen": pa.array(only([int((count == k).sum()) for k in (1, 2, 3, 4)]), pa.list_(pa.int64()))})

    kept = saved(texts.mapInArrow(pairs, counted).groupBy("part").applyInArrow(
        keep_pairs, "slice bigint, ids binary, figures binary, part bigint, first bigint, size bigint, seen array<bigint>"), "pair-figures")
    bigrams, found = listed(kept.where("slice = -1").select("part", "first", "size", "seen"), "pairs")

    def keep_slice(table: pa.Table) -> pa.Table:
        number = table["slice"][0].as_py()
        figures = np.zeros((min(SLICE, known + 1 - number * SLICE), 5))
        for ids, values in zip(table["ids"], table["figures"]):
            at = np.frombuffer(ids.as_py(), np.uint32)
            values = np.frombuffer(values.as_py(), np.float32).reshape(len(at), -1)
            figures[at, 4 if values.shape[1] == 1 else slice(0, 4)] += values[:, 0] if values.shape[1] == 1 else values
        write_array(folder, f"words-{number}", figures.astype(np.float32))
        return pa.table({"seen": pa.array([[int((figures[:, 4] == k).sum()) for k in (1, 2, 3, 4)] + [int((figures[:, 4] > 2).sum())]],
                                          pa.list_(pa.int64()))})

    seen = kept.where("slice >= 0").select("slice", "ids", "figures").groupBy("slice").applyInArrow(keep_slice, "seen array<bigint>").collect()
    preceded = np.sum([row.seen for row in seen], axis=0) if seen else np.zeros(5)
    taken = discounts(preceded[:4])
    rest = float(taken[1] * preceded[0] + taken[2] * preceded[1] + taken[3] * preceded[4]) / max(int(bigrams.sizes.sum()), 1)
    return LanguageModel(vocabulary, bigrams, tokens, discounts(np.sum([row.seen for row in found], axis=0) if found else np.zeros(4)),
                         taken, rest if found else 1.0)


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id_col, n_tokens, n_known, base_score, score, perplexity``; a null text is empty, its only token the end."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.open()
        for batch in batches:
            ids = batch.column(id_col)
            for first, tokens, bounds in token_runs(batch.column(text_col)):
                known, base, score = model.score(tokens, bounds)
                n = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(n)), *map(pa.array, (n.astype(np.int64), known, base, score, 10 ** np.minimum(-score / n, 300)))],
                    names=[id_col, "n_tokens", "n_known", "base_score", "score", "perplexity"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        scored, f"`{id_col}` {kind}, n_tokens bigint, n_known bigint, base_score double, score double, perplexity double")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of the documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    fold = remainder("doc_id", HELD_OUT_FOLDS)
    model = train_model(docs.where(fold != HELD_OUT))
    return score_texts(docs, model).select(
        "doc_id", F.coalesce(fold == HELD_OUT, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score", "perplexity")
