"""Benchmark decontamination with one Aho-Corasick automaton.

Questions and answers are normalised to words and cut into windows of
``WINDOW`` consecutive words (a shorter item is one window).  All windows form
one automaton, which reads each document's normalised text once, however many
items there are.  It reads two letters a word, which keeps it small.  What it
finds is mapped back to character offsets of the original text.

A benchmark above ``MAX_ITEM_BYTES`` is cut into parts.  Every task then builds
one automaton after another and reads its documents once with each, so a worker
never holds more than one; what the parts find is merged for each document.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import read_table, unused

WINDOW = 10
# Bytes of items in one automaton, which takes about 130 bytes for each: 1 GB a worker at most.
MAX_ITEM_BYTES = 8 << 20

# ASCII letters in lower case, digits and bytes above 127 make words; all else parts them.
_FOLD = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
              for b in range(256))

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
_HITS = pa.struct([("ranges", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))])


def item_words(text: str | None) -> list[bytes]:
    """The normalised words of a text."""
    return (text or "").encode().translate(_FOLD).split()


def item_pieces(words: list[bytes], window: int, most: int) -> list[list[bytes]]:
    """An item's words in pieces of at most ``most`` bytes that together have the same windows."""
    if len(words) <= window or sum(map(len, words)) + len(words) <= most:
        return [words]
    cut = (len(words) - window + 1) // 2
    return item_pieces(words[:cut + window - 1], window, most) + item_pieces(words[cut:], window, most)


def item_parts(items: list[tuple[str | None, str | None]], window: int = WINDOW,
               most: int = MAX_ITEM_BYTES) -> list[list[tuple[str | None, str | None]]]:
    """The ``(item, text)`` pairs in parts of at most ``most`` bytes; there is one part at least."""
    parts, room = [[]], most
    for item, text in items:
        texts = [text]
        if len((text or "").encode()) > most:
            texts = [b" ".join(piece).decode() for piece in item_pieces(item_words(text), window, most)]
        for piece in texts:
            size = len((piece or "").encode())
            if size > room and parts[-1]:
                parts.append([])
                room = most
            parts[-1].append((item, piece))
            room -= size
    return parts


@dataclass
class Benchmark:
    """The automaton, and the two letters that stand for every word that an item has."""

    letters: dict[bytes, str]
    automaton: ahocorasick.Automaton


def two_letters(words: Iterable[bytes]) -> dict[bytes, str]:
    """Two letters for every word: the first from one alphabet, the second from another.

    No more than the square root of the number of words start alike, so a step of
    the automaton has few letters to choose from.
    """
    numbers = {word: k for k, word in enumerate(dict.fromkeys(words))}
    base = math.isqrt(len(numbers)) + 1
    return {word: chr(0x1000 + k // base) + chr(0x5000 + k % base) for word, k in numbers.items()}


def build_automaton(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Benchmark:
    """One automaton over the windows of ``(item, text)`` pairs."""
    letters = two_letters(word for _, text in items for word in item_words(text))
    automaton = ahocorasick.Automaton()
    found = {}  # windows with the same length and items share one value
    for item, text in items:
        words = [letters[word] for word in item_words(text)]
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            key = "".join(words[start:start + window])
            own = set(automaton.get(key, (0, ()))[1]).union([item] if item is not None else [])
            value = (len(key) // 2, tuple(sorted(own)))
            automaton.add_word(key, found.setdefault(value, value))
    automaton.make_automaton()
    return Benchmark(letters, automaton)


def hits(words: list[bytes], benchmark: Benchmark, ranges: Iterable = (),
         items: Iterable[str] = ()) -> tuple[Iterable, Iterable[str]]:
    """The ranges of words that items cover and the items found, with those that are given."""
    if not words or not len(benchmark.automaton):
        return ranges, items
    # Two blanks stand for a word that no item has.
    letters = benchmark.letters.get
    found = list(benchmark.automaton.iter("".join([letters(word, "  ") for word in words])))
    if not found:
        return ranges, items
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, after in ranges:
        change[start] += 1
        change[after] -= 1
    for end, (length, _) in found:
        after = end // 2 + 1
        change[after - length] += 1
        change[after] -= 1
    hit = np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    return edges.reshape(-1, 2).tolist(), sorted({item for _, (_, own) in found for item in own}.union(items))


def scan(raw: bytes, benchmark: Benchmark, ranges: Iterable = (),
         items: Iterable[str] = ()) -> tuple[int, int, list[str], list[dict[str, int]]]:
    """Words, hit words, items found and the hit character spans of one text in UTF-8.

    ``ranges`` and ``items`` are what other parts of the benchmark found in it.
    """
    folded = raw.translate(_FOLD)
    words = folded.split()
    ranges, items = hits(words, benchmark, ranges, items)
    if not ranges:
        return len(words), 0, [], []
    inside = np.diff(np.concatenate([[0], np.frombuffer(folded, np.uint8) != 32, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
    # Bytes to characters: continuation bytes count for nothing.
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    spans = [{"start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])} for a, b in ranges]
    return len(words), sum(b - a for a, b in ranges), list(items), spans


def spilled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches, once all are made; an unnamed temporary file of the task holds them meanwhile."""
    file, writer = tempfile.TemporaryFile(), None
    for batch in batches:
        writer = writer or pa.ipc.new_stream(file, batch.schema)
        writer.write_batch(batch)
    if writer is None:
        return iter(())
    writer.close()
    file.seek(0)
    return iter(pa.ipc.open_stream(file))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", window: int = WINDOW, result: str = "found",
                        part_bytes: int = MAX_ITEM_BYTES) -> DataFrame:
    """``docs`` with a column ``result``: a struct of ``n_words, n_hit, items, spans``.

    ``spans`` are character offsets of the hit passages in the original text.
    A null or empty text has no words and no hits; an item without words finds
    nothing; an item without identifier marks words but is not listed.  Rows
    that repeat are each searched.  A benchmark of more than ``part_bytes`` is
    applied in parts, with the same result.
    """
    if result in docs.columns:
        raise ValueError(f"docs already has a column {result}")
    items = [tuple(row) for row in benchmark.select(F.col(item_col).cast("string"), item_text_col).distinct().collect()]
    parts = item_parts(items, window, part_bytes)

    def searched(batches: Iterator[pa.RecordBatch], part: list, find: Callable, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        """The batches with their last column, the hits of earlier parts, replaced by what ``find`` returns."""
        known = build_automaton(part, window)
        for batch in batches:
            texts = batch.column(text_col).cast(pa.large_binary())
            found = [find(raw.as_py() or b"", known, *(earlier.values() if earlier else ()))
                     for raw, earlier in zip(texts, batch.columns[-1].to_pylist())]
            rows = [dict(zip((field.name for field in kind), row)) for row in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, kind)], names=batch.schema.names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (pa.RecordBatch.from_arrays([*batch.columns, pa.nulls(len(batch), _HITS)],
                                              names=[*batch.schema.names, result]) for batch in batches)
        for part in parts[:-1]:
            batches = spilled(searched(batches, part, lambda raw, *known: hits(raw.translate(_FOLD).split(), *known), _HITS))
        yield from searched(batches, parts[-1], scan, _FOUND)

    return docs.mapInArrow(search, T.StructType([*docs.schema.fields, T.StructField(result, FOUND)]))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **names) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item."""
    result = unused(docs, "_found")
    found = find_benchmark_text(docs, benchmark, text_col, result=result, **names)
    return found.where(F.col(f"{result}.n_hit") == 0).drop(result)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat benchmark items, and which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"), F.col("found.spans").alias("spans"))
