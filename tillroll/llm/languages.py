"""Language identification for texts that may mix languages.

Every language has a model of three-byte sequences, learnt from all labelled
training texts.  A text is cut into chunks of ``CHUNK`` sequences; expectation
maximisation estimates which share of the chunks each language wrote.  Then the
language with the least share is dropped as long as the likelihood, less a
penalty for every language in the set, does not fall.  What stays is the
document's set of languages.

Texts are folded first: ASCII letters to lower case, every other ASCII byte to
a blank.  Sequences are counted in ``BUCKETS`` hash buckets, so a model's size
depends neither on the corpus nor on the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.factorization import remainder
from tillroll.llm.tables import read_table, unused
from tillroll.llm.words import text_pieces

BUCKETS = 1 << 16
CHUNK = 48
PENALTY = 4.0
STEPS = 12
UNKNOWN = "und"
MAX_LANGUAGES = 500
HELD_OUT_FOLDS, HELD_OUT = 3, 1

_FOLD = np.array([b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)],
                 dtype=np.uint32)


def sequences(raw: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that start at each byte; those of blanks alone are -1."""
    folded = _FOLD[np.concatenate([raw, np.full(2, 32, np.uint8)])]
    code = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
    bucket = ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)
    bucket[code == 0x202020] = -1
    return bucket


def language_models(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of ``texts`` in order and the log probability of every bucket in each of them.

    Rows without language or text teach nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(lang_col).to_pylist()
            for first, raw, bounds, _ in text_pieces(batch.column(text_col)):
                bucket = sequences(raw)
                for row in range(len(bounds) - 1):
                    own = bucket[bounds[row]:bounds[row + 1]]
                    counts = totals.setdefault(names[first + row], np.zeros(BUCKETS, np.int64))
                    if len(own) < BUCKETS // 8:
                        np.add.at(counts, own[own >= 0], 1)
                    else:
                        counts += np.bincount(own[own >= 0], minlength=BUCKETS)
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                                              pa.array(counts[seen])], names=["lang", "bucket", "n"])

    known = texts.select(F.col(lang_col).cast("string").alias(lang_col), text_col).dropna()
    counted = known.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n"))
    rows = counted.limit(MAX_LANGUAGES * BUCKETS).toArrow()  # at most one row per language and bucket
    names = sorted(set(rows["lang"].to_pylist()))
    if len(names) >= MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; lang_col seems to hold something else")
    counts = np.zeros((len(names), BUCKETS))
    at = np.searchsorted(np.array(names, dtype=object), np.array(rows["lang"].to_pylist(), dtype=object))
    counts[at.astype(int), rows["bucket"].to_numpy()] = rows[2].to_numpy()
    counts += 0.5
    return names, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def mixture(likely: np.ndarray, doc: np.ndarray, docs: int, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``active`` languages in every document and the log likelihood they reach.

    ``likely`` has the log likelihood of each chunk (rows) in each language, ``doc``
    the document of each chunk.
    """
    top = likely.max(1, keepdims=True)
    chance = np.exp(likely - top)
    shares = active / np.maximum(active.sum(1, keepdims=True), 1)
    chunks = np.maximum(np.bincount(doc, minlength=docs), 1)[:, None]
    for _ in range(STEPS):
        part = chance * shares[doc]
        part /= np.maximum(part.sum(1, keepdims=True), 1e-300)
        shares = np.column_stack([np.bincount(doc, part[:, k], docs) for k in range(part.shape[1])]) / chunks
    reached = np.log(np.maximum((chance * shares[doc]).sum(1), 1e-300)) + top[:, 0]
    return shares, np.bincount(doc, reached, docs)


def language_shares(likely: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """Shares of each document's selected languages; the others are 0."""
    languages = likely.shape[1]
    active = np.ones((docs, languages))
    shares, reached = mixture(likely, doc, docs, active)
    # Languages without any share go at once, the others one by one.
    active = (shares > 0.01).astype(float)
    active[np.arange(docs), shares.argmax(1)] = 1
    shares, reached = mixture(likely, doc, docs, active)
    open_docs = np.flatnonzero(active.sum(1) > 1)
    while len(open_docs):
        place = np.full(docs, -1)
        place[open_docs] = np.arange(len(open_docs))
        own = place[doc] >= 0
        fewer = active[open_docs]
        fewer[np.arange(len(open_docs)), np.where(fewer > 0, shares[open_docs], 2).argmin(1)] = 0
        tried, value = mixture(likely[own], place[doc[own]], len(open_docs), fewer)
        better = value + PENALTY >= reached[open_docs]
        took = open_docs[better]
        active[took], shares[took], reached[took] = fewer[better], tried[better], value[better]
        open_docs = took[active[took].sum(1) > 1]
    return shares


def identify(texts: pa.Array, models: np.ndarray) -> np.ndarray:
    """Language shares for each text of a batch; all 0 for a text without letters."""
    found = np.zeros((len(texts), len(models)))
    for first, raw, bounds, _ in text_pieces(texts) if len(models) else ():
        bucket = sequences(raw)
        places = np.flatnonzero(bucket >= 0)
        if not len(places):
            continue
        row = np.searchsorted(bounds, places, side="right") - 1
        begin = np.searchsorted(places, bounds[:-1])
        chunk_start = (np.arange(len(places)) - begin[row]) % CHUNK == 0
        starts = np.flatnonzero(chunk_start)
        likely = np.column_stack([np.add.reduceat(model[bucket[places]], starts, dtype=np.float64) for model in models])
        present, doc = np.unique(row[starts], return_inverse=True)
        found[first + present] = language_shares(likely, doc, len(present))
    return found


def with_languages(docs: DataFrame, names: list[str], models: np.ndarray, text_col: str = "text",
                   result: str = "languages") -> DataFrame:
    """``docs`` with a column ``result``: a struct of ``lang``, ``score`` and ``shares`` by language.

    ``lang`` is the language with the largest share and ``score`` that share.  A
    null text, or one without letters, is ``und`` with score 0 and no shares.
    """
    if result in docs.columns:
        raise ValueError(f"docs already has a column {result}")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shares in identify(batch.column(text_col), models):
                best = int(shares.argmax()) if len(shares) else 0
                rows.append({"lang": names[best], "score": min(float(shares[best]), 1.0),
                             "shares": [(names[k], float(shares[k])) for k in np.flatnonzero(shares)]}
                            if len(shares) and shares[best] > 0 else {"lang": UNKNOWN, "score": 0.0, "shares": []})
            kind = pa.struct([("lang", pa.string()), ("score", pa.float64()),
                              ("shares", pa.map_(pa.string(), pa.float64()))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names=[*batch.schema.names, result])

    schema = docs.withColumn(result, F.expr("CAST(NULL AS STRUCT<lang: STRING, score: DOUBLE, shares: MAP<STRING, DOUBLE>>)")).schema
    found = docs.mapInArrow(label, schema)
    # Bytes above 127 may also be symbols; only letters make a language.
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                       F.expr("CAST(map() AS MAP<STRING, DOUBLE>)").alias("shares"))
    return found.withColumn(result, F.when(letters, F.col(result)).otherwise(unknown))


def in_known_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those in which no language can be found.

    If no row has a language to learn from, every text with a letter stays.
    """
    names, models = language_models(docs, text_col, lang_col)
    if not names:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = unused(docs, "_found")
    return with_languages(docs, names, models, text_col, found).where(F.col(f"{found}.lang") != UNKNOWN).drop(found)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learnt from labelled documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    names, models = language_models(docs.where(remainder("doc_id", HELD_OUT_FOLDS) != HELD_OUT))
    found = with_languages(docs.select("doc_id", "text"), names, models)
    return found.select("doc_id", F.coalesce(remainder("doc_id", HELD_OUT_FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
                        F.col("languages.lang").alias("lang_pred"), F.col("languages.score").alias("score"),
                        F.col("languages.shares").alias("shares"))
