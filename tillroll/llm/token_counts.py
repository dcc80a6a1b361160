"""Token counts by source, language and tokenizer version, maintained from changes.

A store holds signed entries: a new document adds its tokens, a deleted one
takes away what was counted for it, and a revised one does both.  Totals are
sums, so a batch of changes touches only its own documents, never the corpus.

A batch has a name and counts once.  Its entries are written first and its
totals last; the totals' success marker commits it.  Only committed batches are
ever read: one that died halfway, even with all its files written, counts for
nothing until it is applied again, and a committed one is left as it is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-pair rank files expect a text to be split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
TOTAL = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
ENTRY = f"doc_id string, {TOTAL}"


def count_tokens(docs: DataFrame, rank_file: str, text_col: str = "text", result: str = "tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text_col`` in place of the text; null counts as empty."""
    ranks = Path(rank_file).read_bytes()
    rest = [name for name in docs.columns if name != text_col]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (line.split() for line in ranks.splitlines() if line)
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                                     mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        for batch in batches:
            counts = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in rest), pa.array(counts, pa.int64())],
                                             names=[*rest, result])

    return docs.mapInArrow(count, docs.select(*rest).withColumn(result, F.lit(0).cast("bigint")).schema)


def committed(spark: SparkSession, store: str) -> list[str]:
    """Names of the batches whose totals have a success marker."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/totals/batch=*/_SUCCESS")
    markers = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName().removeprefix("batch=") for marker in markers)


def read_batches(spark: SparkSession, store: str, kind: str, schema: str) -> DataFrame:
    """The ``entries`` or ``totals`` of all committed batches."""
    paths = [f"{store}/{kind}/batch={batch}" for batch in committed(spark, store)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def commit(store: str, batch: str, changes: DataFrame, rank_file: str, tokenizer: str | None = None) -> bool:
    """Apply ``changes`` under the name ``batch``; False if that batch is already committed.

    ``changes`` has ``doc_id, source, lang, text, deleted``.  A document that is
    new is inserted, one that is known is revised.  A null identifier, source or
    language is a value of its own.  If a batch names a document several times,
    the row with the most tokens counts, and a deletion only if it stands alone.
    Deleting an unknown document changes nothing.
    """
    spark = changes.sparkSession
    if batch in committed(spark, store):
        return False
    named = changes.select(F.col("doc_id").cast("string").alias("doc_id"), "source", "lang",
                           F.when(F.col("deleted"), None).otherwise(F.coalesce("text", F.lit(""))).alias("text"),
                           (~F.coalesce("deleted", F.lit(False))).alias("lives"))
    counted = count_tokens(named, rank_file)
    latest = counted.groupBy("doc_id").agg(F.max(F.struct("lives", "tokens", "source", "lang")).alias("now"))
    added = latest.where("now.lives").select(
        "doc_id", "now.source", "now.lang", F.lit(tokenizer or Path(rank_file).stem).alias("tokenizer"),
        F.lit(1).cast("bigint").alias("documents"), "now.tokens")
    known = read_batches(spark, store, "entries", ENTRY).join(
        changes.select(F.col("doc_id").cast("string").alias("_id")).distinct(), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    removed = known.select("doc_id", *GROUP, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))
    net = (added.unionByName(removed).groupBy("doc_id", *GROUP)
           .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
           .where("documents != 0 OR tokens != 0"))
    net.write.mode("overwrite").parquet(f"{store}/entries/batch={batch}")
    (spark.read.schema(ENTRY).parquet(f"{store}/entries/batch={batch}").groupBy(*GROUP)
     .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
     .write.mode("overwrite").parquet(f"{store}/totals/batch={batch}"))
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of the store as they are now, by source, language and tokenizer."""
    return (read_batches(spark, store, "totals", TOTAL).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))
