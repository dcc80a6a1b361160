"""Quality scores from a factorization machine over words, structure and metadata.

Structure statistics describe how a text is written: its length, the share of
capitals, digits, symbols, blanks and line breaks.  Metadata are numeric columns
that come with a document, such as its recorded length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.factorization import Statistics, byte_shares, remainder, score, train
from tillroll.llm.tables import read_table

HELD_OUT_FOLDS, HELD_OUT = 3, 1


def _marks(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_UPPER = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_GROUPS = [_UPPER, _marks("0123456789"), _marks(" \t"), _marks("\n"), _marks(".,;:'\"?-()"), _marks("!"),
           _marks("#$%&*+/<=>@[\\]^_`{|}~"), np.arange(256) > 127]


def structure(text_col: str = "text", metadata: tuple[str, ...] = ()) -> Statistics:
    """Statistics of a batch: log length, shares of kinds of characters, and the ``metadata`` columns (null is 0)."""
    groups = _GROUPS

    def statistics(batch: pa.RecordBatch) -> np.ndarray:
        counts = byte_shares(batch, text_col, groups)
        length = counts[:, :1]
        given = [np.log1p(np.maximum(batch.column(name).cast(pa.float64()).fill_null(0).to_numpy(
            zero_copy_only=False), 0)) for name in metadata]
        return np.column_stack([np.log1p(length), np.sqrt(counts[:, 1:] / np.maximum(length, 1)), *given])

    return statistics


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from labelled documents outside the held-out fold.

    A null or empty text is scored from its metadata and a length of zero.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, folder, "labels").where(remainder("doc_id", HELD_OUT_FOLDS) != HELD_OUT)
    statistics = structure(metadata=("n_chars",))
    model = train(docs, labels, "doc_id", "text", "quality", statistics)
    return score(docs, model, statistics=statistics).select(
        "doc_id", F.coalesce(remainder("doc_id", HELD_OUT_FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
