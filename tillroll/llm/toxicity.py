"""Toxicity scores from a factorization machine over hashed words.

A word that insults only beside the mention of a group gets its weight from the
pair, which single word weights cannot express.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.factorization import remainder, score, train
from tillroll.llm.tables import read_table

HELD_OUT_FOLDS = 5


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from labelled documents outside the held-out fold.

    A null or empty text gets the score of a text without any telling word.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(remainder("doc_id", HELD_OUT_FOLDS) != 0)
    model = train(docs, labels, "doc_id", "text", "toxic")
    return score(docs, model).select(
        "doc_id", F.coalesce(remainder("doc_id", HELD_OUT_FOLDS) == 0, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
