"""From raw documents to a training mix, in five stages.

1. Documents in no recognisable language go.
2. Of equal texts one stays.
3. Of each group of similar texts one stays.
4. Documents that repeat benchmark items go.
5. The sources are mixed to their target weights; documents may repeat.

Each stage takes what its predecessor kept, as a table it can read more than
once, and returns rows with the columns of the documents.  An empty table passes
through all stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontaminate import without_benchmark_text
from tillroll.llm.exact_dedup import without_copies
from tillroll.llm.languages import in_known_language
from tillroll.llm.shingle_join import without_similar
from tillroll.llm.source_mix import mixed
from tillroll.llm.tables import read_table, saved


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return in_known_language(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_similar(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_benchmark_text(docs, read_table(spark, folder, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("exact copies", distinct_texts),
    ("similar texts", dissimilar_texts),
    ("benchmark", clean_of_benchmark),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
