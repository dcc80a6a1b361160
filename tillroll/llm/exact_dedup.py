"""Exact de-duplication by content-defined chunk recipes.

A text is cut into chunks where its content says so: at the first sentence end
or line break after ``MIN_CHUNK`` characters, so equal passages give equal
chunks.  Each distinct chunk is moved once, to check that no other chunk has
its 64-bit identifier.  A document then is a recipe, the ordered list of its
chunks' identifiers, and documents are compared by recipes alone: however long
the texts, they never meet in a shuffle again.

Recipes with an identifier that several chunks share (expected once in billions
of chunks) also carry the text's SHA-256 digest, so equal recipes always mean
equal texts.

Only DataFrame operations are used.  Copies are counted before the shuffle, and
the join that tells each copy its group is a plain equi-join whose hot keys
adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, saved, unused

MIN_CHUNK = 1024
MAX_CHUNK = 8192


def chunks(text: Column, shortest: int = MIN_CHUNK, longest: int = MAX_CHUNK) -> Column:
    """The chunks of a text in order; joined they give the text, and an empty text has none."""
    pattern = rf"(?s).{{{shortest},{longest}}}?(?:\n|[.!?;] |\z)|.{{1,{longest}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_id(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def shared_ids(texts: DataFrame, identify=chunk_id) -> DataFrame:
    """Identifiers that two or more different chunks have, as column ``chunk_id``."""
    chunk = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    distinct = chunk.select(identify(F.col("chunk")).alias("chunk_id"), "chunk").distinct()
    return distinct.groupBy("chunk_id").count().where("count > 1").select("chunk_id")


def recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            identify=chunk_id, row_col: str | None = None) -> DataFrame:
    """One saved row per document: ``row_id, doc_id, text_sha256, recipe``.

    ``row_id`` tells rows apart that repeat a ``doc_id``; it is the column
    ``row_col`` if there is one.  A null text counts as empty.
    """
    row_id = F.col(row_col) if row_col else F.monotonically_increasing_id()
    texts = docs.select(row_id.alias("row_id"), F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    listed = saved(texts.select(
        "row_id", "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), identify).alias("chunk_ids")), "recipes")
    unsure = (listed.select("row_id", F.explode("chunk_ids").alias("chunk_id"))
              .join(saved(shared_ids(texts, identify), "shared-ids"), "chunk_id", "left_semi")
              .select("row_id").distinct().withColumn("unsure", F.lit(True)))
    return (listed.join(unsure, "row_id", "left")
            .select("row_id", "doc_id", "text_sha256", F.struct(
                "chunk_ids", F.when(F.col("unsure"), F.col("text_sha256")).alias("digest")).alias("recipe")))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 identify=chunk_id, row_col: str | None = None) -> DataFrame:
    """For every row of ``docs``, its group of equal texts and whether it stays.

    Returns ``row_id, doc_id, keep_id, group_size, kept, text_sha256``.  The
    row with the largest ``doc_id`` stays; of rows repeating that ``doc_id``
    too, one does.  Rows without a ``doc_id`` stay only if no copy has one.
    An empty table gives an empty result.  ``row_id`` is the column ``row_col``,
    or else a number that only this result knows.
    """
    rows = recipes(docs, id_col, text_col, identify, row_col)
    groups = saved(
        rows.groupBy("recipe").agg(F.max(F.coalesce("doc_id", F.lit(-2**63))).alias("top"),
                                   F.count("*").alias("group_size"))
        .where("group_size > 1"), "copies")
    known = rows.join(groups, "recipe", "left")
    # Rows that repeat the kept doc_id and text: the lowest row_id of them stays.
    repeated = (known.where("group_size > 1 AND coalesce(doc_id, -9223372036854775808) = top")
                .groupBy("recipe").agg(F.min("row_id").alias("keep_row"), F.count("*").alias("n"))
                .where("n > 1").select("keep_row", F.col("recipe").alias("repeated")))
    repeated = saved(repeated, "repeated")
    at_top = F.coalesce("doc_id", F.lit(-2**63)) == F.col("top")
    return (known.join(repeated, (F.col("recipe") == F.col("repeated")) & at_top, "left")
            .select("row_id", "doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id"))
                    .otherwise(F.when(F.col("top") != -2**63, F.col("top"))).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.when(F.col("group_size").isNull(), True)
                    .otherwise(at_top & F.coalesce(F.col("keep_row") == F.col("row_id"), F.lit(True))).alias("kept"),
                    "text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept.

    The rows are saved once with their numbers: numbers given in two scans could
    differ, as the files may be split otherwise the second time.
    """
    row = unused(docs, "_row")
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    dropped = exact_groups(numbered, id_col, text_col, row_col=row).where("NOT kept").select(F.col("row_id").alias(row))
    return numbered.join(dropped, row, "left_anti").select(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents: which row stays for each, and its group's size."""
    return exact_groups(read_table(spark, folder, "documents")).drop("row_id")
