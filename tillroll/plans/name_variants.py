"""Store names that differ only by case, blanks or a typing error.

Two texts within two edits become equal if at most two characters are deleted from
each.  Every name is filed under all texts it can become that way, and only names
filed together are compared, so no name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
# Tasks that file the names; few bytes of names make many texts, so their size says nothing of the work.
TASKS = 48


def plain_form(name: str) -> Column:
    """Lower case, no outer white space, and one blank for every run of white space."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def _shortened(texts: Column) -> Column:
    """The texts and all that one deletion makes of them."""
    def without(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.length(text)), lambda place: F.when(place == 0, text).otherwise(
            F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))))
    return F.array_distinct(F.flatten(F.transform(texts, without)))


def store_name_variants(phrmcy_master: DataFrame) -> DataFrame:
    """``name_a, name_b, edits, stores_a, stores_b`` for names with equal digits that are at most two edits apart.

    ``edits`` counts characters inserted, deleted or replaced between the plain
    forms.  Numbers tell stores apart, so names with different digits are never variants.
    """
    names = phrmcy_master.groupBy(F.col("phrmcy_nam").alias("name")).agg(F.count("*").alias("stores")).withColumn("plain", plain_form("name"))
    digits = F.regexp_replace("plain", "[^0-9]", "")
    filed = F.array(F.col("plain"))
    for _ in range(MOST_EDITS):
        filed = _shortened(filed)
    keys = (names.select("plain").repartition(TASKS, "plain").distinct()
            .select("plain", digits.alias("digits"), F.explode_outer(filed).alias("short")))
    keys = keys.select("plain", "digits", F.xxhash64("digits", "short").alias("key"))
    # Every name is filed hundreds of times, so neither side may be broadcast, however small the master is.
    other = keys.select(F.col("plain").alias("plain_b"), F.col("digits").alias("digits_b"), "key").hint("merge")
    close = (keys.join(other, "key").where((F.col("plain") < F.col("plain_b")) & (F.col("digits") == F.col("digits_b")))
             .select("plain", "plain_b").distinct().withColumn("edits", F.levenshtein("plain", "plain_b"))
             .where(F.col("edits") <= MOST_EDITS))
    same = names.groupBy("plain").count().where("count > 1").select("plain", F.col("plain").alias("plain_b"), F.lit(0).alias("edits"))
    first = names.select("plain", F.struct("name", "stores").alias("a"))
    second = names.select(F.col("plain").alias("plain_b"), F.struct("name", "stores").alias("b"))
    pairs = close.unionByName(same).join(first, "plain").join(second, "plain_b").where((F.col("edits") > 0) | (F.col("a.name") < F.col("b.name")))
    low, high = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(low["name"].alias("name_a"), high["name"].alias("name_b"), "edits", low["stores"].alias("stores_a"), high["stores"].alias("stores_b"))
