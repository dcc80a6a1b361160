"""Reading the corpus tables and saving intermediates where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import work_folder

# A table with at most so many short rows may be broadcast; a larger one is joined by shuffle.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, longer by underscores if ``df`` has such a column already (in any case of letters)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it from there.

    Later plans read only the columns they need, and a lost executor costs no
    more than the tasks it ran.
    """
    spark = df.sparkSession
    path = work_folder(spark, f"llm/{purpose}", fresh=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table of short rows for broadcasting if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df

