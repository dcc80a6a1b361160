"""Whole-table values used in every row.

A total, a count or a quantile cut computed over a whole table is attached to
each row as a scalar subquery: Spark runs the one-row aggregate once and
inlines the result, so no join and no single-partition window is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, one_row: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: a struct of the single row of ``one_row``.

    ``one_row`` must be an aggregate without grouping keys (exactly one row).
    Fields are read as ``F.col(f"{name}.{field}")``.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias(name))
    return df.withColumn(name, packed.scalar())


def scalar(one_row: DataFrame, column: str):
    """A scalar-subquery column holding ``column`` of a one-row DataFrame."""
    return one_row.select(column).scalar()
