"""Catalog tables that later SQL reports read by name.

A table is a catalog view over Parquet files in a versioned folder below a
shared folder.  Replacing it writes the new version to a fresh folder first and
then swaps the view in one step, columns and types included: readers see the old
table or the new one, never a half-written or mixed one.  Earlier version folders
stay for readers that are still running; a retention job may remove every
``v-...`` folder of a table but the one that ``DESCRIBE EXTENDED`` names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import work_folder


def tables_folder(spark: SparkSession) -> str:
    """Where table versions are written: below the cluster's shared folder."""
    return work_folder(spark, "tables")


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def write_version(df: DataFrame, name: str, folder: str | None = None) -> str:
    """Write ``df`` as a version of table ``name`` that readers do not see yet; returns its folder."""
    base = (folder or tables_folder(df.sparkSession)).rstrip("/")
    version = f"{base}/{name.lower()}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    return version


def show_version(spark: SparkSession, name: str, version: str) -> DataFrame:
    """Let catalog table ``name`` show ``version`` from now on.

    The returned DataFrame stays with that version, whatever replaces it later.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        drop_table(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT * FROM parquet.`{version}`")
    return spark.table(name)


def create_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Store ``df`` as catalog table ``name``, which must not exist yet.

    Of two runs that create the same table at once, one fails and changes nothing.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} exists already")
    spark.sql(f"CREATE VIEW {_quote(name)} AS SELECT * FROM parquet.`{write_version(df, name, folder)}`")
    return spark.table(name)


def publish_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Store ``df`` as catalog table ``name``, replacing any earlier version atomically.

    Returns the table as read back by name.
    """
    return show_version(df.sparkSession, name, write_version(df, name, folder))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop catalog table ``name`` if it exists (its data folders stay)."""
    is_view = spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"
    spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {_quote(name)}")
