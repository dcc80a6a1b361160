"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or reports need a
folder every executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; the library reads it from the session and never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the analyses are tuned for: adaptive execution re-plans joins and
# coalesces partitions from runtime sizes, and splits skewed join partitions
# (one store can hold a large share of all register lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session names none, since a local temporary folder would
    not be visible to other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used for small intermediates (one row per store, product or distinct
    value) that a plan reads more than once: the fact scan behind them runs
    once, and the saved copy cuts the lineage, so a lost executor does not
    force the scan to run again.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, purpose: str, fresh: bool = False) -> str:
    """A folder below the shared folder for one purpose.

    With ``fresh=True`` the name gets a unique suffix, so a run never sees the
    leftovers of another.
    """
    name = f"{purpose}-{uuid.uuid4().hex[:12]}" if fresh else purpose
    return f"{shared_folder(spark)}/tillroll/{name}"
