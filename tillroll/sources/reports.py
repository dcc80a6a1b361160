"""CSV reports: written as folders with a header, read back as text.

A report is a folder of CSV part files, each with a header line of the
report's column names.  Fields holding commas, quotes or line breaks are
quoted with doubled inner quotes, null is written ``NA``, text keeps its
blanks, and numbers are printed in plain decimal notation (``17000000000``,
never ``1.7E10``).

Reports are published whole or not at all: Spark's output committer moves
the part files into place when the write commits and then writes
``_SUCCESS``; a stopped write leaves no ``_SUCCESS``.  A completion marker
written after the report records which run produced it, so a restarted run
can tell finished reports from interrupted ones and rewrite only the latter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_NUMBER = r"^(-?)(\d+)(?:\.(\d+))?(?:E([+-]?\d+))?$"


def plain_number(col: Column) -> Column:
    """A number as text in plain notation, without exponent or trailing zeros.

    Starts from the number's own shortest text and moves the decimal point, so no
    digit is lost, however small or large the number.  NaN and infinity keep
    their names.
    """
    text = col.cast("string")
    sign, whole, part, power = (F.regexp_extract(text, _NUMBER, k) for k in (1, 2, 3, 4))
    digits = F.concat(whole, part)
    point = F.length(whole) + F.coalesce(power.try_cast("int"), F.lit(0))
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), digits,
                      F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    point = F.greatest(point, F.lit(1))
    moved = F.concat(F.substring(padded, F.lit(1), point), F.lit("."), F.substring(padded, point + 1, F.length(padded)))
    short = F.concat(sign, F.regexp_replace(moved, r"\.?0*$", ""))
    return F.when(~text.rlike(_NUMBER), text).when(short == "-0", "0").otherwise(short)


def as_report_text(df: DataFrame) -> DataFrame:
    """Every column as text ready for CSV: plain numbers, JSON for nested values."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        dt = field.dataType
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            c = plain_number(c)
        elif isinstance(dt, T.DecimalType):
            text = c.cast("string")
            c = F.when(text.contains("E"), plain_number(c)).otherwise(text)
        elif isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        elif not isinstance(dt, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV report folder at ``path``, replacing an earlier one."""
    as_report_text(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV report folder back with every column as text (``NA`` is null)."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def _hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path`` (HDFS, object stores, local)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any file system Spark can reach."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def _marker(path: str) -> str:
    return f"{path.rstrip('/')}.committed"


def write_marker(spark: SparkSession, path: str, value: str) -> None:
    """Set the completion marker of the report at ``path`` to ``value`` (one line)."""
    fs, hpath = _hadoop_path(spark, _marker(path))
    out = fs.create(hpath, True)
    try:
        out.writeBytes(f"{value}\n")
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The completion marker of the report at ``path``, or None when there is none."""
    fs, hpath = _hadoop_path(spark, _marker(path))
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def report_complete(spark: SparkSession, path: str, run_key: str) -> bool:
    """True when the report at ``path`` finished and was written by run ``run_key``."""
    return path_exists(spark, f"{path}/_SUCCESS") and read_marker(spark, path) == run_key


def publish_report(df: DataFrame, path: str, run_key: str) -> None:
    """Write a report and then its completion marker for run ``run_key``.

    The marker is set to ``pending`` before the write and to the run key
    after it, so a stop at any point leaves a report that
    :func:`report_complete` rejects.  Markers are single small files beside
    the report folder, written with the Hadoop file system API, so checking
    and setting them launches no Spark job.
    """
    spark = df.sparkSession
    write_marker(spark, path, "pending")
    write_report(df, path)
    write_marker(spark, path, run_key)
