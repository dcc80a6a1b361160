"""Declared schemas of the point-of-sale extracts and their readers.

Extracts arrive as Parquet or as CSV files with a header.  Column order is not
guaranteed and files may carry extra columns, so every reader selects the
declared columns by name and casts them to the declared types.  Codes with
leading zeros (segment, subcategory, category, ZIP prefix) stay text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared columns of each extract, in the order the library exposes them.
SCHEMAS: dict[str, T.StructType] = {
    "pos_trans": T.StructType([
        T.StructField("phrmcy_nbr", T.LongType()),
        T.StructField("prod_nbr", T.LongType()),
        T.StructField("sls_dte_nbr", T.LongType()),
        T.StructField("sls_qty", T.IntegerType()),
        T.StructField("ext_sls_amt", T.DecimalType(18, 2)),
        T.StructField("rcvd_ts", T.TimestampNTZType()),
    ]),
    "phrmcy_master": T.StructType([
        T.StructField("phrmcy_nbr", T.LongType()),
        T.StructField("phrmcy_nam", T.StringType()),
        T.StructField("st_cd", T.StringType()),
        T.StructField("zip_3_cd", T.StringType()),
    ]),
    "prod_master": T.StructType([
        T.StructField("prod_nbr", T.LongType()),
        T.StructField("prod_desc", T.StringType()),
        T.StructField("segment_cd", T.StringType()),
    ]),
    "prod_seg": T.StructType([
        T.StructField("seg_cd", T.StringType()),
        T.StructField("sub_cat_cd", T.StringType()),
    ]),
    "prod_sub_cat": T.StructType([
        T.StructField("sub_cat_cd", T.StringType()),
        T.StructField("sub_cat_desc", T.StringType()),
        T.StructField("cat_cd", T.StringType()),
    ]),
    "prod_cat": T.StructType([
        T.StructField("cat_cd", T.StringType()),
        T.StructField("cat_desc", T.StringType()),
        T.StructField("maj_cat_cd", T.StringType()),
    ]),
    "major_prod_cat": T.StructType([
        T.StructField("maj_cat_cd", T.StringType()),
        T.StructField("maj_cat_desc", T.StringType()),
    ]),
    "phrmcy_dates": T.StructType([
        T.StructField("phrmcy_nbr", T.LongType()),
        T.StructField("open_dte", T.DateType()),
        T.StructField("close_dte", T.DateType()),
    ]),
}

# The seven extracts of every delivery; the opening dates are kept apart and only some analyses need them.
TABLE_NAMES = tuple(name for name in SCHEMAS if name != "phrmcy_dates")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of extract ``name`` by name, with declared types.

    Column names match case-insensitively, as in the raw extracts' upper-case
    headers.  Extra columns are dropped; a missing column raises.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in SCHEMAS[name].fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            raise ValueError(f"extract {name} has no column {field.name}")
        cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_extract(spark: SparkSession, folder: str, name: str,
                 fmt: str = "parquet", null_text: str = "NA") -> DataFrame:
    """Read one extract from ``folder``: ``<name>.parquet`` or ``<name>.csv``.

    CSV files are read as text with a header (``null_text`` and fields left out
    are null, quoted empty text is not) and
    cast by column name, so ZIP prefix ``070`` keeps its zero.  Text fields may
    hold line breaks; register lines have none, so their files are split over tasks.
    """
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = (spark.read.option("header", True).option("nullValue", null_text)
               .option("escape", '"').option("multiLine", name != "pos_trans")
               .option("ignoreLeadingWhiteSpace", False)
               .option("ignoreTrailingWhiteSpace", False)
               .option("inferSchema", False).csv(path))
        raw = _parse_csv_dates(raw, name)
    else:
        raise ValueError(f"unknown extract format {fmt}")
    return conform(raw, name)


def _parse_csv_dates(raw: DataFrame, name: str) -> DataFrame:
    """CSV timestamps arrive as text; parse them before the declared cast."""
    if name != "pos_trans":
        return raw
    by_lower = {c.lower(): c for c in raw.columns}
    ts = by_lower.get("rcvd_ts")
    if ts is None:
        return raw
    return raw.withColumn(ts, F.to_timestamp_ntz(F.col(f"`{ts}`")))


class PosTables:
    """The extracts, conformed to their declared schemas.

    Each extract is opened on first use, so an analysis that needs two
    tables never lists or reads the footers of the other five.
    """

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **frames: DataFrame) -> "PosTables":
        """A bundle over DataFrames already at hand, conformed by name."""
        return cls(lambda name: conform(frames[name], name))

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    @property
    def pos_trans(self) -> DataFrame:
        return self.table("pos_trans")

    @property
    def phrmcy_master(self) -> DataFrame:
        return self.table("phrmcy_master")

    @property
    def prod_master(self) -> DataFrame:
        return self.table("prod_master")

    @property
    def prod_seg(self) -> DataFrame:
        return self.table("prod_seg")

    @property
    def prod_sub_cat(self) -> DataFrame:
        return self.table("prod_sub_cat")

    @property
    def prod_cat(self) -> DataFrame:
        return self.table("prod_cat")

    @property
    def major_prod_cat(self) -> DataFrame:
        return self.table("major_prod_cat")

    @property
    def phrmcy_dates(self) -> DataFrame:
        return self.table("phrmcy_dates")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet", null_text: str = "NA") -> PosTables:
    """The extracts of one folder, each read when first used."""
    return PosTables(lambda name: read_extract(spark, folder, name, fmt, null_text))
