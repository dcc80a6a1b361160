"""A hand-sized set of extracts whose every result can be worked out by hand.

All rows are made up for the tests.  They include a line whose gross is not
its amount (quantity 2), a sale in the same month of another year, a product
whose segment is unknown, two stores sharing a name in different states, an
invalid sale date (20160230), a store without state or ZIP prefix, one line
of each return and anomaly class, voids (one with a missing quantity) and an
unclassified line.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from tillroll.sources.tables import SCHEMAS, PosTables


def _ts(day: int) -> datetime.datetime:
    return datetime.datetime(2016, 1, 1, 22, 0) + datetime.timedelta(days=day)


# (store, product, sale date number, quantity, amount per unit)
LINES = [
    (1, 10, 20160105, 1, "500.00"),
    (1, 10, 20160210, 2, "100.00"),
    (1, 30, 20160210, 1, "4.00"),
    (2, 20, 20160115, 1, "30.00"),
    (2, 20, 20170115, 1, "10.00"),
    (3, 30, 20160301, 3, "2.00"),
    (3, 40, 20160301, 1, "4.00"),
    (4, 20, 20160120, 1, "60.00"),
    (5, 30, 20160120, 1, "100.00"),
    (7, 30, 20160230, 1, "8.00"),
    (7, 30, 20160402, 1, "20.00"),
    (1, 20, 20160106, -1, "-30.00"),
    (2, 20, 20160107, 1, "-30.00"),
    (3, 30, 20160108, -1, "2.00"),
    (1, 30, 20160109, 0, "2.00"),
    (2, 30, 20160109, 1, "0.00"),
    (2, 30, 20160110, None, "0.00"),
    (2, 30, 20160110, None, "5.00"),
]

STORES = [
    (1, "STORE 1", "NJ", "070"),
    (2, "STORE 2", "NJ", "070"),
    (3, "STORE 3", "NY", "112"),
    (4, "TWIN", "PA", "190"),
    (5, "TWIN", "NY", "112"),
    (6, "STORE 6", "CT", "061"),
    (7, "STORE 7", None, None),
]

PRODUCTS = [(10, "MONEY ORDER", "S1"), (20, "CANE", "S2"), (30, "CANDY", "S3"),
            (40, "ORPHAN", "S9")]
SEGMENTS = [("S1", "U1"), ("S2", "U2"), ("S3", "U3")]
SUBCATEGORIES = [("U1", "FINANCIAL", "C1"), ("U2", "MOBILITY", "C2"), ("U3", "SWEETS", "C3"),
                 ("U4", "BATH SAFETY", "C2")]
CATEGORIES = [("C1", "SERVICES", "M1"), ("C2", "HOME HEALTH CARE", "M1"), ("C3", "FOOD", "M2")]
MAJORS = [("M1", "FRONT STORE"), ("M2", "CONSUMABLES"), ("M3", "UNUSED")]


def fixture_tables(spark: SparkSession) -> PosTables:
    pos = [(s, p, d, q, Decimal(a) if a is not None else None, _ts(i))
           for i, (s, p, d, q, a) in enumerate(LINES)]
    frames = {
        "pos_trans": spark.createDataFrame(pos, SCHEMAS["pos_trans"]),
        "phrmcy_master": spark.createDataFrame(STORES, SCHEMAS["phrmcy_master"]),
        "prod_master": spark.createDataFrame(PRODUCTS, SCHEMAS["prod_master"]),
        "prod_seg": spark.createDataFrame(SEGMENTS, SCHEMAS["prod_seg"]),
        "prod_sub_cat": spark.createDataFrame(SUBCATEGORIES, SCHEMAS["prod_sub_cat"]),
        "prod_cat": spark.createDataFrame(CATEGORIES, SCHEMAS["prod_cat"]),
        "major_prod_cat": spark.createDataFrame(MAJORS, SCHEMAS["major_prod_cat"]),
    }
    return PosTables.of(**frames)
