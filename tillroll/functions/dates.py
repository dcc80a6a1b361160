"""Sale dates: parsing the ``yyyyMMdd`` number and naming months.

The register stores the sale date as a number such as 20160105.  A value is a
date only when it has exactly eight digits and names a real calendar day
(proleptic Gregorian calendar); everything else (20160230, 20161301, 0,
seven or nine digits) becomes null.  Month names are always English
three-letter abbreviations, independent of the JVM locale.

Validation is plain integer arithmetic on the number, which stays inside
whole-stage code generation; no text is formatted or parsed per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def parse_sale_date(raw: str | Column = "sls_dte_nbr") -> Column:
    """The sale date number as a date; null when missing or not a real day."""
    n = _col(raw).cast("long")
    year = F.floor(n / 10000).cast("int")
    month = (F.floor(n / 100) % 100).cast("int")
    day = (n % 100).cast("int")
    valid = (n.between(10000000, 99999999) & month.between(1, 12)
             & (day >= 1) & (day <= _days_in_month(year, month)))
    return F.when(valid, F.make_date(year, month, day))


def month_name_of(month: str | Column) -> Column:
    """English three-letter name of a month number 1-12; null otherwise."""
    m = _col(month)
    names = F.array(*[F.lit(name) for name in MONTH_ABBREVIATIONS])
    # element_at needs an explicit guard: a null index must give null.
    return F.when(m.between(1, 12), F.element_at(names, m))


def month_name(date: str | Column) -> Column:
    """English three-letter month of a date, year ignored; null for null."""
    return month_name_of(F.month(_col(date)))


def month_index(month: str | Column) -> Column:
    """1 to 12 for an English three-letter month name; null otherwise."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.nullif(F.array_position(names, _col(month)), F.lit(0)).cast("int")


def year_month(date: str | Column) -> Column:
    """Calendar year and month as ``yyyy-MM``."""
    return F.date_format(_col(date), "yyyy-MM")
