"""Money expressions.

Amounts are exact decimals.  Sums stay decimal so that the partitioning of a
job can never change a total; only means and ratios become doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gross(amount: str = "ext_sls_amt", qty: str = "sls_qty", amount_is_total: bool = False) -> Column:
    """Line gross, exact (decimal(29,2)): amount per unit times quantity, or the amount if it is the line's total."""
    return F.col(amount).cast("decimal(29,2)") if amount_is_total else F.col(amount) * F.col(qty)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio; null when the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
