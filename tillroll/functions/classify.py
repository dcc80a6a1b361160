"""Transaction classes, from the signs of quantity and amount.

A register line is one of five disjoint classes:

* ``sale``: quantity > 0 and amount > 0
* ``return_restocked``: both negative, the goods went back to inventory
* ``return_discarded``: quantity > 0 and amount < 0, the goods were removed
* ``void``: quantity = 0 or amount = 0, even when the other is missing
* ``anomaly``: quantity < 0 and amount > 0, a bad entry

A line with a missing value and no zero belongs to no class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five class labels, in report order.
CLASSES = ("sale", "return_restocked", "return_discarded", "void", "anomaly")


def _qa(qty: str | Column, amount: str | Column) -> tuple[Column, Column]:
    q = F.col(qty) if isinstance(qty, str) else qty
    a = F.col(amount) if isinstance(amount, str) else amount
    return q, a


def class_predicates(qty: str | Column = "sls_qty",
                     amount: str | Column = "ext_sls_amt") -> dict[str, Column]:
    """One boolean column per class; each is false (never null) outside its class."""
    q, a = _qa(qty, amount)
    void = F.coalesce((q == 0) | (a == 0), F.lit(False))
    signed = {
        "sale": (q > 0) & (a > 0),
        "return_restocked": (q < 0) & (a < 0),
        "return_discarded": (q > 0) & (a < 0),
        "anomaly": (q < 0) & (a > 0),
    }
    preds = {name: F.coalesce(p, F.lit(False)) & ~void for name, p in signed.items()}
    preds["void"] = void
    return {name: preds[name] for name in CLASSES}


def is_class(name: str, qty: str | Column = "sls_qty",
             amount: str | Column = "ext_sls_amt") -> Column:
    """Boolean column: the line is in class ``name`` (never null)."""
    return class_predicates(qty, amount)[name]


def class_filter(name: str, qty: str | Column = "sls_qty",
                 amount: str | Column = "ext_sls_amt") -> Column:
    """Filter for class ``name`` made of plain comparisons, so Parquet can push it down.

    True exactly where :func:`is_class` is; null (never true) where a value
    is missing outside the class, so it belongs in ``where`` and
    ``count_if``, which treat null as false, not under a negation.  The
    signed classes need no zero test: strict signs already exclude zeros.
    """
    q, a = _qa(qty, amount)
    filters = {
        "sale": (q > 0) & (a > 0),
        "return_restocked": (q < 0) & (a < 0),
        "return_discarded": (q > 0) & (a < 0),
        "void": (q == 0) | (a == 0),
        "anomaly": (q < 0) & (a > 0),
    }
    return filters[name]


def is_sale(qty: str | Column = "sls_qty", amount: str | Column = "ext_sls_amt") -> Column:
    """Filter for sale lines; see :func:`class_filter`."""
    return class_filter("sale", qty, amount)


def txn_class(qty: str | Column = "sls_qty", amount: str | Column = "ext_sls_amt") -> Column:
    """The class label of a line, null when unclassified."""
    preds = class_predicates(qty, amount)
    expr = None
    for name in CLASSES:
        expr = F.when(preds[name], F.lit(name)) if expr is None else expr.when(preds[name], F.lit(name))
    return expr


def is_unclassified(qty: str | Column = "sls_qty",
                    amount: str | Column = "ext_sls_amt") -> Column:
    """True for lines in no class: a value is missing and neither is zero."""
    preds = class_predicates(qty, amount)
    any_class = preds["void"]
    for name in ("sale", "return_restocked", "return_discarded", "anomaly"):
        any_class = any_class | preds[name]
    return ~any_class


def class_counts(qty: str | Column = "sls_qty", amount: str | Column = "ext_sls_amt",
                 names: dict[str, str] | None = None) -> list[Column]:
    """``count_if`` aggregates for every class, for one pass over the lines.

    ``names`` maps a class label to its output column name (default: label).
    """
    preds = class_predicates(qty, amount)
    names = names or {}
    return [F.count_if(preds[c]).alias(names.get(c, c)) for c in CLASSES]
