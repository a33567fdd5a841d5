"""Exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """``quantity * unit_price`` as an exact decimal.

    The quantity is widened to BIGINT first, so the product is
    DECIMAL(33,2) for a DECIMAL(12,2) price and can never overflow.  NULL
    when either factor is NULL; negative for returns.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q.cast("bigint") * p
