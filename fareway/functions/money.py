"""Exact money.

Amounts arrive as doubles holding whole cents. Summing doubles gives a
result that depends on the order of the rows, and so on partitioning.
Casting each amount to ``decimal(18,2)`` first makes every sum exact and
the same however the rows are split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def exact_sum(c: str | Column) -> Column:
    """Sum of an amount, exact to the cent, as ``decimal(18,2)``."""
    return F.sum(cents(c)).cast(MONEY)
