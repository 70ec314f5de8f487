"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_avg(c: str | Column) -> Column:
    """Average of an integer column truncated toward zero to an integer (4, 5, 5 gives 4).

    Sum and count are exact longs; their quotient is at least 1/count away from the next
    integer when it is not whole, so the double division cannot round across it.
    NULL when the group has no non-NULL value.
    """
    col = F.col(c) if isinstance(c, str) else c
    n = F.count(col)
    return F.when(n > 0, (F.sum(col) / n).cast("int"))


def mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as a double (NULL if none)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.cast("double"))


def count_equal(c: str, value) -> Column:
    """Rows whose column equals ``value`` exactly; 0 when none do."""
    return F.count_if(F.col(c) == F.lit(value))
