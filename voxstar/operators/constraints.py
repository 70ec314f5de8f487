"""Table constraints as validation jobs: key uniqueness, foreign keys and value ranges.

Parquet tables enforce no keys, so these run as aggregates and anti joins that return
the offending rows instead of rejecting a write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values stored more than once, and a NULL key if any row lacks one.

    Counting is a grouped aggregate with map-side partial counts.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")) \
        .where((F.col("rows") > 1) | F.col(key).isNull())


def key_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """NULL and repeated keys of several tables, given as name: (table, key column).

    One row per table and offending key: table_name, key_value (NULL is one group), n_rows.
    """
    parts = [df.groupBy(F.col(key).cast("bigint").alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
             .where((F.col("n_rows") > 1) | F.col("key_value").isNull())
             .select(F.lit(name).alias("table_name"), "key_value", "n_rows") for name, (df, key) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent ``pk`` (NULL passes)."""
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")


def range_violations(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Rows whose ``column`` is set and outside [low, high] (NULL passes)."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.between(low, high))
