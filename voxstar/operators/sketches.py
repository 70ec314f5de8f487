"""Approximate aggregates: distinct counts, quantiles and frequent terms.

All of them are Spark's own mergeable sketches, so each map task sends a summary of fixed
size per group however many values it has read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by_date(facts: DataFrame, dates: DataFrame, group_cols: list[str], col: str, name: str,
                            log_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` and the exact row count per calendar group.

    A sketch is built per DateID and merged per group, so only one row per DateID is joined
    to ``dates``. The relative error is about 1 / sqrt(2 ** log_k).
    """
    per_date = facts.groupBy("DateID").agg(F.hll_sketch_agg(col, log_k).alias("sketch"), F.count(F.lit(1)).alias("n"))
    return (per_date.join(dates.select("DateID", *group_cols), "DateID").groupBy(*group_cols)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(name), F.sum("n").alias("feedback_count")))


def approx_quantiles_by(df: DataFrame, group_col: str, col: str,
                        quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                        accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles (values of the group; rank error about
    n / accuracy) of the non-NULL values of ``col`` per group; 0 and NULL where all are NULL."""
    found = df.groupBy(group_col).agg(F.count(col).alias("n"), F.percentile_approx(col, list(quantiles), accuracy).alias("_q"))
    return found.select(group_col, "n", *[F.col("_q")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(quantiles)])


def heavy_hitters(terms: DataFrame, k: int = 100, epsilon: float = 0.001) -> DataFrame:
    """Approximate top-``k`` values of the single string column of ``terms``.

    Enough items are tracked to keep each estimate within ``epsilon`` times the total.
    """
    column = terms.columns[0]
    tracked = max(math.ceil(8 / epsilon), 2 * k)
    top = terms.where(F.col(column).isNotNull()).agg(F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("term"), F.col("t.count").alias("approx_count"))
