"""First-row-wins deduplication and its bookkeeping.

The winner per key is found with ``min(struct(order..., values...))`` in a grouped
aggregate. Spark computes the partial minimum in every map task before the shuffle, so
a key that holds a third of all rows still sends one row per task, never its whole
group, to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order_cols: list[str], value_cols: list[str],
                  keep_order: bool = False, only: Column | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the values of its first row by ``order_cols``.

    Ties on the order columns fall to the smallest values, so the result is
    deterministic whatever the partitioning. ``only`` restricts the candidate rows inside
    the aggregate (``min`` skips NULLs) instead of filtering before it, so an expensive
    projection below is evaluated once rather than again inside a pushed-down filter.
    """
    extra = [c for c in value_cols if c != key and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols + extra])
    if only is not None:
        packed = F.when(only, packed)
    wanted = [c for c in order_cols if keep_order or c in value_cols] + extra
    out = [F.col(key)] + [F.col("_first." + c).alias(c) for c in wanted]
    grouped = df.groupBy(key).agg(F.min(packed).alias("_first"))
    return grouped.where(F.col(key).isNotNull() & F.col("_first").isNotNull()).select(*out)


def skipped_records(records: DataFrame, key: str, order_cols: list[str],
                    record_cols: list[str]) -> DataFrame:
    """Records whose non-NULL ``key`` was already claimed by an earlier record.

    ``record_cols`` identify a record (copies share them). The winner per key is found by
    a partial aggregate; the losers by an anti join on (record, key), whose keys are
    nearly unique, so neither step gathers a hot key in one task.
    """
    keyed = records.where(F.col(key).isNotNull())
    winners = first_per_key(keyed, key, order_cols, [], keep_order=True).select(key, *record_cols)
    candidates = keyed.select(*record_cols, key).dropDuplicates(record_cols + [key])
    return candidates.join(winners, record_cols + [key], "left_anti")


def new_keys_only(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet (insert-if-absent)."""
    return batch.join(stored.select(key).where(F.col(key).isNotNull()), key, "left_anti")
