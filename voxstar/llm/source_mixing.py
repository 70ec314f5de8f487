"""Interleave sources in target proportions.

Each source's documents are laid end to end and cut into blocks of equal size. Block ``i`` of a
source with weight ``w`` of ``W`` is released at ``i * W / w`` and due at ``(i + 1) * W / w``; running
the released block that is due first keeps every source within one block of its target share
at all times. The pattern repeats after ``W`` blocks, so only one such period is scheduled; the
place of every block in it follows by arithmetic, for any number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import spare, stored, text_key

BLOCK_CHARS = 100_000
#: About so many documents of a source are summed up in one task.
GROUP_DOCUMENTS = 5_000


def period(weights: list[int]) -> list[list[int]]:
    """For each source the slots of its blocks in one period of ``sum(weights)`` slots, earliest deadline first."""
    total, slots = sum(weights), [[] for _ in weights]
    waiting = [(0, k) for k, w in enumerate(weights) if w]
    ready: list[tuple[int, int]] = []
    heapq.heapify(waiting)
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(slots[k]) + 1) * total // weights[k]), k))
        _, k = heapq.heappop(ready)
        slots[k].append(slot)
        if len(slots[k]) < weights[k]:
            heapq.heappush(waiting, (len(slots[k]) * total // weights[k], k))
    return slots


def phases(blocks: dict[str, int], weights: dict[str, int]) -> list[tuple]:
    """Runs of periods with the same sources: ``(source, first, until, start, total, slots)``.

    Blocks ``first`` up to ``until`` of the source lie in periods of ``total`` slots from ``start`` on.
    When a source has run out, the others go on in their proportions, so each block has a place.
    """
    left, start, rows = {s: n for s, n in sorted(blocks.items()) if n}, 0, []
    while left:
        slots, total = period([weights[s] for s in left]), sum(weights[s] for s in left)
        times = max(1, min(n // weights[s] for s, n in left.items()))
        for (source, n), own in zip(list(left.items()), slots, strict=True):
            first, served = blocks[source] - n, min(n, times * weights[source])
            rows.append((source, first, first + served, start, total, own))
            left[source] -= served
        left, start = {s: n for s, n in left.items() if n}, start + times * total
    return rows


def tempered_weights(sizes: dict[str, int], power: float = 0.5, total: int = 1000) -> dict[str, int]:
    """Whole weights of about ``total`` in sum, in proportion to ``size ** power``: small sources weigh more than their size."""
    whole = sum(n**power for n in sizes.values()) or 1
    return {s: max(1, round(total * n**power / whole)) for s, n in sizes.items()}


def schedule(docs: DataFrame, weights: dict[str, int] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The place of each document in the mix: sort by ``slot``, then ``start``.

    ``weights`` gives each source a positive whole weight (sources it lacks get 1); without it,
    :func:`tempered_weights` of their sizes. Returns ``doc_id``, ``text_key``, ``source``, ``copies``,
    ``size`` in characters, ``start`` within the source, ``block``, and the block's ``release``,
    ``deadline`` and ``slot``. Every document is placed exactly once; rows that repeat one another
    have one place and count as ``copies``. A null source counts as the empty name, and null text
    as empty. Within a source the order is that of a hash. The driver holds one row per source.
    """
    spark = docs.sparkSession
    rows = stored(docs.select("doc_id", text_key().alias("text_key"), F.coalesce("source", F.lit("")).alias("source"),
                              F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("size"))
                  .groupBy("source", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies"), F.sum("size").alias("size")), "sizes")
    totals = {r["source"]: r for r in rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()}
    groups = max([1, *(-(-r["n"] // GROUP_DOCUMENTS) for r in totals.values())])
    mixed = F.xxhash64("doc_id", "text_key")
    rows = rows.withColumn("order", mixed).withColumn("group", F.pmod(mixed, F.lit(groups)))
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("source", "group").agg(F.sum("size").alias("all"))
               .select("source", "group", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("offset")))
    before = Window.partitionBy("source", "group").orderBy("order", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .join(offsets, ["source", "group"]).withColumn("start", F.col("start") + F.col("offset"))
              .withColumn("block", F.expr(f"start div {block_chars}")))

    blocks = {s: (r["size"] // block_chars) + 1 for s, r in totals.items()}
    weights = {s: (weights or {}).get(s, 1) for s in totals} if weights else tempered_weights({s: r["size"] for s, r in totals.items()})
    plans: dict[str, list] = {s: [] for s in totals}
    for source, *plan in phases(blocks, weights):
        plans[source].append(tuple(plan))
    plans = spark.createDataFrame(list(plans.items()), "source string, plans array<struct<first:long,until:long,begin:long,total:long,slots:array<int>>>")
    plan = F.filter("plans", lambda p: (F.col("block") >= p["first"]) & (F.col("block") < p["until"]))[0]
    return (placed.join(F.broadcast(plans), "source").withColumn("plan", plan)
            .withColumn("weight", F.size("plan.slots"))
            .withColumn("turn", F.expr("(block - plan.first) div weight")).withColumn("nth", F.expr("cast((block - plan.first) % weight as int)"))
            .withColumn("begin", F.expr("plan.begin + turn * plan.total"))
            .select("doc_id", "text_key", "source", "copies", "size", "start", "block",
                    F.expr("begin + nth * plan.total div weight").alias("release"),
                    F.expr("begin + ((nth + 1) * plan.total + weight - 1) div weight").alias("deadline"),
                    F.expr("begin + plan.slots[nth]").alias("slot")))


def _ordered(docs: DataFrame, weights: dict[str, int] | None, block_chars: int, position: str) -> DataFrame:
    id_, key, source = spare(docs, "_id", "_key", "_source")
    places = schedule(docs, weights, block_chars).select(
        F.col("doc_id").alias(id_), F.col("text_key").alias(key), F.col("source").alias(source),
        (F.col("slot") * block_chars + F.col("start") % block_chars).alias(position))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    same = F.col("doc_id").eqNullSafe(F.col(id_)) & (text_key() == F.col(key)) & (F.coalesce("source", F.lit("")) == F.col(source))
    return (docs.join(places, same).select(*[docs[c] for c in docs.columns], places[position])
            .repartitionByRange(parts, position).sortWithinPartitions(position))


def in_order(docs: DataFrame, weights: dict[str, int] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All rows of ``docs`` in the order of :func:`schedule`, over partitions and within each, and their ``position``.

    The position counts characters in the mix, with ``block_chars`` for each slot. It brings back the order
    after the rows were written, as files are not read in the order of their names. It replaces a column of that name.
    """
    return _ordered(docs.drop("position"), weights, block_chars, "position")


def mix(docs: DataFrame, weights: dict[str, int] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All rows of ``docs`` in the order of :func:`schedule`: over partitions and within each."""
    return _ordered(docs, weights, block_chars, *spare(docs, "position")).select(*docs.columns)
