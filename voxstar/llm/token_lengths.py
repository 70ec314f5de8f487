"""How many tokens a corpus has under every context limit, from one histogram.

Documents are counted by their number of tokens. From the few counts that leaves, sums from
the longest length down tell for every limit how many documents exceed it, and how many
tokens remain if longer documents are cut there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

BLOCK = 4096


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row for each length that occurs, exact, with what a context limit of that length means.

    ``n_tokens``, ``n_docs`` (of this length), ``docs_longer``, ``docs_within`` (this length or
    less), ``share_within`` (so the median is the first row where it reaches 0.5),
    ``tokens_within`` (in documents that fit), and ``tokens_truncated`` (of all documents, each cut to
    the limit). Rows with a null length are not counted; an empty table gives no rows.
    """
    counts = (lengths.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("n_tokens"))
              .agg(F.count(F.lit(1)).alias("n_docs"))
              .withColumn("tokens", F.col("n_tokens") * F.col("n_docs")).withColumn("block", F.expr(f"n_tokens div {BLOCK}")))
    counts = stored(counts, "lengths")  # read twice below, while the texts behind it are encoded once
    # Lengths are summed within blocks, then over the blocks: no single task sorts all lengths.
    whole = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    blocks = (counts.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("all_tokens"))
              .select("block", F.coalesce(F.sum("docs").over(whole), F.lit(0)).alias("docs_above"),
                      F.coalesce(F.sum("all_tokens").over(whole), F.lit(0)).alias("tokens_above"),
                      F.sum("docs").over(total).alias("docs"), F.sum("all_tokens").over(total).alias("all_tokens")))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = (counts.join(blocks, "block")
              .withColumn("docs_longer", F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
              .withColumn("tokens_longer", F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))))
    within, fitting = F.col("docs") - F.col("docs_longer"), F.col("all_tokens") - F.col("tokens_longer")
    return suffix.select("n_tokens", "n_docs", "docs_longer", within.alias("docs_within"), (within / F.col("docs")).alias("share_within"),
                         fitting.alias("tokens_within"), (fitting + F.col("n_tokens") * F.col("docs_longer")).alias("tokens_truncated"))
