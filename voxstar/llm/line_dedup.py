"""Removal of lines that many documents share.

Lines are compared by 128-bit hashes of their keys. The hashes are dealt out by range and
sorted by document and position, so that one pass meets the first occurrence of a line and
marks the later ones. What comes back is not text but a bitmap per document of the lines
that stay. Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import WHITE_SPACE, spare, stored, text_key

WORD_BITS = 64
#: A line that very many documents hold is dealt out to so many groups.
SLICES = 64


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with ``A``-``Z`` lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines stay when lines held by ``min_docs`` documents are kept in one only.

    A line with a key (:func:`line_key`) of at least ``min_chars`` code points that occurs in
    at least ``min_docs`` documents is dropped from all but the one with the largest
    ``doc_id``, which keeps all its occurrences.

    Returns one row for each document that loses lines: ``doc_id``, ``text_key``,
    ``n_dropped`` and ``keep_bits``, an array of 64-bit words with a set bit for each line that
    stays. The words after the last dropped line are left out: all their lines stay.
    Rows with a null ``doc_id`` take no part and keep all lines; rows that repeat a ``doc_id``
    count as one document.
    """
    lines = (docs.where("doc_id is not null")
             .select("doc_id", text_key().alias("text_key"), F.posexplode(_lines(F.col("text"))).alias("line_no", "line"))
             .select("doc_id", "text_key", "line_no", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice"), "doc_id", "text_key", "line_no"))
    # Hashed once: finding the ranges, dealing out and marking all read the lines.
    lines = stored(lines, "lines")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = lines.repartitionByRange(parts, "h1", "h2", "slice")

    # First occurrences within a slice of a line's documents: one row for each document ...
    within = Window.partitionBy("h1", "h2", "slice").orderBy(F.desc("doc_id"), "text_key", "line_no")
    firsts = (ranged.withColumn("earlier", F.lag("doc_id").over(within))
              .where("earlier is null or earlier != doc_id")
              .groupBy("h1", "h2", "slice").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper")))
    # ... and over the slices, of which a line has at most SLICES.
    across = Window.partitionBy("h1", "h2")
    shared = (firsts.withColumn("docs", F.sum("docs").over(across)).withColumn("keeper", F.max("keeper").over(across))
              .where(F.col("docs") >= min_docs).select("h1", "h2", "slice", "keeper"))

    bit = F.expr(f"shiftleft(1L, line_no % {WORD_BITS})")
    words = (lines.join(shared, ["h1", "h2", "slice"]).where("doc_id != keeper")
             .groupBy("doc_id", "text_key", F.expr(f"line_no div {WORD_BITS}").cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("dropped")))
    by_word = (words.groupBy("doc_id", "text_key")
               .agg(F.sum(F.bit_count("dropped")).alias("n_dropped"), F.max("word").alias("last"),
                    F.map_from_entries(F.collect_list(F.struct("word", "dropped"))).alias("dropped")))
    return by_word.select("doc_id", "text_key", "n_dropped", F.transform(
        F.sequence(F.lit(0), "last"), lambda k: F.bitwise_not(F.coalesce(F.element_at("dropped", k), F.lit(0).cast("long")))).alias("keep_bits"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that stay, plus ``n_lines`` (before) and ``n_dropped``.

    All other columns are kept, except that ``n_lines`` and ``n_dropped`` replace columns of
    these names. Null text counts as one empty line and becomes empty text.
    """
    id_, key, dropped, bits = spare(docs, "_id", "_key", "_dropped", "_bits")
    marks = bitmaps.select(F.col("doc_id").alias(id_), F.col("text_key").alias(key), F.col("n_dropped").alias(dropped), F.col("keep_bits").alias(bits))
    lines = _lines(F.col("text"))
    stays = F.filter(lines, lambda line, k: F.coalesce(
        F.getbit(F.get(bits, F.floor(k / WORD_BITS).cast("int")), k % WORD_BITS), F.lit(1)) == 1)
    joined = docs.join(marks, (F.col("doc_id") == F.col(id_)) & (text_key() == F.col(key)), "left")
    kept = F.when(F.col(bits).isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(stays, "\n"))
    return joined.select(*[kept.alias("text") if c == "text" else docs[c] for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")],
                         F.size(lines).cast("long").alias("n_lines"), F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """:func:`apply_bitmaps` with the bitmaps of :func:`keep_bitmaps` over the same documents."""
    return apply_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs))
