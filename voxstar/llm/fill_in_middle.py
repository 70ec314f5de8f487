"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two of its lines into prefix, middle and suffix. The middle goes to the end, behind
marks, either after prefix and suffix (``psm``) or after suffix and prefix (``spm``). The number
of lines decides where to cut; a pattern made for each row then captures all three parts in one match:
its quantifiers count lines and never give any back, so a match takes one pass over the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"
#: A line with its line feed, or the last line without one.
LINE = r"[^\n]*\n|[^\n]+"


def _drawn(seed: int, number: int) -> Column:
    """Number 0 to 7 of the 32-bit numbers drawn for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Rearrange ``percent`` of the texts, ``spm_percent`` of them with the suffix first.

    Returns ``doc_id``, ``n`` (lines), ``form`` (``plain``, ``psm`` or ``spm``), ``output``, and
    ``prefix_chars`` and ``middle_chars``, null for plain texts. A text that is empty or holds one of the marks
    stays plain. Null text counts as empty; rows that repeat a ``doc_id`` are cut by the same numbers,
    a null ``doc_id`` counts as an empty one; other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *[_drawn(seed, k).alias(f"h{k + 1}") for k in range(4)])
    plain = (F.col("text") == "") | F.col("text").rlike(MARK) | (F.col("h3") % 100 >= percent)
    rows = rows.select("doc_id", "text", "h1", "h2", F.regexp_count("text", F.lit(LINE)).cast("long").alias("n"),
                       F.when(plain, "plain").when(F.col("h4") % 100 < spm_percent, "spm").otherwise("psm").alias("form"))
    one, other = F.col("h1") % (F.col("n") + 1), F.col("h2") % (F.col("n") + 1)
    pattern = F.format_string(rf"(?s)\A((?:{LINE}){{%d}}+)((?:{LINE}){{%d}}+)(.*)\z", F.least(one, other), F.abs(one - other))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    rows = rows.select("doc_id", "n", "form", F.when(F.col("form") == "plain", F.col("text"))
                       .otherwise(F.regexp_replace("text", pattern, order)).alias("output"))
    parts = F.when(F.col("form") != "plain", F.split("output", MARK))
    first = F.when(F.col("form") == "psm", 1).otherwise(2)
    return rows.select("doc_id", "n", "form", "output", F.char_length(F.get(parts, first)).cast("long").alias("prefix_chars"),
                       F.char_length(F.get(parts, F.lit(3))).cast("long").alias("middle_chars"))


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged to ``output``."""
    parts = F.split(output, MARK)
    one, other, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == "psm", F.concat(one, middle, other)).when(form == "spm", F.concat(other, middle, one)).otherwise(output)
