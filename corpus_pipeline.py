"""From raw documents to training tokens, stage by stage.

:func:`run` applies the stages in order. Each takes the documents that the one before kept,
with the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, and each result is written
before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxstar.llm.byte_pairs import encode
from voxstar.llm.line_dedup import drop_shared_lines
from voxstar.llm.near_duplicates import keep_one_of_each
from voxstar.llm.quality_rules import keep_good
from voxstar.llm.source_mixing import in_order, mix
from voxstar.llm.tables import stored
from voxstar.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return keep_good(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that three or more documents share stay in one of them; ``n_chars`` follows the text."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in the order that interleaves their sources by weight."""
    return mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of each document, in the order that interleaves the sources: by ``position``."""
    return encode(in_order(docs), ["doc_id", "source", "lang", "position"]).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("source mixing", mixed_sources),
    ("byte-pair tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
