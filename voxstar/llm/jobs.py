"""Named corpus jobs: each takes ``(spark, tables_dir)`` and reads whole tables of that folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_root
from ..sources.tables import read_table
from .byte_pairs import decode, encode
from .fill_in_middle import fill_in_middle, restored
from .fingerprints import fingerprint_with_next
from .language_model import score
from .line_dedup import drop_shared_lines
from .near_duplicates import near_duplicates
from .quality_classifier import classify
from .quality_rules import STATS, judge, vote
from .repeated_passages import drop_repeated_passages
from .source_divergence import audit_sources
from .source_mixing import schedule
from .tables import stored
from .token_lengths import length_histogram
from .web_archive import read_archive, write_archive


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    found = fingerprint_with_next(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document when lines that three or more documents share stay in one only."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document and whether the quality rules together keep it."""
    voted = stored(vote(read_table(spark, tables_dir, "documents"), ["doc_id"]), "votes")
    return judge(voted).select("doc_id", *STATS, "base_failed", "kept", "p_good")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of each document: word 5-grams with a Jaccard similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents to tokens, decode them again, and give digests of both."""
    both = decode(encode(read_table(spark, tables_dir, "documents"), ["doc_id"]))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("bytes", 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages and read the archives back."""
    index = write_archive(read_table(spark, tables_dir, "pages"), work_root(spark, "archive"))
    return read_archive(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def learned_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for each document."""
    return classify(read_table(spark, tables_dir, "documents"), ["doc_id"])


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of the corpus under every context limit."""
    encoded = encode(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return length_histogram(encoded.select(F.size("ids").alias("n_tokens")))


def source_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes when the sources are mixed to their target weights."""
    return schedule(read_table(spark, tables_dir, "documents")).drop("text_key")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model learned from six sevenths of them."""
    return score(read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange all documents for filling in a middle, and restore them."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_vocabulary_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabularies of all sources are apart, language by language."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
