"""Named jobs over the landed feedback records: typing, checks, raw loads and cleaning.

Each job takes a SparkSession and the folder holding the tables and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, history, landing, landing_audit, raw_layer
from ..schemas import LANDING_ORDER, RAW_TABLES
from ..sources.tables import read_landing, read_table, stored


def typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.typed_landing(read_landing(spark, tables_dir))


def _first_accepted(spark: SparkSession, tables_dir: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """First accepted record per key of one raw table; acceptance is tested inside the
    aggregate so the typing projection runs once."""
    return raw_layer.raw_rows(typed_records(spark, tables_dir), table, landing.is_accepted(), columns)


def raw_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw tables from one typed pass over the landing."""
    tables = raw_layer.all_raw_rows(typed_records(spark, tables_dir), only=landing.is_accepted())
    return tables["Feedback"], tables["Customer"], tables["Category"]


def landing_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record typed with the wide schema, plus the fields that failed to type."""
    return landing.typed_columns(typed_records(spark, tables_dir))


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records with one row per broken constraint."""
    return landing.quarantine(typed_records(spark, tables_dir))


def raw_feedback_load(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Raw Feedback rows, or some of their columns: first accepted record per FeedbackID in landing order."""
    return _first_accepted(spark, tables_dir, "Feedback", columns)


def raw_customer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw Customer rows: first accepted record per CustomerID in landing order."""
    return _first_accepted(spark, tables_dir, "Customer")


def raw_category_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw Category rows: first accepted record per CategoryID in landing order."""
    return _first_accepted(spark, tables_dir, "Category")


def raw_load_skip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records whose key an earlier record already claimed, per raw table.

    The keys are stored once: the report reads them several times per table, and typing takes most of the time.
    """
    keys = typed_records(spark, tables_dir).select(*LANDING_ORDER, *[key for key, _ in RAW_TABLES.values()], landing.is_accepted().alias("accepted"))
    return raw_layer.skip_report(stored(keys, "landed-keys").where("accepted"))


def clean_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned feedback rows the warehouse is built from."""
    return cleaning.clean_feedback(*raw_tables(spark, tables_dir))


def clean_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each cleaning step, in cleaning order."""
    return cleaning.stage_counts(*raw_tables(spark, tables_dir))


def landed_record_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fate of every landed record, from rejection to the warehouse."""
    typed = typed_records(spark, tables_dir)
    records = typed.groupBy("src_file", "src_line").agg(F.first("FeedbackID").alias("FeedbackID"), F.first(landing.is_accepted()).alias("accepted"))
    return cleaning.record_outcomes(records, raw_layer.all_raw_rows(typed, only=landing.is_accepted(), with_source=True),
                                    read_table(spark, tables_dir, "feedback_fact"))


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of each product's name, category and price, from the stored row to the latest landed one."""
    return history.product_versions(typed_records(spark, tables_dir), read_table(spark, tables_dir, "product_dim"))


def landing_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed field: missing, untypeable and distinct raw values."""
    typed = landing.typed_landing(read_landing(spark, tables_dir), keep_text=True)
    return landing_audit.field_profile(typed)


def customer_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose landed records disagree on an attribute."""
    return landing_audit.customer_attribute_drift(typed_records(spark, tables_dir))


def landing_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FeedbackIDs landed more than once with different content."""
    return landing_audit.key_conflicts(typed_records(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files delivered more than once."""
    return landing_audit.redelivered_files(read_landing(spark, tables_dir))


def landing_daily_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily landing volume, repeated keys and late feedback."""
    return landing_audit.daily_arrivals(typed_records(spark, tables_dir))


def feedback_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of days between feedback and the landing of its file."""
    return landing_audit.arrival_lag(typed_records(spark, tables_dir))


def new_entities_in_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customers, products, orders and topics the warehouse lacks."""
    dims = {table: read_table(spark, tables_dir, table) for _, _, table in landing_audit.ENTITIES}
    return landing_audit.new_entities(typed_records(spark, tables_dir), dims)


def quarantine_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landed records per arrival day and reason."""
    return landing_audit.quarantine_summary(typed_records(spark, tables_dir))
