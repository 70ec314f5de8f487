"""Corrections of stored data: withdrawn files, erased customers, refreshed contacts.

Loads only ever add rows. A correction writes new versions of the tables it changes and commits them
at once; readers then see those instead, while what they have opened stays as it was. What was
withdrawn or erased is listed in the raw layer, and later loads leave it out. As with loads, one job writes
at a time; a stream stopped between its raw layer and its warehouse finishes that batch first.

Nothing is deleted here. :func:`superseded_parts` names the folders that no reader needs any more, for whoever
owns the storage to remove: an erasure is complete only then, and once the landed files are gone too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cleaning, landing, raw_layer, warehouse
from ..schemas import RAW_TABLES, WAREHOUSE_TABLES, table_schema
from ..sources.tables import table_exists, table_path, write_table
from ..streaming.landing_stream import CUSTOMER_COUNTS, feedback_per_customer
from . import etl, star_store

SOURCE = ["src_file", "src_line"]
SKIPPED_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("src_file", T.StringType()),
                               T.StructField("src_line", T.LongType()), T.StructField("key_value", T.LongType())])


def _with_source(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """A raw table with the landed record that each row came from."""
    schema = T.StructType([*table_schema(RAW_TABLES[table][1]).fields, *SKIPPED_SCHEMA.fields[1:3]])
    return etl.read_committed(spark, raw_root, table, schema)


def withdraw_files(spark: SparkSession, records: DataFrame, raw_root: str, files: DataFrame) -> DataFrame:
    """Make the raw layer what it would be had ``files`` (``src_file``) never landed.

    ``records`` are the landed records that the raw layer was loaded from. Each key that a withdrawn file supplied is
    taken from the next accepted record in landing order, or removed. Returns the feedback
    concerned: ``FeedbackID``, ``old_src_file``, ``old_src_line`` and the new source, NULL if there is none.
    """
    write_table(files.select("src_file").distinct(), raw_root, etl.WITHDRAWN_FILES)
    withdrawn = spark.read.parquet(table_path(raw_root, etl.WITHDRAWN_FILES)).distinct()
    loaded = etl.committed_runs(spark, raw_root).select("src_file").distinct()
    typed = etl.without_excluded(spark, raw_root, landing.typed_landing(records.join(loaded, "src_file", "left_semi")))
    firsts = raw_layer.all_raw_rows(typed, only=landing.is_accepted(), with_source=True)
    stored = {table: _with_source(spark, raw_root, table) for table in RAW_TABLES}
    versions = {}
    for table, (key, _) in RAW_TABLES.items():
        lost = stored[table].join(withdrawn, "src_file", "left_semi").select(key)
        versions[table] = stored[table].join(withdrawn, "src_file", "left_anti").unionByName(firsts[table].join(lost, key, "left_semi"))

    def side_tables(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        sources = reduce(DataFrame.union, [rows.select(F.lit(table).alias("table_name"), *SOURCE) for table, rows in written.items()])
        skipped = etl.read_committed(spark, raw_root, "SkippedKeys", SKIPPED_SCHEMA).join(withdrawn, "src_file", "left_anti")
        rejected = etl.read_committed(spark, raw_root, "Quarantine", etl.QUARANTINE_SCHEMA).join(withdrawn, "src_file", "left_anti")
        return {"Quarantine": rejected, "SkippedKeys": skipped.join(sources, ["table_name", *SOURCE], "left_anti"),
                **_recounted(spark, raw_root, written["Feedback"])}

    written = etl.replace_tables(spark, raw_root, versions, side_tables)
    now = written["Feedback"].select("FeedbackID", F.col("src_file").alias("new_src_file"), F.col("src_line").alias("new_src_line"))
    return (stored["Feedback"].join(withdrawn, "src_file", "left_semi")
            .select("FeedbackID", F.col("src_file").alias("old_src_file"), F.col("src_line").alias("old_src_line")).join(now, "FeedbackID", "left"))


def _recounted(spark: SparkSession, raw_root: str, feedback: DataFrame) -> dict[str, DataFrame]:
    """The running counts per customer, if the raw layer keeps them."""
    return {CUSTOMER_COUNTS: feedback_per_customer(feedback)} if table_exists(spark, raw_root, CUSTOMER_COUNTS) else {}


def erase_customers(spark: SparkSession, raw_root: str, warehouse_root: str, customers: DataFrame) -> DataFrame:
    """Erase ``customers`` (``CustomerID``) from the raw layer and the warehouse; later loads do not bring them back.

    With a customer go their feedback and the reviews and orders that only this feedback refers to. A FeedbackID
    of theirs becomes free: a later load may take it from another customer's record.
    Returns the erased warehouse rows as ``table_name`` and ``key_value``. Of an erased customer only the id
    stays, in the list that later loads check and in the index of stored keys.
    """
    write_table(customers.select(F.col("CustomerID").cast("bigint")).where("CustomerID is not null").distinct(), raw_root, etl.ERASED_CUSTOMERS)
    erased = spark.read.parquet(table_path(raw_root, etl.ERASED_CUSTOMERS)).distinct()

    def side_tables(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        ids = erased.select(F.lit("Customer").alias("table_name"), F.col("CustomerID").alias("key_value"))
        skipped = etl.read_committed(spark, raw_root, "SkippedKeys", SKIPPED_SCHEMA).join(ids, ["table_name", "key_value"], "left_anti")
        return {"SkippedKeys": skipped, **_recounted(spark, raw_root, written["Feedback"])}

    etl.replace_tables(spark, raw_root, {
        table: _with_source(spark, raw_root, table).join(erased, "CustomerID", "left_anti") for table in ["Feedback", "Customer"]}, side_tables)
    stored = star_store.star_tables(spark, warehouse_root)
    gone = warehouse.keys_of_customers(stored, erased)
    star_store.commit_load(spark, warehouse_root, {
        name: stored[name].join(keys, keys.columns, "left_anti").select(*stored[name].columns) for name, keys in gone.items()}, replace=True)
    return reduce(DataFrame.union, [keys.select(F.lit(WAREHOUSE_TABLES[name][0]).alias("table_name"), F.col(keys.columns[0]).alias("key_value"))
                                    for name, keys in gone.items()])


def refresh_contacts(spark: SparkSession, records: DataFrame, warehouse_root: str) -> DataFrame:
    """Bring the stored customers' contact details up to date from landed records; the new CustomerDim."""
    stored = star_store.star_tables(spark, warehouse_root)["customer_dim"]
    latest = cleaning.latest_contacts(landing.typed_landing(records), landing.is_accepted())
    star_store.commit_load(spark, warehouse_root, {"customer_dim": warehouse.with_contacts(stored, latest)}, replace=True)
    return star_store.star_tables(spark, warehouse_root)["customer_dim"]


def superseded_parts(spark: SparkSession, root: str) -> DataFrame:
    """Folders (``path``) of a raw layer or warehouse whose rows newer versions have replaced."""
    is_star = star_store.is_star_store(spark, root)
    log, number = (star_store.load_log(spark, root), "load") if is_star else (etl.committed_runs(spark, root), "run")
    replaced = log.select(F.explode("replaced").alias("name"), number).groupBy("name").agg(F.max(number).alias("since"))
    parts = log.select(number, "attempt").distinct().join(replaced, F.col(number) < F.col("since"))
    return parts.select(F.concat(F.lit(root.rstrip("/") + "/"), "name", F.lit(f".parquet/{number}="), number, F.lit("/attempt="), "attempt").alias("path"))
