"""The star-schema warehouse as loads write it and readers see it.

A load writes its rows of all seven tables to fresh ``load=<n>/attempt=<id>`` partitions and
commits them by one row in a log. Readers see committed loads only, so all tables change at
once, a stopped load leaves nothing visible, and a replayed one is recognised by its name. Stored
rows are never changed: a load either adds to a table or replaces it by a new version, which
readers switch to with the commit. One load writes at a time.

A warehouse can start from the tables of another folder, which are read where they are.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import warehouse
from ..schemas import WAREHOUSE_TABLES, table_schema
from ..session import side_by_side, work_root
from ..sources.csv_files import write_csv
from ..sources.tables import append_row, read_table, table_exists, table_path

LOAD_LOG = "_committed_loads"
LOAD_LOG_SCHEMA = "load int, attempt string, batch string, replaced array<string>, base string"


def is_star_store(spark: SparkSession, root: str) -> bool:
    return table_exists(spark, root, LOAD_LOG)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """The committed loads and the tables that each replaced."""
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(table_path(root, LOAD_LOG))


def _commit(spark: SparkSession, root: str, row: tuple) -> None:
    append_row(spark, root, LOAD_LOG, LOAD_LOG_SCHEMA, row)


def create_star_store(spark: SparkSession, root: str, base: str | None = None) -> None:
    """Create a warehouse under ``root`` if there is none: empty, or with the tables of the folder ``base``."""
    if not is_star_store(spark, root):
        _commit(spark, root, (0, uuid.uuid4().hex[:16], None, [], base))


def star_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All seven tables as the last committed load left them; later loads do not change what was opened."""
    log = load_log(spark, root).collect()  # one short row per load
    base = next((r["base"] for r in log if r["base"]), None)
    since = {name: max(r["load"] for r in log if name in (r["replaced"] or [])) for r in log for name in r["replaced"] or []}
    tables = {}
    for name, (_, _, columns) in WAREHOUSE_TABLES.items():
        parts = None
        if table_exists(spark, root, name):
            schema = T.StructType([*table_schema(columns).fields, T.StructField("load", T.IntegerType()), T.StructField("attempt", T.StringType())])
            attempts = [r["attempt"] for r in log if r["load"] >= since.get(name, 0)]
            parts = spark.read.schema(schema).parquet(table_path(root, name)).where(F.col("attempt").isin(attempts)).select(*columns)
        elif not base or name in since:
            parts = spark.createDataFrame([], table_schema(columns))
        if base and name not in since:
            given = read_table(spark, base, name).select(*columns)
            parts = given if parts is None else given.union(parts)
        tables[name] = parts
    return tables


def holds_batch(spark: SparkSession, root: str, batch: str) -> bool:
    """Whether a load of this name was committed."""
    return not load_log(spark, root).where(F.col("batch") == batch).isEmpty()


def commit_load(spark: SparkSession, root: str, rows: dict[str, DataFrame], batch: str | None = None, replace: bool = False) -> dict[str, int]:
    """Write rows of some tables, dimensions before facts, and commit them together; the number of rows written per table.

    With ``replace`` they are new versions of these tables instead of additions.
    """
    load, attempt, written = load_log(spark, root).agg(F.max("load")).first()[0] + 1, uuid.uuid4().hex[:16], {}

    def write(name: str) -> None:
        seen = Observation(f"{name}_written")
        rows[name].observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{table_path(root, name)}/load={load}/attempt={attempt}")
        written[name] = int(seen.get["n"])

    for names in ([n for n in rows if n != "feedback_fact"], [n for n in rows if n == "feedback_fact"]):
        if names:
            side_by_side(spark, [partial(write, name) for name in names])
    _commit(spark, root, (load, attempt, batch, [*rows] if replace else [], None))
    return written


def load_warehouse(spark: SparkSession, clean: DataFrame, root: str, per_date: bool = False, batch: str | None = None) -> DataFrame:
    """Append cleaned feedback to the warehouse under ``root``: dimensions, then the fact, in one commit.

    What is new is found by comparison with the tables before the load. DateDim gets one row per cleaned
    row, or with ``per_date`` one per calendar date that it lacks. Returns (table_name, rows_appended).
    """
    create_star_store(spark, root)
    staged = work_root(spark, "clean-feedback")
    clean.write.parquet(staged)  # once, so that all tables come from the same rows
    clean, stored = spark.read.schema(clean.schema).parquet(staged), star_tables(spark, root)
    dates = warehouse.date_dim_rows(clean, stored["date_dim"], per_row=not per_date)
    rows = {name: warehouse.dimension_rows(clean, stored[name], name) for name in warehouse.DIMENSIONS_FROM_CLEAN}
    rows["date_dim"] = dates
    rows["feedback_fact"] = warehouse.fact_rows(clean, stored["feedback_fact"], warehouse.date_lookup(stored["date_dim"], dates))
    counts = commit_load(spark, root, rows, batch)
    return spark.createDataFrame([(display, counts[name]) for name, (display, _, _) in WAREHOUSE_TABLES.items()],
                                 "table_name string, rows_appended bigint")


def merge_repeated_dates(spark: SparkSession, root: str) -> dict[str, int]:
    """Keep one DateDim row per calendar date and point the facts to it, in one commit.

    Returns the rows written; a warehouse without repeated dates stays as it is.
    """
    stored = star_tables(spark, root)
    if stored["date_dim"].where("FeedbackDate is not null").groupBy("FeedbackDate").count().where("count > 1").isEmpty():
        return {}
    dates, facts = warehouse.merged_dates(stored["date_dim"], stored["feedback_fact"])
    return commit_load(spark, root, {"date_dim": dates, "feedback_fact": facts}, replace=True)


def export_warehouse(tables: dict[str, DataFrame], export_root: str) -> DataFrame:
    """Write each warehouse table to ``export_root/<TableName>`` as CSV. An export replaces
    the previous export of the same table at the same place, which is what an export
    folder is for. Returns (table_name, rows_written)."""
    rows = [(display, write_csv(tables[name].select(*columns), f"{export_root.rstrip('/')}/{display}", mode="overwrite"))
            for name, (display, _, columns) in WAREHOUSE_TABLES.items()]
    return tables["date_dim"].sparkSession.createDataFrame(rows, "table_name string, rows_written bigint")
