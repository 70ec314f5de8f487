"""Relational database source and sink for the raw and warehouse tables.

Reads are split over ``num_partitions`` parallel range queries on an integer key, so a
large table is not pulled through one connection; writes append in batches from every
partition. Credentials and driver come from ``properties``; nothing here names a host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import RAW_TABLES, WAREHOUSE_TABLES


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              key: str | None = None, num_partitions: int = 1) -> DataFrame:
    """Read ``table``; with ``key`` the read is split into ``num_partitions`` key ranges
    whose bounds come from one MIN/MAX query."""
    if key is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append", batch_size: int = 10_000) -> None:
    """Append (or otherwise write) ``df`` to ``table`` in batched inserts."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)


def append_new_keys(df: DataFrame, url: str, table: str, key: str, properties: dict[str, str],
                    num_partitions: int = 1) -> None:
    """Insert-if-absent into a database table: rows whose key the table lacks."""
    spark = df.sparkSession
    stored = read_jdbc(spark, url, f"(SELECT {key} FROM {table}) k", properties, key, num_partitions)
    new = df.join(stored.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    write_jdbc(new, url, table, properties)


def sync_tables(spark: SparkSession, source: dict[str, DataFrame], url: str,
                properties: dict[str, str]) -> None:
    """Append every given raw or warehouse table to the database, new keys only."""
    keys = {name: key for name, (key, _) in RAW_TABLES.items()}
    keys.update({display: key for display, key, _ in WAREHOUSE_TABLES.values()})
    for name, df in source.items():
        append_new_keys(df, url, name, keys[name], properties)
