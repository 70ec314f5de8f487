"""Versions of attributes over time: runs of equal values in ordered records.

A window over all records of a key would put a best-seller's records into one task. Here records are
dealt out in ranges of their order, runs are found within each range, and the ranges of a key, at most
one for each partition, are then put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_root
from .landing import is_accepted

PRODUCT_ATTRIBUTES = ["ProductName", "ProductCategory", "ProductPrice"]


def versions(records: DataFrame, key: str, order: list[str], values: list[str], partitions: int | None = None) -> DataFrame:
    """Number the runs of equal ``values`` of each ``key`` from 1: ``version``, its values, ``first``, ``next_first``, ``n_records``.

    ``first`` is the ``order[0]`` of the record that starts the version, ``next_first`` that of the version after it.
    ``records`` has these columns and ``n``, for how many records each row counts. NULL equals NULL.
    """
    spark = records.sparkSession
    parts, path = partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), work_root(spark, "ordered-records")
    # Written once, so that each record stays in its range.
    (records.select(key, *order, F.struct(*values).alias("values"), "n").repartitionByRange(parts, key, *order)
     .withColumn("range", F.spark_partition_id()).write.parquet(path))
    ordered = spark.read.parquet(path)
    by_range = Window.partitionBy(key).orderBy("range")
    edges = ordered.groupBy(key, "range").agg(F.max_by("values", F.struct(*order)).alias("last")).select(key, "range", F.lag("last").over(by_range).alias("before"))
    within = Window.partitionBy("range", key).orderBy(*order)
    flagged = ordered.join(edges, [key, "range"]).select(
        key, "range", *order, "values", "n",
        (~F.coalesce(F.lag("values").over(within), "before").eqNullSafe(F.col("values"))).cast("long").alias("starts"))
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    offsets = flagged.groupBy(key, "range").agg(F.sum("starts").alias("starts")).select(
        key, "range", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("offset"))
    numbered = flagged.withColumn("nth", F.sum("starts").over(within)).join(offsets, [key, "range"])
    # NULL comes first in a struct, as it does in the order of the records.
    found = numbered.groupBy(key, (F.col("offset") + F.col("nth")).alias("version")).agg(
        F.min(F.struct(F.col(order[0]).alias("at"), "values")).alias("start"), F.sum("n").cast("bigint").alias("n_records"))
    after = found.select(key, (F.col("version") - 1).alias("version"), F.col("start.at").alias("next_first"))
    return found.join(after, [key, "version"], "left").select(
        key, "version", *[F.col(f"start.values.{v}").alias(v) for v in values], F.col("start.at").alias("first"), "next_first", "n_records")


def product_versions(typed: DataFrame, products: DataFrame, partitions: int | None = None) -> DataFrame:
    """The history of each product's name, category and price: its stored row, then what landed later.

    A change starts a new version, also one back to earlier values. Copies of a landed record count once.
    """
    order = ["arrived_at", "src_file", "src_line"]
    # Acceptance is tested inside the aggregate that drops copies, so records are typed once.
    kept = F.first(F.when(is_accepted() & F.col("ProductID").isNotNull(), F.struct("ProductID", "arrived_at", *PRODUCT_ATTRIBUTES)))
    landed = (typed.groupBy("src_file", "src_line").agg(kept.alias("kept")).where("kept is not null")
              .select("kept.*", "src_file", "src_line", F.lit(1).alias("n")))
    stored = products.where("ProductID is not null").select("ProductID", *PRODUCT_ATTRIBUTES, F.lit(0).alias("n"))
    found = versions(landed.unionByName(stored, allowMissingColumns=True), "ProductID", order, PRODUCT_ATTRIBUTES, partitions)
    return found.withColumnsRenamed({"first": "valid_from", "next_first": "valid_to"})
