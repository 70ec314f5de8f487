"""Reading and writing the Parquet tables of a folder.

A folder holds one Parquet table per name, stored as ``<name>.parquet`` (a file or a
folder of part files). Paths always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import LANDING_FIELDS, LANDING_TEXT_SCHEMA
from ..session import work_root


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def read_landing(spark: SparkSession, folder: str, name: str = "feedback_landing") -> DataFrame:
    """Landed records with their provenance columns typed as the landing layout declares."""
    df = read_table(spark, folder, name)
    present = set(df.columns)
    cols = [F.col("src_file"), F.col("src_line").cast("bigint").alias("src_line"),
            F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at")]
    cols += [(F.col(f) if f in present else F.lit(None)).cast("string").alias(f)
             for f in LANDING_FIELDS]
    return df.select(*cols)


def empty_landing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LANDING_TEXT_SCHEMA)


def write_table(df: DataFrame, folder: str, name: str, mode: str = "append") -> None:
    df.write.mode(mode).parquet(table_path(folder, name))


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the shared checkpoint storage and read it back.

    Later steps then read the table instead of computing it again, also after executors
    were lost. ``options`` go to the writer. Unlike a checkpoint, which computes its rows a second time to
    write them, this computes them once, and each step reads only the columns it needs.
    """
    path = work_root(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_row(spark: SparkSession, folder: str, name: str, schema: str, row: tuple) -> None:
    """Append one row to a table as a single file, which appears as a whole or not at all."""
    columns = [(F.array(*map(F.lit, value)) if isinstance(value, list) else F.lit(value)).cast(field.dataType).alias(field.name)
               for field, value in zip(T.StructType.fromDDL(schema), row, strict=True)]
    write_table(spark.range(0, 1, 1, 1).select(*columns), folder, name)


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """True when the table's file or folder is there, as its file system says."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
