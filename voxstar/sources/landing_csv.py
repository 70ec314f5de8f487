"""Reading folders of landed feedback CSV files.

Each landed file has a header row and standard quoting (fields holding commas, quotes or
line breaks are quoted, inner quotes doubled). Files may order their columns differently or
lack some, so columns are matched by each file's own header. Files with the same header are
read together by Spark's CSV reader.

A file whose quoted fields may hold line breaks is read by one task. The parsed records
are therefore written once to the session's shared work folder, from where later steps
read them in parallel.
"""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LANDING_FIELDS
from ..session import work_root

RECORD_SCHEMA = ("path string, arrived_at timestamp_ntz, place bigint, problem string, record string, "
                 + ", ".join(f"{f} string" for f in LANDING_FIELDS))
_FILES = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def _path_without_scheme(path: str) -> str:
    """The path part of a location: ``file:///a/b`` and ``hdfs://host:1/a/b`` give ``/a/b``."""
    if "://" in path:
        rest = path.split("://", 1)[1]
        rest = rest[rest.index("/"):] if "/" in rest else ""
    elif path.startswith("file:"):
        rest = path[len("file:"):]
    else:
        rest = path
    return "/" + rest.lstrip("/")


def _relative(path: Column, root: str) -> Column:
    """A file's location, given with ``%20`` for a space and the like, as its path below ``root``."""
    prefix, path = _path_without_scheme(root) + "/", F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    at = F.locate(prefix, path)
    return F.when(at > 0, F.substr(path, at + F.lit(len(prefix)))).otherwise(path)


def _layouts(spark: SparkSession, root: str) -> list[tuple[list[str], str, list[str]]]:
    """Each distinct header of the files under ``root``: its column names, how its lines end, and its files.

    The driver holds one path per file, as it does for any folder that Spark lists.
    """
    lines = (spark.read.options(**_FILES).text(root, lineSep="\n")
             .where("_metadata.file_block_start = 0").where(~F.col("value").isin("", "\r"))
             .select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("place")))
    headers = lines.groupBy("path").agg(F.min_by("value", "place").alias("header"))
    found = headers.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    return [(next(csv.reader([row["header"].removeprefix("\ufeff")])), "\r\n" if row["header"].endswith("\r") else "\n", row["paths"])
            for row in found]


def _as_named(location: str) -> str:
    """A file's location for Spark's readers, which take brackets and the like for patterns."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", unquote(location))


def _parsed(spark: SparkSession, paths: str | list[str], header: list[str], line_end: str) -> DataFrame:
    """The records of the files at or under ``paths``, read by one header.

    With the line end given, Spark leaves other line breaks within quotes as they are.
    """
    columns = [f"c{i} string" for i in range(len(header))]
    rows = (spark.read.schema(", ".join([*columns, "record string"])).options(**_FILES)
            .csv(paths, header=True, multiLine=True, lineSep=line_end, quote='"', escape='"', columnNameOfCorruptRecord="record"))
    malformed = F.col("record").isNotNull()
    at = {name: i for i, name in enumerate(header)}
    fields = [F.when(~malformed, F.nullif(F.col(f"c{at[f]}"), F.lit(""))) if f in at else F.lit(None).cast("string") for f in LANDING_FIELDS]
    return rows.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.monotonically_increasing_id().alias("place"),
        F.when(malformed, F.lit(f"not {len(header)} fields as in the header")).alias("problem"), F.btrim("record", F.lit("\r\n")).alias("record"),
        *[c.alias(f) for c, f in zip(fields, LANDING_FIELDS, strict=True)])


def parse_landed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every CSV file under ``folder``.

    ``src_file`` is the file's path relative to ``folder``, ``record_no`` counts its records from 1
    (not lines; blank lines do not count), and ``arrived_at`` is when the file was last modified.
    A record with more or fewer fields than its header has a ``problem``, its text in
    ``record``, and no field values. Empty fields are NULL, as are columns that a file lacks.
    """
    root, staged = folder.rstrip("/"), work_root(spark, "landed-csv")
    layouts = _layouts(spark, root)
    for header, line_end, paths in layouts:
        rows = _parsed(spark, root if len(layouts) == 1 else [*map(_as_named, paths)], header, line_end)
        rows.write.mode("append").parquet(staged)
    records = spark.read.schema(RECORD_SCHEMA).parquet(staged) if layouts else spark.createDataFrame([], RECORD_SCHEMA)
    firsts = records.groupBy("path").agg(F.min("place").alias("first"))
    # One row per file, so the records need not be shuffled to it.
    return records.join(F.broadcast(firsts), "path").select(
        _relative(F.col("path"), root).alias("src_file"), (F.col("place") - F.col("first") + 1).alias("record_no"),
        "arrived_at", "problem", "record", *LANDING_FIELDS)


def read_feedback_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed records: src_file, record_no and the 25 landed fields as text."""
    return parse_landed_csv(spark, folder).where("problem is null").select("src_file", "record_no", *LANDING_FIELDS)
