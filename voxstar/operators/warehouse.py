"""Incremental loads of the star schema from cleaned feedback.

Every dimension takes, per new key, the values of the cleaned row with the lowest
FeedbackID and never touches stored rows. DateDim is appended one row per cleaned row,
as the warehouse has always been fed, with identity keys continuing from the stored
maximum; facts resolve their date to the smallest DateID holding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import DATE_PARTS, FACT_FOREIGN_KEYS, WAREHOUSE_TABLES
from .dedup import first_per_key, new_keys_only
from .ordering import consecutive_ids

DIMENSIONS_FROM_CLEAN = ["customer_dim", "category_dim", "product_dim", "order_dim", "review_dim"]


def dimension_rows(clean: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """Rows a load appends to one keyed dimension: new keys, lowest FeedbackID wins."""
    _, key, columns = WAREHOUSE_TABLES[table]
    firsts = first_per_key(clean, key, ["FeedbackID"], columns)
    return new_keys_only(firsts, stored, key).select(*columns)


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest stored identity value (0 for an empty table): a single value to the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def date_dim_rows(clean: DataFrame, stored_dates: DataFrame, partitions: int | None = None,
                  per_row: bool = True) -> DataFrame:
    """DateDim rows appended for one load, identities continuing from the stored maximum.

    ``per_row`` (the warehouse's established behaviour) appends one row per cleaned row,
    numbered by FeedbackID, repeated dates included. ``per_row=False`` appends one row
    per calendar date DateDim lacks, numbered by date, so keys stay one per date.
    """
    start = max_id(stored_dates, "DateID") + 1
    if per_row:
        rows = clean.select("FeedbackID", "FeedbackDate", *DATE_PARTS)
        numbered = consecutive_ids(rows, ["FeedbackID"], start, "DateID", partitions)
    else:
        dates = clean.where(F.col("FeedbackDate").isNotNull()).select("FeedbackDate", *DATE_PARTS) \
            .dropDuplicates(["FeedbackDate"])
        new = dates.join(stored_dates.select("FeedbackDate"), "FeedbackDate", "left_anti")
        numbered = consecutive_ids(new, ["FeedbackDate"], start, "DateID", partitions)
    return numbered.select("DateID", "FeedbackDate", *DATE_PARTS)


def date_lookup(stored_dates: DataFrame, appended_dates: DataFrame) -> DataFrame:
    """Smallest DateID per calendar date. One row per distinct date: bounded by the
    calendar, never by the number of feedback rows."""
    both = stored_dates.select("FeedbackDate", "DateID").unionByName(
        appended_dates.select("FeedbackDate", "DateID"))
    return both.where(F.col("FeedbackDate").isNotNull()).groupBy("FeedbackDate") \
        .agg(F.min("DateID").alias("DateID"))


def fact_rows(clean: DataFrame, stored_facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Facts appended for one load: cleaned feedback whose FeedbackID is not stored yet."""
    _, _, columns = WAREHOUSE_TABLES["feedback_fact"]
    new = new_keys_only(clean, stored_facts, "FeedbackID")
    # The lookup holds one row per calendar date (see date_lookup), a proven bound.
    with_date = new.join(F.broadcast(lookup), "FeedbackDate", "left")
    return with_date.select(*columns)


def merged_dates(dates: DataFrame, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """DateDim with the smallest DateID of each calendar date, and the facts pointing to it.

    Rows without a date all stay, as do facts whose DateID is NULL or unknown. Only replaced ids are
    looked up: at most one for each row that DateDim has too many.
    """
    first = F.min("DateID").over(Window.partitionBy("FeedbackDate"))
    placed = dates.withColumn("_kept", F.when(F.col("FeedbackDate").isNull(), F.col("DateID")).otherwise(first))
    replaced = placed.where("DateID != _kept").select("DateID", "_kept")
    repointed = facts.join(replaced, "DateID", "left").withColumn("DateID", F.coalesce("_kept", "DateID"))
    return placed.where("DateID = _kept").select(*dates.columns), repointed.select(*facts.columns)


def dated_facts(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Facts with the calendar date that DateDim holds under their DateID."""
    return facts.join(dates.select("DateID", "FeedbackDate"), "DateID", "left").select(
        "FeedbackID", "CustomerID", "CategoryID", "OrderID", "ProductID", "ReviewID", "Rating", "FeedbackDate")


def date_use(clean: DataFrame, dates: DataFrame, stored_dates: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Per calendar date of cleaned feedback: its DateID in ``dates``, whether the date is new, and its new facts."""
    ids = date_lookup(dates, dates.limit(0))
    used = new_facts.groupBy("DateID").agg(F.count(F.lit(1)).alias("new_facts"))
    known = stored_dates.select("FeedbackDate", F.lit(False).alias("is_new")).distinct()
    return (clean.where(F.col("FeedbackDate").isNotNull()).select("FeedbackDate", *DATE_PARTS).distinct()
            .join(ids, "FeedbackDate").join(known, "FeedbackDate", "left").join(used, "DateID", "left")
            .select("FeedbackDate", "DateID", *DATE_PARTS, F.coalesce("is_new", F.lit(True)).alias("is_new"),
                    F.coalesce("new_facts", F.lit(0)).cast("bigint").alias("new_facts")))


def orphan_keys(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(FeedbackID, fk_column, fk_value) for every non-NULL fact key missing from its dimension."""
    parts = []
    for column, table in FACT_FOREIGN_KEYS.items():
        _, key, _ = WAREHOUSE_TABLES[table]
        keys = dims[table].select(F.col(key).alias(column)).where(F.col(column).isNotNull())
        missing = facts.select("FeedbackID", column).where(F.col(column).isNotNull()) \
            .join(keys, column, "left_anti")
        parts.append(missing.select("FeedbackID", F.lit(column).alias("fk_column"),
                                    F.col(column).cast("bigint").alias("fk_value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def repeated_dates(dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Calendar dates stored under several DateIDs and how many facts use them.

    Facts are counted per DateID first (partial aggregation), so the join only meets one
    row per used DateID.
    """
    used = facts.where(F.col("DateID").isNotNull()).groupBy("DateID") \
        .agg(F.count(F.lit(1)).alias("n"))
    per_date = (dates.select("DateID", "FeedbackDate").join(used, "DateID", "left")
                .groupBy("FeedbackDate")
                .agg(F.count("DateID").alias("n_ids"), F.min("DateID").alias("first_date_id"),
                     F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows")))
    return per_date.where(F.col("n_ids") > 1)


def with_contacts(customers: DataFrame, latest: DataFrame) -> DataFrame:
    """CustomerDim rows with the contact details of ``latest`` where it has any; customers are neither added nor removed."""
    new = latest.select("CustomerID", F.struct([c for c in latest.columns if c != "CustomerID"]).alias("latest"))
    return customers.join(new, "CustomerID", "left").select(*[
        F.coalesce(F.col("latest")[c], F.col(c)).alias(c) if c in latest.columns and c != "CustomerID" else F.col(c) for c in customers.columns])


def keys_of_customers(tables: dict[str, DataFrame], customers: DataFrame) -> dict[str, DataFrame]:
    """Keys of the rows that belong to ``customers`` alone: themselves, their facts, and the reviews and orders of no other fact."""
    facts = tables["feedback_fact"]
    own, others = facts.join(customers, "CustomerID", "left_semi"), facts.join(customers, "CustomerID", "left_anti")
    keys = {"customer_dim": tables["customer_dim"].select("CustomerID").join(customers, "CustomerID", "left_semi"),
            "feedback_fact": own.select("FeedbackID")}
    for name in ["review_dim", "order_dim"]:
        key = WAREHOUSE_TABLES[name][1]
        keys[name] = tables[name].select(key).join(own.select(key), key, "left_semi").join(others.select(key), key, "left_anti")
    return keys
