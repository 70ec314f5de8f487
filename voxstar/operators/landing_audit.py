"""Audits of the landed records: what first-row-wins loading would otherwise hide.

All of these are grouped aggregates with map-side partial aggregation; exact distinct
counts are computed Spark's two-level way (distinct pairs first, then counts), so a hot
customer or a huge file is reduced in every map task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import LANDING_FIELDS, RAW_FEEDBACK_COLUMNS
from .landing import TYPED_FIELDS, distinct_records, is_accepted, is_missing


def field_profile(typed_with_text: DataFrame) -> DataFrame:
    """Per landed field: rows, missing cells, untypeable cells and distinct raw texts.

    Expects :func:`voxstar.operators.landing.typed_landing` output with ``keep_text``.
    """
    cells = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f + "__text").alias("raw"),
                 (F.col(f + "__bad") if f in TYPED_FIELDS else F.lit(False)).alias("bad"))
        for f in LANDING_FIELDS])
    exploded = typed_with_text.select(F.explode(cells).alias("c")).select("c.*")
    missing = is_missing(F.col("raw"))
    return exploded.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing"),
        F.count_if(F.col("bad")).alias("bad"),
        F.count_distinct(F.when(~missing, F.unhex(F.sha2(F.col("raw"), 256)))).alias("distinct_values"))


CUSTOMER_ATTRIBUTES = ["FirstName", "LastName", "Email", "PhoneNumber", "Gender", "Age", "Location"]


def customer_attribute_drift(typed: DataFrame) -> DataFrame:
    """(CustomerID, attribute) pairs whose accepted landed records carry more than one value.

    Acceptance is applied to the values (rejected records contribute NULL, which is
    dropped after the explode) rather than as a row filter, so the typing projection
    below is evaluated once.
    """
    ok = is_accepted() & F.col("CustomerID").isNotNull()
    values = F.array(*[F.struct(F.lit(a).alias("attribute"),
                                F.when(ok, F.col(a).cast("string")).alias("value"))
                       for a in CUSTOMER_ATTRIBUTES])
    cells = (typed.select("CustomerID", F.explode(values).alias("c"))
             .select("CustomerID", "c.attribute", "c.value")
             .where(F.col("value").isNotNull()))
    return (cells.groupBy("CustomerID", "attribute")
            .agg(F.count_distinct("value").alias("n_values"))
            .where(F.col("n_values") > 1))


def key_conflicts(typed: DataFrame) -> DataFrame:
    """FeedbackIDs landed in several accepted records with different raw Feedback content.

    Copies of a record share (arrived_at, src_file, src_line) and content, so counting
    distinct records and distinct versions per key needs no separate deduplication.
    """
    ok = is_accepted()
    record = F.when(ok, F.struct("arrived_at", "src_file", "src_line"))
    version = F.when(ok, F.sha2(F.to_json(F.struct(*[F.col(c) for c in RAW_FEEDBACK_COLUMNS])), 256))
    grouped = typed.groupBy("FeedbackID").agg(
        F.count_distinct(record).alias("n_records"),
        F.count_distinct(version).alias("n_versions"),
        F.min(record).alias("first"))
    return grouped.where(F.col("FeedbackID").isNotNull() & (F.col("n_versions") > 1)).select(
        "FeedbackID", "n_records", "n_versions",
        F.col("first.src_file").alias("first_src_file"), F.col("first.src_line").alias("first_src_line"))


def redelivered_files(landing: DataFrame) -> DataFrame:
    """Files landed more than once: distinct lines, copies and first arrival."""
    per_line = landing.groupBy("src_file", "src_line").agg(
        F.count(F.lit(1)).alias("copies"), F.min("arrived_at").alias("arrived_at"))
    per_file = per_line.groupBy("src_file").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines"),
        F.max("copies").alias("copies"))
    return per_file.where(F.col("copies") > 1).select("src_file", "arrived_at", "lines", "copies")


def _arrival_date() -> Column:
    return F.to_date(F.col("arrived_at"))


def daily_arrivals(typed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per arrival day: files, rows, records, distinct FeedbackIDs and late records."""
    all_rows = typed.groupBy(_arrival_date().alias("arrival_date")).agg(
        F.count_distinct("src_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("FeedbackID").alias("distinct_feedback_ids"))
    records = distinct_records(typed).withColumn("arrival_date", _arrival_date())
    late = F.datediff("arrival_date", "FeedbackDate") > late_after_days
    per_record = records.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"))
    return all_rows.join(per_record, "arrival_date").select(
        "arrival_date", "files", "rows", "records", "distinct_feedback_ids", "late_records")


def arrival_lag(typed: DataFrame) -> DataFrame:
    """How late feedback lands: days from feedback date to the file's arrival, bucketed."""
    lag = F.datediff(_arrival_date(), F.col("FeedbackDate"))
    bucket = (F.when(F.col("FeedbackDate").isNull(), "unknown").when(lag < 0, "negative")
              .when(lag <= 3, "0-3").when(lag <= 7, "4-7").when(lag <= 30, "8-30")
              .when(lag <= 90, "31-90").otherwise("91+"))
    counts = distinct_records(typed).groupBy(bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("records"))
    # At most seven buckets: the share's window is bounded.
    everything = Window.partitionBy()
    return counts.select("lag_bucket", "records",
                         (F.col("records") / F.sum("records").over(everything)).alias("share"))


ENTITIES = [("customer", "CustomerID", "customer_dim"), ("product", "ProductID", "product_dim"),
            ("order", "OrderID", "order_dim"), ("category", "CategoryID", "category_dim")]


def new_entities(typed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per entity: distinct landed ids, those the warehouse lacks, and records carrying them.

    One pass over the typed records: each accepted record yields an (entity, id) pair per
    entity, left-joined to the union of the four dimensions' keys tagged by entity.
    """
    ok = is_accepted()
    pairs = F.array(*[F.struct(F.lit(entity).alias("entity"),
                               F.when(ok, F.col(key).cast("bigint")).alias("id"))
                      for entity, key, _ in ENTITIES])
    landed = typed.select("src_file", "src_line", F.explode(pairs).alias("p")) \
        .select("src_file", "src_line", "p.entity", "p.id").where(F.col("id").isNotNull())
    known = None
    for entity, key, table in ENTITIES:
        keys = dims[table].select(F.lit(entity).alias("entity"), F.col(key).cast("bigint").alias("id"))
        known = keys if known is None else known.unionByName(keys)
    known = known.where(F.col("id").isNotNull()).dropDuplicates(["entity", "id"]) \
        .withColumn("_known", F.lit(True))
    rows = landed.join(known, ["entity", "id"], "left")
    new = F.col("_known").isNull()
    counts = rows.groupBy("entity").agg(
        F.count_distinct("id").alias("landed_ids"),
        F.count_distinct(F.when(new, F.col("id"))).alias("new_ids"),
        F.count_distinct(F.when(new, F.struct("src_file", "src_line"))).alias("new_rows"))
    everything = typed.sparkSession.createDataFrame([(e,) for e, _, _ in ENTITIES], "entity string")
    return everything.join(counts, "entity", "left").select(
        "entity", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                    for c in ["landed_ids", "new_ids", "new_rows"]])


def quarantine_summary(typed: DataFrame) -> DataFrame:
    """Rejected landed records per arrival day and reason, for the data-quality dashboard:
    how many distinct records each broken rule set aside (a record with several reasons
    counts under each)."""
    from .landing import quarantine

    rejected = quarantine(typed)
    days = distinct_records(typed).select("src_file", "src_line", _arrival_date().alias("arrival_date"))
    return rejected.join(days, ["src_file", "src_line"]).groupBy("arrival_date", "reason") \
        .agg(F.count(F.lit(1)).alias("records"))
