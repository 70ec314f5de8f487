"""The constraint checks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from voxstar.operators import constraints, warehouse
from voxstar.schemas import WAREHOUSE_TABLES
from voxstar.sources.tables import read_table


def test_constraint_checks(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for name, (_, key, _) in WAREHOUSE_TABLES.items():
        assert constraints.duplicate_keys(read_table(spark, folder, name), key).count() == 0
    dup = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k long, v string")
    assert sorted((r.k, r.rows) for r in constraints.duplicate_keys(dup, "k").collect()
                  if r.k is not None) == [(1, 2)]
    facts = read_table(spark, folder, "feedback_fact")
    bad = constraints.foreign_key_violations(facts, "CustomerID", read_table(spark, folder, "customer_dim"),
                                             "CustomerID")
    assert bad.where(F.col("CustomerID").isNull()).count() == 0
    assert constraints.range_violations(facts, "Rating", 1, 5).count() == 0


def test_date_dim_one_row_per_new_date(spark):
    clean = spark.createDataFrame(
        [(3, dt.date(2024, 1, 2)), (1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2)), (4, None)],
        "FeedbackID long, FeedbackDate date").select(
        "FeedbackID", "FeedbackDate", F.year("FeedbackDate").alias("Year"), F.month("FeedbackDate").alias("Month"),
        F.dayofmonth("FeedbackDate").alias("Day"), F.weekofyear("FeedbackDate").alias("Week"),
        F.quarter("FeedbackDate").alias("Quarter"))
    stored = spark.createDataFrame([(10, dt.date(2024, 1, 1))], "DateID long, FeedbackDate date")
    per_row = warehouse.date_dim_rows(clean, stored).orderBy("DateID").collect()
    assert [(r.DateID, r.FeedbackDate) for r in per_row] == [
        (11, dt.date(2024, 1, 1)), (12, dt.date(2024, 1, 2)), (13, dt.date(2024, 1, 2)), (14, None)]
    per_date = warehouse.date_dim_rows(clean, stored, per_row=False).collect()
    assert [(r.DateID, r.FeedbackDate) for r in per_date] == [(11, dt.date(2024, 1, 2))]


def test_key_audit_finds_null_and_repeated_keys(spark):
    one = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k long")
    other = spark.createDataFrame([(5,), (6,)], "id int")
    found = constraints.key_audit({"One": (one, "k"), "Other": (other, "id")}).collect()
    assert sorted(map(tuple, found), key=str) == [("One", 1, 2), ("One", None, 1)]
