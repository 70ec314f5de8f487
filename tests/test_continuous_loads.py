"""Loads that go on: streams after batch loads, stops between commits, deliveries, versions and saved models."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from voxstar.operators import history
from voxstar.plans import star_store
from voxstar.schemas import LANDING_FIELDS, LANDING_TEXT_SCHEMA

COMPLETE = {"FirstName": "Ann", "LastName": "Lee", "Email": "a@b", "ProductCategory": "Books", "ReviewText": "fine", "Sentiment": "positive",
            "OrderStatus": "Shipped", "OrderDate": "2026-01-01", "FeedbackDate": "2026-01-02", "Rating": "5", "ProductID": "7", "CategoryID": "1"}


def landed(spark, rows: list[tuple]):
    """Records made up for the tests: file, line, day of arrival, and fields that differ from a complete record."""
    return spark.createDataFrame([(name, line, dt.datetime(2026, 1, day), *[(COMPLETE | fields).get(f) for f in LANDING_FIELDS])
                                  for name, line, day, fields in rows], LANDING_TEXT_SCHEMA)


def feedback(first: int, last: int, name: str, day: int) -> list[tuple]:
    return [(name, k - first + 2, day, {"FeedbackID": str(k), "CustomerID": str(k % 3), "OrderID": str(k), "ReviewID": str(k),
                                        "FeedbackDate": f"2026-01-{2 + k % 5:02}"}) for k in range(first, last)]


def test_merged_dates_replace_stored_tables_at_once(spark, scratch):
    day = dt.date(2026, 1, 2)
    star_store.create_star_store(spark, scratch)
    star_store.commit_load(spark, scratch, {
        "date_dim": spark.createDataFrame([(3, day), (1, day), (2, None), (4, dt.date(2026, 1, 3))], "DateID long, FeedbackDate date").select(
            "*", *[F.lit(1).alias(c) for c in ("Year", "Month", "Day", "Week", "Quarter")]),
        "feedback_fact": spark.createDataFrame([(k, d) for k, d in enumerate([3, 1, 2, 4, None, 99])], "FeedbackID long, DateID long").select(
            "FeedbackID", *[F.lit(5).cast("long").alias(c) for c in ("CustomerID", "CategoryID")], "DateID",
            *[F.lit(5).cast("long").alias(c) for c in ("OrderID", "ProductID", "ReviewID")], F.lit(5).alias("Rating"))})
    opened = star_store.star_tables(spark, scratch)
    assert star_store.merge_repeated_dates(spark, scratch) == {"date_dim": 3, "feedback_fact": 6}
    tables = star_store.star_tables(spark, scratch)
    assert {r.FeedbackID: r.DateID for r in tables["feedback_fact"].collect()} == {0: 1, 1: 1, 2: 2, 3: 4, 4: None, 5: 99}
    assert sorted(r.DateID for r in tables["date_dim"].collect()) == [1, 2, 4]
    assert opened["date_dim"].count() == 4
    assert star_store.merge_repeated_dates(spark, scratch) == {}


@pytest.mark.parametrize("partitions", [1, 7])
def test_versions_follow_the_order_over_all_ranges(spark, partitions):
    rng = random.Random(3)
    rows = [(42 if k % 3 else k % 5, k, rng.choice(["a", "a", "b", None])) for k in range(400)]
    records = spark.createDataFrame(rows, "k long, at long, v string").withColumn("n", F.lit(1))
    got = {(r.k, r.version): (r.v, r.first, r.next_first, r.n_records) for r in history.versions(records.repartition(5), "k", ["at"], ["v"], partitions).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        runs = [list(run) for _, run in groupby([r for r in rows if r[0] == key], lambda r: r[2])]
        for n, run in enumerate(runs, 1):
            expected[key, n] = (run[0][2], run[0][1], runs[n][0][1] if n < len(runs) else None, len(run))
    assert got == expected


def part_files(folder: str) -> int:
    return len(list(Path(folder).rglob("part-*.parquet")))


@pytest.fixture()
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)
