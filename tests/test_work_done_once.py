"""Costly steps run once per row, however many results are made from them, and large inputs are not shuffled needlessly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from voxstar.plans import landing_jobs, text_jobs
from voxstar.schemas import LANDING_FIELDS, LANDING_TEXT_SCHEMA
from voxstar.sources.landing_csv import parse_landed_csv
from voxstar.sources.tables import stored


@pytest.fixture()
def counted(spark):
    """A function that passes texts on, and the number of texts it was given."""
    seen = spark.sparkContext.accumulator(0)

    def pass_on(text):
        seen.add(1)
        return text
    return F.udf(pass_on, "string").asNondeterministic(), seen


def landed(spark, n: int):
    """Made-up landed records, each with its own FeedbackID but two to a customer."""
    import datetime as dt
    rows = [("a.csv", i, dt.datetime(2026, 1, 1), *[{"FeedbackID": str(i), "CustomerID": str(i // 2), "ReviewText": f"good {i}"}.get(f) for f in LANDING_FIELDS]) for i in range(n)]
    return spark.createDataFrame(rows, LANDING_TEXT_SCHEMA)


def test_a_stored_table_is_computed_once(spark, counted):
    pass_on, seen = counted
    table = stored(spark.range(20).select(pass_on(F.col("id").cast("string")).alias("text")), "once")
    assert table.count() == 20 and table.where("text = '7'").count() == 1
    assert seen.value == 20


def test_the_skip_report_types_each_record_once(spark, counted, monkeypatch):
    pass_on, seen = counted
    records = landed(spark, 10).withColumn("FeedbackID", pass_on("FeedbackID"))
    monkeypatch.setattr(landing_jobs, "read_landing", lambda *_: records)
    skipped = landing_jobs.raw_load_skip_report(spark, "").collect()
    assert {(r["table_name"], r["src_line"], r["key_value"]) for r in skipped} == {("Customer", 2 * i + 1, i) for i in range(5)}
    assert seen.value == 10


def test_csv_records_are_numbered_without_a_shuffle(spark, scratch):
    for name in "ab":
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as handle:
            handle.write("FeedbackID,ReviewText\n1,good\n2,bad\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records = parse_landed_csv(spark, scratch)
        assert "SortMergeJoin" not in records._jdf.queryExecution().executedPlan().toString()
        assert sorted((r["src_file"], r["record_no"]) for r in records.collect()) == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("b.csv", 2)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scoring_landed_reviews_shuffles_only_what_it_reads(spark, monkeypatch):
    monkeypatch.setattr(landing_jobs, "read_landing", lambda *_: landed(spark, 4))
    monkeypatch.setattr(text_jobs, "read_table", lambda _, __, name: spark.createDataFrame(
        [], {"stop_words": "word string", "lemma_forms": "form string, lemma string"}[name]))
    monkeypatch.setattr(text_jobs, "score_reviews", lambda path, reviews, *_: reviews)
    reviews = text_jobs.landed_review_scoring(spark, "", "saved")
    packed = next(line for line in reviews._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line)
    assert "ReviewText, ReviewText#" in packed and "ProductName, ProductName#" not in packed
    assert sorted(r["ReviewText"] for r in reviews.collect()) == [f"good {i}" for i in range(4)]
