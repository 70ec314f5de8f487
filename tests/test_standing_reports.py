"""The standing reports on small tables, with results worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from voxstar.operators import insights, reports, sketches
from voxstar.functions.parse import present

D = Decimal


@pytest.fixture(scope="module")
def shop(spark):
    dates = [(1, dt.date(2025, 1, 1), 2025, 1, 1, 1), (2, dt.date(2025, 5, 5), 2025, 5, 19, 2), (3, dt.date(2024, 12, 31), 2024, 12, 1, 4),
             (4, dt.date(2025, 5, 5), 2025, 5, 19, 2), (5, dt.date(2024, 5, 6), 2024, 5, 19, 2)]
    customers = [(1, "Ann", "Lee", 25), (2, "Ann", "Lee", 26), (3, "Bo", "Ray", None), (4, "Cy", "Fox", 61)]
    facts = [(1, 1, 1, 1, 1, 1, 4), (2, 1, 2, 1, 1, 2, 5), (3, 2, 4, 2, 2, 3, 5), (4, 3, 1, 2, 2, 4, 1),
             (5, 3, 3, 1, 1, 5, 2), (6, 4, 5, 3, 2, 6, None), (7, 9, 2, 1, 1, 7, 3)]
    reviews = [(k, s) for k, s in enumerate(["positive", "positive", "positive", "negative", "positive", "neutral", "neutral"], 1)]
    return {
        "facts": spark.createDataFrame(facts, "FeedbackID long, CustomerID long, DateID long, OrderID long, ProductID long, ReviewID long, Rating int"),
        "dates": spark.createDataFrame(dates, "DateID long, FeedbackDate date, Year int, Month int, Week int, Quarter int"),
        "customers": spark.createDataFrame(customers, "CustomerID long, FirstName string, LastName string, Age int"),
        "reviews": spark.createDataFrame(reviews, "ReviewID long, Sentiment string"),
        "orders": spark.createDataFrame([(1, D("10.00")), (2, D("0.01")), (3, None)], "OrderID long, TotalAmount decimal(10,2)"),
        "products": spark.createDataFrame([(1, "Lamp", "Toys"), (2, "Book", "Books")], "ProductID long, ProductName string, ProductCategory string"),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_positive_customers(shop):
    # The two Anns merge into one name (ratings 4, 5, 5); Bo's positive review is one day too old.
    got = reports.top_positive_customers(shop["facts"], shop["customers"], shop["reviews"], shop["dates"])
    assert rows(got) == [("Ann Lee", 3, 4)]


def test_monthly_sentiment(shop):
    got = reports.monthly_sentiment_by_product_category(shop["facts"], shop["products"], shop["reviews"], shop["dates"])
    assert rows(got) == [(2025, 1, "Books", 0, 0, 1), (2025, 1, "Toys", 1, 0, 0), (2025, 5, "Books", 1, 0, 0), (2025, 5, "Toys", 1, 1, 0)]


def test_rating_by_order_amount(shop):
    assert rows(reports.rating_by_order_amount(shop["facts"], shop["orders"], min_feedback=1)) == [(D("0.01"), 3, 2), (D("10.00"), 3, 4)]


def test_rating_by_age_group(shop):
    # No age and 61 years both count as 60+; customer 9 is unknown.
    assert rows(reports.rating_by_age_group(shop["facts"], shop["customers"])) == [("26-35", 5, 1), ("18-25", 4, 2), ("60+", 1, 3)]


def test_order_amount_by_sentiment(shop):
    got = rows(reports.order_amount_by_sentiment(shop["facts"], shop["orders"], shop["reviews"]))
    assert got == [("neutral", D("10.000000"), 2), ("positive", D("7.502500"), 4), ("negative", D("0.010000"), 1)]


def test_rating_by_quarter(shop):
    expected = [(1, 2, 2), (2, 4, 4), (4, 2, 1)]
    assert rows(reports.rating_by_quarter(shop["facts"], shop["dates"])) == expected
    assert rows(reports.high_rated_products_report(shop["facts"], shop["dates"])) == expected


def test_products_with_equal_ratings_rank_by_id(spark):
    ratings = [5, 4, 4, 3, 5, 1, 2, 5, 4, 3]
    facts = spark.createDataFrame([(p, r) for p in range(30) for r in (ratings[p % 10:] + ratings[:p % 10])], "ProductID long, Rating int").repartition(7)
    products = spark.createDataFrame([(p, "x", "y") for p in range(30)], "ProductID long, ProductName string, ProductCategory string")
    got = insights.consistently_high_rated_products(facts, products).collect()
    assert {r.ProductID: r["rank"] for r in got} == {p: p + 1 for p in range(30)}


def test_gaps_do_not_divide_by_zero(spark, shop):
    spark.conf.set("spark.sql.codegen.wholeStage", "false")
    try:
        got = rows(insights.customer_feedback_gaps(shop["facts"], shop["dates"]))
    finally:
        spark.conf.unset("spark.sql.codegen.wholeStage")
    assert sorted(got) == [(1, 1, 124.0, 124), (3, 1, 1.0, 1)]


def test_quantiles_have_one_row_for_null(spark):
    df = spark.createDataFrame([(None, 1), (None, None), ("a", None)], "s string, v int")
    assert sorted(rows(sketches.approx_quantiles_by(df, "s", "v")), key=str) == [("a", 0, None, None, None), (None, 1, 1, 1, 1)]


def test_text_with_a_final_line_break_is_not_missing(spark):
    df = spark.createDataFrame([("\n",), ("NA\n",), ("NA",), ("",)], "v string")
    assert [r[0] for r in df.select(present(df.v)).collect()] == ["\n", "NA\n", None, None]
