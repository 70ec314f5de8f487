"""Column expressions on hand-made odd values."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from voxstar.functions import parse


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integer_parsing(spark):
    # Cell texts made up for this test, including deliberately malformed ones.
    values = ["42", " 42", "42.0", "42.000", "42.5", "-0", "-7", "+7", "4 2", "NA", "", None,
              "9223372036854775807", "9223372036854775808", " 42　", "0x10", "٤٢"]
    got = _one_column(spark, values, lambda c: parse.parse_integer(c, "bigint"))
    assert got == [42, 42, 42, 42, None, 0, -7, None, None, None, None, None,
                   9223372036854775807, None, 42, None, None]


def test_small_integer_overflow(spark):
    assert _one_column(spark, ["2147483647", "2147483648"], lambda c: parse.parse_integer(c, "int")) == \
        [2147483647, None]


def test_money_parsing(spark):
    values = ["12.5", "12.50", "12.505", "-3", "$5.00", "1,50", "N/A", "99999999.99", "100000000.00", " 7.1 "]
    got = _one_column(spark, values, parse.parse_money)
    assert got == [decimal.Decimal("12.50"), decimal.Decimal("12.50"), None, decimal.Decimal("-3.00"), None,
                   None, None, decimal.Decimal("99999999.99"), None, decimal.Decimal("7.10")]


def test_date_parsing(spark):
    values = ["2024-02-29", "2023-02-29", "0000-00-00", "0000-01-01", "06/01/2026", "2026-06-02 00:00:00",
              " 2026-01-05", "not a date", None]
    got = _one_column(spark, values, parse.parse_iso_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, dt.date(2026, 1, 5), None, None]


def test_missing_tokens(spark):
    values = ["NA", "N/A", "null", "NULL", "None", "NaN", "", None, "na", " NA", "x"]
    assert _one_column(spark, values, parse.is_missing) == [True] * 8 + [False] * 3


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(7,), (95,), (None,), (40,)], "a int")
    assert [r[0] for r in df.select(parse.clamp(F.col("a"), 18, 80)).collect()] == [18, 80, None, 40]


def test_truncated_and_true_average(spark):
    from voxstar.operators.reports import rating_by_quarter

    facts = spark.createDataFrame([(1, 1, 4), (2, 1, 5), (3, 1, 5), (4, 2, None)],
                                  "FeedbackID long, DateID long, Rating int")
    dates = spark.createDataFrame([(1, 1), (2, 3)], "DateID long, Quarter int")
    truncated = {r.Quarter: r.AverageRating for r in rating_by_quarter(facts, dates).collect()}
    assert truncated == {1: 4, 3: None}
    true_mean = {r.Quarter: r.AverageRating for r in rating_by_quarter(facts, dates, integer_avg=False).collect()}
    assert abs(true_mean[1] - 14 / 3) < 1e-12 and true_mean[3] is None


def test_reports_can_group_names_case_insensitively(spark):
    import datetime as dt

    from voxstar.operators.reports import top_positive_customers

    # Customers and feedback made up for this test; two spell the same name differently.
    facts = spark.createDataFrame([(1, 1, 1, 1, 5), (2, 2, 2, 1, 4), (3, 3, 3, 1, 4)],
                                  "FeedbackID long, CustomerID long, ReviewID long, DateID long, Rating int")
    customers = spark.createDataFrame([(1, "Ann", "Lee"), (2, "ANN", "Lee "), (3, "Bo", "Ray")],
                                      "CustomerID long, FirstName string, LastName string")
    reviews = spark.createDataFrame([(i, "positive") for i in (1, 2, 3)], "ReviewID long, Sentiment string")
    dates = spark.createDataFrame([(1, dt.date(2025, 6, 1))], "DateID long, FeedbackDate date")
    exact = top_positive_customers(facts, customers, reviews, dates).collect()
    assert len(exact) == 3
    merged = top_positive_customers(facts, customers, reviews, dates, collation="UTF8_LCASE_RTRIM").collect()
    assert [(r.PositiveFeedbackCount, r.AverageRating) for r in merged] == [(2, 4), (1, 4)]
