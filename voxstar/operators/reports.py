"""The warehouse's standing reports: ratings, sentiment, spend and seasonality.

Every report is a star join of FeedbackFact to one to three dimensions, a grouped
aggregate and a sort. Joins carry no hints except where a side has a proven size bound;
AQE picks broadcast or sort-merge from measured sizes and splits skewed partitions.
Groups are aggregated map-side before any shuffle, so a hot customer or product never
sends its raw rows to a single task. The reports' fixed values (five customers, ten
feedback rows, twelve months) are parameters with those defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import (
    DEFAULT_AS_OF, as_timestamp, first_date_at_or_after, minus_months,
)
from ..functions.stats import count_equal, mean, truncated_avg


def _rating_avg(integer_avg: bool):
    """The standing reports' truncated integer average, or the true mean when
    ``integer_avg`` is off (truncation hides differences such as 3.1 against 3.9)."""
    return truncated_avg("Rating") if integer_avg else mean("Rating")


def _key(name: str, collation: str | None):
    """A grouping key, optionally compared under a collation such as ``UTF8_LCASE_RTRIM``
    (case and trailing spaces ignored, as many SQL servers compare by default)."""
    return F.collate(F.col(name), collation).alias(name) if collation else F.col(name)


def _dates_from(dates: DataFrame, as_of, months_back: int) -> DataFrame:
    """date_dim rows whose date, at midnight, is at or after ``as_of`` minus whole months.

    The bound is a literal date, so the filter is pushed down to the Parquet scan.
    """
    cutoff = minus_months(as_timestamp(as_of), months_back)
    return dates.where(F.col("FeedbackDate") >= F.lit(first_date_at_or_after(cutoff)))


def top_positive_customers(facts: DataFrame, customers: DataFrame, reviews: DataFrame,
                           dates: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                           top: int = 5, integer_avg: bool = True,
                           collation: str | None = None) -> DataFrame:
    """Customer names with the most positive reviews in the year before ``as_of``.

    Names are grouped as exact strings (or under ``collation``), so namesakes with
    different ids merge into one row. Ties go to the name in ascending order.
    """
    positive = reviews.where(F.col("Sentiment") == "positive").select("ReviewID")
    recent = _dates_from(dates, as_of, 12).select("DateID")
    rows = (facts.select("CustomerID", "ReviewID", "DateID", "Rating")
            .join(customers.select("CustomerID", "FirstName", "LastName"), "CustomerID")
            .join(positive, "ReviewID")
            .join(recent, "DateID"))
    grouped = rows.groupBy(_key("FirstName", collation), _key("LastName", collation)).agg(
        F.count("ReviewID").alias("PositiveFeedbackCount"),
        _rating_avg(integer_avg).alias("AverageRating"))
    grouped = grouped.select(F.col("FirstName").cast("string").alias("FirstName"),
                             F.col("LastName").cast("string").alias("LastName"),
                             "PositiveFeedbackCount", "AverageRating")
    name = F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName"))
    return (grouped.select(name.alias("CustomerName"), "PositiveFeedbackCount", "AverageRating",
                           "FirstName", "LastName")
            .orderBy(F.col("PositiveFeedbackCount").desc(), F.col("CustomerName").asc_nulls_first(),
                     F.col("FirstName").asc_nulls_first(), F.col("LastName").asc_nulls_first())
            .limit(top)
            .select("CustomerName", "PositiveFeedbackCount", "AverageRating"))


def monthly_sentiment_by_product_category(facts: DataFrame, products: DataFrame,
                                          reviews: DataFrame, dates: DataFrame,
                                          as_of: dt.datetime | str = DEFAULT_AS_OF,
                                          months: int = 12, collation: str | None = None) -> DataFrame:
    """Positive, neutral and negative counts per month and product category since ``as_of``
    minus ``months`` (no upper bound)."""
    recent = _dates_from(dates, as_of, months).select("DateID", "Year", "Month")
    rows = (facts.select("ProductID", "ReviewID", "DateID")
            .join(recent, "DateID")
            .join(products.select("ProductID", "ProductCategory"), "ProductID")
            .join(reviews.select("ReviewID", "Sentiment"), "ReviewID"))
    return (rows.groupBy("Year", "Month", _key("ProductCategory", collation))
            .agg(count_equal("Sentiment", "positive").alias("PositiveCount"),
                 count_equal("Sentiment", "neutral").alias("NeutralCount"),
                 count_equal("Sentiment", "negative").alias("NegativeCount"))
            .select("Year", "Month", F.col("ProductCategory").cast("string").alias("ProductCategory"),
                    "PositiveCount", "NeutralCount", "NegativeCount")
            .orderBy("Year", "Month", "ProductCategory"))


def rating_by_order_amount(facts: DataFrame, orders: DataFrame, min_feedback: int = 10,
                           integer_avg: bool = True) -> DataFrame:
    """Truncated average rating per exact order amount with more than ``min_feedback`` rows."""
    rows = facts.select("FeedbackID", "OrderID", "Rating").join(
        orders.select("OrderID", "TotalAmount"), "OrderID")
    return (rows.groupBy("TotalAmount")
            .agg(_rating_avg(integer_avg).alias("AverageRating"),
                 F.count("FeedbackID").alias("FeedbackCount"))
            .where(F.col("FeedbackCount") > min_feedback)
            .orderBy("TotalAmount"))


def age_group(age: str = "Age"):
    """Inclusive age bands; anything else, NULL and under-18 included, is ``60+``."""
    a = F.col(age)
    return (F.when(a.between(18, 25), "18-25").when(a.between(26, 35), "26-35")
            .when(a.between(36, 45), "36-45").when(a.between(46, 60), "46-60")
            .otherwise("60+"))


def rating_by_age_group(facts: DataFrame, customers: DataFrame, integer_avg: bool = True) -> DataFrame:
    """Truncated average rating and feedback count per customer age band, best first."""
    rows = facts.select("FeedbackID", "CustomerID", "Rating").join(
        customers.select("CustomerID", "Age"), "CustomerID")
    return (rows.groupBy(age_group().alias("AgeGroup"))
            .agg(_rating_avg(integer_avg).alias("AverageRating"),
                 F.count("FeedbackID").alias("FeedbackCount"))
            .orderBy(F.col("AverageRating").desc(), "AgeGroup"))


def order_amount_by_sentiment(facts: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean order amount (decimal, six places, half up) and feedback rows per sentiment.

    An order with several feedback rows counts once per row.
    """
    rows = (facts.select("FeedbackID", "OrderID", "ReviewID")
            .join(orders.select("OrderID", "TotalAmount"), "OrderID")
            .join(reviews.select("ReviewID", "Sentiment"), "ReviewID"))
    return (rows.groupBy("Sentiment")
            .agg(F.avg("TotalAmount").cast("decimal(14,6)").alias("AverageOrderAmount"),
                 F.count("FeedbackID").alias("NumberOfOrders"))
            .orderBy(F.col("AverageOrderAmount").desc(), "Sentiment"))


def rating_by_quarter(facts: DataFrame, dates: DataFrame, integer_avg: bool = True) -> DataFrame:
    """Seasonality: truncated average rating and feedback count per quarter, years pooled."""
    # One row per DateID meets the dates, not every fact.
    per_date = facts.groupBy("DateID").agg(F.sum("Rating").alias("ratings"), F.count("Rating").alias("rated"),
                                           F.count("FeedbackID").alias("facts"))
    average = F.try_divide(F.sum("ratings"), F.sum("rated"))
    return (per_date.join(dates.select("DateID", "Quarter"), "DateID").groupBy("Quarter")
            .agg((average.cast("int") if integer_avg else average).alias("AverageRating"),
                 F.sum("facts").alias("FeedbackCount"))
            .orderBy("Quarter"))


def high_rated_products_report(facts: DataFrame, dates: DataFrame, integer_avg: bool = True) -> DataFrame:
    """The statement shipped under the title "products with consistently high ratings".

    Its text is the quarterly rating report again and touches no product, so the same
    result is returned; :func:`voxstar.operators.insights.consistently_high_rated_products`
    answers what the title asks.
    """
    return rating_by_quarter(facts, dates, integer_avg)
