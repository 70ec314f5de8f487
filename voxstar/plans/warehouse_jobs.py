"""Named jobs over the warehouse: incremental loads computed from the landing, integrity
checks, the standing reports and further analyses.

Each job takes a SparkSession and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import insights, rating_drivers as drivers, recommendations, reports, warehouse
from ..schemas import DATE_PARTS, WAREHOUSE_TABLES
from ..sources.tables import read_table, stored
from . import landing_jobs
from .star_store import is_star_store, star_tables


def warehouse_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The seven tables of a folder: plain ones, or those of a warehouse that loads add to."""
    if is_star_store(spark, tables_dir):
        return star_tables(spark, tables_dir)
    return {name: read_table(spark, tables_dir, name) for name in WAREHOUSE_TABLES}


def _dimension_load(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    clean = landing_jobs.clean_feedback(spark, tables_dir)
    return warehouse.dimension_rows(clean, read_table(spark, tables_dir, table), table)


def customer_dim_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CustomerDim rows a load appends: new customers, lowest FeedbackID's values."""
    return _dimension_load(spark, tables_dir, "customer_dim")


def category_dim_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CategoryDim rows a load appends: topics CategoryDim lacks."""
    return _dimension_load(spark, tables_dir, "category_dim")


def product_dim_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ProductDim rows a load appends, each with the topic of its first cleaned feedback."""
    return _dimension_load(spark, tables_dir, "product_dim")


def order_dim_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OrderDim rows a load appends."""
    return _dimension_load(spark, tables_dir, "order_dim")


def review_dim_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ReviewDim rows a load appends."""
    return _dimension_load(spark, tables_dir, "review_dim")


def date_dim_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DateDim rows a load appends: one per cleaned row, identities after the stored maximum."""
    clean = landing_jobs.clean_feedback(spark, tables_dir)
    return warehouse.date_dim_rows(clean, read_table(spark, tables_dir, "date_dim"))


def feedback_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FeedbackFact rows a load appends, each date resolved to its smallest DateID.

    The cleaned rows feed both the DateDim numbering and the facts, so they are
    stored once in the shared checkpoint folder rather than cleaned twice.
    """
    clean = stored(landing_jobs.clean_feedback(spark, tables_dir).select(
        "FeedbackDate", *DATE_PARTS, *[c for c in WAREHOUSE_TABLES["feedback_fact"][2] if c != "DateID"]), "clean-feedback")
    stored_dates = read_table(spark, tables_dir, "date_dim")
    appended_dates = warehouse.date_dim_rows(clean, stored_dates)
    lookup = warehouse.date_lookup(stored_dates, appended_dates)
    return warehouse.fact_rows(clean, read_table(spark, tables_dir, "feedback_fact"), lookup)


def fact_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose foreign keys point to no dimension row."""
    t = warehouse_tables(spark, tables_dir)
    return warehouse.orphan_keys(t["feedback_fact"], t)


def repeated_dates_in_date_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates stored under several DateIDs and the facts using them."""
    t = warehouse_tables(spark, tables_dir)
    return warehouse.repeated_dates(t["date_dim"], t["feedback_fact"])


def top_positive_customers(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Top five customer names by positive reviews in the year before ``as_of``."""
    t = warehouse_tables(spark, tables_dir)
    kwargs = {"as_of": as_of} if as_of is not None else {}
    return reports.top_positive_customers(t["feedback_fact"], t["customer_dim"], t["review_dim"],
                                          t["date_dim"], **kwargs)


def monthly_sentiment_by_product_category(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sentiment counts per month and product category over the twelve months before ``as_of``."""
    t = warehouse_tables(spark, tables_dir)
    kwargs = {"as_of": as_of} if as_of is not None else {}
    return reports.monthly_sentiment_by_product_category(
        t["feedback_fact"], t["product_dim"], t["review_dim"], t["date_dim"], **kwargs)


def rating_by_order_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated average rating per order amount with more than ten feedback rows."""
    t = warehouse_tables(spark, tables_dir)
    return reports.rating_by_order_amount(t["feedback_fact"], t["order_dim"])


def rating_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated average rating and volume per customer age band."""
    t = warehouse_tables(spark, tables_dir)
    return reports.rating_by_age_group(t["feedback_fact"], t["customer_dim"])


def order_amount_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean order amount and feedback rows per review sentiment."""
    t = warehouse_tables(spark, tables_dir)
    return reports.order_amount_by_sentiment(t["feedback_fact"], t["order_dim"], t["review_dim"])


def rating_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated average rating and volume per calendar quarter, years pooled."""
    t = warehouse_tables(spark, tables_dir)
    return reports.rating_by_quarter(t["feedback_fact"], t["date_dim"])


def high_rated_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report shipped as "consistently high-rated products" (the quarterly report again)."""
    t = warehouse_tables(spark, tables_dir)
    return reports.high_rated_products_report(t["feedback_fact"], t["date_dim"])


def consistently_high_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with enough ratings ranked by mean rating, then spread."""
    t = warehouse_tables(spark, tables_dir)
    return insights.consistently_high_rated_products(t["feedback_fact"], t["product_dim"])


def amount_rating_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of order amount and rating."""
    t = warehouse_tables(spark, tables_dir)
    return insights.amount_rating_correlation(t["feedback_fact"], t["order_dim"])


def rating_by_feedback_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, mean rating and histogram per feedback topic."""
    t = warehouse_tables(spark, tables_dir)
    return insights.rating_by_feedback_topic(t["feedback_fact"], t["category_dim"])


def customer_feedback_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per customer with feedback."""
    t = warehouse_tables(spark, tables_dir)
    return insights.customer_feedback_profile(t["feedback_fact"], t["customer_dim"], t["review_dim"],
                                              t["date_dim"], t["order_dim"])


def monthly_feedback_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume, mean rating, positive share, distinct customers and products."""
    t = warehouse_tables(spark, tables_dir)
    return insights.monthly_feedback_kpis(t["feedback_fact"], t["date_dim"], t["review_dim"])


def order_status_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order status by review sentiment, with the mean rating of each cell."""
    t = warehouse_tables(spark, tables_dir)
    return insights.order_status_by_sentiment(t["feedback_fact"], t["order_dim"], t["review_dim"])


def weekly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly volume and mean rating with a four-week moving average."""
    t = warehouse_tables(spark, tables_dir)
    return insights.weekly_rating_trend(t["feedback_fact"], t["date_dim"])


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most reviewed products of each product category."""
    t = warehouse_tables(spark, tables_dir)
    return insights.top_products_per_category(t["feedback_fact"], t["product_dim"])


def customer_feedback_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive feedback of each repeat customer."""
    t = warehouse_tables(spark, tables_dir)
    return insights.customer_feedback_gaps(t["feedback_fact"], t["date_dim"])


def top_customer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers with most feedback and their share of all feedback."""
    t = warehouse_tables(spark, tables_dir)
    return insights.top_customer_share(t["feedback_fact"])


def product_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product sentiment counts, net sentiment and mean rating."""
    t = warehouse_tables(spark, tables_dir)
    return insights.product_sentiment_summary(t["feedback_fact"], t["review_dim"])


def category_quarter_rating_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-over-quarter change of mean rating per product category."""
    t = warehouse_tables(spark, tables_dir)
    return insights.category_quarter_rating_change(t["feedback_fact"], t["product_dim"], t["date_dim"])


def sentiment_rating_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per (sentiment, rating) pair."""
    t = warehouse_tables(spark, tables_dir)
    return insights.sentiment_rating_matrix(t["feedback_fact"], t["review_dim"])


def namesake_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names shared by several ids."""
    t = warehouse_tables(spark, tables_dir)
    return insights.namesake_customers(t["customer_dim"], t["feedback_fact"])


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers and exact feedback count per month."""
    from ..operators import sketches

    t = warehouse_tables(spark, tables_dir)
    return sketches.approx_distinct_by_date(t["feedback_fact"], t["date_dim"], ["Year", "Month"],
                                            "CustomerID", "approx_customers")


def approx_order_amount_quantiles_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order amount per review sentiment."""
    from ..operators import sketches

    t = warehouse_tables(spark, tables_dir)
    rows = (t["feedback_fact"].select("OrderID", "ReviewID")
            .join(t["order_dim"].select("OrderID", "TotalAmount"), "OrderID")
            .join(t["review_dim"].select("ReviewID", "Sentiment"), "ReviewID"))
    return sketches.approx_quantiles_by(rows, "Sentiment", "TotalAmount")


def also_liked_products(spark: SparkSession, tables_dir: str, k: int = 5, min_customers: int = 2) -> DataFrame:
    """For each product the ``k`` others that most of the same customers rated highly."""
    return recommendations.also_liked(warehouse_tables(spark, tables_dir)["feedback_fact"], k, min_customers)


def rating_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How age group, quarter, product category, topic and order status each shift the rating, the others held equal."""
    t = warehouse_tables(spark, tables_dir)
    rows = (t["feedback_fact"].select("CustomerID", "DateID", "ProductID", "CategoryID", "OrderID", "Rating")
            .join(t["customer_dim"].select("CustomerID", reports.age_group().alias("AgeGroup")), "CustomerID")
            .join(t["date_dim"].select("DateID", "Quarter"), "DateID")
            .join(t["product_dim"].select("ProductID", "ProductCategory"), "ProductID")
            .join(t["category_dim"].select("CategoryID", "CategoryName"), "CategoryID")
            .join(t["order_dim"].select("OrderID", "OrderStatus"), "OrderID"))
    return drivers.factor_effects(rows, ["AgeGroup", "Quarter", "ProductCategory", "CategoryName", "OrderStatus"], "Rating")
