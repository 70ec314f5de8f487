"""Further warehouse analyses: what the reports' titles ask for, profiles, trends and skew.

The same rules as the standing reports apply: star joins without size-blind hints,
map-side partial aggregation before every shuffle, and windows only over sets whose
size has a proven bound (calendar weeks or quarters, a top-k, a partition count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import count_equal, mean
from .ordering import consecutive_ids


def consistently_high_rated_products(facts: DataFrame, products: DataFrame,
                                     min_ratings: int = 10) -> DataFrame:
    """Per product with at least ``min_ratings`` ratings: mean, sample spread, share of 4s
    and 5s, ranked by mean (desc), spread (asc) and ProductID.

    Ranking uses range-partitioned numbering, since the ranked set grows with the
    product catalogue.
    """
    rated = facts.where(F.col("Rating").isNotNull()).select("ProductID", "Rating").join(
        products.select("ProductID", "ProductName", "ProductCategory"), "ProductID")
    stats = (rated.groupBy("ProductID")
             .agg(F.first("ProductName").alias("ProductName"),
                  F.first("ProductCategory").alias("ProductCategory"),
                  F.count("Rating").alias("rating_count"), F.sum("Rating").alias("_sum"),
                  F.sum(F.col("Rating").cast("bigint") * F.col("Rating")).alias("_squares"),
                  (F.count_if(F.col("Rating") >= 4) / F.count("Rating")).alias("high_share"))
             .where(F.col("rating_count") >= min_ratings))
    # Exact integer sums: products with equal ratings get equal figures, so ties are ties.
    n = F.col("rating_count")
    wide = [F.col(c).cast("decimal(19,0)") for c in ("rating_count", "_squares", "_sum")]
    variance = F.try_divide((wide[0] * wide[1] - wide[2] * wide[2]).cast("double"), n.cast("double") * (n - 1))
    stats = stats.withColumn("avg_rating", F.col("_sum") / n).withColumn("rating_stddev", F.sqrt(variance))
    order = [F.col("avg_rating").desc(), F.col("rating_stddev").asc_nulls_first(),
             F.col("ProductID").asc()]
    ranked = consecutive_ids(stats, order, 1, "rank")
    return ranked.select("ProductID", "ProductName", "ProductCategory", "rating_count",
                         "avg_rating", "rating_stddev", "high_share",
                         F.col("rank").cast("int").alias("rank"))


def amount_rating_correlation(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Pearson correlation of order amount and rating over fact rows having both."""
    rows = (facts.select("OrderID", "Rating")
            .join(orders.select("OrderID", "TotalAmount"), "OrderID")
            .where(F.col("Rating").isNotNull() & F.col("TotalAmount").isNotNull())
            .select(F.col("TotalAmount").cast("double").alias("x"),
                    F.col("Rating").cast("double").alias("y")))
    n = F.count(F.lit(1))
    defined = (n >= 2) & (F.var_samp("x") > 0) & (F.var_samp("y") > 0)
    return rows.agg(n.cast("bigint").alias("n"),
                    F.when(defined, F.corr("x", "y")).alias("correlation"),
                    F.avg("x").alias("mean_amount"), F.avg("y").alias("mean_rating"))


def rating_by_feedback_topic(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Feedback count, mean rating and rating histogram per feedback topic name."""
    rows = facts.select("CategoryID", "Rating").join(
        categories.select("CategoryID", "CategoryName"), "CategoryID")
    return rows.groupBy("CategoryName").agg(
        F.count(F.lit(1)).alias("feedback_count"), mean("Rating").alias("avg_rating"),
        *[count_equal("Rating", r).alias(f"rating_{r}") for r in range(1, 6)])


def customer_feedback_profile(facts: DataFrame, customers: DataFrame, reviews: DataFrame,
                              dates: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer: volume, ratings, sentiment mix, active period and spend.

    Spend sums each distinct order once. Rows are first reduced per (customer, order),
    then per customer, so a guest account with a huge share of feedback is summed
    map-side and never gathered whole.
    """
    rows = (facts.select("CustomerID", "ReviewID", "DateID", "OrderID", "Rating")
            .join(customers.select("CustomerID"), "CustomerID")
            .join(reviews.select("ReviewID", "Sentiment"), "ReviewID", "left")
            .join(dates.select("DateID", "FeedbackDate"), "DateID", "left")
            .join(orders.select("OrderID", "TotalAmount"), "OrderID", "left"))
    per_order = rows.groupBy("CustomerID", "OrderID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Rating").alias("rating_sum"),
        F.count("Rating").alias("rating_n"),
        count_equal("Sentiment", "positive").alias("positive"),
        count_equal("Sentiment", "neutral").alias("neutral"),
        count_equal("Sentiment", "negative").alias("negative"),
        F.min("FeedbackDate").alias("first_feedback"), F.max("FeedbackDate").alias("last_feedback"),
        F.max("TotalAmount").alias("amount"))
    ratings = F.sum("rating_n")
    return per_order.groupBy("CustomerID").agg(
        F.sum("n").cast("bigint").alias("feedback_count"),
        F.when(ratings > 0, F.sum("rating_sum").cast("double") / ratings).alias("avg_rating"),
        F.sum("positive").cast("bigint").alias("positive"),
        F.sum("neutral").cast("bigint").alias("neutral"),
        F.sum("negative").cast("bigint").alias("negative"),
        F.min("first_feedback").alias("first_feedback"), F.max("last_feedback").alias("last_feedback"),
        F.count("OrderID").alias("distinct_orders"),
        F.sum(F.when(F.col("OrderID").isNotNull(), F.col("amount"))).cast("decimal(20,2)")
        .alias("order_amount"))


def monthly_feedback_kpis(facts: DataFrame, dates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per calendar month: volume, mean rating, positive share, distinct customers and products."""
    rows = (facts.select("DateID", "ReviewID", "CustomerID", "ProductID", "Rating")
            .join(dates.select("DateID", "Year", "Month"), "DateID")
            .join(reviews.select("ReviewID", "Sentiment"), "ReviewID", "left"))
    n = F.count(F.lit(1))
    return rows.groupBy("Year", "Month").agg(
        n.alias("feedback_count"), mean("Rating").alias("avg_rating"),
        (count_equal("Sentiment", "positive") / n).alias("positive_share"),
        F.count_distinct("CustomerID").alias("distinct_customers"),
        F.count_distinct("ProductID").alias("distinct_products"))


def order_status_by_sentiment(facts: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Facts and mean rating per (order status, review sentiment) pair that occurs."""
    rows = (facts.select("OrderID", "ReviewID", "Rating")
            .join(orders.select("OrderID", "OrderStatus"), "OrderID")
            .join(reviews.select("ReviewID", "Sentiment"), "ReviewID"))
    return rows.groupBy("OrderStatus", "Sentiment").agg(
        F.count(F.lit(1)).alias("n"), mean("Rating").alias("avg_rating"))


def weekly_rating_trend(facts: DataFrame, dates: DataFrame, span: int = 4) -> DataFrame:
    """Weekly volume and mean rating with a moving average over ``span`` present weeks.

    The window runs over one row per (Year, Week), a calendar-bounded set. Weeks with a
    NULL Year or Week sort after all dated weeks.
    """
    per_date = facts.groupBy("DateID").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("Rating").alias("ratings"), F.count("Rating").alias("rated"))
    weekly = per_date.join(dates.select("DateID", "Year", "Week"), "DateID").groupBy("Year", "Week").agg(
        F.sum("facts").alias("feedback_count"), F.sum("ratings").alias("_sum"), F.sum("rated").alias("_n"))
    trailing = Window.orderBy(F.col("Year").asc_nulls_last(), F.col("Week").asc_nulls_last()) \
        .rowsBetween(-(span - 1), 0)
    moving_n = F.sum("_n").over(trailing)
    return weekly.select(
        "Year", "Week", "feedback_count",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("avg_rating"),
        F.when(moving_n > 0, F.sum("_sum").over(trailing) / moving_n).alias("moving_avg"))


def top_products_per_category(facts: DataFrame, products: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most reviewed products of each product category, with mean rating.

    ``row_number() <= top`` lets Spark keep only the top rows per category in every map
    task before the shuffle, so a large category never reaches one task whole.
    """
    per_product = (facts.select("ProductID", "Rating")
                   .join(products.select("ProductID", "ProductName", "ProductCategory"), "ProductID")
                   .groupBy("ProductID")
                   .agg(F.first("ProductName").alias("ProductName"),
                        F.first("ProductCategory").alias("ProductCategory"),
                        F.count(F.lit(1)).alias("feedback_count"), mean("Rating").alias("avg_rating")))
    by_volume = Window.partitionBy("ProductCategory").orderBy(
        F.col("feedback_count").desc(), F.col("ProductID").asc())
    return (per_product.withColumn("rank", F.row_number().over(by_volume))
            .where(F.col("rank") <= top)
            .select("ProductCategory", F.col("rank").cast("int"), "ProductID", "ProductName",
                    "feedback_count", "avg_rating"))


def customer_feedback_gaps(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Days between consecutive feedback of each repeat customer: count, mean and largest.

    The mean gap telescopes to (last - first) / (facts - 1). The largest gap only needs
    each customer's distinct feedback dates, which the calendar bounds, so the lag
    window never holds a customer's raw rows.
    """
    rows = (facts.select("CustomerID", "DateID")
            .join(dates.select("DateID", "FeedbackDate"), "DateID")
            .where(F.col("CustomerID").isNotNull() & F.col("FeedbackDate").isNotNull()))
    per_day = rows.groupBy("CustomerID", "FeedbackDate").agg(F.count(F.lit(1)).alias("n"))
    by_date = Window.partitionBy("CustomerID").orderBy("FeedbackDate")
    gaps = per_day.withColumn("gap", F.datediff("FeedbackDate", F.lag("FeedbackDate").over(by_date)))
    facts_n = F.sum("n")
    span = F.datediff(F.max("FeedbackDate"), F.min("FeedbackDate"))
    return (gaps.groupBy("CustomerID")
            .agg((facts_n - 1).cast("bigint").alias("n_gaps"),
                 F.try_divide(span, facts_n - 1).alias("avg_gap_days"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap_days"),
                 facts_n.alias("_facts"))
            .where(F.col("_facts") >= 2)
            .drop("_facts"))


def top_customer_share(facts: DataFrame, top: int = 10) -> DataFrame:
    """The customers with most feedback and their share of all feedback."""
    counts = facts.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("feedback_count"))
    total = facts.agg(F.count(F.lit(1))).first()[0]
    leaders = counts.orderBy(F.col("feedback_count").desc(),
                             F.col("CustomerID").asc_nulls_last()).limit(top)
    # The window covers the ``top`` leaders only.
    by_rank = Window.orderBy(F.col("feedback_count").desc(), F.col("CustomerID").asc_nulls_last())
    share = F.col("feedback_count") / F.lit(total)
    return leaders.select(
        F.row_number().over(by_rank).cast("int").alias("rank"), "CustomerID", "feedback_count",
        share.alias("share"),
        F.sum(share).over(by_rank.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_share"))


def product_sentiment_summary(facts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product: sentiment counts, net sentiment and mean rating."""
    rows = facts.select("ProductID", "ReviewID", "Rating").join(
        reviews.select("ReviewID", "Sentiment"), "ReviewID")
    pos, neg = count_equal("Sentiment", "positive"), count_equal("Sentiment", "negative")
    total = F.count(F.lit(1))
    return rows.groupBy("ProductID").agg(
        total.alias("total"), pos.alias("positive"),
        count_equal("Sentiment", "neutral").alias("neutral"), neg.alias("negative"),
        ((pos - neg) / total).alias("net_sentiment"), mean("Rating").alias("avg_rating"))


def category_quarter_rating_change(facts: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Mean rating per product category and calendar quarter, and its change from the
    immediately preceding quarter (NULL when that quarter has no feedback)."""
    rows = (facts.select("ProductID", "DateID", "Rating")
            .join(products.select("ProductID", "ProductCategory"), "ProductID")
            .join(dates.select("DateID", "Year", "Quarter"), "DateID"))
    quarterly = rows.groupBy("ProductCategory", "Year", "Quarter").agg(
        F.count(F.lit(1)).alias("feedback_count"), mean("Rating").alias("avg_rating"))
    index = F.col("Year") * 4 + F.col("Quarter")
    # One row per category and calendar quarter: a calendar-bounded window.
    prior = Window.partitionBy("ProductCategory").orderBy(index)
    prev_index = F.lag(index).over(prior)
    prev_avg = F.lag("avg_rating").over(prior)
    return quarterly.select(
        "ProductCategory", "Year", "Quarter", "feedback_count", "avg_rating",
        F.when(prev_index == index - 1, F.col("avg_rating") - prev_avg).alias("change"))


def sentiment_rating_matrix(facts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Facts per (stored sentiment, rating) pair, exposing labels that disagree with ratings."""
    rows = facts.select("ReviewID", "Rating").join(reviews.select("ReviewID", "Sentiment"), "ReviewID")
    return rows.groupBy("Sentiment", "Rating").agg(F.count(F.lit(1)).alias("n"))


def namesake_customers(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Names shared by several customer ids, and the facts those ids hold."""
    per_customer = facts.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID") \
        .agg(F.count(F.lit(1)).alias("n"))
    rows = customers.select("CustomerID", "FirstName", "LastName").join(per_customer, "CustomerID", "left")
    return (rows.groupBy("FirstName", "LastName")
            .agg(F.count("CustomerID").alias("n_customers"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows"))
            .where(F.col("n_customers") > 1))
