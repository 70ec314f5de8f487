"""Products that the same customers like.

Pairs of products are counted customer by customer, which works as long as a customer likes few
products. An account that many people share may like most of them, and all its pairs would be
as many as the square of the catalogue. Such wide accounts are therefore never expanded: each product
carries the list of wide accounts that like it, products with the same list form a group, and only
the best ``k + 1`` of a group can become anyone's partner through those accounts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _likeness(both: Column, one: Column, other: Column) -> Column:
    return both / (one + other - both)


def _best(pairs: DataFrame, per: list[str], k: int) -> DataFrame:
    """The ``k`` most alike partners for each value of ``per``, with their ``rank``."""
    order = Window.partitionBy(*per).orderBy(F.col("likeness").desc(), "AlsoLikedID")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def also_liked(facts: DataFrame, k: int = 5, min_customers: int = 2, wide_from: int = 1000) -> DataFrame:
    """For each product the ``k`` others whose likers overlap most with its own: the shared share of all their likers.

    A customer likes a product that they rated 4 or 5 at least once. Pairs that fewer than
    ``min_customers`` like are left out. Returns ``ProductID``, ``rank``, ``AlsoLikedID``, ``both_liked``
    and ``likeness``. Accounts with more than ``wide_from`` liked products are counted without
    expanding their pairs; this changes the work, not the result.
    """
    checkpoint_root(facts.sparkSession)
    likes = (facts.where(F.col("Rating").isin(4, 5) & F.col("CustomerID").isNotNull() & F.col("ProductID").isNotNull())
             .select("CustomerID", "ProductID").distinct().checkpoint())
    wide = likes.groupBy("CustomerID").count().where(F.col("count") > wide_from).select("CustomerID", F.lit(True).alias("is_wide"))
    marked = likes.join(wide, "CustomerID", "left")
    products = marked.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("likers"), F.array_sort(F.collect_list(F.when(F.col("is_wide"), F.col("CustomerID")))).alias("accounts")).checkpoint()

    # Pairs with at least one ordinary customer in common: exact counts.
    narrow = marked.where("is_wide is null").select("CustomerID", "ProductID")
    pairs = (narrow.join(narrow.select("CustomerID", F.col("ProductID").alias("AlsoLikedID")), "CustomerID")
             .where("ProductID < AlsoLikedID").groupBy("ProductID", "AlsoLikedID").agg(F.count(F.lit(1)).alias("shared")))
    partners = products.select(F.col("ProductID").alias("AlsoLikedID"), F.col("likers").alias("other_likers"), F.col("accounts").alias("other_accounts"))
    counted = (pairs.join(products, "ProductID").join(partners, "AlsoLikedID")
               .withColumn("both_liked", F.col("shared") + F.size(F.array_intersect("accounts", "other_accounts")))
               .where(F.col("both_liked") >= min_customers)
               .withColumn("likeness", _likeness(F.col("both_liked"), F.col("likers"), F.col("other_likers"))))
    both_ways = F.explode(F.array(F.struct("ProductID", "AlsoLikedID"),
                                  F.struct(F.col("AlsoLikedID").alias("ProductID"), F.col("ProductID").alias("AlsoLikedID"))))
    counted = counted.select(both_ways.alias("pair"), "both_liked", "likeness").select("pair.*", "both_liked", "likeness")

    # Pairs through wide accounts: groups of products with equal accounts instead of products.
    members = Window.partitionBy("accounts").orderBy("likers", "ProductID")
    best_members = (products.where(F.size("accounts") >= min_customers).withColumn("place", F.row_number().over(members)).where(F.col("place") <= k + 1)
                    .select(F.col("accounts").alias("other_accounts"), F.col("ProductID").alias("AlsoLikedID"), F.col("likers").alias("other_likers")))
    group_accounts = products.select("accounts").distinct().select("accounts", F.explode("accounts").alias("account"))
    met = (group_accounts.join(group_accounts.withColumnRenamed("accounts", "other_accounts"), "account")
           .groupBy("accounts", "other_accounts").agg(F.count(F.lit(1)).alias("both_liked")).where(F.col("both_liked") >= min_customers))
    sizes = products.select("accounts", "likers").distinct()
    candidates = sizes.join(met, "accounts").join(best_members, "other_accounts").withColumn(
        "likeness", _likeness(F.col("both_liked"), F.col("likers"), F.col("other_likers")))
    # One more than k, as a product may be among the best of its own group.
    through_wide = (_best(candidates, ["accounts", "likers"], k + 1).join(products, ["accounts", "likers"])
                    .where("ProductID <> AlsoLikedID").select("ProductID", "AlsoLikedID", "both_liked", "likeness"))

    # A pair found both ways has its full count in the first.
    found = counted.union(through_wide).groupBy("ProductID", "AlsoLikedID").agg(F.max("both_liked").alias("both_liked"), F.max("likeness").alias("likeness"))
    return _best(found, ["ProductID"], k).select("ProductID", "rank", "AlsoLikedID", "both_liked", "likeness")
