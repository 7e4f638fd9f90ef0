"""Co-purchase counting over order baskets (Apriori, levels 1 to 3).

A basket is the set of distinct product ids of one order id, so repeated
lines and re-landed copies of an order count once.  Support counting is
level-wise: only products in at least ``min_orders`` baskets can be part of
a frequent pair, and only frequent pairs can be part of a frequent triple,
so each basket contributes combinations of its frequent members only.  All
counts are grouped aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs with both ids present."""
    return (
        items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )


def product_support(basket: DataFrame) -> DataFrame:
    """Baskets containing each product."""
    return basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


def _frequent_members(basket: DataFrame, support: DataFrame, min_orders: int) -> DataFrame:
    frequent = support.where(F.col("orders") >= min_orders).select("product_id")
    return basket.join(frequent, "product_id", "left_semi")


# Baskets with more frequent members than this are split over several tasks.
BIG_BASKET = 1000
BIG_BASKET_BUCKETS = 32


def basket_pairs(members: DataFrame, big_basket: int = BIG_BASKET, buckets: int = BIG_BASKET_BUCKETS) -> DataFrame:
    """(order_id, a, b) for products a < b of the same basket.

    A basket of k members has k(k-1)/2 pairs.  Baskets above ``big_basket``
    members are salted: their left-hand members are spread over ``buckets``
    salts and their right-hand members repeated per salt, so one huge basket
    is paired by many tasks instead of one.
    """
    sizes = members.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    big = sizes.where(F.col("_size") > big_basket).select("order_id", F.lit(True).alias("_big"))
    flagged = members.join(big, "order_id", "left")
    left = flagged.select(
        "order_id", F.col("product_id").alias("a"),
        F.when(F.col("_big"), F.pmod(F.monotonically_increasing_id(), F.lit(buckets))).otherwise(F.lit(0))
        .cast("int").alias("_salt"))
    right = flagged.select(
        "order_id", F.col("product_id").alias("b"),
        F.explode(F.when(F.col("_big"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))
        .alias("_salt"))
    return left.join(right, ["order_id", "_salt"]).where(F.col("a") < F.col("b")).select("order_id", "a", "b")


def co_purchase_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders."""
    basket = baskets(items)
    support = product_support(basket)
    members = _frequent_members(basket, support, min_orders)
    together = (
        basket_pairs(members).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    sa = support.select(F.col("product_id").alias("a"), F.col("orders").alias("orders_a"))
    sb = support.select(F.col("product_id").alias("b"), F.col("orders").alias("orders_b"))
    return together.join(sa, "a").join(sb, "b").select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders_together", "orders_a", "orders_b"
    )


def frequent_itemsets(items: DataFrame, min_orders: int, n_baskets: int) -> DataFrame:
    """Sets of 1 to 3 products contained in at least ``min_orders`` baskets.

    ``support`` is the share of the ``n_baskets`` non-empty baskets.
    """
    basket = baskets(items)
    support = product_support(basket)
    singles = support.where(F.col("orders") >= min_orders)
    members = basket.join(singles.select("product_id"), "product_id", "left_semi")
    pairs_in_orders = basket_pairs(members)
    pairs = (
        pairs_in_orders.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    frequent_pair_keys = pairs.select("a", "b")
    # Basket pairs whose pair is frequent; a triple a < b < c needs (a, b),
    # (a, c) and (b, c) all frequent.
    kept = pairs_in_orders.join(frequent_pair_keys, ["a", "b"], "left_semi")
    ab = kept.select("order_id", "a", "b")
    ac = kept.select("order_id", "a", F.col("b").alias("c"))
    triples_in_orders = ab.join(ac, ["order_id", "a"]).where(F.col("b") < F.col("c"))
    bc_keys = frequent_pair_keys.select(F.col("a").alias("b"), F.col("b").alias("c"))
    triples = (
        triples_in_orders.join(bc_keys, ["b", "c"], "left_semi")
        .groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    out = (
        singles.select(F.array("product_id").alias("items"), "orders")
        .unionByName(pairs.select(F.array("a", "b").alias("items"), "orders"))
        .unionByName(triples.select(F.array("a", "b", "c").alias("items"), "orders"))
    )
    return out.select(
        "items",
        F.size("items").cast("bigint").alias("set_size"),
        F.col("orders").cast("bigint").alias("orders"),
        (F.col("orders") / F.lit(n_baskets)).alias("support"),
    )
