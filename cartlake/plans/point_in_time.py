"""Order lines with the catalogue and buyer values that were valid when the order was placed.

The history of a product or buyer is one row: its changes, oldest first, in an
array.  A line then finds its values by an ordinary join on the key, whatever the
number of landings, and no line is compared with every version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.money import finite_or_null
from cartlake.functions.text import lower_text
from cartlake.operators.skew import hot_keys, join_dimension, join_small_dimension
from cartlake.plans.profile_history import daily_profiles
from cartlake.plans.staging import latest_products, priced_lines


def change_history(days: DataFrame, key: str, date: str, values: list[str]) -> DataFrame:
    """(key, history): the dates on which a key's values changed, with the new values.

    ``days`` holds at most one row per key and date, so neither the window nor
    an array grows beyond the number of dates.  NULL equals NULL.
    """
    by_date = Window.partitionBy(key).orderBy(date)
    now = F.struct(*values)
    before = F.lag(now).over(by_date)
    changes = days.withColumn("_changed", before.isNull() | ~now.eqNullSafe(before)).where("_changed")
    change = F.struct(F.col(date).alias("since"), *values)
    return changes.groupBy(key).agg(F.sort_array(F.collect_list(change)).alias("history"))


def valid_on(history: str, date: str) -> Column:
    """The newest change on or before ``date``; NULL if there is none or the date is NULL."""
    return F.try_element_at(F.filter(history, lambda change: change["since"] <= F.col(date)), F.lit(-1))


def point_in_time_order_lines(stg_orders: DataFrame, raw_products: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Every order line with list price, category, city and country as of its order date.

    Later landings change nothing in a line, and an order older than the first
    landing of its product or buyer has NULLs.
    """
    catalogue = latest_products(raw_products, ["product_id", "run_date"]).select(
        F.col("product_id").cast("bigint").alias("product_id"), "run_date",
        finite_or_null("price").alias("price"), lower_text("category").alias("category"))
    products = change_history(catalogue, "product_id", "run_date", ["price", "category"])
    buyers = change_history(daily_profiles(raw_customers), "customer_id", "run_date", ["city", "country"])
    buyer = F.col("user_id").cast("string").alias("customer_id")

    lines = priced_lines(stg_orders).select("order_id", "user_id", "order_date", "product_id", "quantity", "unit_price", buyer)
    listed = join_small_dimension(lines, products, ["product_id"]) \
        .withColumn("listed", valid_on("history", "order_date")).drop("history")
    located = join_dimension(listed, buyers, ["customer_id"], hot_keys(stg_orders.select(buyer))) \
        .withColumn("located", valid_on("history", "order_date"))
    return located.select(
        "order_id", "user_id", "order_date", "product_id", "quantity", "unit_price",
        F.col("listed.price").alias("list_price"), F.col("listed.category").alias("list_category"),
        F.col("located.city").alias("customer_city"), F.col("located.country").alias("customer_country"))
