"""One current row per order, kept by upserting landed carts into a stored table.

A cart that lands again replaces its earlier version, so it counts once.  The
stored state keeps, per order, its surviving row as landed and its first and
last run date: landing a date again changes nothing, and upserting dates one
by one, in any order, equals upserting them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.relational import Sort, first_per_key
from cartlake.plans import marts, staging

CART = ["user_id", "date", "status", "products"]


def upsert_current_orders(stored: DataFrame | None, landed: DataFrame) -> DataFrame:
    """The new state after upserting landed carts; carts without a key are ignored.

    The latest run date wins; within a day the first by user id, time, status
    and item text, NULLs last.
    """
    rows = landed.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "order_id", "run_date", *CART, F.col("run_date").alias("first_run_date"))
    if stored is not None:
        rows = rows.unionByName(stored.withColumnRenamed("last_run_date", "run_date"))
    latest = first_per_key(rows.drop("first_run_date"), ["order_id"],
                           [Sort("run_date", descending=True)] + [Sort(c) for c in CART])
    first = rows.groupBy("order_id").agg(F.min("first_run_date").alias("first_run_date"))
    return latest.withColumnRenamed("run_date", "last_run_date").join(first, "order_id")


def current_orders(state: DataFrame) -> DataFrame:
    """The state's orders, cleaned, with the totals of their own items (NULL without items)."""
    orders = staging.stg_orders(state).select("order_id", "user_id", "order_date", "status")
    totals = marts.order_totals(staging.priced_lines(staging.stg_orders(state))).select(
        "order_id", "total_line_items", "total_quantity", "net_order_total")
    dates = state.select("order_id", "first_run_date", "last_run_date")
    return orders.join(totals, "order_id", "left").join(dates, "order_id")
