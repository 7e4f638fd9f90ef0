"""Gold models: customer and product dimensions, order fact, category mart.

Aggregates are computed per key first and then left-joined to their entity
(aggregate before join), so each join sees one row per key on the rollup
side.  Money is summed exactly and rounded to cents afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.dates import age_years, date_parts, days_since, month_start
from cartlake.functions.money import exact_mean, exact_sum, round_money, safe_ratio
from cartlake.functions.status import status_group
from cartlake.operators.relational import attach_rollup, share_of_partition
from cartlake.operators.skew import hot_keys, join_dimension


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The reporting date as a column: the given date, else today (UTC)."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def customer_order_stats(stg_orders_df: DataFrame) -> DataFrame:
    """Distinct orders and first and latest order date per buyer id text."""
    return stg_orders_df.groupBy(F.col("user_id").cast("string").alias("customer_id")).agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("latest_order_date"),
    )


def dim_customers(stg_customers_df: DataFrame, stg_orders_df: DataFrame, as_of=None,
                  loaded_at: Column | None = None) -> DataFrame:
    """Customer profile with age, tenure and order statistics."""
    today = as_of_date(as_of)
    joined = attach_rollup(stg_customers_df.drop("dbt_loaded_at"), customer_order_stats(stg_orders_df), ["customer_id"])
    return joined.select(
        "customer_id", "first_name", "last_name", "full_name", "email", "phone", "gender", "date_of_birth",
        age_years("date_of_birth", today).alias("age_years"),
        "city", "country", "registered_at",
        days_since("registered_at", today).alias("days_since_registration"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "first_order_date", "latest_order_date",
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("dbt_loaded_at"),
    )


def product_sales_stats(items: DataFrame) -> DataFrame:
    """Orders, units, net revenue and mean price and discount per product.

    Means are per line (not weighted by quantity) over non-NULL values.
    """
    return items.groupBy("product_id").agg(
        F.countDistinct("order_id").alias("orders_containing_product"),
        F.sum("quantity").alias("total_units_sold"),
        round_money(exact_sum("discounted_line_total")).alias("total_revenue"),
        round_money(exact_mean("unit_price")).alias("avg_selling_price"),
        round_money(exact_mean("discount_pct")).alias("avg_discount_pct"),
    )


def dim_products(stg_products_df: DataFrame, items: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Catalogue attributes with sales totals; unsold products show zeros."""
    joined = attach_rollup(stg_products_df.drop("dbt_loaded_at"), product_sales_stats(items), ["product_id"])
    return joined.select(
        "product_id", "title", "category", "description", "image_url",
        F.col("price").alias("list_price"),
        F.coalesce(F.col("orders_containing_product"), F.lit(0)).cast("bigint").alias("orders_containing_product"),
        F.coalesce(F.col("total_units_sold"), F.lit(0)).cast("bigint").alias("total_units_sold"),
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        "avg_selling_price", "avg_discount_pct",
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("dbt_loaded_at"),
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Line count, quantity and gross, net and discount totals per order id.

    The discount is the rounded difference of the two exact sums.
    """
    gross = exact_sum("line_total")
    net = exact_sum("discounted_line_total")
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_line_items"),
        F.sum("quantity").alias("total_quantity"),
        round_money(gross).alias("gross_order_total"),
        round_money(net).alias("net_order_total"),
        round_money(gross - net).alias("total_discount_amount"),
    )


def fct_orders(stg_orders_df: DataFrame, items: DataFrame, dim_customers_df: DataFrame) -> DataFrame:
    """One row per silver order row with calendar parts, status group, line
    totals (NULL without lines) and the buyer's name and place.

    The buyer join matches the decimal text of the integer user id.  Buyers
    (and re-landed carts) holding a large share of the rows are spread over
    many tasks (``cartlake.operators.skew``).
    """
    parts = date_parts("order_date")
    orders = stg_orders_df.select(
        "order_id",
        F.col("user_id").alias("customer_id"),
        F.col("user_id").cast("string").alias("customer_id_str"),
        "order_date",
        parts["year"].alias("order_year"),
        parts["month"].alias("order_month"),
        parts["day_of_week"].alias("order_day_of_week"),
        "status",
        status_group("status").alias("status_group"),
    )
    buyers = dim_customers_df.select(
        F.col("customer_id").alias("customer_id_str"),
        F.col("full_name").alias("customer_name"),
        F.col("city").alias("customer_city"),
        F.col("country").alias("customer_country"),
    )
    hot_buyers = hot_keys(orders.select("customer_id_str"))
    with_buyer = join_dimension(orders, buyers, ["customer_id_str"], hot_buyers)
    # A cart landed very many times would make its order id hot as well.
    hot_orders = hot_keys(orders.select("order_id"))
    return join_dimension(with_buyer, order_totals(items), ["order_id"], hot_orders).select(
        "order_id", "customer_id", "customer_id_str", "order_date", "order_year", "order_month",
        "order_day_of_week", "status", "status_group", "total_line_items", "total_quantity",
        "gross_order_total", "net_order_total", "total_discount_amount",
        "customer_name", "customer_city", "customer_country",
    )


def monthly_category_stats(items: DataFrame) -> DataFrame:
    """Orders, buyers, units, revenue and means per month and category."""
    gross = exact_sum("line_total")
    net = exact_sum("discounted_line_total")
    units = F.sum("quantity")
    keyed = items.select(
        month_start("order_date").alias("month_start"),
        F.year("order_date").cast("bigint").alias("year"),
        F.month("order_date").cast("bigint").alias("month"),
        F.coalesce(F.col("product_category"), F.lit("unknown")).alias("product_category"),
        "order_id", "user_id", "quantity", "line_total", "discounted_line_total", "unit_price", "discount_pct",
    )
    return keyed.groupBy("month_start", "year", "month", "product_category").agg(
        F.countDistinct("order_id").alias("distinct_orders"),
        units.alias("units_sold"),
        F.countDistinct("user_id").alias("distinct_customers"),
        round_money(gross).alias("gross_revenue"),
        round_money(net).alias("net_revenue"),
        round_money(gross - net).alias("total_discount"),
        round_money(exact_mean("unit_price")).alias("avg_unit_price"),
        round_money(exact_mean("discount_pct")).alias("avg_discount_pct"),
        round_money(safe_ratio(net, F.nullif(units, F.lit(0)))).alias("revenue_per_unit"),
    )


def mart_revenue_by_category(items: DataFrame) -> DataFrame:
    """Monthly revenue per category with the category's share of its month.

    The share uses the rounded net revenue; the window runs over the already
    aggregated rows (one per month and category), never over line items.
    """
    stats = monthly_category_stats(items)
    return stats.select(
        "month_start", "year", "month", "product_category", "distinct_orders", "units_sold",
        "distinct_customers", "gross_revenue", "net_revenue", "total_discount", "avg_unit_price",
        "avg_discount_pct", "revenue_per_unit",
        round_money(share_of_partition("net_revenue", ["month_start"])).alias("pct_of_monthly_revenue"),
    )


def sort_mart(mart: DataFrame) -> DataFrame:
    """Newest month first, then highest net revenue; NULLs last."""
    return mart.orderBy(F.col("month_start").desc_nulls_last(), F.col("net_revenue").desc_nulls_last())
