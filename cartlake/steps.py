"""Single steps of the pipeline, each runnable on its own over the tables.

Each function applies one building block (a cleaning function, a join, an
aggregate, a parse) to the landing tables of a folder and returns its output
next to its input columns, so a data engineer can inspect exactly what one
step does to real rows.  Signature: ``step(spark, folder) -> DataFrame``.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions import cartjson, dates, money, text
from cartlake.functions import status as statuses
from cartlake.operators.skew import hot_keys, join_dimension
from cartlake.plans import marts, staging
from cartlake.plans.models import ShopModels
from cartlake.session import work_dir
from cartlake.sources import landing
from cartlake.sources.tables import Tables
from cartlake.streaming import jobs as stream_jobs
from cartlake.streaming.messages import accepted_events, parse_order_messages

MESSAGES = "order_messages.parquet"


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _m(spark: SparkSession, base_dir: str) -> ShopModels:
    return ShopModels.from_folder(spark, base_dir)


# Sources -----------------------------------------------------------------------------

def read_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every good file as JSON Lines, then read the current records back."""
    root = work_dir(spark, "landing")
    landing.land_daily_files(_t(spark, base_dir).landed_files, root)
    return landing.read_landed_records(spark, root)


def _all_records(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    files = _t(spark, base_dir).landed_files.where(F.col("entity") == entity)
    return files.select("run_date", F.explode(landing.body_items("body")).alias("json"))


def normalize_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed cart record as a bronze order row (renames, item text, status)."""
    records = _all_records(spark, base_dir, "orders")
    return landing.normalize_orders(records)


def normalize_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed catalogue record as a bronze product row (rating dropped)."""
    return landing.normalize_products(_all_records(spark, base_dir, "products"))


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed customer record conformed to the declared bronze schema."""
    return landing.normalize_customers(_all_records(spark, base_dir, "customers"))


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bronze orders table, read by name."""
    return _t(spark, base_dir).raw_orders


def materialize_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver models published as views named ``silver_*``, gold models stored as
    tables in a ``gold`` folder; the rows that each then holds.

    The view of the line items reads them from storage, as two gold models do.
    """
    m = _m(spark, base_dir).store(work_dir(spark, "silver"), ["int_order_items"])
    published = []
    for name in ["stg_orders", "stg_products", "stg_customers", "int_order_items"]:
        m.table(name).createOrReplaceTempView(f"silver_{name}")
        published.append((name, "silver", "view", spark.table(f"silver_{name}")))
    gold = ["dim_customers", "dim_products", "fct_orders", "mart_revenue_by_category"]
    m.store(work_dir(spark, "gold"), gold)
    published += [(name, "gold", "table", m.table(name)) for name in gold]
    counts = [table.agg(F.lit(name).alias("name"), F.lit(layer).alias("layer"), F.lit(kind).alias("kind"),
                        F.count(F.lit(1)).alias("row_count")) for name, layer, kind, table in published]
    return functools.reduce(DataFrame.unionByName, counts)


# Projections and predicates -------------------------------------------------------------

def project_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue columns selected and renamed as the product dimension names them."""
    return _t(spark, base_dir).raw_products.select(
        "product_id", "title", F.col("image").alias("image_url"), F.col("price").alias("list_price"))


def drop_null_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze orders that have both an order id and a buyer id."""
    raw = _t(spark, base_dir).raw_orders
    return raw.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())


def filter_predicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order facts kept by a compound predicate under three-valued logic:
    dated, net total between 0 and 100 (NULL fails), or a failed order."""
    fct = _m(spark, base_dir).fct_orders
    keep = (F.col("order_date").isNotNull() & F.col("net_order_total").between(0, 100)) | (
        F.col("status_group") == "failed")
    return fct.where(keep)


def status_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each silver order's status with its outcome group."""
    return _m(spark, base_dir).stg_orders.select("order_id", "status", statuses.status_group("status").alias("status_group"))


def strict_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze orders with ids cast to integers and the cart time to a UTC date;
    a value that cannot be cast fails the query (ANSI casts)."""
    raw = _t(spark, base_dir).raw_orders
    return raw.select(F.col("order_id").cast("bigint"), F.col("user_id").cast("string").alias("user_id_text"),
                      F.col("date").cast("date").alias("order_date"))


def safe_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart item prices read as numbers; text that is not a number becomes NULL."""
    items = staging.cart_elements(_m(spark, base_dir).stg_orders)
    price_text = F.from_json("element", cartjson.ITEM_FIELDS)["price"]
    return items.select("order_id", "element", price_text.alias("price_text"),
                        cartjson.number_value(price_text).alias("price"))


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items with NULL discount read as 0 and NULL category as 'unknown'."""
    items = _m(spark, base_dir).int_order_items
    return items.select("order_id", "product_id", "discount_pct", "product_category",
                        F.coalesce("discount_pct", F.lit(0.0)).alias("discount_or_zero"),
                        F.coalesce("product_category", F.lit("unknown")).alias("category_or_unknown"))


# Joins ---------------------------------------------------------------------------------

def explode_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of every cart's item array, typed, with the bad flag."""
    return staging.cart_elements(_m(spark, base_dir).stg_orders)


def join_on_cast_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver orders joined to silver customers on the buyer id's decimal text."""
    m = _m(spark, base_dir)
    orders = m.stg_orders.select("order_id", "user_id", F.col("user_id").cast("string").alias("customer_id"))
    people = m.stg_customers.select("customer_id", "full_name", F.col("customer_id").alias("profile_id"))
    joined = join_dimension(orders, people, ["customer_id"], hot_keys(orders.select("customer_id")))
    return joined.select("order_id", "user_id", F.col("profile_id").alias("customer_id"), "full_name")


# Aggregates ----------------------------------------------------------------------------

def customer_order_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and first and latest order date per buyer id text."""
    return marts.customer_order_stats(_m(spark, base_dir).stg_orders)


def product_sales_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units, revenue and mean price and discount per product."""
    return marts.product_sales_stats(_m(spark, base_dir).int_order_items)


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count, quantity and gross, net and discount totals per order id."""
    return marts.order_totals(_m(spark, base_dir).int_order_items)


def monthly_category_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart's measures per month and category, before shares."""
    return marts.monthly_category_stats(_m(spark, base_dir).int_order_items)


def share_of_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of its month's net revenue."""
    mart = _m(spark, base_dir).mart_revenue_by_category
    return mart.select("month_start", "product_category", "net_revenue", "pct_of_monthly_revenue")


# Scalar functions -----------------------------------------------------------------------

def trim_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue titles with Unicode white space removed at both ends."""
    return _t(spark, base_dir).raw_products.select("product_id", "title", text.trim_text("title").alias("trimmed"))


def lower_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order statuses trimmed and lower-cased."""
    return _t(spark, base_dir).raw_orders.select("order_id", "status", text.lower_text("status").alias("normalised"))


def title_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer names and places in title case."""
    raw = _t(spark, base_dir).raw_customers
    return raw.select("customer_id", "first_name", "last_name", "city",
                      text.title_case("first_name").alias("first_titled"),
                      text.title_case("last_name").alias("last_titled"),
                      text.title_case("city").alias("city_titled"))


def full_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer full names; NULL when either part is NULL."""
    sc = _m(spark, base_dir).stg_customers
    return sc.select("customer_id", "first_name", "last_name", text.full_name("first_name", "last_name").alias("full_name"))


def timestamp_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart times and their UTC calendar dates."""
    return _t(spark, base_dir).raw_orders.select("order_id", "date", dates.utc_date("date").alias("order_date"))


def date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, month and weekday (Sunday 1) of every order date."""
    so = _m(spark, base_dir).stg_orders
    parts = dates.date_parts("order_date")
    return so.select("order_id", "order_date", parts["year"].alias("year"), parts["month"].alias("month"),
                     parts["day_of_week"].alias("day_of_week"))


def month_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items' order dates and the first day of their month."""
    items = _m(spark, base_dir).int_order_items
    return items.select("order_id", "order_date", dates.month_start("order_date").alias("month_start"))


def age_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers' ages today as year boundaries crossed since birth."""
    sc = _m(spark, base_dir).stg_customers
    return sc.select("customer_id", "date_of_birth", dates.age_years("date_of_birth", F.current_date()).alias("age_years"))


def days_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each customer's registration date to today."""
    sc = _m(spark, base_dir).stg_customers
    return sc.select("customer_id", "registered_at",
                     dates.days_since("registered_at", F.current_date()).alias("days_since_registration"))


def audit_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run's load time and date stamped on every silver order row (one value per run)."""
    so = _m(spark, base_dir).stg_orders
    return so.select("order_id", "dbt_loaded_at", F.current_date().alias("run_date"))


def discounted_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's price, quantity and discount with its rounded discounted total."""
    items = _m(spark, base_dir).int_order_items
    return items.select("order_id", "product_id", "unit_price", "quantity", "discount_pct", "discounted_line_total")


def round_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines' unrounded discounted totals and the cents they round to."""
    items = _m(spark, base_dir).int_order_items
    raw = F.col("unit_price") * F.col("quantity") * (F.lit(1) - F.coalesce("discount_pct", F.lit(0.0)) / 100)
    return items.select("order_id", "product_id", raw.alias("unrounded"), money.round_money(raw).alias("rounded"))


def json_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's item text and the item texts of its array (NULL unless an array)."""
    so = _m(spark, base_dir).stg_orders
    return so.select("order_id", "products", cartjson.item_array("products").alias("items"))


def json_scalar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cart element's scalar fields read as text; NULL when absent or nested."""
    items = staging.cart_elements(_m(spark, base_dir).stg_orders)
    f = F.from_json("element", cartjson.ITEM_FIELDS)
    return items.select("order_id", "element", *[
        cartjson.scalar_text(f[name], F.col("element"), name).alias(name) for name in ("id", "quantity", "price", "total", "discountPercentage")])


def json_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order facts serialised as JSON objects, one per row."""
    fct = _m(spark, base_dir).fct_orders
    return fct.select("order_id", F.to_json(F.struct(*fct.columns)).alias("json"))


def safe_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue per unit of each mart row; NULL when no units were sold."""
    mart = _m(spark, base_dir).mart_revenue_by_category
    return mart.select("month_start", "product_category", "net_revenue", "units_sold",
                       money.safe_ratio("net_revenue", "units_sold").alias("revenue_per_unit"))


def abs_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's stored net total against the sum of its lines, as an absolute gap."""
    m = _m(spark, base_dir)
    lines = m.int_order_items.groupBy("order_id").agg(
        money.round_money(money.exact_sum("discounted_line_total")).alias("calculated_total"))
    fct = m.fct_orders.select("order_id", "net_order_total").join(lines, "order_id")
    return fct.withColumn("gap", F.abs(F.col("net_order_total") - F.col("calculated_total")))


# Stream steps ----------------------------------------------------------------------------

def _stream_to_table(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    root = work_dir(spark, name)
    running = build(stream_jobs.message_stream(spark, base_dir, MESSAGES))
    stream_jobs.start_to_table(running, os.path.join(root, "table"), os.path.join(root, "checkpoint"),
                               output_mode="append").awaitTermination()
    return stream_jobs.read_stream_table(spark, os.path.join(root, "table"), running.schema)


def stream_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw message stream copied as it arrives (id, publish time, bytes)."""
    return _stream_to_table(spark, base_dir, "stream_read", lambda s: s)


def stream_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every streamed message parsed: its refusal reason (NULL if accepted) and fields."""
    return _stream_to_table(spark, base_dir, "stream_parse", lambda s: parse_order_messages(s).drop("data"))


def stream_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted streamed events with their processing time stamped as ingested_at."""
    return _stream_to_table(spark, base_dir, "stream_stamp",
                            lambda s: accepted_events(parse_order_messages(s), keep_message=True))

