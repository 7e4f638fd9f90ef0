"""Silver models: cleaned orders, catalogue and customers, and cart line items.

Each model is a pure function of its input DataFrames.  ``loaded_at`` is the
audit time of the run; by default Spark's ``current_timestamp()``, which is
one value for the whole query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions import cartjson
from cartlake.functions.dates import utc_date
from cartlake.functions.money import finite_or_null, round_money
from cartlake.functions.text import full_name, lower_text, title_case, trim_text
from cartlake.operators.relational import Sort, first_per_key
from cartlake.operators.skew import join_small_dimension


def _loaded_at(loaded_at: Column | None) -> Column:
    return (loaded_at if loaded_at is not None else F.current_timestamp()).alias("dbt_loaded_at")


def stg_orders(raw_orders: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Orders with both keys, UTC order date and normalised status.

    Repeated carts and exact copies are kept; the item text passes through.
    """
    return raw_orders.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull()).select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        utc_date("date").alias("order_date"),
        lower_text("status").alias("status"),
        F.col("products"),
        _loaded_at(loaded_at),
    )


def latest_products(raw_products: DataFrame, keys: list[str]) -> DataFrame:
    """One landed catalogue row per key: the latest landing.

    Among rows of one run date the first by title, category, description,
    image and price (ascending, NULLs last) wins.
    """
    keyed = raw_products.where(F.col("product_id").isNotNull()).select(
        "product_id", "run_date", "title", "category", "description", "image", "price"
    )
    return first_per_key(
        keyed,
        keys,
        [Sort("run_date", descending=True)] + [Sort(c) for c in ("title", "category", "description", "image", "price")],
    )


def stg_products(raw_products: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """One cleaned row per product id: its latest landing.

    Non-finite prices become NULL; negative and zero prices stay.
    """
    return latest_products(raw_products, ["product_id"]).select(
        F.col("product_id").cast("bigint").alias("product_id"),
        trim_text("title").alias("title"),
        lower_text("category").alias("category"),
        trim_text("description").alias("description"),
        F.col("image").alias("image_url"),
        finite_or_null("price").alias("price"),
        _loaded_at(loaded_at),
    )


CUSTOMER_TIE_BREAK = ["first_name", "last_name", "email", "phone", "gender", "date_of_birth", "city", "country"]


def latest_profiles(raw_customers: DataFrame, keys: list[str]) -> DataFrame:
    """One landed profile row per key: the latest registered.

    Rows without id or email are dropped first.  Ties on registration time go
    to the later run date, then to the first by the remaining raw columns.
    """
    keyed = raw_customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull()).select(
        "customer_id", "registered_at", "run_date", *CUSTOMER_TIE_BREAK
    )
    return first_per_key(
        keyed, keys,
        [Sort("registered_at", descending=True), Sort("run_date", descending=True)]
        + [Sort(c) for c in CUSTOMER_TIE_BREAK],
    )


def clean_profile() -> dict[str, Column]:
    """The cleaned values of a landed profile's columns."""
    return {
        "first_name": title_case("first_name"),
        "last_name": title_case("last_name"),
        "email": lower_text("email"),
        "phone": trim_text("phone"),
        "gender": lower_text("gender"),
        "date_of_birth": utc_date("date_of_birth"),
        "city": title_case("city"),
        "country": title_case("country"),
    }


def stg_customers(raw_customers: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """One cleaned row per customer id: the latest registered."""
    c = clean_profile()
    return latest_profiles(raw_customers, ["customer_id"]).select(
        F.col("customer_id"),
        c["first_name"].alias("first_name"),
        c["last_name"].alias("last_name"),
        full_name(c["first_name"], c["last_name"]).alias("full_name"),
        *[c[name].alias(name) for name in ("email", "phone", "gender", "date_of_birth", "city", "country")],
        F.col("registered_at"),
        _loaded_at(loaded_at),
    )


ORDER_COLUMNS = ("order_id", "user_id", "order_date", "status")


def cart_elements(stg_orders_df: DataFrame, keep: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per element of each order's item array: the columns ``keep`` and the typed fields.

    ``bad`` marks elements whose id or quantity is a scalar that is not an
    integer; such elements are quarantined instead of becoming lines.
    """
    return stg_orders_df.select(
        *keep, F.explode(cartjson.typed_items("products")).alias("item"),
    ).select(*keep, "item.*")


def priced_lines(stg_orders_df: DataFrame, keep: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Every cart's good items with their discounted total: price * quantity *
    (1 - discount / 100), rounded to cents, a NULL discount counting as 0."""
    discounted = round_money(
        F.col("unit_price") * F.col("quantity") * (F.lit(1) - F.coalesce(F.col("discount_pct"), F.lit(0.0)) / 100)
    )
    return cart_elements(stg_orders_df, keep).where(~F.col("bad")).withColumn("discounted_line_total", discounted)


def int_order_items(stg_orders_df: DataFrame, stg_products_df: DataFrame) -> DataFrame:
    """Priced line items of every cart with the catalogue title and category.

    A repeated product stays as separate lines; items of products missing
    from the catalogue keep NULL title and category.
    """
    catalogue = stg_products_df.select(
        "product_id", F.col("title").alias("product_title"), F.col("category").alias("product_category")
    )
    # Counting the best sellers would parse the item text twice, so all products are spread.
    return join_small_dimension(priced_lines(stg_orders_df), catalogue, ["product_id"]).select(
        "order_id", "user_id", "order_date", "status", "product_id", "product_title", "product_category",
        "quantity", "unit_price", "discount_pct", "line_total",
        "discounted_line_total",
    )


def quarantine_bad_cart_items(stg_orders_df: DataFrame) -> DataFrame:
    """Cart problems: elements with a non-integer id or quantity, and item
    texts that are neither NULL, the JSON null, nor (once unwrapped) an array."""
    bad_elements = cart_elements(stg_orders_df).where(F.col("bad")).select(
        "order_id", F.lit("bad_integer").alias("reason"), "element"
    )
    not_array = stg_orders_df.where(
        F.col("products").isNotNull()
        & ~cartjson.is_json_null("products")
        & cartjson.array_text("products").isNull()
    ).select("order_id", F.lit("not_array").alias("reason"), F.lit(None).cast("string").alias("element"))
    return bad_elements.unionByName(not_array)
