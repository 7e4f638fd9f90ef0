"""The silver and gold models of one set of bronze tables, built lazily.

``ShopModels`` wires the model functions together so every report reads the
same silver and gold DataFrames.  Nothing runs until an action; Catalyst
optimises each report's plan end to end (column pruning reaches the Parquet
scans, filters are pushed down).
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.plans import marts, staging
from cartlake.sources import sinks
from cartlake.sources.tables import Tables


class ShopModels:
    def __init__(self, raw_orders: DataFrame, raw_products: DataFrame, raw_customers: DataFrame,
                 as_of=None, loaded_at: Column | None = None):
        self.raw_orders = raw_orders
        self.raw_products = raw_products
        self.raw_customers = raw_customers
        self.as_of = as_of
        self.loaded_at = loaded_at if loaded_at is not None else F.current_timestamp()

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str, as_of=None) -> "ShopModels":
        t = Tables(spark, base_dir)
        return cls(t.raw_orders, t.raw_products, t.raw_customers, as_of=as_of)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw_orders, self.loaded_at)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw_products, self.loaded_at)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw_customers, self.loaded_at)

    @cached_property
    def int_order_items(self) -> DataFrame:
        return staging.int_order_items(self.stg_orders, self.stg_products)

    @cached_property
    def quarantine(self) -> DataFrame:
        return staging.quarantine_bad_cart_items(self.stg_orders)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.stg_orders, self.as_of, self.loaded_at)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.int_order_items, self.loaded_at)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.int_order_items, self.dim_customers)

    @cached_property
    def mart_revenue_by_category(self) -> DataFrame:
        return marts.mart_revenue_by_category(self.int_order_items)

    def table(self, name: str) -> DataFrame:
        """A bronze table or model by its name."""
        return getattr(self, name)

    BUILD_ORDER = ["stg_orders", "stg_products", "stg_customers", "int_order_items", "quarantine",
                   "dim_customers", "dim_products", "fct_orders", "mart_revenue_by_category"]
    # The models the checks read: every one but the quarantine.
    CHECKED = [n for n in BUILD_ORDER if n != "quarantine"]

    def store(self, root: str, names: list[str] | None = None) -> "ShopModels":
        """Build the named models (default: all the checked ones) once each and
        store them as tables under ``root``; later reads, including downstream models, use
        the stored tables instead of recomputing their inputs.  This also
        cuts the lineage, so a lost executor never recomputes from raw JSON.
        """
        wanted = set(names or self.CHECKED)
        for name in self.BUILD_ORDER:
            if name in wanted:
                self.__dict__[name] = sinks.store_table(getattr(self, name), os.path.join(root, name))
        return self
