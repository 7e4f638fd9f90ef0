"""One run date's full refresh: bronze loads, models, checks.

Steps run in a fixed order.  A failed bronze load raises before anything
after it runs; tables written earlier keep their new content and every table
not yet written keeps its previous version.  Silver models are published as
temporary views over the stored bronze tables, gold models are stored as
tables and the quality report reads the stored gold tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.plans import marts, quality
from cartlake.plans.models import ShopModels
from cartlake.schemas import STREAMING_ORDERS
from cartlake.sources import landing, sinks

SILVER = ["stg_orders", "stg_products", "stg_customers", "int_order_items"]
GOLD = ["dim_customers", "dim_products", "fct_orders", "mart_revenue_by_category"]


def run_daily_refresh(spark: SparkSession, landed_files: DataFrame, run_date, warehouse: str,
                      as_of=None, streaming_orders: DataFrame | None = None) -> DataFrame:
    """Refresh every table for ``run_date``; returns (table_name, row_count)."""
    counts: list[tuple[str, int]] = []
    bronze = {}
    for entity in landing.BRONZE_ORDER:
        stored, n = landing.load_bronze(landed_files, entity, run_date, os.path.join(warehouse, f"raw_{entity}"))
        bronze[entity] = stored.withColumn("run_date", F.lit(str(run_date)).cast("date"))
        counts.append((f"raw_{entity}", n))

    models = ShopModels(bronze["orders"], bronze["products"], bronze["customers"], as_of=as_of or run_date)
    # Line items feed three gold models and two checks: keep them for the run.
    models.__dict__["int_order_items"] = models.int_order_items.persist()
    for name in SILVER:
        view = models.table(name)
        view.createOrReplaceTempView(name)
        counts.append((name, view.count()))

    stored_gold: dict[str, DataFrame] = {}
    for name in GOLD:
        if name == "fct_orders":
            # The fact reads the stored customer dimension.
            df = marts.fct_orders(models.stg_orders, models.int_order_items, stored_gold["dim_customers"])
        else:
            df = models.table(name)
        stored_gold[name] = sinks.store_table(df, os.path.join(warehouse, name))
        counts.append((name, stored_gold[name].count()))

    stream = streaming_orders if streaming_orders is not None else spark.createDataFrame([], STREAMING_ORDERS)
    def lookup(name: str) -> DataFrame:
        return stored_gold[name] if name in stored_gold else models.table(name)

    report = quality.quality_report(lookup, stored_gold["fct_orders"], models.int_order_items, stream)
    stored_report = sinks.store_table(report, os.path.join(warehouse, "quality_report"))
    counts.append(("quality_report", stored_report.count()))
    models.int_order_items.unpersist()
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
