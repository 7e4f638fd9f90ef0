"""Every kind of check is seen failing on made-up bad rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlake.plans import quality
from cartlake.plans.models import ShopModels
from cartlake.schemas import STREAMING_ORDERS
from tests import golden


@pytest.fixture(scope="module")
def models(spark):
    orders = golden.raw_orders(spark).unionByName(golden.raw_orders(spark).where("order_id = 1")).unionByName(
        golden.raw_orders(spark).where("order_id = 4").withColumn("status", F.lit(" On-Hold ")))
    products = golden.raw_products(spark).unionByName(
        golden.raw_products(spark).where("product_id = 3").withColumn("product_id", F.lit(4).cast("bigint"))
        .withColumn("price", F.lit(-1.0)))
    customers = golden.raw_customers(spark).unionByName(
        golden.raw_customers(spark).where("customer_id = 'a-b-c'").withColumn("customer_id", F.lit("z"))
        .withColumn("gender", F.lit("Unspecified")))
    return ShopModels(orders, products, customers, as_of=golden.AS_OF)


def test_accepted_values_and_expression_fail(models):
    bad = {(r.table_name, r.column_name, r.value): r.occurrences for r in quality.check_accepted_values(models.table).collect()}
    assert bad == {("stg_orders", "status", "on-hold"): 1, ("stg_customers", "gender", "unspecified"): 1}
    failures = {(r.table_name, r.column_name): r.failures for r in quality.check_expression(models.table).collect()}
    assert failures[("stg_products", "price")] == 1 and failures[("dim_products", "list_price")] == 1
    assert failures[("fct_orders", "net_order_total")] == 0


def test_unique_and_duplicate_orders_fail(models):
    repeats = {(r.table_name, r.column_name, r.value): r.occurrences for r in quality.check_unique(models.table).collect()}
    assert repeats[("stg_orders", "order_id", "1")] == 2 and repeats[("fct_orders", "order_id", "4")] == 2
    dupes = {r.order_id: r.row_count for r in quality.check_duplicate_orders(models.fct_orders).collect()}
    assert dupes == {1: 2, 4: 2}


def test_revenue_reconciliation_fails_on_a_tampered_fact(models):
    tampered = models.fct_orders.withColumn(
        "net_order_total", F.when(F.col("order_id") == 2, F.col("net_order_total") + 0.5).otherwise(F.col("net_order_total")))
    rows = quality.check_revenue_reconciles(tampered, models.int_order_items).collect()
    assert [(r.order_id, r.net_order_total, r.calculated_total) for r in rows] == [(2, 13.5, 13.0)]
    assert rows[0].discrepancy == pytest.approx(0.5)
    assert quality.check_revenue_reconciles(models.fct_orders, models.int_order_items).count() == 0


def test_stream_amounts_fail(spark):
    now = dt.datetime(2026, 7, 1)
    rows = [("o1", "c", "1", 10.0, "pending", now, now), ("o2", "c", "1", 0.0, None, None, now),
            ("o3", "c", "1", -5.0, "cancelled", now, now)]
    stream = spark.createDataFrame(rows, STREAMING_ORDERS)
    assert sorted(r.order_id for r in quality.check_stream_amounts(stream).collect()) == ["o2", "o3"]
