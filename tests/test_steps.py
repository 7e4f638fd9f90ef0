"""Single steps and models on small made-up carts with known results."""

import datetime as dt
import json
import os

import pytest

from cartlake import steps
from cartlake.plans import reports
from cartlake.plans.models import ShopModels
from cartlake.schemas import RAW_ORDERS
from tests import golden

# Made-up cart items with a nested id, text prices and an extreme price.
ITEMS = [{"id": 1, "quantity": 1, "price": "NaN", "total": 10.0},
         {"id": {"x": 1}, "quantity": 2, "price": "4.5", "total": [1]},
         {"id": 2, "quantity": 1, "price": 1e30, "total": 1e30}]


@pytest.fixture()
def folder(spark, scratch):
    when = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(1, 1, when, json.dumps(ITEMS), "shipped")], RAW_ORDERS).write.parquet(
        os.path.join(scratch, "raw_orders.parquet"))
    golden.raw_products(spark).write.parquet(os.path.join(scratch, "raw_products.parquet"))
    golden.raw_customers(spark).write.parquet(os.path.join(scratch, "raw_customers.parquet"))
    return scratch


def test_prices_that_are_no_numbers_read_as_null(spark, folder):
    got = {r.price_text: r.price for r in steps.safe_cast(spark, folder).collect()}
    assert got["NaN"] is None and got["4.5"] == 4.5 and 1e30 in got.values()


def test_nested_fields_read_as_null(spark, folder):
    got = {r.quantity: r for r in steps.json_scalar(spark, folder).where("quantity = '2'").collect()}["2"]
    assert got.id is None and got.total is None and got.price == "4.5"


def test_an_extreme_price_is_counted_in_every_total(spark, folder):
    m = ShopModels.from_folder(spark, folder, as_of=golden.AS_OF)
    order = m.fct_orders.collect()[0]
    assert order.total_line_items == 3 and order.gross_order_total == pytest.approx(1e30)
    mart = {r.product_category: r for r in m.mart_revenue_by_category.collect()}
    assert mart["groceries"].net_revenue == pytest.approx(1e30)
    assert mart["groceries"].pct_of_monthly_revenue == pytest.approx(100.0)


def test_published_models_report_their_rows(spark, folder):
    got = {r.name: (r.layer, r.kind, r.row_count) for r in steps.materialize_layers(spark, folder).collect()}
    assert got["stg_orders"] == ("silver", "view", 1) and got["int_order_items"] == ("silver", "view", 3)
    assert got["fct_orders"] == ("gold", "table", 1) and len(got) == 8
    assert spark.table("silver_stg_orders").count() == 1


def test_building_a_plan_runs_no_job(spark, folder):
    spark.sparkContext.setJobGroup("plans", "plans built in this test")
    try:
        # Reading a table's schema is a job of its own, so the tables are opened before.
        tables = [f(spark) for f in (golden.raw_orders, golden.raw_products, golden.raw_customers)]
        m = ShopModels(*tables, as_of=golden.AS_OF)
        built = [m.fct_orders, m.mart_revenue_by_category,
                 reports.revenue_by_age_band(m.dim_customers, m.fct_orders, m.stg_orders)]
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plans")
        assert all(df.count() for df in built)
        assert spark.sparkContext.statusTracker().getJobIdsForGroup("plans")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
