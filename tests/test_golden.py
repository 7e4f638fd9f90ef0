"""The hand-worked shop: models, NULL rules and the quality report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlake.plans import marts, quality
from cartlake.plans.models import ShopModels
from cartlake.schemas import STREAMING_ORDERS
from tests import golden


@pytest.fixture(scope="module")
def models(spark):
    return ShopModels(golden.raw_orders(spark), golden.raw_products(spark), golden.raw_customers(spark),
                      as_of=golden.AS_OF)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_line_items(models):
    rows = models.int_order_items.collect()
    assert sorted(r.discounted_line_total for r in rows) == [3.0, 5.5, 10.0, 16.5, 18.0]
    unknown = [r for r in rows if r.product_id == 99][0]
    assert unknown.product_category is None and unknown.product_title is None


def test_fct_orders(models):
    fct = by_key(models.fct_orders, "order_id")
    assert set(fct) == {1, 2, 3, 4}
    o1, o2, o3, o4 = fct[1], fct[2], fct[3], fct[4]
    assert (o1["order_day_of_week"], o1["status_group"], o1["total_line_items"], o1["total_quantity"]) == (5, "completed", 2, 3)
    assert (o1["gross_order_total"], o1["net_order_total"], o1["total_discount_amount"]) == (25.5, 23.5, 2.0)
    assert o1["customer_name"] == "Mary-Jane Smith"
    assert (o2["order_day_of_week"], o2["status_group"], o2["gross_order_total"], o2["net_order_total"]) == (7, "failed", 16.0, 13.0)
    assert (o3["order_day_of_week"], o3["status_group"], o3["net_order_total"], o3["customer_name"]) == (None, "in_progress", 16.5, None)
    assert o4["order_day_of_week"] == 1 and o4["status_group"] == "in_progress"
    assert all(o4[c] is None for c in ["total_line_items", "total_quantity", "gross_order_total", "net_order_total"])


def test_dim_products(models):
    dp = by_key(models.dim_products, "product_id")
    assert (dp[1]["orders_containing_product"], dp[1]["total_units_sold"], dp[1]["total_revenue"],
            dp[1]["avg_selling_price"], dp[1]["avg_discount_pct"]) == (2, 3, 28.0, 10.0, 5.0)
    assert (dp[2]["orders_containing_product"], dp[2]["total_units_sold"], dp[2]["total_revenue"],
            dp[2]["avg_selling_price"], dp[2]["avg_discount_pct"]) == (2, 5, 22.0, 5.5, 25.0)
    assert (dp[3]["orders_containing_product"], dp[3]["total_units_sold"], dp[3]["total_revenue"],
            dp[3]["avg_selling_price"], dp[3]["avg_discount_pct"]) == (0, 0, 0.0, None, None)
    assert dp[1]["category"] == "beauty" and dp[2]["category"] == "groceries"


def test_dim_customers(models):
    dc = by_key(models.dim_customers, "customer_id")
    assert set(dc) == {"1", "a-b-c"}
    c1 = dc["1"]
    assert (c1["full_name"], c1["age_years"], c1["days_since_registration"], c1["total_orders"]) == ("Mary-Jane Smith", 26, 365, 2)
    assert (c1["first_order_date"], c1["latest_order_date"]) == (dt.date(2026, 1, 15), dt.date(2026, 1, 31))
    assert c1["email"] == "mj@example.com" and c1["gender"] == "female"
    abc = dc["a-b-c"]
    assert (abc["full_name"], abc["age_years"], abc["days_since_registration"], abc["total_orders"]) == (None, 36, 25, 0)
    assert abc["first_order_date"] is None


def test_mart(models):
    rows = [r.asDict() for r in marts.sort_mart(models.mart_revenue_by_category).collect()]
    got = [(r["month_start"], r["product_category"], r["distinct_orders"], r["units_sold"], r["distinct_customers"],
            r["gross_revenue"], r["net_revenue"], r["total_discount"], r["avg_unit_price"], r["avg_discount_pct"],
            r["revenue_per_unit"], r["pct_of_monthly_revenue"]) for r in rows]
    jan = dt.date(2026, 1, 1)
    assert got == [
        (jan, "beauty", 2, 3, 1, 30.0, 28.0, 2.0, 10.0, 5.0, 9.33, 76.71),
        (jan, "groceries", 1, 1, 1, 5.5, 5.5, 0.0, 5.5, None, 5.5, 15.07),
        (jan, "unknown", 1, 3, 1, 6.0, 3.0, 3.0, 2.0, 50.0, 1.0, 8.22),
        (None, "groceries", 1, 4, 1, 22.0, 16.5, 5.5, 5.5, 25.0, 4.13, 100.0),
    ]


def test_quality_report_grades(spark, models):
    report = quality.quality_report(models.table, models.fct_orders, models.int_order_items,
                                    spark.createDataFrame([], STREAMING_ORDERS))
    rows = report.collect()
    assert len(rows) == 49
    results = {}
    for r in rows:
        results.setdefault(r.result, set()).add((r.check_type, r.table_name, r.column_name))
    assert results["fail"] == {
        ("not_null", "raw_orders", "user_id"), ("not_null", "raw_customers", "email"),
        ("unique", "raw_products", "product_id"), ("unique", "raw_customers", "customer_id"),
    }
    assert results["warn"] == {
        ("not_null", "fct_orders", "order_date"), ("not_null", "fct_orders", "net_order_total"),
        ("not_null", "mart_revenue_by_category", "month_start"),
    }
    assert len(results["pass"]) == 42


def test_shares_add_up_and_fact_matches_mart(models):
    mart = models.mart_revenue_by_category
    per_month = mart.groupBy("month_start").agg(F.sum("pct_of_monthly_revenue").alias("s")).collect()
    assert all(abs(r.s - 100) < 0.05 for r in per_month)
    fct_net = models.fct_orders.agg(F.sum("net_order_total")).collect()[0][0]
    mart_net = mart.agg(F.sum("net_revenue")).collect()[0][0]
    assert abs(fct_net - mart_net) < 1e-6
