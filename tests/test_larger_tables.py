"""Jobs read costly inputs once and hold a bounded share of them, so that they keep pace with larger tables."""

import datetime as dt
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from cartlake import schemas, steps
from cartlake.plans import recommendations, reports

FACTS = "customer_id long, order_id long, order_date date, net_order_total double"


@pytest.fixture()
def counted_facts(spark):
    """Made-up order facts, and how many of their rows have been computed so far."""
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch

    orders = [(i % 50, i, dt.date(2025, 1, 1) + dt.timedelta(days=i * 7 % 500), float(i % 90)) for i in range(1000)]
    return spark.createDataFrame(orders, FACTS).mapInPandas(count, FACTS), made


def test_recommending_holds_few_scores_at_once():
    rng = np.random.default_rng(5)
    products, buyers = np.arange(3000), 4000
    best = recommendations._best_of_block(products, np.zeros((3000, 4), np.float32), rng.permutation(3000).astype(float), 10)
    batch = pd.DataFrame({"customer_id": np.arange(buyers), "factors": None, "bought": [np.array([i % 3000]) for i in range(buyers)]})
    tracemalloc.start()
    found = pd.concat(best(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 10 * buyers and peak < 100e6
    assert not (found["product"] == found["customer_id"] % 3000).any()


def test_cube_counts_without_repeating_shuffled_rows(spark):
    # Made-up lines: order 1 has two categories and landed again in another month.
    day, later = dt.date(2026, 1, 5), dt.date(2026, 2, 5)
    items = spark.createDataFrame([
        (1, 7, day, "shipped", "a", 2, 10.0), (1, 7, day, "shipped", "b", 1, 5.0), (1, 7, later, "shipped", "a", 2, 10.0),
        (2, 7, day, "cancelled", None, None, None), (3, 8, None, "shipped", "a", 1, 0.1)],
        "order_id long, user_id long, order_date date, status string, product_category string, quantity long, discounted_line_total double")
    orders = items.select("order_id", "user_id")
    cube = reports.revenue_cube(items, spark.createDataFrame([("7", "Norway")], "customer_id string, country string"), orders)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    rows = {(r.level, r.month_start, r.category, r.country): tuple(r)[5:] for r in cube.where("status_group is null").collect()}
    assert rows["total", None, None, None] == (3, 2, 6, 25.1)
    assert rows["category", None, "a", None] == (2, 2, 5, 20.1)
    assert rows["category", None, "unknown", None] == (1, 1, 0, 0.0)
    assert rows["month_start", None, None, None] == (1, 1, 1, 0.1)
    assert rows["month_start+country", dt.date(2026, 1, 1), None, "Norway"] == (2, 1, 3, 15.0)
    assert {r.level for r in cube.select("level").distinct().collect()} >= {"total", "month_start+category+country+status_group"}


def test_layers_expand_the_carts_once(spark, scratch):
    # Made-up carts, one of them without items.
    day = dt.date(2026, 1, 5)
    carts = [(day, i, 7, dt.datetime(2026, 1, 5), '[{"id": 1, "quantity": 2, "price": 3.5, "total": 7.0}, {"id": 2, "quantity": 1}]' if i else "[]", "shipped")
             for i in range(4)]
    run_date = T.StructField("run_date", T.DateType())
    for name, rows, schema in (("raw_orders", carts, schemas.RAW_ORDERS), ("raw_customers", [], schemas.RAW_CUSTOMERS),
                               ("raw_products", [(day, 1, "mug", 3.5, None, "kitchen", None)], schemas.RAW_PRODUCTS)):
        table = T.StructType([run_date, *schema.fields])
        spark.createDataFrame(rows, table).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    counts = {r.name: r.row_count for r in steps.materialize_layers(spark, scratch).collect()}
    assert (counts["int_order_items"], counts["fct_orders"], counts["mart_revenue_by_category"]) == (6, 4, 2)
    view = spark.table("silver_int_order_items")
    assert "from_json" not in view._jdf.queryExecution().executedPlan().toString() and view.count() == 6
