"""Versioned tables, bronze loads and landing files."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from cartlake.plans import catalog
from cartlake.schemas import LANDED_FILES


def landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_FILES)


# Landed files made up for the test.
D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
CARTS_1 = json.dumps([{"id": 1, "userId": 5, "date": "2026-01-01T10:00:00.000000Z",
                       "products": [{"id": 3, "quantity": 2.0, "price": 1.5}]},
                      {"id": 2, "userId": None}], indent=2)
CARTS_2 = json.dumps([{"id": 3, "userId": 6, "products": None}], indent=2)
CUT_OFF = CARTS_1[:40]


def test_catalogue_upserts_equal_one_batch(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_products.parquet"))
    dates = sorted(r.run_date for r in raw.select("run_date").distinct().collect())
    chunks = [dates[i::4] for i in range(4)]
    state = None
    for chunk in chunks + chunks[:1]:  # a chunk landed again changes nothing
        state = catalog.upsert_product_catalog(state, raw.where(F.col("run_date").isin(chunk))).checkpoint()
    stepwise = catalog.catalogue_view(state)
    batch = catalog.merge_product_catalog(raw)
    assert stepwise.exceptAll(batch).count() == 0 and batch.exceptAll(stepwise).count() == 0


def test_order_upserts_equal_one_batch(spark, data_root):
    from cartlake.plans import current_orders
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_orders.parquet"))
    dates = sorted(r.run_date for r in raw.select("run_date").distinct().collect() if r.run_date)
    chunks = [dates[i::3] for i in range(3)]
    state = None
    for chunk in chunks[::-1] + chunks[:1]:  # out of order, and one chunk landed again
        state = current_orders.upsert_current_orders(state, raw.where(F.col("run_date").isin(chunk))).checkpoint()
    batch = current_orders.upsert_current_orders(None, raw.where(F.col("run_date").isNotNull())).select(*state.columns)
    assert state.count() and state.exceptAll(batch).count() == 0 and batch.exceptAll(state).count() == 0
