"""A small hand-worked shop, made up for the tests, with known model outputs."""

import datetime as dt
import json

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from cartlake import schemas

RUN_DATE = dt.date(2026, 4, 26)
AS_OF = "2026-04-26"


def _with_run_date(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("run_date", T.DateType())] + schema.fields)


def _items(*rows, double_encoded=False):
    out = []
    for pid, qty, price, total, disc in rows:
        item = {"id": pid, "quantity": qty, "price": price, "total": total}
        if disc is not None:
            item["discountPercentage"] = disc
        out.append(item)
    text = json.dumps(out)
    return json.dumps(text) if double_encoded else text


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc) if text else None


def raw_orders(spark: SparkSession):
    rows = [
        (1, 1, ts("2026-01-15 10:00:00"), _items((1, 2, 10.0, 20.0, 10), (2, 1, 5.5, 5.5, None)), " Delivered "),
        (2, 1, ts("2026-01-31 23:59:59"), _items((1, 1, 10.0, 10.0, 0), (99, 3, 2.0, 6.0, 50)), "CANCELLED"),
        (3, 7, None, _items((2, 4, 5.5, 22.0, 25), double_encoded=True), "unknown"),
        (4, 2, ts("2026-02-01 00:00:00"), "[]", "pending"),
        (5, None, ts("2026-02-01 00:00:00"), _items((1, 1, 10.0, 10.0, 0)), "shipped"),
    ]
    return spark.createDataFrame([(RUN_DATE, *r) for r in rows],
                                 _with_run_date(schemas.RAW_ORDERS))


def raw_products(spark: SparkSession):
    rows = [
        (1, "Lipstick", 12.0, "red", " Beauty ", "a.png"),
        (2, "Rice", 5.5, "white", "GROCERIES", "b.png"),
        (2, "Rice", 5.5, "white", "GROCERIES", "b.png"),
        (3, "Sofa", 80.0, "big", "furniture", "c.png"),
    ]
    return spark.createDataFrame([(RUN_DATE, *r) for r in rows],
                                 _with_run_date(schemas.RAW_PRODUCTS))


def raw_customers(spark: SparkSession):
    rows = [
        ("1", "old", "name", "old@example.com", "(111) 111-1111", "female", ts("2000-12-31 00:00:00"),
         "paris", "france", ts("2020-01-01 00:00:00")),
        ("1", " mary-jane ", "SMITH", " MJ@Example.com ", "(222) 222-2222", "Female", ts("2000-12-31 00:00:00"),
         "new york", "united states", ts("2025-04-26 00:00:00")),
        ("2", "no", "email", None, "(333) 333-3333", "male", ts("1980-06-01 00:00:00"),
         "rome", "italy", ts("2024-01-01 00:00:00")),
        ("a-b-c", None, "lee", "lee@example.com", "(444) 444-4444", "other", ts("1990-01-01 00:00:00"),
         "oslo", "norway", ts("2026-04-01 00:00:00")),
    ]
    return spark.createDataFrame([(RUN_DATE, *r) for r in rows],
                                 _with_run_date(schemas.RAW_CUSTOMERS))
