"""Declared schemas of the bronze tables and the stream table."""

from pyspark.sql import types as T

RAW_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("products", T.StringType()),
    T.StructField("status", T.StringType()),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
])

RAW_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("date_of_birth", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

# The stream table: five required fields and two nullable ones.
STREAMING_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType(), False),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("amount", T.DoubleType(), False),
    T.StructField("status", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType(), False),
])

ORDER_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

LANDED_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("body", T.StringType()),
])
