"""Parsing and validating order-event messages.

Works on a streaming or a static DataFrame with ``message_id``,
``publish_time`` and ``data`` (UTF-8 JSON bytes), so the same code serves the
live stream, backfills and tests.  Every message gets exactly one outcome:
accepted, or rejected with the first reason that applies:

``bad_utf8``       data is not valid UTF-8
``bad_json``       not strict JSON (double-quoted keys; empty data included)
``not_object``     JSON, but not an object
``missing_field``  order_id, customer_id, product_id or amount absent or null
``bad_type``       a required field of the wrong JSON type, a status that is
                   not a string, or an event_time that is not ISO text without zone
``unknown_field``  a field other than the six event fields and ingested_at
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions import cartjson

# Fields of an order event, and the one more field a producer may send.
EVENT_FIELDS = ["order_id", "customer_id", "product_id", "amount", "status", "event_time"]
ALLOWED_FIELDS = EVENT_FIELDS + ["ingested_at"]
REQUIRED_TEXT = ["order_id", "customer_id", "product_id"]
ISO_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
NUMBER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _present(f: Column) -> Column:
    return f.isNotNull() & ~F.coalesce(F.is_variant_null(f), F.lit(False))


def _is_text(f: Column) -> Column:
    return F.schema_of_variant(f) == "STRING"


def _is_number(f: Column) -> Column:
    t = F.schema_of_variant(f)
    return t.isin(NUMBER_TYPES) | t.startswith("DECIMAL")


def parse_order_messages(messages: DataFrame) -> DataFrame:
    """Messages with a ``reason`` (NULL when accepted) and the typed fields."""
    text = F.col("data").cast("string")
    utf8 = F.is_valid_utf8(text)
    v = F.when(utf8, F.try_parse_json(text))
    kind = F.schema_of_variant(F.col("_v"))
    fields = {name: _field(F.col("_v"), name) for name in ALLOWED_FIELDS}
    event_time_text = F.try_variant_get(fields["event_time"], "$", "string")
    event_time_ok = ~_present(fields["event_time"]) | (
        _is_text(fields["event_time"]) & F.coalesce(event_time_text.rlike(ISO_LOCAL_TIME), F.lit(False))
        & F.try_to_timestamp(event_time_text).isNotNull()
    )
    missing = F.lit(False)
    for name in REQUIRED_TEXT + ["amount"]:
        missing = missing | ~_present(fields[name])
    bad_type = ~_is_number(fields["amount"])
    for name in REQUIRED_TEXT:
        bad_type = bad_type | ~_is_text(fields[name])
    bad_type = bad_type | (_present(fields["status"]) & ~_is_text(fields["status"])) | ~event_time_ok
    keys = F.json_object_keys(text)
    unknown = F.exists(keys, lambda k: ~k.isin(ALLOWED_FIELDS))
    well_formed = F.col("_v").isNotNull() & cartjson.is_one_value(text)
    reason = (
        F.when(~utf8, "bad_utf8")
        .when(~well_formed, "bad_json")
        .when(~kind.startswith("OBJECT"), "not_object")
        .when(missing, "missing_field")
        .when(bad_type, "bad_type")
        .when(unknown, "unknown_field")
    )
    with_v = messages.withColumn("_v", v)
    return with_v.select(
        "message_id", "publish_time", "data",
        reason.alias("reason"),
        F.try_variant_get(fields["order_id"], "$", "string").alias("order_id"),
        F.try_variant_get(fields["customer_id"], "$", "string").alias("customer_id"),
        F.try_variant_get(fields["product_id"], "$", "string").alias("product_id"),
        F.try_variant_get(fields["amount"], "$", "double").alias("amount"),
        F.try_variant_get(fields["status"], "$", "string").alias("status"),
        F.try_to_timestamp(event_time_text).alias("event_time"),
    )


def accepted_events(parsed: DataFrame, ingested_at: Column | None = None, keep_message: bool = False) -> DataFrame:
    """Accepted deliveries as stream-table rows; ``ingested_at`` is processing time."""
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    cols = (["message_id", "publish_time"] if keep_message else []) + [
        "order_id", "customer_id", "product_id", "amount", "status", "event_time", stamp.alias("ingested_at"),
    ]
    return parsed.where(F.col("reason").isNull()).select(*cols)


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Refused deliveries with their reason, as delivered."""
    return parsed.where(F.col("reason").isNotNull()).select("message_id", "publish_time", "data", "reason")
