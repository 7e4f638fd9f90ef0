"""Saved replies of the source services, and landing their records.

The services wrap their records in an envelope object: carts under ``carts``,
catalogue products under ``products`` and customer profiles under ``results``.
Customer profiles are nested (``login.uuid``, ``name.first``, ``dob.date`` ...)
and are flattened into the ten landed customer fields.

A file may have been called for several times.  Its latest good reply lands and
replaces what the file held; calls that failed change nothing and are reported.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import schemas
from cartlake.functions import cartjson
from cartlake.operators.relational import Sort, first_per_key
from cartlake.sources import sinks

# Envelope key holding the record array of each landed entity.
ENVELOPE_KEYS = {"orders": "carts", "products": "products", "customers": "results"}


# Where each landed customer field lies in a nested profile.
PROFILE_PATHS = {
    "customer_id": "$.login.uuid",
    "first_name": "$.name.first",
    "last_name": "$.name.last",
    "email": "$.email",
    "phone": "$.phone",
    "gender": "$.gender",
    "date_of_birth": "$.dob.date",
    "city": "$.location.city",
    "country": "$.location.country",
    "registered_at": "$.registered.date",
}

LANDED = "file_path string, record string, entity string, run_date date, file string"


def reply_records(entity: Column, body: Column) -> Column:
    """array<string> of the JSON texts of a reply's records, as written.

    NULL unless the body is one JSON object that holds the entity's array.
    """
    parsed = F.try_parse_json(body)
    records = F.lit(None).cast("array<string>")
    for name, key in ENVELOPE_KEYS.items():
        values = F.try_variant_get(parsed, f"$.{key}", "array<variant>")
        texts = F.from_json(F.get_json_object(body, f"$.{key}"), "array<string>")
        # Reading an element as text drops a string's quotes, and the JSON null.
        written = F.zip_with(texts, values, lambda text, value: F.when(
            text.isNull() | (F.schema_of_variant(value) == "STRING"), F.coalesce(F.to_json(value), F.lit("null"))).otherwise(text))
        records = F.when((entity == name) & values.isNotNull(), written).otherwise(records)
    return F.when(cartjson.is_one_value(body), records)


def flat_profile(record: Column) -> Column:
    """JSON text of the ten landed customer fields of a nested profile, each null where absent."""
    profile = F.try_parse_json(record)
    fields = [F.try_variant_get(profile, path, "variant").alias(name) for name, path in PROFILE_PATHS.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def unwrap_replies(responses: DataFrame) -> DataFrame:
    """Saved replies with ``records``: NULL for calls that gave no good reply."""
    return responses.withColumn("records", F.when(
        F.col("status_code") < 400, reply_records(F.col("entity"), F.col("body"))))


def latest_good_replies(responses: DataFrame) -> DataFrame:
    """The reply that counts for each file: the latest good one, by time of the call, then by its id."""
    good = unwrap_replies(responses).where("records is not null").select(
        "file_path", "entity", "run_date", "fetched_at", "response_id", "records")
    return first_per_key(good, ["file_path"], [Sort("fetched_at", descending=True), Sort("response_id", descending=True)])


def records_of(replies: DataFrame) -> DataFrame:
    """One row per record (``record``, JSON text); customer profiles are flattened."""
    record = F.when(F.col("entity") == "customers", flat_profile(F.col("record"))).otherwise(F.col("record"))
    return replies.select("file_path", "entity", "run_date", F.explode("records").alias("record")).withColumn("record", record)


def typed_profiles(records: DataFrame) -> DataFrame:
    """The bronze customer columns of flattened profiles; times read as UTC, NULL where they are none."""
    flat = F.from_json("record", ", ".join(f"{name} string" for name in PROFILE_PATHS))
    r = records.select(flat.alias("r")).select("r.*")
    return r.select(*[
        (F.try_to_timestamp(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)).alias(f.name)
        for f in schemas.RAW_CUSTOMERS.fields])


def land_responses(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Land saved replies under ``root``; returns all records that now lie there.

    Tables under ``root``: ``records``, one partition for each landing file;
    ``calls``, the reply that each file holds; ``failed_calls``, these replies'
    calls that gave nothing to land.  A reply lands unless its file holds a later
    one, so replies may come in any order and more than once.
    """
    newest = latest_good_replies(responses)
    before = sinks.stored_table(spark, os.path.join(root, "calls"))
    if before is not None:
        held = before.select("file_path", F.struct("fetched_at", "response_id").alias("held"))
        newest = newest.join(held, "file_path", "left").where(
            F.col("held").isNull() | (F.struct("fetched_at", "response_id") >= F.col("held"))).drop("held")
    # A folder's name can't hold the slashes of a path.
    newest = newest.withColumn("file", F.sha1("file_path"))
    parts = ["entity", "run_date", "file"]
    sinks.write_version(records_of(newest).withColumn("file", F.sha1("file_path")).select("file_path", "record", *parts),
                        os.path.join(root, "records"), parts, replaced=newest.select(*parts))
    calls = newest.select("file_path", "fetched_at", "response_id")
    if before is not None:
        calls = before.join(calls, "file_path", "left_anti").unionByName(calls)
    failed = unwrap_replies(responses).where("records is null").select(
        "response_id", "file_path", "entity", "run_date", "fetched_at", "status_code")
    sinks.store_table(failed, os.path.join(root, "failed_calls"))
    sinks.store_table(calls, os.path.join(root, "calls"))
    return landed_records(spark, root)


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Every landing file's current records."""
    return sinks.read_partitions(spark, os.path.join(root, "records"), LANDED).select("file_path", "entity", "run_date", "record")
