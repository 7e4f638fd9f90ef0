"""Fields of the landed records with their JSON types and dates.

Shows what the declared loads drop, miss or find changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions import cartjson
from cartlake.sources import landing

DECLARED = {"orders": landing.ORDER_RECORD.names, "products": landing.PRODUCT_RECORD.names,
            "customers": landing.CUSTOMER_RECORD.names}


def json_type(value: Column) -> Column:
    """The JSON type's name of a VARIANT."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def landed_schema_drift(landed_files: DataFrame) -> DataFrame:
    """One row per entity, field and JSON type that a landed record has.

    Records are the objects in bodies that are JSON arrays.  A record that lacks
    a field of its entity, seen elsewhere or declared, counts as ``absent``, so a
    field's ``records`` add up to all records of the entity.
    """
    body = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")
    records = landed_files.where(cartjson.is_one_value("body")).select("entity", "run_date", F.explode(body).alias("record"))
    objects = records.where(F.schema_of_variant("record").startswith("OBJECT"))
    fields = F.map_entries(F.try_variant_get("record", "$", "map<string,variant>"))
    kinds = F.transform(fields, lambda f: F.struct(f["key"].alias("field"), json_type(f["value"]).alias("json_type")))
    # The record itself is one more entry, without a field, so one pass counts both.
    entries = F.concat(kinds, F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("record").alias("json_type"))))
    counts = objects.select("entity", "run_date", F.explode(entries).alias("f")).groupBy(
        "entity", "run_date", "f.field", "f.json_type").agg(F.count("*").alias("records"))
    totals = counts.where("field is null").select("entity", "run_date", F.col("records").alias("total"))
    seen = counts.where("field is not null")

    declared = landed_files.sparkSession.createDataFrame([(e, f) for e, names in DECLARED.items() for f in names],
                                                         "entity string, field string")
    known = seen.select("entity", "field").unionByName(declared).distinct()
    present = seen.groupBy("entity", "run_date", "field").agg(F.sum("records").alias("present"))
    absent = known.join(totals, "entity").join(present, ["entity", "run_date", "field"], "left").select(
        "entity", "run_date", "field", F.lit("absent").alias("json_type"),
        (F.col("total") - F.coalesce("present", F.lit(0))).alias("records")).where("records > 0")
    rows = seen.unionByName(absent).groupBy("entity", "field", "json_type").agg(
        F.sum("records").alias("records"), F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"))
    return rows.join(F.broadcast(declared.withColumn("declared", F.lit(True))), ["entity", "field"], "left").select(
        "entity", "field", "json_type", F.coalesce("declared", F.lit(False)).alias("declared"), "records",
        "first_run_date", "last_run_date")
