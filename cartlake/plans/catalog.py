"""Product catalogue upserts: one row per product id, latest landing winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.relational import Sort, first_per_key

CATALOGUE_TIE_BREAK = ["title", "price", "description", "category", "image"]
CATALOGUE_COLUMNS = ["product_id", "title", "price", "description", "category", "image",
                     "first_run_date", "last_run_date", "landings"]


def _state(rows: DataFrame) -> DataFrame:
    """Landed rows as catalogue state: the row plus the run dates it was seen."""
    return rows.where(F.col("product_id").isNotNull()).select(
        "product_id", "run_date", *CATALOGUE_TIE_BREAK, F.array("run_date").alias("seen")
    )


def _merge(state: DataFrame) -> DataFrame:
    best = first_per_key(
        state.drop("seen"), ["product_id"],
        [Sort("run_date", descending=True)] + [Sort(c) for c in CATALOGUE_TIE_BREAK],
    )
    # The run dates a product was landed on: bounded by the number of days.
    seen = state.groupBy("product_id").agg(F.array_distinct(F.flatten(F.collect_set("seen"))).alias("seen"))
    return best.join(seen, "product_id")


def _publish(merged: DataFrame) -> DataFrame:
    return merged.select(
        "product_id", "title", "price", "description", "category", "image",
        F.array_min("seen").alias("first_run_date"), F.array_max("seen").alias("last_run_date"),
        F.size("seen").cast("bigint").alias("landings"), "seen",
    )


def merge_product_catalog(raw_products: DataFrame) -> DataFrame:
    """All landed catalogue rows upserted in one batch."""
    return _publish(_merge(_state(raw_products))).select(*CATALOGUE_COLUMNS)


def upsert_product_catalog(stored: DataFrame | None, landed: DataFrame) -> DataFrame:
    """Upsert newly landed rows into the stored catalogue state.

    The stored state keeps, per product, its surviving row and the run dates
    seen, so landing a date again changes nothing (idempotent) and upserting
    dates one by one equals upserting them together.  Returns the new state,
    to be stored; ``catalogue_view`` gives the published columns.
    """
    fresh = _state(landed)
    if stored is not None:
        previous = stored.select(
            "product_id", F.col("last_run_date").alias("run_date"), *CATALOGUE_TIE_BREAK, "seen"
        )
        fresh = previous.unionByName(fresh)
    return _publish(_merge(fresh))


def catalogue_view(state: DataFrame) -> DataFrame:
    return state.select(*CATALOGUE_COLUMNS)
