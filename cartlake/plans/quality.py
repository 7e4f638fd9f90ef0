"""Data-quality checks over bronze, silver and gold tables.

A check returns the rows that break it; none means it passes.  The report
grades all 49 declared checks pass, warn or fail.  Row checks on one table
are computed in a single aggregate pass over that table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.money import exact_sum, round_money
from cartlake.operators.relational import groups_having_more_than

# Declared not-null checks: (table, column).
NOT_NULL_CHECKS = [
    ("raw_orders", "order_id"), ("raw_orders", "user_id"),
    ("raw_products", "product_id"),
    ("raw_customers", "customer_id"), ("raw_customers", "email"),
    ("stg_orders", "order_id"), ("stg_orders", "user_id"), ("stg_orders", "products"),
    ("stg_products", "product_id"), ("stg_products", "category"), ("stg_products", "price"),
    ("stg_customers", "customer_id"), ("stg_customers", "email"),
    ("dim_customers", "customer_id"), ("dim_customers", "email"), ("dim_customers", "total_orders"),
    ("dim_products", "product_id"), ("dim_products", "list_price"), ("dim_products", "category"),
    ("fct_orders", "order_id"), ("fct_orders", "customer_id"), ("fct_orders", "order_date"),
    ("fct_orders", "net_order_total"),
    ("mart_revenue_by_category", "month_start"), ("mart_revenue_by_category", "product_category"),
    ("mart_revenue_by_category", "net_revenue"),
]

# Declared uniqueness checks: (table, column).
UNIQUE_CHECKS = [
    ("raw_orders", "order_id"), ("raw_products", "product_id"), ("raw_customers", "customer_id"),
    ("stg_orders", "order_id"), ("stg_products", "product_id"),
    ("stg_customers", "customer_id"), ("stg_customers", "email"),
    ("dim_customers", "customer_id"), ("dim_customers", "email"),
    ("dim_products", "product_id"), ("fct_orders", "order_id"),
]

# Declared accepted-value checks: (table, column, allowed values).
ACCEPTED_VALUES_CHECKS = [
    ("stg_orders", "status", ["pending", "processing", "shipped", "delivered", "cancelled", "returned", "unknown"]),
    ("stg_customers", "gender", ["male", "female", "other"]),
    ("fct_orders", "status_group", ["completed", "failed", "in_progress"]),
]

# Declared range rules: (table, column, rule).  A NULL rule result passes.
EXPRESSION_CHECKS: list[tuple[str, str, Callable[[Column], Column]]] = [
    ("stg_products", "price", lambda c: c >= 0),
    ("dim_customers", "total_orders", lambda c: c >= 0),
    ("dim_products", "list_price", lambda c: c >= 0),
    ("fct_orders", "net_order_total", lambda c: c >= 0),
    ("mart_revenue_by_category", "net_revenue", lambda c: c >= 0),
    ("mart_revenue_by_category", "pct_of_monthly_revenue", lambda c: c.between(0, 100)),
]

# Checks graded as warnings rather than errors: (check type, table, column).
WARN_CHECKS = {
    ("not_null", "fct_orders", "order_date"),
    ("not_null", "fct_orders", "net_order_total"),
    ("not_null", "mart_revenue_by_category", "month_start"),
    ("expression", "fct_orders", "net_order_total"),
}

TableLookup = Callable[[str], DataFrame]


def _tables_in_order(pairs) -> list[str]:
    seen: list[str] = []
    for p in pairs:
        if p[0] not in seen:
            seen.append(p[0])
    return seen


def _per_table_counts(tables: TableLookup, checks, failing: Callable) -> DataFrame:
    """One aggregate pass per table counting failing rows of each check."""
    parts = []
    for table in _tables_in_order(checks):
        mine = [c for c in checks if c[0] == table]
        counts = tables(table).agg(*[
            F.count_if(failing(c)).alias(f"c{i}") for i, c in enumerate(mine)
        ])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c[1]).alias("column_name"),
                     F.col(f"c{i}").cast("bigint").alias("failures"))
            for i, c in enumerate(mine)
        ])).alias("r")).select("r.*")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: TableLookup) -> DataFrame:
    """NULL count of each declared not-null column (NaN is not NULL)."""
    return _per_table_counts(tables, NOT_NULL_CHECKS, lambda c: F.col(c[1]).isNull())


def check_expression(tables: TableLookup) -> DataFrame:
    """Rows where each declared range rule is false."""
    return _per_table_counts(tables, EXPRESSION_CHECKS, lambda c: ~c[2](F.col(c[1])))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(tables: TableLookup) -> DataFrame:
    """Non-NULL values that occur in more than one row, per declared column."""
    return _union([
        tables(t).where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
        for t, c in UNIQUE_CHECKS
    ])


def check_accepted_values(tables: TableLookup) -> DataFrame:
    """Distinct non-NULL values outside each declared set, with row counts."""
    return _union([
        tables(t).where(F.col(c).isNotNull() & ~F.col(c).isin(values))
        .groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
        for t, c, values in ACCEPTED_VALUES_CHECKS
    ])


def check_duplicate_orders(fct_orders: DataFrame) -> DataFrame:
    """Order ids (NULL as one value) occurring in more than one fact row."""
    return groups_having_more_than(fct_orders, ["order_id"], 1, "row_count")


def check_revenue_reconciles(fct_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Fact rows whose net total differs from the sum of their lines by more than a cent."""
    calculated = items.groupBy("order_id").agg(round_money(exact_sum("discounted_line_total")).alias("calculated_total"))
    return (
        fct_orders.where(F.col("net_order_total").isNotNull())
        .select("order_id", "net_order_total")
        .join(calculated, "order_id")
        .withColumn("discrepancy", F.abs(F.col("net_order_total") - F.col("calculated_total")))
        .where(F.col("discrepancy") > 0.01)
        .select("order_id", "net_order_total", "calculated_total", "discrepancy")
    )


def check_stream_amounts(streaming_orders: DataFrame) -> DataFrame:
    """Stored stream rows with a missing or non-positive amount, or a missing customer or product."""
    return streaming_orders.where(
        F.col("amount").isNull() | (F.col("amount") <= 0)
        | F.col("customer_id").isNull() | F.col("product_id").isNull()
    ).select("order_id", "customer_id", "product_id", "amount", "status", "event_time", "ingested_at")


def quality_report(tables: TableLookup, stored_fct_orders: DataFrame, items: DataFrame,
                   streaming_orders: DataFrame) -> DataFrame:
    """All 49 checks graded: failures, severity and pass, warn or fail."""
    def counted(df: DataFrame, check_type: str) -> DataFrame:
        return df.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("failures")) \
            .withColumn("check_type", F.lit(check_type))

    def declared(pairs, check_type):
        return [(t, check_type, c) for t, c, *_ in pairs]

    keyed = _union([
        check_not_null(tables).withColumn("check_type", F.lit("not_null")),
        counted(check_unique(tables), "unique"),
        counted(check_accepted_values(tables), "accepted_values"),
        check_expression(tables).withColumn("check_type", F.lit("expression")),
    ])
    spark = stored_fct_orders.sparkSession
    all_checks = spark.createDataFrame(
        declared(NOT_NULL_CHECKS, "not_null") + declared(UNIQUE_CHECKS, "unique")
        + declared(ACCEPTED_VALUES_CHECKS, "accepted_values") + declared(EXPRESSION_CHECKS, "expression"),
        "table_name string, check_type string, column_name string",
    )
    graded = all_checks.join(keyed, ["table_name", "check_type", "column_name"], "left").select(
        "table_name", "check_type", "column_name", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")
    )
    custom = _union([
        check_duplicate_orders(stored_fct_orders).agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("fct_orders").alias("table_name"), F.lit("duplicate_orders").alias("check_type"),
                F.lit(None).cast("string").alias("column_name"), "failures"),
        check_revenue_reconciles(stored_fct_orders, items).agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("fct_orders").alias("table_name"), F.lit("revenue_reconciles").alias("check_type"),
                F.lit(None).cast("string").alias("column_name"), "failures"),
        check_stream_amounts(streaming_orders).agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("streaming_orders").alias("table_name"), F.lit("stream_amounts").alias("check_type"),
                F.lit(None).cast("string").alias("column_name"), "failures"),
    ])
    warn = F.lit(False)
    for check_type, t, c in WARN_CHECKS:
        warn = warn | ((F.col("check_type") == check_type) & (F.col("table_name") == t) & (F.col("column_name") == c))
    severity = F.when(warn, "warn").otherwise("error")
    return graded.unionByName(custom).select(
        "table_name", "check_type", "column_name",
        severity.alias("severity"),
        "failures",
        F.when(F.col("failures") == 0, "pass").when(warn, "warn").otherwise("fail").alias("result"),
    )
