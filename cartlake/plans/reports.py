"""Reports over the silver and gold models and the bronze tables.

Buyers are skewed: one buyer id holds about a tenth of all orders.  Reports
therefore aggregate before they join or window on the buyer, so per-buyer
work is at most one row per buyer and month (or day), never one per order.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.dates import month_start, utc_date
from cartlake.functions.money import exact_mean, exact_sum, finite_or_null, round_money
from cartlake.functions.status import status_group
from cartlake.functions.text import lower_text
from cartlake.operators.ranking import grouped_quantiles, quantile_scores
from cartlake.operators.relational import rank_within
from cartlake.operators.skew import hot_keys, join_dimension, join_small_dimension
from cartlake.session import cut_lineage


def _zero(c, zero=0):
    return F.coalesce(c, F.lit(zero))


# Buyer reports over the order fact -------------------------------------------------

def customer_spend_summary(fct: DataFrame) -> DataFrame:
    """Lifetime orders, spend and order dates per buyer id."""
    return fct.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("order_rows"),
        _zero(exact_sum("net_order_total"), 0.0).alias("net_spend"),
        exact_mean("net_order_total").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("latest_order_date"),
        F.bool_or(F.col("customer_name").isNotNull()).alias("has_profile"),
    )


def top_customers_by_country(fct: DataFrame, top: int = 5) -> DataFrame:
    """Highest-spending buyers per customer country; ties share a rank."""
    spend = fct.where(F.col("customer_country").isNotNull()).groupBy("customer_country", "customer_id").agg(
        _zero(exact_sum("net_order_total"), 0.0).alias("net_spend")
    )
    return rank_within(spend, ["customer_country"], "net_spend", top).select(
        "customer_country", "customer_id", "net_spend", F.col("_rank").cast("bigint").alias("spend_rank")
    )


def revenue_by_country(fct: DataFrame) -> DataFrame:
    """Order rows, buyers and net revenue per customer country (NULL: unmatched)."""
    return fct.groupBy("customer_country").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.countDistinct("customer_id").alias("customers"),
        _zero(exact_sum("net_order_total"), 0.0).alias("net_revenue"),
    )


AGE_BANDS = [(25, "under_25"), (35, "25_34"), (45, "35_44"), (55, "45_54"), (65, "55_64")]


def age_band(age):
    band = F.when(age.isNull(), "unknown")
    for upper, name in AGE_BANDS:
        band = band.when(age < upper, name)
    return band.otherwise("65_plus")


def revenue_by_age_band(dim_customers: DataFrame, fct: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Customers, orders and net revenue by age band and gender.

    Order rows are first reduced to one row per (buyer, order) before they
    meet the customer dimension; buyers with a large share of the silver
    orders are spread over many tasks.
    """
    people = dim_customers.select(
        "customer_id",
        age_band(F.col("age_years")).alias("age_band"),
        _zero(F.col("gender"), "unknown").alias("gender"),
    )
    per_order = fct.groupBy(F.col("customer_id_str").alias("customer_id"), "order_id").agg(
        exact_sum("net_order_total").alias("net")
    )
    hot = hot_keys(stg_orders.select(F.col("user_id").cast("string").alias("customer_id")))
    sales = join_dimension(per_order, people, ["customer_id"], hot, "inner").groupBy("age_band", "gender").agg(
        F.countDistinct("order_id").alias("orders"),
        exact_sum("net").alias("net_revenue"),
    )
    heads = people.groupBy("age_band", "gender").agg(F.count(F.lit(1)).alias("customers"))
    return heads.join(sales, ["age_band", "gender"], "left").select(
        "age_band", "gender", "customers",
        _zero(F.col("orders")).cast("bigint").alias("orders"),
        _zero(F.col("net_revenue"), 0.0).alias("net_revenue"),
    )


def _dated(fct: DataFrame) -> DataFrame:
    return fct.where(F.col("order_date").isNotNull()).withColumn("month_start", month_start("order_date"))


def monthly_active_customers(fct: DataFrame) -> DataFrame:
    """Distinct buyers and orders per month."""
    return _dated(fct).groupBy("month_start").agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.countDistinct("order_id").alias("orders"),
    )


def _buyer_months(fct: DataFrame) -> DataFrame:
    """One row per buyer and month with the buyer's first month."""
    per_month = _dated(fct).groupBy("customer_id", "month_start").agg(
        exact_sum("net_order_total").alias("net")
    )
    first = F.min("month_start").over(Window.partitionBy("customer_id"))
    return per_month.withColumn("first_month", first)


def new_vs_returning_revenue(fct: DataFrame) -> DataFrame:
    """Each month's buyers and net revenue split into first-time and returning."""
    bm = _buyer_months(fct)
    is_new = F.col("month_start") == F.col("first_month")
    return bm.groupBy("month_start").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        _zero(exact_sum(F.when(is_new, F.col("net"))), 0.0).alias("new_net_revenue"),
        _zero(exact_sum(F.when(~is_new, F.col("net"))), 0.0).alias("returning_net_revenue"),
    )


def cohort_retention(fct: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active in each later month."""
    bm = _buyer_months(fct).select(
        F.col("first_month").alias("cohort_month"),
        F.months_between("month_start", "first_month").cast("bigint").alias("months_since"),
        "customer_id",
    )
    sizes = bm.where(F.col("months_since") == 0).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = bm.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def rfm_segments(fct: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and monetary quintile scores per buyer.

    A score is 1 + floor(5 * B / N), B being the buyers strictly worse on
    that measure; equal values share a score.
    """
    today = F.lit(str(as_of)).cast("date") if as_of is not None else F.current_date()
    buyers = fct.groupBy("customer_id").agg(
        F.max("order_date").alias("latest"),
        F.countDistinct("order_id").alias("frequency"),
        _zero(exact_sum("net_order_total"), 0.0).alias("monetary"),
    ).where(F.col("latest").isNotNull())
    buyers = buyers.select(
        "customer_id",
        F.datediff(today, "latest").cast("bigint").alias("recency_days"),
        "frequency", "monetary",
    ).withColumn("_neg_recency", -F.col("recency_days"))
    # One row per buyer, read three times below: store it once.
    buyers = cut_lineage(buyers)
    scored = quantile_scores(buyers, "_neg_recency", 5, "r_score")
    scored = quantile_scores(scored, "frequency", 5, "f_score")
    scored = quantile_scores(scored, "monetary", 5, "m_score")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).alias("rfm"),
    )


def revenue_by_status_group_month(fct: DataFrame) -> DataFrame:
    """Monthly order rows, orders and net revenue per status group."""
    return fct.groupBy(month_start("order_date").alias("month_start"), "status_group").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.countDistinct("order_id").alias("orders"),
        _zero(exact_sum("net_order_total"), 0.0).alias("net_revenue"),
        F.count_if(F.col("net_order_total").isNull()).alias("orders_without_lines"),
    )


def weekday_revenue(fct: DataFrame) -> DataFrame:
    """Order rows, net revenue and mean order value per weekday (Sunday 1)."""
    return fct.where(F.col("order_day_of_week").isNotNull()).groupBy("order_day_of_week").agg(
        F.count(F.lit(1)).alias("order_rows"),
        _zero(exact_sum("net_order_total"), 0.0).alias("net_revenue"),
        exact_mean("net_order_total").alias("avg_order_value"),
    )


def basket_metrics_by_month(fct: DataFrame) -> DataFrame:
    """Average lines, quantity and net value of baskets per month."""
    return _dated(fct).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count("total_line_items").alias("rows_with_lines"),
        F.avg("total_line_items").alias("avg_lines"),
        F.avg("total_quantity").alias("avg_quantity"),
        exact_mean("net_order_total").alias("avg_net_value"),
    )


def order_value_histogram(fct: DataFrame, width: float = 50.0) -> DataFrame:
    """Order rows and net value per fixed-width bucket of order net value."""
    valued = fct.where(F.col("net_order_total").isNotNull())
    bucket = (F.floor(F.col("net_order_total") / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return valued.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        exact_sum("net_order_total").alias("net_revenue"),
    )


def approx_distinct_customers_by_month(fct: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Order rows and a HyperLogLog++ estimate of distinct buyers per month."""
    return _dated(fct).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("approx_customers"),
    )


QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_order_value_quantiles(fct: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of order net value per month.

    Each is a month's own value whose count of strictly smaller values is
    closest to p * n, so repeated values (re-landed orders) cannot push it off
    target.  Computed from a value histogram with distributed running counts.
    """
    valued = _dated(fct).where(F.col("net_order_total").isNotNull())
    q = grouped_quantiles(valued, ["month_start"], "net_order_total", QUANTILES)
    return q.select("month_start", F.col("rows").alias("order_rows"), "p50", "p90", "p99")


# Line-item reports ------------------------------------------------------------------

def daily_revenue(items: DataFrame) -> DataFrame:
    """Orders, lines, units and revenue per order date."""
    return items.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _zero(F.sum("quantity")).cast("bigint").alias("units"),
        _zero(exact_sum("line_total"), 0.0).alias("gross_revenue"),
        _zero(exact_sum("discounted_line_total"), 0.0).alias("net_revenue"),
    )


def top_products_by_category(items: DataFrame, top: int = 10) -> DataFrame:
    """Best-selling products by net revenue in each category; ties share a rank."""
    sales = items.where(F.col("product_id").isNotNull()).groupBy(
        _zero(F.col("product_category"), "unknown").alias("product_category"), "product_id"
    ).agg(
        _zero(exact_sum("discounted_line_total"), 0.0).alias("net_revenue"),
        _zero(F.sum("quantity")).cast("bigint").alias("units"),
    )
    return rank_within(sales, ["product_category"], "net_revenue", top).select(
        "product_category", "product_id", "net_revenue", "units", F.col("_rank").cast("bigint").alias("sales_rank")
    )


def discount_band(pct):
    return (
        F.when(pct.isNull() | (pct == 0), "none")
        .when(pct < 0, "negative")
        .when(pct <= 5, "0-5")
        .when(pct <= 10, "5-10")
        .when(pct <= 20, "10-20")
        .otherwise("20+")
    )


def discount_band_summary(items: DataFrame) -> DataFrame:
    """Lines, units and revenue per discount band."""
    return items.groupBy(discount_band(F.col("discount_pct")).alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        _zero(F.sum("quantity")).cast("bigint").alias("units"),
        _zero(exact_sum("line_total"), 0.0).alias("gross_revenue"),
        _zero(exact_sum("discounted_line_total"), 0.0).alias("net_revenue"),
    )


def price_mismatch_lines(items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Lines sold more than a cent away from the catalogue price."""
    catalogue = stg_products.where(F.col("price").isNotNull()).select("product_id", F.col("price").alias("list_price"))
    priced = items.where(F.col("unit_price").isNotNull()).select("order_id", "product_id", "unit_price")
    return (
        join_small_dimension(priced, catalogue, ["product_id"], "inner")
        .where(F.abs(F.col("unit_price") - F.col("list_price")) > 0.01)
        .select("order_id", "product_id", "unit_price", "list_price",
                (F.col("unit_price") - F.col("list_price")).alias("difference"))
    )


def uncatalogued_sales(items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Sales of product ids missing from the catalogue."""
    sold = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        _zero(F.sum("quantity")).cast("bigint").alias("units"),
        round_money(_zero(exact_sum("discounted_line_total"), 0.0)).alias("net_revenue"),
    )
    return sold.join(stg_products.select("product_id"), "product_id", "left_anti")


def revenue_cube(items: DataFrame, stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Orders, buyers, units and net revenue by month, category, customer country
    and order outcome, with every subtotal; ``level`` names the dimensions kept.

    Lines are first summed per order, buyer and category.  Orders and buyers are
    counted where all rows of one lie in the same task, so its 16 groupings are
    made and counted there, and only one row per group and task is shuffled.
    """
    per_order = items.groupBy(
        month_start("order_date").alias("month_start"), _zero(F.col("product_category"), "unknown").alias("category"),
        status_group("status").alias("status_group"), "order_id", "user_id",
    ).agg(F.sum("quantity").alias("units"), exact_sum("discounted_line_total").alias("net")
    ).withColumn("customer_id", F.col("user_id").cast("string"))
    hot = hot_keys(stg_orders.select(F.col("user_id").cast("string").alias("customer_id")))
    placed = join_dimension(per_order, stg_customers.select("customer_id", "country"), ["customer_id"], hot) \
        .withColumn("country", _zero(F.col("country"), "unknown"))
    dimensions = ["month_start", "category", "country", "status_group"]
    placed = cut_lineage(placed.select(*dimensions, "order_id", "user_id", "units", "net"))
    levels = F.array(*[F.lit("+".join(kept) or "total") for n in range(5) for kept in itertools.combinations(dimensions, n)])

    def in_every_level(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in dimensions]
        return rows.withColumn("level", F.explode(levels)).select(
            "level", *[F.when(F.col("level").contains(d), F.col(d)).alias(d) for d in dimensions], *others)

    def counted(key: str, name: str) -> DataFrame:
        distinct = placed.select(*dimensions, key).distinct().repartition(key)
        return in_every_level(distinct).distinct().groupBy("level", *dimensions).agg(F.count(F.lit(1)).alias(name))

    sums = in_every_level(placed.groupBy(*dimensions).agg(F.sum("units").alias("units"), exact_sum("net").alias("net")))
    parts = sums.unionByName(counted("order_id", "orders"), allowMissingColumns=True) \
        .unionByName(counted("user_id", "customers"), allowMissingColumns=True)
    return parts.groupBy("level", *dimensions).agg(
        F.sum("orders").alias("orders"), F.sum("customers").alias("customers"),
        _zero(F.sum("units")).cast("bigint").alias("units"), _zero(exact_sum("net"), 0.0).alias("net_revenue"))


# Mart reports -----------------------------------------------------------------------

def _dated_mart(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("month_start").isNotNull())


def category_month_over_month(mart: DataFrame) -> DataFrame:
    """Each category's net revenue against the calendar month before."""
    cur = _dated_mart(mart).select("month_start", "product_category", "net_revenue")
    prev = cur.select(
        F.add_months("month_start", 1).alias("month_start"), "product_category",
        F.col("net_revenue").alias("prev_net_revenue"),
    )
    joined = cur.join(prev, ["month_start", "product_category"], "left")
    growth = F.try_divide(F.col("net_revenue") - F.col("prev_net_revenue"), F.col("prev_net_revenue")) * 100
    return joined.select("month_start", "product_category", "net_revenue", "prev_net_revenue",
                         growth.alias("growth_pct"))


def revenue_change_drivers(items: DataFrame) -> DataFrame:
    """What changed each category's net revenue since the calendar month before.

    A product sold in both months adds a volume effect, its change in units at
    the old revenue per unit, and a price effect, the rest of its change.  Other
    products are newly sold or no longer sold.  The four effects add up to the
    change.  Lines without date, quantity or total are left out.
    """
    sold = items.dropna(subset=["order_date", "quantity", "discounted_line_total"]).groupBy(
        month_start("order_date").alias("month"), F.coalesce("product_category", F.lit("unknown")).alias("category"), "product_id",
    ).agg(F.sum("quantity").alias("units"), exact_sum("discounted_line_total").alias("revenue"))
    # Each month's sums also count as those before the next month, so months meet in a grouping instead of a join.
    both = sold.select("category", "product_id", "units", "revenue", F.explode(F.array(
        F.struct(F.col("month").alias("month_start"), F.lit(True).alias("now")),
        F.struct(F.add_months("month", 1).alias("month_start"), F.lit(False).alias("now")))).alias("m"),
    ).select("category", "product_id", "units", "revenue", "m.*")
    products = both.groupBy("month_start", "category", "product_id").agg(*[
        F.max(F.when(F.col("now") == now, F.col(value))).alias(f"{value}{int(now)}")
        for value in ("units", "revenue") for now in (False, True)])
    kept = _zero((F.col("units0") > 0) & (F.col("units1") > 0), False)
    at_old_price = F.col("units1") * F.col("revenue0") / F.when(kept, F.col("units0"))
    return products.groupBy("month_start", "category").agg(
        exact_sum("revenue1").alias("net_revenue"), exact_sum("revenue0").alias("prev_net_revenue"),
        F.sum(F.when(kept, at_old_price - F.col("revenue0")).otherwise(0.0)).alias("volume_effect"),
        F.sum(F.when(kept, F.col("revenue1") - at_old_price).otherwise(0.0)).alias("price_effect"),
        F.sum(F.when(kept, 0.0).otherwise(_zero("revenue1", 0.0))).alias("new_effect"),
        F.sum(F.when(kept, 0.0).otherwise(-_zero(F.col("revenue0"), 0.0))).alias("lost_effect"),
    ).where("net_revenue IS NOT NULL AND prev_net_revenue IS NOT NULL")


def category_running_revenue(mart: DataFrame) -> DataFrame:
    """Cumulative net revenue per category, month by month."""
    w = Window.partitionBy("product_category").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    m = _dated_mart(mart)
    return m.select(
        "month_start", "product_category", "net_revenue",
        exact_sum("net_revenue", over=w).alias("running_net_revenue"),
        F.count(F.lit(1)).over(w).alias("months_active"),
    )


# Silver and bronze reports ----------------------------------------------------------

def orphan_order_customers(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Buyers with orders but no customer profile; aggregated before the anti-join."""
    buyers = stg_orders.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("order_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("latest_order_date"),
    )
    profiles = stg_customers.select(F.col("customer_id").alias("user_key"))
    return (
        buyers.join(profiles, buyers["user_id"].cast("string") == profiles["user_key"], "left_anti")
        .select("user_id", "orders", "order_rows", "first_order_date", "latest_order_date")
    )


def customer_registrations_by_month(stg_customers: DataFrame) -> DataFrame:
    """Registrations and distinct e-mail domains per month and country."""
    domain = F.when(F.col("email").contains("@"), F.substring_index("email", "@", -1))
    return stg_customers.groupBy(month_start("registered_at").alias("month_start"), "country").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.countDistinct(domain).alias("email_domains"),
    )


def order_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Status changes between consecutive landing days of each cart."""
    daily = raw_orders.where(F.col("order_id").isNotNull()).groupBy("order_id", "run_date").agg(
        F.min(lower_text("status")).alias("status")
    )
    w = Window.partitionBy("order_id").orderBy("run_date")
    paired = daily.select(
        "order_id",
        F.lag("run_date").over(w).alias("from_run_date"),
        F.col("run_date").alias("to_run_date"),
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
    )
    return paired.where(F.col("from_run_date").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))


def product_price_history(raw_products: DataFrame) -> DataFrame:
    """Price changes between consecutive landing days of each product."""
    daily = raw_products.where(F.col("product_id").isNotNull()).groupBy("product_id", "run_date").agg(
        F.min(finite_or_null("price")).alias("price")
    )
    w = Window.partitionBy("product_id").orderBy("run_date")
    paired = daily.select(
        "product_id",
        F.lag("run_date").over(w).alias("from_run_date"),
        F.col("run_date").alias("to_run_date"),
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"),
    )
    changed = paired.where(
        F.col("from_run_date").isNotNull() & F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
        & (F.col("old_price") != F.col("new_price"))
    )
    return changed.withColumn(
        "change_pct", F.try_divide(F.col("new_price") - F.col("old_price"), F.col("old_price")) * 100
    )


def late_landed_orders(raw_orders: DataFrame, days: int = 7) -> DataFrame:
    """Carts that landed more than ``days`` days after they were placed."""
    dated = raw_orders.where(F.col("date").isNotNull()).select(
        "order_id", "user_id", utc_date("date").alias("order_date"), "run_date"
    )
    lag = F.datediff("run_date", "order_date").cast("bigint")
    return dated.withColumn("lag_days", lag).where(F.col("lag_days") > days)


def landing_volume_by_run_date(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, keyless rows, distinct and repeated keys per bronze table and day."""
    keys = {"raw_orders": "order_id", "raw_products": "product_id", "raw_customers": "customer_id"}
    parts = []
    for table, key in keys.items():
        per_key = raw[table].groupBy("run_date", F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.groupBy("run_date").agg(
            F.sum("n").cast("bigint").alias("row_count"),
            _zero(F.sum(F.when(F.col("k").isNull(), F.col("n")))).cast("bigint").alias("null_keys"),
            F.count("k").alias("distinct_keys"),
            F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
        ).select(F.lit(table).alias("table_name"), "run_date", "row_count", "null_keys", "distinct_keys",
                 "repeated_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_raw_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """Per column of each bronze table: rows, NULLs, distinct values, text lengths."""
    parts = []
    for table, df in raw.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.countDistinct(c).alias(f"d{i}")]
            if field.dataType.typeName() == "string":
                aggs += [F.min(F.length(c)).alias(f"lo{i}"), F.max(F.length(c)).alias(f"hi{i}")]
            else:
                aggs += [F.lit(None).cast("int").alias(f"lo{i}"), F.lit(None).cast("int").alias(f"hi{i}")]
        stats = df.agg(*aggs)
        parts.append(stats.select(F.explode(F.array(*[
            F.struct(
                F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"),
                F.col("rows").cast("bigint").alias("row_count"), F.col(f"n{i}").cast("bigint").alias("null_count"),
                F.col(f"d{i}").cast("bigint").alias("distinct_count"),
                F.col(f"lo{i}").cast("bigint").alias("min_length"), F.col(f"hi{i}").cast("bigint").alias("max_length"),
            ) for i, field in enumerate(df.schema.fields)
        ])).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def default_min_orders(n_orders: int, floor: int = 3, per_mille: int = 1) -> int:
    """The larger of ``floor`` and ``per_mille`` thousandths of the orders, rounded up."""
    return max(floor, -(-n_orders * per_mille // 1000))
