"""Runnable jobs: each takes a SparkSession and the folder holding the
landing tables (``raw_orders``, ``raw_products``, ``raw_customers``,
``order_messages``, ``landed_files``, ``source_responses`` as Parquet) and
returns a DataFrame.

Jobs that must store tables or streaming checkpoints do so under a fresh
folder inside the session's ``spark.checkpoint.dir`` (shared storage on a
cluster); pass explicit paths to the functions in ``cartlake.plans``,
``cartlake.sources`` and ``cartlake.streaming`` to control where.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators import baskets, graph
from cartlake.plans import (
    catalog,
    learning,
    lifetime_value,
    marts,
    point_in_time,
    profile_history,
    quality,
    recommendations,
    reports,
    restatements,
    schema_drift,
    staging,
)
from cartlake.plans import current_orders as orders_state
from cartlake.plans.models import ShopModels
from cartlake.session import cut_lineage, work_dir
from cartlake.sources import landing, responses, sinks
from cartlake.sources.tables import Tables
from cartlake.streaming import jobs as stream_jobs
from cartlake.streaming import replay

log = logging.getLogger(__name__)

MESSAGES = "order_messages.parquet"


def _models(spark: SparkSession, base_dir: str, as_of=None) -> ShopModels:
    return ShopModels.from_folder(spark, base_dir, as_of=as_of)


# Silver and gold models ---------------------------------------------------------------

def stg_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver orders: keyed carts, typed ids and date, normalised status."""
    return _models(spark, base_dir).stg_orders


def stg_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver catalogue: cleaned text, guarded price, latest landing per product."""
    return _models(spark, base_dir).stg_products


def stg_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver customers: cleaned profile, latest registration per customer id."""
    return _models(spark, base_dir).stg_customers


def int_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced line items of every cart with catalogue title and category."""
    return _models(spark, base_dir).int_order_items


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension with age, tenure and order statistics (as of today)."""
    return _models(spark, base_dir).dim_customers


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension with sales totals and mean price and discount."""
    return _models(spark, base_dir).dim_products


def fct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order fact with calendar parts, status group, totals and buyer attributes."""
    return _models(spark, base_dir).fct_orders


def mart_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly category revenue and share of month, stored, then read back sorted."""
    mart = _models(spark, base_dir).mart_revenue_by_category
    stored = sinks.store_table(mart, work_dir(spark, "mart_revenue_by_category"))
    return marts.sort_mart(stored)


def quarantine_bad_cart_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart items and carts that cannot become typed lines, stored with a reason."""
    bad = _models(spark, base_dir).quarantine
    return sinks.store_table(bad, work_dir(spark, "quarantine_bad_cart_items"))


def uncatalogued_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales of product ids missing from the catalogue."""
    m = _models(spark, base_dir)
    return reports.uncatalogued_sales(m.int_order_items, m.stg_products)


# Quality ------------------------------------------------------------------------------

def _stored_models(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> ShopModels:
    """The models, each built once and stored under a fresh work folder (the
    named ones only; line items feed several models and are the costliest)."""
    return _models(spark, base_dir).store(work_dir(spark, "models"), names)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of the 26 declared not-null columns."""
    m = _stored_models(spark, base_dir, ["int_order_items"])
    return quality.check_not_null(m.table)


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated values of the 11 declared unique columns."""
    m = _stored_models(spark, base_dir, ["int_order_items"])
    return quality.check_unique(m.table)


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside the allowed sets for status, gender and status group."""
    m = _models(spark, base_dir)
    return quality.check_accepted_values(m.table)


def check_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking the six declared range rules."""
    m = _stored_models(spark, base_dir, ["int_order_items"])
    return quality.check_expression(m.table)


def check_duplicate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids occurring more than once in the stored order fact."""
    m = _stored_models(spark, base_dir, ["int_order_items", "fct_orders"])
    return quality.check_duplicate_orders(m.fct_orders)


def check_revenue_reconciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored order totals that differ from their line items by more than a cent."""
    m = _stored_models(spark, base_dir, ["int_order_items", "fct_orders"])
    return quality.check_revenue_reconciles(m.fct_orders, m.int_order_items)


def _ingest_stream(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    """Run the order-event ingest over the message table; returns (table, dead letters)."""
    root = work_dir(spark, "stream_order_events")
    table, dead, ck = (os.path.join(root, p) for p in ("streaming_orders", "rejected_messages", "checkpoint"))
    q = stream_jobs.start_order_ingest(
        stream_jobs.message_stream(spark, base_dir, MESSAGES), table, dead, ck
    )
    q.awaitTermination()
    return table, dead


def check_stream_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored stream rows with a missing or non-positive amount or missing ids."""
    table, _ = _ingest_stream(spark, base_dir)
    return quality.check_stream_amounts(stream_jobs.read_stream_table(spark, table))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 49 checks graded pass, warn or fail, over stored models; stored."""
    m = _stored_models(spark, base_dir)
    table, _ = _ingest_stream(spark, base_dir)
    report = quality.quality_report(m.table, m.fct_orders, m.int_order_items,
                                    stream_jobs.read_stream_table(spark, table))
    return sinks.store_table(report, work_dir(spark, "quality_report"))


# Buyer, revenue and category reports --------------------------------------------------

def customer_spend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime orders, spend and order dates per buyer id."""
    return reports.customer_spend_summary(_models(spark, base_dir).fct_orders)


def top_customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest-spending customers in each country (ties kept)."""
    return reports.top_customers_by_country(_models(spark, base_dir).fct_orders)


def revenue_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows, buyers and net revenue per customer country."""
    return reports.revenue_by_country(_models(spark, base_dir).fct_orders)


def revenue_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, orders and net revenue by age band and gender."""
    m = _models(spark, base_dir)
    return reports.revenue_by_age_band(m.dim_customers, m.fct_orders, m.stg_orders)


def monthly_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct buyers and orders per month."""
    return reports.monthly_active_customers(_models(spark, base_dir).fct_orders)


def new_vs_returning_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's buyers and revenue split into first-time and returning."""
    return reports.new_vs_returning_revenue(_models(spark, base_dir).fct_orders)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly retention of first-order-month cohorts."""
    return reports.cohort_retention(_models(spark, base_dir).fct_orders)


def rfm_segments(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary quintile scores per buyer (as of today)."""
    return reports.rfm_segments(_models(spark, base_dir).fct_orders, as_of)


def revenue_by_status_group_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly orders and revenue per status group."""
    return reports.revenue_by_status_group_month(_models(spark, base_dir).fct_orders)


def weekday_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows and revenue per weekday."""
    return reports.weekday_revenue(_models(spark, base_dir).fct_orders)


def basket_metrics_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average basket size and value per month."""
    return reports.basket_metrics_by_month(_models(spark, base_dir).fct_orders)


def order_value_histogram(spark: SparkSession, base_dir: str, width: float = 50.0) -> DataFrame:
    """Order rows and value per 50-wide bucket of order net value."""
    return reports.order_value_histogram(_models(spark, base_dir).fct_orders, width)


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month."""
    return reports.approx_distinct_customers_by_month(_models(spark, base_dir).fct_orders)


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-value quantiles per month (exact, so within any rank tolerance)."""
    return reports.approx_order_value_quantiles(_models(spark, base_dir).fct_orders)


def sample_orders_for_audit(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Reproducible Bernoulli sample of order fact rows.

    A stored cart row is drawn by a hash of the seed and its place in the
    files, so the sample doesn't depend on how Spark splits them.  Only the
    drawn orders are then completed into fact rows.
    """
    m = _models(spark, base_dir)
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index").bitwiseAND((1 << 53) - 1) / float(1 << 53)
    drawn = staging.stg_orders(Tables(spark, base_dir).raw_orders.where(draw < fraction))
    fct = marts.fct_orders(drawn, m.int_order_items.join(drawn.select("order_id").distinct(), "order_id", "left_semi"),
                           m.dim_customers)
    return fct.select("order_id", "customer_id", "order_date", "status_group", "net_order_total")


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines, units and revenue per order date."""
    return reports.daily_revenue(_models(spark, base_dir).int_order_items)


def top_products_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten best-selling products per category (ties kept)."""
    return reports.top_products_by_category(_models(spark, base_dir).int_order_items)


def discount_band_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units and revenue per discount band."""
    return reports.discount_band_summary(_models(spark, base_dir).int_order_items)


def price_mismatch_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines sold more than a cent away from the catalogue price."""
    m = _models(spark, base_dir)
    return reports.price_mismatch_lines(m.int_order_items, m.stg_products)


def category_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category revenue against the previous calendar month."""
    return reports.category_month_over_month(_models(spark, base_dir).mart_revenue_by_category)


def revenue_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category revenue changes by units, price, and products newly or no longer sold."""
    return reports.revenue_change_drivers(_models(spark, base_dir).int_order_items)


def category_running_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative category revenue month by month."""
    return reports.category_running_revenue(_models(spark, base_dir).mart_revenue_by_category)


def orphan_order_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers with orders but no customer profile."""
    m = _models(spark, base_dir)
    return reports.orphan_order_customers(m.stg_orders, m.stg_customers)


def customer_registrations_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations and e-mail domains per month and country."""
    return reports.customer_registrations_by_month(_models(spark, base_dir).stg_customers)


# Bronze reports -----------------------------------------------------------------------

def _raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return {"raw_orders": t.raw_orders, "raw_products": t.raw_products, "raw_customers": t.raw_customers}


def order_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes of carts between consecutive landing days."""
    return reports.order_status_transitions(Tables(spark, base_dir).raw_orders)


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue price changes between consecutive landings."""
    return reports.product_price_history(Tables(spark, base_dir).raw_products)


def late_landed_orders(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Carts that landed more than a week after they were placed."""
    return reports.late_landed_orders(Tables(spark, base_dir).raw_orders, days)


def landing_volume_by_run_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, keyless rows and distinct and repeated keys per bronze table and day."""
    return reports.landing_volume_by_run_date(_raw(spark, base_dir))


def profile_raw_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, distinct values and text lengths of every bronze column."""
    return reports.profile_raw_columns(_raw(spark, base_dir))


def merge_product_catalog(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """All landed catalogue rows upserted into one stored product table."""
    table = table_dir or work_dir(spark, "product_catalog")
    merged = catalog.upsert_product_catalog(sinks.stored_table(spark, table), Tables(spark, base_dir).raw_products)
    stored = sinks.store_table(merged, table)
    return catalog.catalogue_view(stored)


def merge_current_orders(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """All landed carts upserted into one stored table of current orders."""
    table = table_dir or work_dir(spark, "current_orders")
    state = orders_state.upsert_current_orders(sinks.stored_table(spark, table), Tables(spark, base_dir).raw_orders)
    stored = sinks.store_table(state, table)
    return orders_state.current_orders(stored)


def customer_profile_history(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every version of each customer's profile with its dates, stored as a history."""
    return profile_history.land_profiles(spark, Tables(spark, base_dir).raw_customers,
                                         table_dir or work_dir(spark, "customer_profile_history"))


def point_in_time_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with the list price, category and buyer's place of the order date."""
    m = _models(spark, base_dir)
    return point_in_time.point_in_time_order_lines(m.stg_orders, m.raw_products, m.raw_customers)


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's orders and revenue changed as later carts landed."""
    return restatements.revenue_restatements(Tables(spark, base_dir).raw_orders)


def revenue_cube(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Revenue by month, category, country and outcome with every subtotal, stored as a table."""
    m = _models(spark, base_dir)
    cube = reports.revenue_cube(m.int_order_items, m.stg_customers, m.stg_orders)
    return sinks.store_table(cube, table_dir or work_dir(spark, "revenue_cube"))


# Co-purchase analytics ----------------------------------------------------------------

def product_co_purchase_pairs(spark: SparkSession, base_dir: str, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least three orders."""
    return baskets.co_purchase_pairs(_models(spark, base_dir).int_order_items, min_orders)


def co_purchase_components(spark: SparkSession, base_dir: str, min_orders: int = 3) -> DataFrame:
    """Connected clusters of frequently co-purchased products."""
    pairs = baskets.co_purchase_pairs(_models(spark, base_dir).int_order_items, min_orders)
    edges = pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"))
    edges = cut_lineage(edges)
    comp = graph.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("component_id"), "component_size"
    )


def frequent_product_sets(spark: SparkSession, base_dir: str, min_orders: int | None = None) -> DataFrame:
    """Sets of up to three products found together in many orders."""
    items = _stored_models(spark, base_dir, ["int_order_items"]).int_order_items
    n_baskets = baskets.baskets(items).select("order_id").distinct().count()
    threshold = min_orders if min_orders is not None else reports.default_min_orders(n_baskets)
    return baskets.frequent_itemsets(items, threshold, max(n_baskets, 1))


# Learned models --------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Buyers clustered by recency, frequency and spend (k-means)."""
    return learning.customer_segments(_models(spark, base_dir).fct_orders, k)


def repeat_purchase_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buyer's chance of ordering again within 90 days, with held-out AUC."""
    return learning.repeat_purchase_model(_models(spark, base_dir).fct_orders)


def product_recommendations(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Ten catalogue products for each buyer that they haven't bought, with the hit rate on held-out purchases.

    The learned list is used where it hits more often than the most-sold one.
    """
    m = _stored_models(spark, base_dir, ["stg_products", "int_order_items"])
    bought = cut_lineage(recommendations.purchases(m.int_order_items, m.stg_products))
    buyers = m.stg_orders.select(F.col("user_id").alias("customer_id"))
    hits, most_sold_hits = recommendations.hit_rates(bought, m.stg_products, top)
    learned = (hits or 0) >= (most_sold_hits or 0)
    return recommendations.recommend(bought, buyers, m.stg_products, top, learned).join(
        m.stg_products.select("product_id", F.col("title").alias("product_title")), "product_id").select(
        "customer_id", "rank", "product_id", "product_title", "score", F.lit(learned).alias("learned"),
        F.lit(hits).cast("double").alias("holdout_hit_rate"), F.lit(most_sold_hits).cast("double").alias("most_sold_hit_rate"))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buyer's expected net spend over the next 12 months, with the error on the last half-year."""
    return lifetime_value.customer_lifetime_value(_models(spark, base_dir).fct_orders)


def category_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's units and net revenue per category from its recent trend."""
    return learning.category_demand_forecast(_models(spark, base_dir).mart_revenue_by_category)


# Landing and bronze loads -------------------------------------------------------------

def _landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).landed_files


def land_daily_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every landed file's records as JSON Lines per entity and day."""
    root = work_dir(spark, "landing")
    return landing.land_daily_files(_landed(spark, base_dir), os.path.join(root, "records"),
                                    os.path.join(root, "quarantine"))


def _load(spark: SparkSession, base_dir: str, entity: str, run_date, table_dir: str | None) -> DataFrame:
    """Load one date into ``table_dir``, replacing the table there (default: a new folder)."""
    landed = _landed(spark, base_dir)
    day = run_date or landing.latest_run_date(landed, entity)
    table = table_dir or work_dir(spark, f"raw_{entity}")
    stored, rows = landing.load_bronze(landed, entity, day, table)
    log.info("loaded %d %s rows of %s into %s", rows, entity, day, table)
    return stored


def load_raw_orders(spark: SparkSession, base_dir: str, run_date=None, table_dir: str | None = None) -> DataFrame:
    """Replace the bronze orders table with one run date's carts (default: newest)."""
    return _load(spark, base_dir, "orders", run_date, table_dir)


def load_raw_products(spark: SparkSession, base_dir: str, run_date=None, table_dir: str | None = None) -> DataFrame:
    """Replace the bronze products table with one run date's catalogue (default: newest)."""
    return _load(spark, base_dir, "products", run_date, table_dir)


def load_raw_customers(spark: SparkSession, base_dir: str, run_date=None, table_dir: str | None = None) -> DataFrame:
    """Replace the bronze customers table with one run date's profiles (default: newest)."""
    return _load(spark, base_dir, "customers", run_date, table_dir)


def load_orders_date_scoped(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load every run date's carts into one table partitioned by run date."""
    table = table_dir or work_dir(spark, "orders_by_run_date")
    # One row per run date.
    for r in landing.load_orders_date_scoped(_landed(spark, base_dir), table).collect():
        log.info("loaded %d order rows of %s into %s", r.row_count, r.run_date, table)
    return landing.read_orders_date_scoped(spark, table)


def backfill_bronze_tables(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load every landed run date in turn into the same bronze tables; the load log."""
    return landing.backfill_bronze(_landed(spark, base_dir), table_dir or work_dir(spark, "bronze")).drop("error")


def landed_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of the landed records with its JSON types and dates."""
    return schema_drift.landed_schema_drift(_landed(spark, base_dir))


# Saved replies of the source services ---------------------------------------------------

def land_source_responses(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Land the latest good reply of every file; the records that then lie there."""
    root = table_dir or work_dir(spark, "source_landing")
    landed = responses.land_responses(spark, Tables(spark, base_dir).source_responses, root)
    log.info("%d calls gave no good reply", sinks.read_current(spark, os.path.join(root, "failed_calls")).count())
    return landed


def unwrap_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record of every good reply, as the service sent it."""
    good = responses.unwrap_replies(Tables(spark, base_dir).source_responses).where("records is not null")
    return good.select("response_id", "file_path", "entity", "run_date", F.explode("records").alias("record"))


def flatten_customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customer fields, typed, of the profiles in each file's latest good reply."""
    customers = Tables(spark, base_dir).source_responses.where(F.col("entity") == "customers")
    return responses.typed_profiles(responses.records_of(responses.latest_good_replies(customers)))


# Stream jobs --------------------------------------------------------------------------

def stream_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the message table as a stream; the stored stream table."""
    table, _ = _ingest_stream(spark, base_dir)
    return stream_jobs.read_stream_table(spark, table)


def stream_rejected_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dead-letter table of refused messages, with reasons."""
    _, dead = _ingest_stream(spark, base_dir)
    return stream_jobs.read_stream_table(spark, dead, stream_jobs.REJECTED_SCHEMA)


def _run_running(spark: SparkSession, base_dir: str, name: str, build, keys=None,
                 keep_message: bool = False, output_mode: str = "update") -> DataFrame:
    root = work_dir(spark, name)
    accepted = stream_jobs.accepted_stream(stream_jobs.message_stream(spark, base_dir, MESSAGES), keep_message)
    running = build(accepted)
    q = stream_jobs.start_to_table(running, os.path.join(root, "table"), os.path.join(root, "checkpoint"),
                                   output_mode=output_mode)
    q.awaitTermination()
    if keys:
        return stream_jobs.read_latest(spark, os.path.join(root, "table"), keys, running.schema)
    return stream_jobs.read_stream_table(spark, os.path.join(root, "table"), running.schema)


def stream_dedup_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted events with redeliveries removed, one row per message id."""
    return _run_running(spark, base_dir, "stream_dedup_messages", stream_jobs.dedup_messages,
                        keep_message=True, output_mode="append")


def stream_late_events(spark: SparkSession, base_dir: str, hours: float = 1) -> DataFrame:
    """Accepted events published more than an hour after their event time."""
    return _run_running(spark, base_dir, "stream_late_events", lambda a: stream_jobs.late_events(a, hours),
                        keep_message=True, output_mode="append")


def stream_hourly_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running events, orders and amounts per hour of event time."""
    return _run_running(spark, base_dir, "stream_hourly_amounts", stream_jobs.hourly_amounts,
                        keys=["window_start", "window_end"])


def stream_product_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts and amounts per product and status."""
    return _run_running(spark, base_dir, "stream_product_status_counts", stream_jobs.product_status_counts,
                        keys=["product_id", "status"])


def stream_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running events, orders and amounts per event day and catalogue category."""
    catalogue = _stored_models(spark, base_dir, ["stg_products"]).stg_products
    return _run_running(spark, base_dir, "stream_category_revenue",
                        lambda accepted: stream_jobs.category_revenue(accepted, catalogue), keys=["event_date", "category"])


def stream_order_events_restart(spark: SparkSession, base_dir: str, cut=None) -> DataFrame:
    """The stream table built in two runs, the second resumed from the first one's checkpoint."""
    return replay.ingest_in_two_runs(spark, Tables(spark, base_dir).order_messages,
                                     work_dir(spark, "stream_order_events_restart"), cut)


def compact_stream_orders(spark: SparkSession, base_dir: str, rows_per_file: int = 100_000) -> DataFrame:
    """The stream table after many small appends whose files were merged midway and at the end."""
    return replay.ingest_and_merge(spark, Tables(spark, base_dir).order_messages, work_dir(spark, "compact_stream_orders"),
                                   rows_per_file)


def stream_customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals per streamed customer."""
    return _run_running(spark, base_dir, "stream_customer_totals", stream_jobs.customer_totals,
                        keys=["customer_id"])


def stream_daily_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed orders per event day by status, with the cancelled share."""
    return _run_running(spark, base_dir, "stream_daily_status_mix", stream_jobs.daily_status_mix,
                        keys=["event_date"])


def approx_stream_daily_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct streamed customers per event day."""
    return _run_running(spark, base_dir, "approx_stream_daily_customers", stream_jobs.approx_daily_customers,
                        keys=["event_date"])


def approx_stream_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed amount quantiles per product, from a running amount histogram."""
    histogram = _run_running(spark, base_dir, "approx_stream_amount_quantiles", stream_jobs.amount_histogram,
                             keys=["product_id", "amount"])
    return stream_jobs.amount_quantiles(histogram)


# The daily refresh --------------------------------------------------------------------

def daily_refresh(spark: SparkSession, base_dir: str, run_date=None, as_of=None) -> DataFrame:
    """Load, model and check one run date (default: the newest order landing)."""
    from cartlake.plans.refresh import run_daily_refresh

    landed = _landed(spark, base_dir)
    day = run_date or landing.latest_run_date(landed, "orders")
    return run_daily_refresh(spark, landed, day, work_dir(spark, "warehouse"), as_of=as_of)

