"""Profile versions, live category revenue and restarted ingests."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlake import jobs
from cartlake.plans import profile_history, staging
from cartlake.sources import sinks
from cartlake.streaming import jobs as stream_jobs
from cartlake.streaming import replay

PROFILE = profile_history.PROFILE


def versions_by_day(raw):
    """Versions found by cleaning each run date alone and walking through a customer's dates."""
    seen = defaultdict(list)
    for day in sorted({r.run_date for r in raw.select("run_date").distinct().collect()}):
        for r in staging.stg_customers(raw.where(F.col("run_date") == day)).collect():
            values = tuple(r[c] for c in PROFILE)
            if not seen[r.customer_id] or seen[r.customer_id][-1][1] != values:
                seen[r.customer_id].append((day, values))
    return {(customer, day, later[0] if later else None, *values)
            for customer, versions in seen.items()
            for (day, values), later in zip(versions, [*versions[1:], None], strict=True)}


def test_versions_of_profiles(spark, data_root, scratch):
    source = spark.read.parquet(os.path.join(data_root, "odd", "raw_customers.parquet"))
    days = [dt.date(2026, 1, d) for d in range(1, 6)]
    # Landings made up from real profiles: each customer on some days, with changed values, cases and spaces.
    some = source.orderBy("customer_id", "email").limit(40).drop("run_date").crossJoin(
        spark.createDataFrame([(d, i) for i, d in enumerate(days)], "run_date date, n int"))
    pick = F.abs(F.hash("customer_id", "n"))
    raw = some.where(pick % 4 > 0).withColumn("city", F.when(pick % 3 == 0, "Elsewhere").when(pick % 3 == 1, F.col("city"))) \
        .withColumn("email", F.when(pick % 5 == 0, F.concat(F.lit(" "), F.upper("email"))).otherwise(F.col("email"))) \
        .drop("n").select(*source.columns).checkpoint()
    expected = versions_by_day(raw)
    for chunk in (days[3:], days[:2], days[2:4]):  # out of order, one date again
        got = profile_history.land_profiles(spark, raw.where(F.col("run_date").isin(chunk)), scratch)
    assert len(expected) > 60 and got.count() == len(expected)
    assert {tuple(r) for r in got.collect()} == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_category_revenue_adds_up_to_the_stream(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    categories = {str(r.product_id): r.category or "unknown" for r in jobs.stg_products(spark, base).collect()}
    expected = defaultdict(lambda: [0, set(), Decimal(0)])
    for r in jobs.stream_order_events(spark, base).collect():
        group = expected[r.event_time and r.event_time.date(), categories.get(r.product_id, "unknown")]
        group[0] += 1
        group[1].add(r.order_id)
        group[2] += Decimal(str(r.amount))
    got = {(r.event_date, r.category): (r.events, r.orders, r.total_amount) for r in jobs.stream_category_revenue(spark, base).collect()}
    assert got.keys() == expected.keys()
    for key, (events, orders, amount) in expected.items():
        assert got[key] == (events, len(orders), pytest.approx(float(amount), abs=1e-6))


def test_a_restarted_ingest_neither_loses_nor_repeats(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    messages = spark.read.parquet(os.path.join(base, "order_messages.parquet"))
    cols = ["order_id", "customer_id", "product_id", "amount", "status", "event_time"]
    once = jobs.stream_order_events(spark, base).select(*cols)
    for name, cut in (("half", None), ("none-before", dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))):
        root = os.path.join(scratch, name)
        got = replay.ingest_in_two_runs(spark, messages, root, cut)
        assert got.count() == once.count()
        assert got.select(*cols).exceptAll(once).count() == 0
        runs = {r.run for r in got.select("run").distinct().collect()}
        assert runs == ({1, 2} if cut is None else {2})
        # Nothing new has arrived.
        assert replay.catch_up(spark, root).count() == got.count()


def test_merged_files_keep_every_row(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    messages = spark.read.parquet(os.path.join(base, "order_messages.parquet"))
    cols = ["order_id", "customer_id", "product_id", "amount", "status", "event_time"]
    once = jobs.stream_order_events(spark, base).select(*cols)
    got = replay.ingest_and_merge(spark, messages, scratch, rows_per_file=500, appends=6)
    rows = got.count()
    assert rows == once.count() and got.select(*cols).exceptAll(once).count() == 0
    assert got.select("data_file").distinct().count() <= 1 + 2 * rows / 500
    table = os.path.join(scratch, "streaming_orders")
    assert len(sinks.current_folders(spark, table)) == 1 and len(os.listdir(os.path.join(scratch, "checkpoint", "commits"))) >= 12
    kept = {(r.message_id, r.ingested_at) for r in got.collect()}
    assert stream_jobs.merge_batches(spark, table, stream_jobs.ORDERS_WITH_MESSAGE, 500) == rows
    again = stream_jobs.read_stream_table(spark, table, stream_jobs.ORDERS_WITH_MESSAGE)
    assert {(r.message_id, r.ingested_at) for r in again.collect()} == kept


def test_a_batch_run_again_after_a_merge_adds_nothing(spark, data_root, scratch):
    messages = spark.read.parquet(os.path.join(data_root, "odd", "order_messages.parquet"))
    replay.deliver(messages, os.path.join(scratch, "inbox"))
    rows = replay.catch_up(spark, scratch).count()
    stream_jobs.merge_batches(spark, os.path.join(scratch, "streaming_orders"), stream_jobs.ORDERS_WITH_MESSAGE)
    # As if the stream had stopped before it noted the end of its last batch.
    commits = os.path.join(scratch, "checkpoint", "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    assert replay.catch_up(spark, scratch).count() == rows
